"""Comparisons between months, filings, companies and sources on hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinlens.operators import changes, dimensions
from basinlens.plans import jobs
from basinlens.schemas import NGL_VOLUMES, VOLUMETRICS


def lines(spark, rows, schema):
    """Raw lines from dicts; columns that a dict leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def filed(month, facility, product, volume, date=None, company=None, name=None, **more):
    return {"ProductionMonth": month, "ReportingFacilityID": facility, "ActivityID": "PROD", "ProductID": product,
            "Volume": volume, "SubmissionDate": date, "OperatorBAID": company, "OperatorName": name} | more


def test_screener_changes(spark):
    schema = "well_id string, deal_score double"
    previous = spark.createDataFrame([("a", 50.0), ("b", 70.1), ("c", 50.0), ("d", 10.0)], schema)
    current = spark.createDataFrame([("a", 60.3), ("b", 60.3), ("e", 90.0), ("d", 10.0)], schema)
    got = {r.well_id: tuple(r)[1:] for r in changes.screener_changes(previous, current).collect()}
    assert got == {
        "a": ("stayed", 50.0, 60.3, 10.3, 2, 2), "b": ("stayed", 70.1, 60.3, -9.8, 1, 2),
        "c": ("left", 50.0, None, None, 2, None), "d": ("stayed", 10.0, 10.0, 0.0, 4, 4),
        "e": ("entered", None, 90.0, None, None, 1)}
    assert changes.screener_changes(previous, current.where("false")).where("status != 'left'").isEmpty()


def test_production_restatements(spark):
    rows = [filed("2025-01", "F", "OIL", 10.0, "2025-02-01"), filed("2025-01", "F", "OIL", 99.0, "2025-03-01"),
            filed("2025-01", "F", "OIL", 12.0, "2025-04-01"), filed("2025-01", "F", "OIL", 3.0, "2025-04-01"),
            filed("2025-01", "F", "OIL", 3.0, "2025-04-01"),                            # an exact repeat
            filed("2025-01", "F", "CRD", 7.0, "2025-02-01"),                            # filed once
            filed("2025-01", "F", "GAS", None), filed("2025-01", "F", "GAS", 5.0, "2025-02-01"),
            filed("2025-01", "F", "GAS", 1.0, FromToID="X"),
            filed("2025/01", "F", "OIL", 1.0), filed("2025-01", "F", "OIL", 1.0, ActivityID="DISP")]
    got = {r.product_class: tuple(r)[3:] for r in
           changes.production_restatements(lines(spark, rows, VOLUMETRICS)).collect()}
    assert got["Crude oil"] == (2, 1, 17.0, 22.0, pytest.approx(100 * (22 / 17 - 1)), "2025-04-01")
    assert got["Natural gas"] == (2, 1, 1.0, 6.0, pytest.approx(500), "2025-02-01")
    assert len(got) == 2


def test_facility_ownership_changes(spark):
    rows = [filed("2025-01", "F", "OIL", 304.0, company="A", name="Alder"),
            filed("2025-02", "F", "OIL", 9.0),                                          # no company
            filed("2025-03", "F", "OIL", 30.4, company="B", name="Birch"),
            filed("2025-03", "F", "GAS", None, company="B", name="Birch"),
            filed("2025-03", "F", "WATER", 5.0, company="A", name="Alder"),
            filed("2025-04", "F", "OIL", 1.0, company="B", name="Birch Oil"),           # a new name only
            filed("2025-06", "F", "OIL", 1.0, company="A", name=None),
            filed("2025-01", "G", "OIL", 1.0, company="A", name="Alder"),
            filed("2025-09", "G", "OIL", 1.0, company="A", name="Alder B")]
    wells = [{"ReportingFacilityID": "F", "ProductionMonth": m, "WellID": w}
             for m, w in (("2025-03", "w1"), ("2025-03", "w1"), ("2025-03", "w2"), ("2025-03", None), ("2025-04", "w3"))]
    months = dimensions.company_months(lines(spark, rows, VOLUMETRICS))
    found = changes.facility_ownership_changes(months, lines(spark, wells, NGL_VOLUMES))
    got = [tuple(r) for r in found.orderBy("change_month").collect()]
    assert got == [
        ("F", "2025-03", "A", "Alder B", "B", "Birch Oil", 2, pytest.approx(10 * 6.293)),
        ("F", "2025-06", "B", "Birch Oil", "A", "Alder B", 0, pytest.approx(6.293 / 30.4))]


def test_well_facility_reconciliation(spark):
    rows = [filed("2025-01", "F", "OIL", 10.0, "2025-02-01"), filed("2025-01", "F", "OIL", 8.0, "2025-03-01"),
            filed("2025-01", "F", "WATER", None), filed("2025-01", "F", "SAND", 4.0),
            filed("2025-02", "F", "GAS", 5.5), filed("2025-02", "F", "GAS", 1.0, ActivityID="FLARE")]
    well = {"ReportingFacilityID": "F", "ProductionMonth": "2025-01", "OilProduction": "3.5", "GasProduction": ""}
    wells = [well | {"WellID": "w1"}, well | {"WellID": "w1"}, well, well | {"WellID": "w2", "CondensateProduction": "0"}]
    found = changes.well_facility_reconciliation(lines(spark, rows, VOLUMETRICS), lines(spark, wells, NGL_VOLUMES))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("2025-01", "Crude oil", 10.5, 8.0, 2.5, "both"), ("2025-01", "Condensate", 0.0, None, 0.0, "wells only"),
        ("2025-02", "Natural gas", None, 5.5, -5.5, "facility only")}


def test_decline_forecast_backtest(spark):
    forecast = spark.createDataFrame(
        [("well", "a", "2025-07", 10.0), ("well", "b", "2025-07", 20.0), ("well", "c", "2025-07", 5.0),
         ("well", "a", "2025-08", 9.0), ("formation", "X", "2025-07", 99.0)],
        "level string, entity string, forecast_month string, boe_forecast double")
    wells = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", None)], "well_id string, formation string")
    reported = [{"WellID": w, "ProductionMonth": m, "OilProduction": oil}
                for w, m, oil in (("a", "2025-07", "2"), ("b", "2025-07", "2"), ("c", "2025-07", ""), ("a", "2025-09", "1"))]
    got = changes.decline_forecast_backtest(forecast, wells, lines(spark, reported, NGL_VOLUMES)).collect()
    boe = 2 * 6.293
    want = {("X", "2025-07", 2, 2 * boe, 30.0, 30 / (2 * boe) - 1, (20 - boe + boe - 10) / (2 * boe)),
            (None, "2025-07", 1, 0.0, 5.0, None, None)}
    assert {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got} == {
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want}


def test_later_lines_change_no_forecast(spark, small):
    r = jobs.Raw(spark, small)
    known = r.before("2025-07").ngl_volumes
    assert known.agg(F.max("ProductionMonth")).first()[0] == "2025-06"
    found = jobs.decline_forecast_backtest(spark, small)
    assert found.where("forecast_month <= '2025-06' or abs_error < abs(bias) - 1e-9").isEmpty()


def test_serving_reads_the_published_screener(spark, small, scratch):
    jobs.build_deal_screener(spark, small)
    for job in (jobs.top_deals, jobs.summary_kpis, jobs.screener_extract, jobs.map_center):
        files = job(spark, small).inputFiles()
        assert files and all("gold_deal_screener" in f for f in files), job.__name__
    # Other raw tables get a screener of their own.
    for name in jobs.SCREENER_SOURCES:
        spark.read.parquet(f"{small}/{name}.parquet").limit(400).write.parquet(f"{scratch}/{name}.parquet")
    wells = jobs.summary_kpis(spark, small).first().wells_screened
    assert jobs.summary_kpis(spark, scratch).first().wells_screened < wells
    assert jobs.summary_kpis(spark, small).first().wells_screened == wells


def test_dashboard_datasets(spark, small):
    found = jobs.publish_dashboard_datasets(spark, small, database="dashboards", catalog="spark_catalog")
    rows = found.collect()
    kpis, deals = jobs.summary_kpis(spark, small).first(), jobs.top_wells(spark, small).collect()
    summary = [r for r in rows if r.dataset == "summary"]
    assert [tuple(r)[1:] for r in summary] == [(1, None, kpis.avg_deal_score, kpis.wells_screened,
                                                kpis.operators_screened, None, None)]
    top = sorted((r for r in rows if r.dataset == "top_wells"), key=lambda r: r.position)
    assert [(r.name, r.score, r.netback_cad_per_boe) for r in top] == [
        (r.well_id, r.deal_score, r.netback_cad_per_boe) for r in deals]
    assert spark.table("dashboards.dashboard_top_wells").count() == len(deals)
    again = jobs.publish_dashboard_datasets(spark, small, database="dashboards", catalog="spark_catalog")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
