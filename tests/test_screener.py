"""The screener on small hand-built tables with hand-worked results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinlens.operators import cleaning, screening, serving
from basinlens.schemas import NGL_VOLUMES

WELL_COLS = ["well_id", "facility_id", "facility_name", "operator_baid", "operator_name",
             "field_name", "pool_name", "area_name", "formation", "field_display_name",
             "first_production_month", "last_production_month", "active_months",
             "total_gas_e3m3", "total_oil_m3", "total_condensate_m3", "total_water_m3"]


def _wells(spark, rows):
    schema = ("well_id string, facility_id string, facility_name string, operator_baid string, "
              "operator_name string, field_name string, pool_name string, area_name string, "
              "formation string, field_display_name string, first_production_month string, "
              "last_production_month string, active_months bigint, total_gas_e3m3 double, "
              "total_oil_m3 double, total_condensate_m3 double, total_water_m3 double")
    full = [(w, f, "Fac " + f, op, None if op is None else "Co " + op, "0001", "0001001", "01",
             form, "FIELD", "2024-01", "2025-12", 24, 100.0, 50.0, 5.0, 10.0)
            for (w, f, op, form) in rows]
    return spark.createDataFrame(full, schema)


def _facilities(spark, rows):
    schema = ("facility_id string, latitude double, longitude double, region string, "
              "facility_type string")
    return spark.createDataFrame(rows, schema)


def _ngl(spark, rows):
    """rows: (well, month, gas, oil, cond, water) as text measures."""
    names = NGL_VOLUMES.fieldNames()
    out = []
    for w, m, gas, oil, cond, water in rows:
        rec = dict.fromkeys(names)
        rec.update({"ReportingFacilityID": "F1", "ProductionMonth": m, "WellID": w,
                    "GasProduction": gas, "OilProduction": oil, "CondensateProduction": cond,
                    "WaterProduction": water})
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, NGL_VOLUMES)


def _emissions(spark, rows=()):
    schema = ("facility_id string, production_month string, flare_volume double, "
              "vent_volume double, fuel_volume double, total_emissions_volume double, "
              "production_volume double")
    return spark.createDataFrame(list(rows), schema)


@pytest.fixture(scope="module")
def three_wells(spark):
    # Well A (company X, 10 wells), B (company Y, 50 wells), C (no company).
    wells = [("A", "F1", "X", "Form1"), ("B", "F1", "Y", "Form1"), ("C", "F1", None, "Form2")]
    wells += [(f"X{i}", "F9", "X", None) for i in range(9)]
    wells += [(f"Y{i}", "F9", "Y", None) for i in range(49)]
    lines = []
    for m in ("2025-07", "2025-08", "2025-09"):
        lines += [("A", m, "10", "100", "0", "50"), ("B", m, "300", "", "0", "0"),
                  ("C", m, "100", "0", "20", "20")]
    for m in ("2024-01", "2024-02"):
        lines += [("A", m, "20", "200", "0", "0"), ("B", m, "600", "", "0", "0"),
                  ("C", m, "100", "0", "20", "0")]
    fac = _facilities(spark, [("F1", 54.0, -115.5, "Central", "Battery"),
                              ("F9", None, None, None, "Battery")])
    gold = screening.score_wells(_wells(spark, wells), fac,
                                 cleaning.ngl_lines(_ngl(spark, lines)), _emissions(spark))
    return gold.cache()


@pytest.fixture(scope="module")
def three_rows(three_wells):
    return {r["well_id"]: r for r in three_wells.collect()}


def test_three_well_metrics(three_rows):
    three_wells = three_rows
    a, b, c = three_wells["A"], three_wells["B"], three_wells["C"]
    assert set(three_wells) == {"A", "B", "C"}
    assert (a.recent_boe_monthly, b.recent_boe_monthly, c.recent_boe_monthly) == (688.2, 1765.8, 714.5)
    assert (a.recent_boe_per_day, b.recent_boe_per_day, c.recent_boe_per_day) == (22.6, 58.1, 23.5)
    assert (a.liquids_cut, b.liquids_cut, c.liquids_cut) == (0.914, 0.0, 0.176)
    assert (a.water_cut, b.water_cut, c.water_cut) == (0.333, None, 0.5)
    assert (a.production_trend_pct, b.production_trend_pct, c.production_trend_pct) == (-0.5, None, 0.0)
    assert (a.netback_cad_per_boe, b.netback_cad_per_boe, c.netback_cad_per_boe) == (47.4, 0.6, 9.6)
    assert (a.operator_size_bucket, b.operator_size_bucket, c.operator_size_bucket) == (
        "Micro (<30)", "Small (30-99)", "Large (500+)")
    assert (a.operator_well_count, b.operator_well_count, c.operator_well_count) == (10, 50, None)


def test_three_well_scores(three_rows):
    assert [three_rows[w].deal_score for w in "ABC"] == [80.0, 28.8, 38.8]


def test_screener_columns(three_wells):
    assert three_wells.columns == screening.SCREENER_COLUMNS


def test_single_eligible_well_scores_motivation_only(spark):
    wells = [("A", "F1", "X", "Form1")]
    lines = [("A", m, "10", "100", "0", "0") for m in ("2025-07", "2025-08", "2025-09")]
    fac = _facilities(spark, [("F1", 54.0, -115.5, "Central", "Battery")])
    gold = screening.score_wells(_wells(spark, wells), fac,
                                 cleaning.ngl_lines(_ngl(spark, lines)), _emissions(spark))
    (row,) = gold.collect()
    assert row.deal_score == 16.3  # 25 x 0.65 = 16.25, rounded half up


def test_eligibility_drops(spark):
    # Made-up wells, one per way of failing eligibility, plus one that passes.
    wells = [("ok", "F1", "X", "Form1"), ("two_months", "F1", "X", "Form1"),
             ("zero", "F1", "X", "Form1"), ("no_formation", "F1", "X", None),
             ("unknown_fac", "F7", "X", "Form1"), ("unlocated", "F2", "X", "Form1")]
    lines = []
    for m in ("2025-07", "2025-08", "2025-09"):
        for w in ("ok", "zero", "no_formation", "unknown_fac", "unlocated"):
            lines.append((w, m, "0" if w == "zero" else "5", "", "", ""))
    lines += [("two_months", m, "5", "", "", "") for m in ("2025-07", "2025-08")]
    lines += [("ok", "2024-06", "1", "", "", ""), ("ok", "2024-07", "1", "", "", ""),
              ("ok", "2025-06", "1", "", "", "")]
    fac = _facilities(spark, [("F1", 54.0, -115.5, "Central", "Battery"),
                              ("F2", None, -115.0, None, "Battery")])
    gold = screening.score_wells(_wells(spark, wells), fac,
                                 cleaning.ngl_lines(_ngl(spark, lines)), _emissions(spark))
    rows = gold.collect()
    assert [r.well_id for r in rows] == ["ok"]
    # Only 2024-06 is early; the trend needs early oil, which is blank.
    assert rows[0].production_trend_pct is None
    assert rows[0].emissions_intensity is None


def test_recent_mean_skips_blank_but_counts_line(spark):
    wells = [("A", "F1", "X", "Form1")]
    lines = [("A", "2025-07", "1", "10", "", ""), ("A", "2025-08", "1", "", "", ""),
             ("A", "2025-09", "1", "20", "", "")]
    fac = _facilities(spark, [("F1", 54.0, -115.5, "Central", "Battery")])
    gold = screening.score_wells(_wells(spark, wells), fac,
                                 cleaning.ngl_lines(_ngl(spark, lines)), _emissions(spark))
    assert gold.first().recent_oil_m3 == 15.0


def test_emissions_intensity_is_mean_of_monthly_ratios(spark):
    em = _emissions(spark, [("F1", "2025-01", 0.0, 0.0, 1.0, 1.0, 10.0),
                            ("F1", "2025-02", 0.0, 0.0, 9.0, 9.0, 30.0),
                            ("F1", "2025-03", 0.0, 0.0, 5.0, 5.0, 0.0)])
    (row,) = screening.emissions_intensity(em).collect()
    assert row.emissions_intensity == pytest.approx(0.2)


@pytest.mark.parametrize("count,bucket", [(29, "Micro (<30)"), (30, "Small (30-99)"),
                                          (99, "Small (30-99)"), (100, "Mid (100-499)"),
                                          (499, "Mid (100-499)"), (500, "Large (500+)"),
                                          (None, "Large (500+)")])
def test_size_buckets(spark, count, bucket):
    from basinlens import functions as X
    df = spark.createDataFrame([(count,)], "n bigint")
    assert df.select(X.size_bucket(F.col("n"))).first()[0] == bucket


def test_trend_of_exactly_minus_point_one_is_not_declining(spark):
    df = spark.createDataFrame([(10, -0.1), (10, -0.101)], "n bigint, t double")
    pts = df.select(screening.motivation_points(F.col("n"), F.col("t"), 25.0, -0.1)).collect()
    assert [p[0] for p in pts] == [16.25, 25.0]


def test_serving_on_three_wells(three_wells):
    gold = three_wells
    kpis = serving.summary_kpis(gold).first()
    assert (kpis.wells_screened, kpis.operators_screened) == (3, 2)
    assert kpis.avg_deal_score == 49.2
    top = serving.top_deals(gold).collect()
    assert [r.well_id for r in top] == ["A", "C", "B"]
    wells = serving.top_wells(gold).collect()
    assert wells[0].liquids_pct == 91.0 and wells[0].trend_pct == -50.0
    short = serving.shortlist(serving.screener_extract(gold), min_score=30)
    assert [(r["rank"], r.well_id) for r in short.collect()] == [(1, "A"), (2, "C")]
    kp = serving.shortlist_kpis(short.filter(F.lit(False))).first()
    assert (kp.wells, kp.operators, kp.avg_deal_score, kp.total_boe_per_day) == (0, 0, None, None)
    centre = serving.map_center(short).first()
    assert centre.center_latitude == 54.0


def test_map_point_radius(spark):
    df = spark.createDataFrame([("a", None, 50.0), ("b", 100.0, 50.0), ("c", 1000.0, 50.0)],
                               "well_id string, recent_boe_per_day double, deal_score double")
    df = df.withColumns({"latitude": F.lit(1.0), "longitude": F.lit(1.0),
                         "liquids_cut": F.lit(0.125), "production_trend_pct": F.lit(None).cast("double"),
                         "netback_cad_per_boe": F.lit(None).cast("double")})
    rows = {r.well_id: r for r in serving.map_points(df).collect()}
    assert [rows[k].radius for k in "abc"] == [800.0, 3000.0, 9000.0]
    # Half to even: 12.5 -> 12; NULL trend reads 0.
    assert rows["a"].liquids_pct_label == 12 and rows["a"].trend_pct_label == 0


def test_score_bands_nan_and_null(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", None), ("c", 85.0), ("d", 39.9)],
                               "well_id string, deal_score double")
    rows = {r.well_id: r for r in serving.score_bands(df).collect()}
    assert rows["a"].band_floor is None and rows["a"].red == 156
    assert rows["b"].alpha == 140
    assert (rows["c"].band_floor, rows["c"].green) == (85, 163)
    assert (rows["d"].band_floor, rows["d"].red) == (0, 239)
