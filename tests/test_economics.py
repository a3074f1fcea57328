"""Balances, benchmark economics, package values and buyers on hand-worked rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basinlens.operators import analytics, economics, production
from basinlens.schemas import MARKET_PRICES, NGL_VOLUMES, VOLUMETRICS


def lines(spark, rows, schema):
    """Raw lines from dicts; columns that a dict leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(facility, activity, product, volume, company=None, month="2025-01"):
    return {"ProductionMonth": month, "ReportingFacilityID": facility, "ActivityID": activity,
            "ProductID": product, "Volume": volume, "OperatorBAID": company}


def test_material_balance(spark):
    rows = [line("F", "REC", "GAS", 10.0), line("F", "PROD", "GAS", 5.5), line("F", "DISP", "GAS", 12.0),
            line("F", "FUEL", "GAS", 1.0), line("F", "FLARE", "GAS", 0.25), line("F", "VENT", "GAS", -0.25),
            line("F", "INJ", "GAS", 2.0), line("F", "PROD", "GAS", None), line("F", "INVOP", "GAS", 77.0),
            line("F", "SHUTIN", "OIL", 3.0), line(None, "DISP", "WATER", 4.0)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in
           economics.facility_material_balance(lines(spark, rows, VOLUMETRICS)).collect()}
    assert got == {
        ("F", "2025-01", "Natural gas"): (10.0, 5.5, 12.0, 1.0, 0.25, -0.25, 2.0, 0.5, pytest.approx(50 / 15.5)),
        ("F", "2025-01", "Crude oil"): (0.0,) * 8 + (None,),
        (None, "2025-01", "Produced water"): (0.0, 0.0, 4.0, 0.0, 0.0, 0.0, 0.0, -4.0, None)}


def test_facility_month_economics(spark):
    rows = [line("F", "PROD", "OIL", 10.0, "B"), line("F", "PROD", "COND", 2.0, "A"), line("F", "PROD", "GAS", 4.0, "A"),
            line("F", "FLARE", "GAS", 1.0, "B"), line("F", "DISP", "OIL", 99.0), line("F", "DISP", "GAS", 99.0),
            line("G", "VENT", "GAS", 2.0, "A"), line("H", "PROD", "OIL", 1.0, month="2024-01"),
            line("G", "VENT", "GAS", 2.0, "A", month="2025-02")]
    prices = spark.createDataFrame([("2025-01", None, 50.0, 2.0, 1.4), ("2025-02", None, None, 3.0, 1.4)], MARKET_PRICES)
    royalties = spark.createDataFrame([("F", "2025-01", 10.0), ("G", "2025-01", None)],
                                      "facility_id string, production_month string, effective_rate_pct double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in economics.facility_month_economics(
        lines(spark, rows, VOLUMETRICS), royalties, prices).collect()}
    revenue = 12 * 6.293 * 70 + 4 * 70
    boe = 12 * 6.293 + 4 * 5.886
    assert got == {
        ("F", "2025-01"): ("A", 12.0, 4.0, pytest.approx(revenue), pytest.approx(revenue / 10),
                           pytest.approx(revenue * 0.9 / boe - 12), pytest.approx(70.0)),
        ("G", "2025-01"): ("A", 0.0, 0.0, 0.0, 0.0, None, pytest.approx(140.0)),
        ("G", "2025-02"): ("A", 0.0, 0.0, None, None, None, pytest.approx(210.0)),
        ("H", "2024-01"): (None, 1.0, 0.0, None, None, None, None)}


def test_netback_at_the_months_prices_and_rates(spark):
    gold = spark.createDataFrame([("w", 40.0), ("idle", None)], "well_id string, netback_cad_per_boe double")
    months = [{"WellID": "w", "ProductionMonth": m, "OilProduction": "10", "GasProduction": "2"}
              for m in ("2025-06", "2025-07", "2025-08", "2025-09")]
    prices = spark.createDataFrame([(m, None, 50.0, 2.0, 1.4) for m in ("2025-06", "2025-07", "2025-08")]
                                   + [("2025-09", None, None, 2.0, 1.4)], MARKET_PRICES)
    schedule = spark.createDataFrame([("w", "2025-08", 5.0, None)],
                                     "well_id string, production_month string, oil_rate_pct double, gas_rate_pct double")
    got = {r.well_id: tuple(r)[1:] for r in economics.price_royalty_netback(
        gold, lines(spark, months, NGL_VOLUMES), schedule, prices).collect()}
    oil, gas, boe = 10 * 6.293 * 70, 2 * 70, 10 * 6.293 + 2 * 5.886
    royalty = 0.15 * (oil + gas) + 0.05 * oil + 0.15 * gas
    revenue = 2 * (oil + gas)
    assert got["w"] == (2, pytest.approx(revenue), pytest.approx(royalty), pytest.approx(100 * royalty / revenue),
                        pytest.approx((revenue - royalty) / (2 * boe) - 12), 40.0)
    assert got["idle"] == (0, 0.0, 0.0, None, None, None)


def test_package_values_equal_the_sum_over_months(spark):
    gold = spark.createDataFrame(
        [("falls", "F", 100.0, 3.3, 20.0), ("rises", "F", 50.0, 1.6, 10.0), ("loses", "F", 30.0, 1.0, -5.0),
         ("new", "F", 10.0, 0.3, 9.0), ("nowhere", "G", 10.0, 0.3, 9.0)],
        "well_id string, facility_id string, recent_boe_monthly double, recent_boe_per_day double, "
        "netback_cad_per_boe double")
    packages = spark.createDataFrame([("F", "P")], "facility_id string, package_id string")
    fits = spark.createDataFrame([("falls", 0.02), ("rises", -0.01), ("loses", 0.1)],
                                 "well_id string, decline_per_month double")
    got = {r.package_id: tuple(r)[1:] for r in economics.asset_package_values(gold, packages, fits).collect()}
    left = [(100 * math.exp(-0.02 * k), 50.0) for k in range(1, 241)]
    value = sum((a * 20 + b * 10) / 1.1 ** (k / 12) for k, (a, b) in enumerate(left, start=1))
    asking = 50000 * (3.3 + 1.6 + 1.0)
    assert got["P"] == (4, 3, pytest.approx(5.9), pytest.approx(sum(map(sum, left))), pytest.approx(value),
                        pytest.approx(asking), pytest.approx(value / asking))
    assert got[None] == (1, 0, 0.0, 0.0, 0.0, 0.0, None)


def test_buyers_equal_all_pairs(spark):
    places = [("A", 55.0, -115.0), ("A", 55.0, -115.0), ("B", 55.1, -115.2), ("B", 55.22, -115.0), ("C", 55.0, -114.62),
              ("C", 59.9, -119.9), ("A", 59.9, -119.5), ("D", 49.0, -110.0), (None, 55.0, -115.0), ("E", None, -115.0)]
    gold = spark.createDataFrame([(*p, float(i), 10.0 * i) for i, p in enumerate(places)],
                                 "operator_baid string, latitude double, longitude double, "
                                 "recent_boe_per_day double, deal_score double")

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    expected = {}
    known = [(i, p) for i, p in enumerate(places) if None not in p]
    for i, well in known:
        for buyer in {p[0] for _, p in known} - {well[0]}:
            nearest = min(km(well, p) for _, p in known if p[0] == buyer)
            if nearest <= 25:
                expected.setdefault((buyer, well[0]), []).append((i, nearest))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in economics.bolt_on_buyers(gold, gold).collect()}
    assert len(expected) > 3
    assert got == {pair: (len(near), pytest.approx(sum(i for i, _ in near)),
                          pytest.approx(10 * sum(i for i, _ in near) / len(near)), round(min(d for _, d in near), 2))
                   for pair, near in expected.items()}


def test_wells_against_their_type_curve(spark):
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    wells = spark.createDataFrame([(w, f, "2025-01") for w, f in (("a", "M"), ("b", "M"), ("c", "M"), ("alone", "N"))],
                                  "well_id string, formation string, first_production_month string")
    oil = {"a": ("10", "10"), "b": ("20", None), "c": ("30", "30"), "alone": ("7", "0")}
    rows = [{"WellID": w, "ProductionMonth": f"2025-0{k}", "OilProduction": v}
            for w, months in oil.items() for k, v in enumerate(months, start=1) if v is not None]
    got = {r.well_id: (r.months, r.performance, r.pct_rank) for r in
           analytics.well_type_curve_comparison(lines(spark, rows, NGL_VOLUMES), wells).collect()}
    assert got["a"] == (2, 0.5, 0.0)            # medians are 20 in both months
    assert got["b"] == (1, 1.0, 0.5)
    assert got["c"] == (2, 1.5, 1.0)
    assert got["alone"] == (2, 1.0, 0.0)


def test_global_ranks(spark):
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    values = [None, None] + [float(i % 37) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(7)
    known = values[2:]
    for r in production.global_ranks(df, "v").collect():
        if r.v is None:
            assert r._rank_desc is None and r._pct_asc is None
        else:
            assert r._rank_desc == 1 + sum(x > r.v for x in known)
            assert r._pct_asc == pytest.approx(sum(x < r.v for x in known) / 199)
