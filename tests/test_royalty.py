"""Royalty rates, equivalent volumes, allowance and the payout schedule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators import royalty
from basinlens.schemas import NGL_VOLUMES

RATE_CASES = [
    (C.OIL_CURVE, [(251.70, 194, 10), (300, 194, 13.4293), (409.02, 194, 21.16972),
                   (500, 100, 12.02822), (800, 200, 34.9672), (1200, 200, 40), (200, 0, 5)]),
    (C.GAS_CURVE, [(2, 400, 5), (2.70, 400, 6.8), (5, 300, 14.853665), (8, 400, 27.3505),
                   (15, 400, 36)]),
    (C.PROPANE_CURVE, [(100, 194, 12.4038), (200, 194, 27.43124), (280, 194, 34.92348)]),
    (C.BUTANE_CURVE, [(200, 194, 12.40481), (400, 194, 27.37495), (550, 194, 34.58195)]),
]


@pytest.mark.parametrize("curve,cases", RATE_CASES)
def test_rate_checks(spark, curve, cases):
    df = spark.createDataFrame([(float(p), float(q)) for p, q, _ in cases], "p double, q double")
    got = [r[0] for r in df.select(X.royalty_rate(F.col("p"), F.col("q"), curve)).collect()]
    assert got == pytest.approx([e for _, _, e in cases], abs=1e-6)


def test_null_price_or_quantity_gives_null_not_cap(spark):
    df = spark.createDataFrame([(None, 100.0), (500.0, None)], "p double, q double")
    got = [r[0] for r in df.select(X.royalty_rate(F.col("p"), F.col("q"), C.OIL_CURVE)).collect()]
    assert got == [None, None]


def test_rates_stay_between_floor_and_cap(spark):
    rows = [(float(p), float(q)) for p in range(0, 1500, 37) for q in range(0, 600, 53)]
    df = spark.createDataFrame(rows, "p double, q double")
    for curve in (C.OIL_CURVE, C.GAS_CURVE, C.PROPANE_CURVE, C.BUTANE_CURVE):
        lo, hi = df.select(F.min(X.royalty_rate(F.col("p"), F.col("q"), curve)),
                           F.max(X.royalty_rate(F.col("p"), F.col("q"), curve))).first()
        assert 5 <= lo <= hi <= curve.cap


def _components(spark, rows):
    schema = ("well_id string, production_month string, gas_e3m3 double, oil_m3 double, "
              "condensate_m3 double, ethane_m3 double, propane_m3 double, butane_m3 double, "
              "pentane_m3 double")
    return spark.createDataFrame(rows, schema)


def test_equivalent_volumes(spark):
    comp = _components(spark, [("w", "2025-01", 200.0, 100.0, 10.0, 10.0, 20.0, 10.0, 5.0),
                               ("w", "2025-02", 200.0, None, 10.0, 10.0, 20.0, 10.0, 5.0)])
    oil = [r.oil_equiv_m3e for r in royalty.oil_equivalent_volumes(comp).collect()]
    gas = [r.gas_equiv_e3m3e for r in royalty.gas_equivalent_volumes(comp).collect()]
    assert oil[0] == pytest.approx(136.542) and oil[1] is None
    assert round(gas[0], 5) == 855.79999 and gas[1] is None


def test_drilling_cost_allowance(spark):
    rows = [("a", 1.0, 1500.0, 1500.0, 1000.0, 2500.0, 500.0),
            ("b", 1.0, 3000.0, 3000.0, 33000.0, 36000.0, 2000.0),
            ("c", 1.0, 1000.0, 1000.0, 0.0, 9900.0, 0.0),
            ("d", 1.0, 1000.0, 1000.0, 0.0, 10000.0, 0.0),
            ("e", 1.0, 1000.0, 1000.0, 0.0, 30000.0, 0.0),
            ("f", 1.0, 1000.0, 0.0, 0.0, 30000.0, 0.0),
            ("g", None, 1000.0, 1000.0, 0.0, 3000.0, 0.0)]
    df = spark.createDataFrame(rows, "well_id string, acci double, tvd_max double, "
                                     "tvd_avg double, tll double, tmd double, tppe double")
    out = {r.well_id: r for r in royalty.drilling_cost_allowance(df).collect()}
    assert out["a"].y_factor == 1.0 and out["a"].c_star == pytest.approx(2_713_670)
    assert out["b"].y_factor == pytest.approx(0.91) and out["b"].c_star == pytest.approx(33_962_670)
    assert [out[k].y_factor for k in "cde"] == pytest.approx([1.0, 0.99, 0.24])
    assert out["f"].y_factor is None and out["f"].c_star is None
    assert out["g"].c_star is None and out["g"].y_factor == 1.0


def _ngl(spark, rows):
    names = NGL_VOLUMES.fieldNames()
    out = []
    for w, m, oil, gas, energy, op in rows:
        rec = dict.fromkeys(names)
        rec.update({"ReportingFacilityID": "F1", "ProductionMonth": m, "WellID": w,
                    "OperatorBAID": op, "OilProduction": oil, "GasProduction": gas,
                    "Energy": energy})
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, NGL_VOLUMES)


@pytest.fixture()
def payout_case(spark):
    # Made-up well: 100 m3 of oil a month at 200 CAD/m3 earns 20,000 CAD a month.
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    ngl = _ngl(spark, [("w", m, "100", "-", "", "OP1") for m in months]
               + [("w", "2024-01", "100", "-", "", "OP1")])  # an exact repeat counts once
    prices = spark.createDataFrame([(m, 200.0, 3.0, 100.0, 200.0) for m in months[:3]],
                                   "month string, oil_cad_m3 double, gas_cad_gj double, "
                                   "propane_cad_m3 double, butane_cad_m3 double")
    comp = spark.createDataFrame(
        [("w", __import__("datetime").date(2018, 1, 1), 1, 1.0, 500.0, 500.0, 0.0, 1000.0, 0.0)],
        "well_id string, spud_date date, leg_count int, acci double, tvd_max double, "
        "tvd_avg double, tll double, tmd double, tppe double")
    return ngl, prices, comp


def test_cumulative_revenue(spark, payout_case):
    ngl, prices, _ = payout_case
    rows = royalty.cumulative_revenue(ngl, prices, opening_balance=5.0).orderBy(
        "production_month").collect()
    assert [r.month_revenue for r in rows] == [20000.0, 20000.0, 20000.0, 0.0]
    assert [r.cumulative_revenue for r in rows] == [20005.0, 40005.0, 60005.0, 60005.0]


def test_schedule_pays_out_after_allowance(spark, payout_case):
    ngl, prices, comp = payout_case
    # C* = 1170 x (500 - 249) = 293,670 is too high; scale the cost index down.
    comp = comp.withColumn("acci", F.lit(30000.0 / 293670.0))
    rows = royalty.royalty_schedule(ngl, prices, comp).orderBy("production_month").collect()
    assert [r.payout for r in rows] == [False, False, True, True]
    assert [r.revenue_before for r in rows] == [0.0, 20000.0, 40000.0, 60000.0]
    assert rows[0].oil_rate_pct == 5.0 and rows[1].gas_rate_pct == 5.0
    assert rows[2].oil_rate_pct == pytest.approx(5.0)  # price below the first break, Q < 194
    assert rows[3].oil_rate_pct is None  # no price row after payout


def test_royalty_by_operator_and_facility_agree(spark, payout_case):
    ngl, prices, comp = payout_case
    comp = comp.withColumn("acci", F.lit(30000.0 / 293670.0))
    by_op = royalty.royalty_by_operator_month(ngl, prices, comp)
    by_fac = royalty.royalty_by_facility_month(ngl, prices, comp)
    a = {r.production_month: (r.revenue_cad, r.royalty_cad) for r in by_op.collect()}
    b = {r.production_month: (r.revenue_cad, r.royalty_cad) for r in by_fac.collect()}
    assert a == b and set(a) == {"2024-01", "2024-02", "2024-03"}
    assert by_op.filter(F.col("production_month") == "2024-01").first().effective_rate_pct == 5.0


def test_spud_before_regime_is_excluded(spark, payout_case):
    ngl, prices, comp = payout_case
    comp = comp.withColumn("spud_date", F.to_date(F.lit("2016-12-31")))
    assert royalty.royalty_schedule(ngl, prices, comp).count() == 0
