"""Analytics jobs against brute-force versions computed in pandas on small tables."""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basinlens import sources as io
from basinlens.operators import analytics, cleaning, dimensions, production
from basinlens.plans import jobs


@pytest.fixture(scope="module")
def gold(spark, small):
    return jobs.screener(spark, small).cache()


@pytest.fixture(scope="module")
def gold_pd(gold):
    return gold.toPandas()


def test_similar_wells_equal_brute_force(gold, gold_pd):
    got = analytics.similar_wells(gold).toPandas()
    f = gold_pd.fillna({"liquids_cut": 0.0, "water_cut": 0.0, "production_trend_pct": 0.0,
                        "recent_boe_per_day": 0.0})
    feats = np.c_[f.liquids_cut, np.log1p(f.recent_boe_per_day), f.water_cut,
                  f.production_trend_pct]
    expected = []
    for i, row in f.iterrows():
        same = f.index[(f.formation == row.formation) & (f.well_id != row.well_id)]
        d = [(math.sqrt(float(np.sum((feats[i] - feats[j]) ** 2))), f.well_id[j]) for j in same]
        for rank, (dist, nid) in enumerate(sorted(d)[:10], start=1):
            expected.append((row.well_id, rank, nid, dist))
    got_rows = sorted((r.well_id, r.neighbor_rank, r.neighbor_id, r.distance)
                      for r in got.itertuples())
    expected = sorted(expected)
    assert [(a, b, c) for a, b, c, _ in got_rows] == [(a, b, c) for a, b, c, _ in expected]
    assert [d for *_, d in got_rows] == pytest.approx([d for *_, d in expected], abs=1e-12)


def test_similar_wells_with_identical_features(spark):
    # Made-up wells: a crowd of identical points and two outliers in one formation.
    rows = [(f"w{i:02d}", "F", 0.5, 10.0, 0.1, 0.0) for i in range(14)]
    rows += [("x1", "F", 0.9, 500.0, 0.0, 3.0), ("x2", "G", 0.1, 1.0, 0.0, 0.0)]
    gold = spark.createDataFrame(rows, "well_id string, formation string, liquids_cut double, "
                                       "recent_boe_per_day double, water_cut double, "
                                       "production_trend_pct double")
    got = analytics.similar_wells(gold).collect()
    by = {}
    for r in got:
        by.setdefault(r.well_id, []).append((r.neighbor_rank, r.neighbor_id, r.distance))
    assert [n for _, n, _ in sorted(by["w00"])] == [f"w{i:02d}" for i in range(1, 11)]
    assert [n for _, n, _ in sorted(by["w13"])] == [f"w{i:02d}" for i in range(10)]
    assert len(by["x1"]) == 10 and "x2" not in by


def test_asset_packages_equal_union_find(gold, gold_pd):
    got = {r.facility_id: r for r in analytics.geographic_asset_packages(gold).collect()}
    fac = (gold_pd.dropna(subset=["latitude", "longitude"]).groupby("facility_id")
           .agg(lat=("latitude", "first"), lon=("longitude", "first"),
                wells=("well_id", "count"), score=("deal_score", "mean")))
    cells = {f: (math.floor(r.lat / 0.1), math.floor(r.lon / 0.1)) for f, r in fac.iterrows()}
    parent = {f: f for f in cells}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = list(cells)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if abs(cells[a][0] - cells[b][0]) <= 1 and abs(cells[a][1] - cells[b][1]) <= 1:
                parent[find(a)] = find(b)
    groups = {}
    for f in ids:
        groups.setdefault(find(f), []).append(f)
    assert set(got) == set(ids)
    for members in groups.values():
        pid = min(members)
        wells = int(fac.loc[members, "wells"].sum())
        score = float((fac.loc[members, "score"] * fac.loc[members, "wells"]).sum() / wells)
        for m in members:
            assert got[m].package_id == pid and got[m].package_wells == wells
            assert got[m].package_score == pytest.approx(score)


def test_gas_plant_catchments_equal_bfs(spark, small):
    vol = io.read_table(spark, small, "volumetrics")
    fac = dimensions.build_facilities(vol)
    got = {(r.plant_id, r.source_id): r.hops
           for r in analytics.gas_plant_catchments(vol, fac).collect()}
    cur = cleaning.current_volumetrics(vol).toPandas()
    cur = cur[cur.ProductionMonth.str.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])")]
    gas = cur.ProductID.str.contains("GAS") & ~cur.ProductID.str.contains("OIL|CRD")
    edges = cur[(cur.ActivityID == "DISP") & cur.FromToID.notna() & gas]
    into = {}
    for a, b in set(zip(edges.ReportingFacilityID, edges.FromToID)):
        into.setdefault(b, set()).add(a)
    plants = [r.facility_id for r in fac.filter(F.col("facility_type_code") == "GP").collect()]
    expected = {}
    for p in plants:
        seen, q = {p: 0}, deque([p])
        while q:
            n = q.popleft()
            for s in into.get(n, ()):
                if s not in seen:
                    seen[s] = seen[n] + 1
                    q.append(s)
        expected.update({(p, s): h for s, h in seen.items() if s != p})
    assert got == expected and got


def test_type_curves_exact_and_approx(spark, small):
    ngl = io.read_table(spark, small, "ngl_volumes")
    wells = jobs._wells(jobs.Raw(spark, small))
    pts = analytics.type_curve_points(ngl, wells).toPandas()
    exact = {(r.formation, r.k): r for r in analytics.formation_type_curves(ngl, wells).collect()}
    approx = {(r.formation, r.k): r for r in
              analytics.formation_type_curves_approx(ngl, wells).collect()}
    assert set(exact) == set(approx) == set(map(tuple, pts[["formation", "k"]].drop_duplicates().values))
    for key, grp in pts.groupby(["formation", "k"]):
        vals = np.sort(grp.boe.to_numpy())
        e, a = exact[key], approx[key]
        assert e.well_count == a.well_count == grp.well_id.nunique()
        assert [e.p10, e.p50, e.p90] == pytest.approx(list(np.percentile(vals, [10, 50, 90])))
        assert a.p10 <= a.p50 <= a.p90
        for p, v in ((0.1, a.p10), (0.5, a.p50), (0.9, a.p90)):
            pos = np.searchsorted(vals, v)
            assert abs(pos - p * (len(vals) - 1)) <= max(1, 0.01 * len(vals))


def test_exponential_fit_matches_numpy(spark, small):
    ngl = io.read_table(spark, small, "ngl_volumes")
    pts = analytics.decline_points(ngl).toPandas()
    fits = {r.well_id: r for r in analytics.exponential_decline_fit(ngl).collect()}
    for w, g in pts.groupby("well_id"):
        if len(g) < 6:
            assert w not in fits
            continue
        slope, icpt = np.polyfit(g.t, g.ln_boe, 1)
        assert fits[w].decline_per_month == pytest.approx(-slope, abs=1e-9)
        assert fits[w].qi_boe == pytest.approx(math.exp(icpt), rel=1e-9)


def test_hyperbolic_fit_recovers_a_known_curve(spark):
    t = np.arange(24, dtype=float)
    q = 1000.0 / (1 + 0.5 * 0.1 * t) ** (1 / 0.5)
    pdf = pd.DataFrame({"well_id": "w", "t": t, "boe": q})
    fit = analytics._fit_hyperbolic(pdf).iloc[0]
    assert fit.b_factor == pytest.approx(0.5)
    assert fit.qi_boe == pytest.approx(1000.0, rel=1e-6)
    assert fit.di_per_month == pytest.approx(0.1, rel=1e-6)


def test_approx_ranks_within_stated_error(gold, gold_pd):
    got = analytics.approx_percent_ranks(gold).toPandas().set_index("well_id")
    n = len(gold_pd)
    for out, c in (("liquids_rank", "liquids_cut"), ("boe_rank", "recent_boe_per_day"),
                   ("netback_rank", "netback_cad_per_boe")):
        vals = gold_pd[c].to_numpy()
        exact = {w: (vals < v).sum() / (n - 1) for w, v in zip(gold_pd.well_id, vals)}
        err = max(abs(got.loc[w, out] - e) for w, e in exact.items())
        assert err <= 0.01
        assert got[out].between(0, 1).all()
    score = gold_pd.set_index("well_id").deal_score
    assert (got.approx_score - score).abs().max() <= 0.75 + 0.05


def test_approx_well_counts_are_close(spark, data_dir):
    ngl = io.read_table(spark, f"{data_dir}/sf0.01", "ngl_volumes")
    approx = {(r.operator_baid, r.production_month): r.approx_wells
              for r in production.approx_operator_well_counts(ngl).collect()}
    exact = {(r.OperatorBAID, r.ProductionMonth): r.n for r in
             ngl.filter(F.col("OperatorBAID").isNotNull() & F.col("WellID").isNotNull())
             .groupBy("OperatorBAID", "ProductionMonth")
             .agg(F.countDistinct("WellID").alias("n")).collect()}
    assert set(approx) == set(exact)
    rel = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(rel) <= 0.2
    assert sum(r <= 0.05 for r in rel) >= 0.99 * len(rel)


def test_peer_benchmark_equals_pandas(gold, gold_pd):
    got = analytics.operator_peer_benchmark(gold).toPandas().set_index("operator_baid")
    g = gold_pd[gold_pd.operator_baid.notna()].groupby(["operator_baid", "operator_size_bucket"])
    agg = g.agg(wells=("well_id", "count"), boe_per_day=("recent_boe_per_day", "sum"),
                avg_liquids_cut=("liquids_cut", "mean")).reset_index()
    for _, grp in agg.groupby("operator_size_bucket"):
        vals = grp.boe_per_day.to_numpy()
        for baid, v in zip(grp.operator_baid, vals):
            exp = 0.0 if len(vals) == 1 else (vals < v).sum() / (len(vals) - 1)
            assert got.loc[baid, "boe_pct_rank"] == pytest.approx(exp)
            assert got.loc[baid, "wells"] == grp.set_index("operator_baid").loc[baid, "wells"]


def test_price_sensitivity_at_zero_shock_is_stored_netback(gold):
    s = analytics.price_sensitivity_scenarios(gold).filter(F.col("shock") == 0.0)
    joined = s.join(gold.select("well_id", F.col("netback_cad_per_boe").alias("stored")), "well_id")
    assert joined.filter(~F.col("netback_cad_per_boe").eqNullSafe(F.col("stored"))).count() == 0
    assert s.count() == gold.count()


def test_payback_screen(gold):
    rows = analytics.payback_screen(gold).collect()
    for r in rows:
        if r.payback_months is not None:
            assert r.payback_months == pytest.approx(r.acquisition_cost / r.monthly_cash_flow)
            assert r.within_3_years == (r.payback_months <= 36)
        else:
            assert r.within_3_years is False


def test_transfer_flows_sides(spark, small):
    vol = io.read_table(spark, small, "volumetrics")
    flows = production.facility_transfer_flows(vol)
    cur = cleaning.current_volumetrics(vol)
    sent = cur.filter((F.col("ActivityID") == "DISP") & F.col("FromToID").isNotNull()
                      & cur.ProductionMonth.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    assert flows.agg(F.sum("sent_volume")).first()[0] == pytest.approx(
        sent.agg(F.sum("Volume")).first()[0])
    assert flows.filter(F.abs(F.col("imbalance") - (F.coalesce("sent_volume", F.lit(0.0))
                        - F.coalesce("received_volume", F.lit(0.0)))) > 1e-9).count() == 0


def test_rollup_levels_add_up(spark, small):
    vol = io.read_table(spark, small, "volumetrics")
    r = production.production_rollup(vol, dimensions.build_facilities(vol))
    totals = {row.level: row.s for row in r.groupBy("level").agg(F.sum("total_volume").alias("s")).collect()}
    assert set(totals) == {0, 1, 2, 3}
    assert totals[0] == pytest.approx(totals[3]) and totals[1] == pytest.approx(totals[3])


def test_name_variants_flag_cosmetic_differences(spark):
    # Made-up company names differing in case and spacing, and one real rename.
    rows = [("A1", "Acme Oil", "2024-01"), ("A1", "ACME  oil ", "2024-02"),
            ("A1", "Zenith Ltd", "2025-01"), ("B2", "Solo Corp", "2024-01")]
    df = spark.createDataFrame(rows, "OperatorBAID string, OperatorName string, ProductionMonth string")
    got = {r.operator_name: r for r in production.operator_name_variants(df).collect()}
    assert set(got) == {"Acme Oil", "ACME  oil ", "Zenith Ltd"}
    assert got["Acme Oil"].cosmetic and got["ACME  oil "].cosmetic and not got["Zenith Ltd"].cosmetic
    assert got["Zenith Ltd"].name_count == 3


def test_flare_trend_labels(spark):
    rows = [("F1", "2024-03", 1.0, 10.0), ("F1", "2025-03", 2.0, 10.0),
            ("F2", "2024-03", 1.0, 10.0), ("F2", "2025-03", 1.05, 10.0),
            ("F3", "2024-03", 1.0, 0.0), ("F3", "2025-03", 1.0, 10.0),
            ("F4", "2024-03", 1.0, -2.0), ("F4", "2025-03", 1.0, 10.0)]
    em = spark.createDataFrame(rows, "facility_id string, production_month string, "
                                     "flare_volume double, production_volume double")
    got = {r.facility_id: r.label for r in production.facility_flare_trend(em).collect()}
    assert got == {"F1": "worsening", "F2": "stable", "F3": None, "F4": None}


def test_yield_drift_uses_six_calendar_months(spark, small):
    ngl = io.read_table(spark, small, "ngl_volumes")
    d = production.ngl_yield_drift(ngl).toPandas()
    for fac, g in d.groupby("facility_id"):
        g = g.sort_values("production_month")
        idx = g.production_month.map(lambda m: int(m[:4]) * 12 + int(m[5:7]))
        for i, (m, row) in enumerate(zip(idx, g.itertuples())):
            prior = g[(idx >= m - 6) & (idx < m)]["yield"].dropna()
            if len(prior):
                assert row.trailing_yield == pytest.approx(prior.mean())
            else:
                assert pd.isna(row.trailing_yield)


def test_exact_percentiles_with_a_hot_group_and_ties(spark):
    rng = np.random.default_rng(7)
    hot = np.round(rng.exponential(50, 3000), 1)
    rows = [("hot", float(v)) for v in hot] + [("one", 5.0), ("two", 1.0), ("two", 3.0)]
    rows += [("tied", 2.0)] * 7
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    got = {r.g: r for r in analytics.exact_percentiles(
        df, ["g"], "v", (0.1, 0.5, 0.9), ("p10", "p50", "p90")).collect()}
    for g, vals in (("hot", hot), ("one", [5.0]), ("two", [1.0, 3.0]), ("tied", [2.0] * 7)):
        assert [got[g].p10, got[g].p50, got[g].p90] == pytest.approx(
            list(np.percentile(vals, [10, 50, 90])))


def test_constant_production_has_a_fit_without_r2(spark, small):
    """Wells that produce the same every month, made up for the test."""
    ngl = io.read_table(spark, small, "ngl_volumes")
    same = {c: F.lit("10") for c in ("OilProduction", "GasProduction", "CondensateProduction")}
    ngl = ngl.withColumns(same)
    constant = {r.well_id for r in analytics.decline_points(ngl).groupBy("well_id").agg(
        (F.min("ln_boe") == F.max("ln_boe")).alias("same")).where("same").collect()}
    fits = analytics.exponential_decline_fit(ngl).collect()
    assert constant and {r.well_id for r in fits if r.r2 is None} == constant & {
        r.well_id for r in fits}


def test_exact_sums_do_not_depend_on_order(spark):
    from basinlens import functions as X
    rows = [(v,) for v in (0.1, 0.2, 0.3, 25010.25, -0.6) * 40]
    sums = {spark.createDataFrame(r, "v double").repartition(n).agg(X.exact_sum(F.col("v"))).first()[0]
            for n in (1, 3, 7) for r in (rows, rows[::-1])}
    assert sums == {1000410.0}


def test_forecast_starts_after_the_last_month_of_the_table(spark, small):
    """Made-up wells: one halves each month, one is steady but misses the last month, and one is
    shut in."""
    months = [f"2024-{m:02d}" for m in range(1, 9)]
    rows = [("halving", m, str(1280 / 2 ** i)) for i, m in enumerate(months)]
    rows += [("steady", m, "10") for m in months[:-1]]
    rows += [("shut", m, "500") for m in ["2023-11", "2023-12", *months[:5]]]
    given = spark.createDataFrame(rows, "WellID string, ProductionMonth string, OilProduction string")
    ngl = given.select(*(given[f.name] if f.name in given.columns
                         else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in io.read_table(spark, small, "ngl_volumes").schema))
    wells = given.select(F.col("WellID").alias("well_id"), F.lit("F").alias("formation")).distinct()
    steady = analytics.decline_points(ngl).where("well_id = 'steady'").first().boe
    got = analytics.production_forecast(ngl, wells).collect()
    assert {r.entity for r in got if r.level == "well"} == {"halving", "steady"}
    total = sorted((r.forecast_month, r.wells, r.boe_forecast) for r in got if r.level == "formation")
    assert [(m, n) for m, n, _ in total] == [(m, 2) for m in (
        "2024-09", "2024-10", "2024-11", "2024-12", "2025-01", "2025-02")]
    assert [v for *_, v in total] == pytest.approx(
        [steady * (1 + 128 / 2 ** (7 + h)) for h in range(1, 7)])
