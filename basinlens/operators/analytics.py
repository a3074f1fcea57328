"""Analyses built on the screener and the well-month series.

Decline fits are closed-form least-squares aggregates per well (regr_slope and friends,
map-side combinable). The hyperbolic fit is the only Python step: it runs per well on an
already aggregated monthly series with a bounded number of points. Graph and
neighbourhood questions (packages, plant catchments, similar wells) are iterative joins
with a size check each round, never all pairs of a group.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators.cleaning import current_volumetrics, dated_lines
from basinlens.operators.production import well_month_boe
from basinlens.operators.screening import motivation_points

SCREENER = C.ScreenerConfig()


# ---------------------------------------------------------------- decline and forecasts

def decline_points(ngl: DataFrame, cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Producing months per well (BOE > 0) with t = months since its first such month."""
    pts = well_month_boe(ngl, cfg).filter(F.col("boe") > 0).withColumn(
        "_idx", X.month_index("production_month"))
    first = F.min("_idx").over(Window.partitionBy("well_id"))
    return pts.withColumns({"t": (F.col("_idx") - first).cast("double"),
                            "ln_boe": F.log(F.col("boe"))})


def exponential_decline_fit(ngl: DataFrame, min_points: int = 6,
                            cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Least-squares line through ln(BOE) over months per well with enough points.

    r2 is NULL for a well whose production never changes.
    """
    pts = decline_points(ngl, cfg)
    varies = F.min("ln_boe") < F.max("ln_boe")
    fit = pts.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("ln_boe", "t").alias("_slope"),
        F.regr_intercept("ln_boe", "t").alias("_intercept"),
        varies.alias("_varies"), F.covar_pop("ln_boe", "t").alias("_cov"),
        F.var_pop("ln_boe").alias("_vy"), F.var_pop("t").alias("_vt"))
    return fit.filter(F.col("n_points") >= min_points).select(
        "well_id", "n_points", F.exp("_intercept").alias("qi_boe"),
        (-F.col("_slope")).alias("decline_per_month"), F.when(
            F.col("_varies") & (F.col("_vy") > 0) & (F.col("_vt") > 0),
            F.pow("_cov", F.lit(2)) / (F.col("_vy") * F.col("_vt"))).alias("r2"))


HYPERBOLIC_SCHEMA = ("well_id string, n_points long, qi_boe double, di_per_month double, "
                     "b_factor double, rmse_log double")
#: The exponents b that are tried.
EXPONENTS = np.arange(0.05, 2.0001, 0.05)


def _fit_hyperbolic(pdf: pd.DataFrame) -> pd.DataFrame:
    """Arps hyperbolic fit q(t) = qi / (1 + b Di t)^(1/b) by a grid over b.

    For each b, q^-b is linear in t, so qi and Di follow from a least-squares line; the b
    with the smallest error in log space wins (b near 0 is the exponential case). The lines of
    all b are fitted at once.
    """
    t = pdf["t"].to_numpy(dtype=float)
    q = pdf["boe"].to_numpy(dtype=float)
    logq, b = np.log(q), EXPONENTS[:, None]
    y = np.vstack([logq, q ** -b])
    away = t - t.mean()
    slope = y @ away / (away @ away)
    start = y.mean(axis=1) - slope * t.mean()
    err = float(np.sqrt(np.mean((start[0] + slope[0] * t - logq) ** 2)))
    best = (err, float(np.exp(start[0])), float(-slope[0]), 0.0)
    falls = (start[1:] > 0) & (slope[1:] > 0)
    if falls.any():
        b, c0, c1 = b[falls], start[1:][falls, None], slope[1:][falls, None]
        pred = -(np.log(c0) + np.log1p(c1 / c0 * t)) / b
        errors = np.sqrt(np.mean((pred - logq) ** 2, axis=1))
        i = int(errors.argmin())
        if errors[i] < err:
            best = (float(errors[i]), float(c0[i, 0] ** (-1 / b[i, 0])), float(c1[i, 0] / (c0[i, 0] * b[i, 0])),
                    float(b[i, 0]))
    return pd.DataFrame({"well_id": pdf["well_id"].iloc[:1], "n_points": len(pdf), "qi_boe": best[1],
                         "di_per_month": best[2], "b_factor": best[3], "rmse_log": best[0]})


def hyperbolic_decline_fit(ngl: DataFrame, min_points: int = 6,
                           cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Initial rate, initial decline and exponent per well with enough producing months.

    Each group is one well's monthly series, so a group is bounded by the months of
    history, whatever the size of the data.
    """
    pts = decline_points(ngl, cfg).select("well_id", "t", "boe")
    enough = pts.groupBy("well_id").count().filter(F.col("count") >= min_points).select("well_id")
    return pts.join(enough, "well_id").groupBy("well_id").applyInPandas(
        _fit_hyperbolic, HYPERBOLIC_SCHEMA)


def production_forecast(ngl: DataFrame, wells: DataFrame, horizon: int = 6, idle_months: int = 3,
                        cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Monthly BOE per well (exponential fit) and per formation (sum of its wells' forecasts)
    for the months after the table's last one.

    Wells that produced nothing in the table's last ``idle_months`` months count as shut in and
    get no forecast.
    """
    latest = ngl.filter(X.is_month("ProductionMonth")).agg(F.max("ProductionMonth")).first()[0]
    now = X.month_index(F.lit(latest).cast("string"))
    spans = decline_points(ngl, cfg).groupBy("well_id").agg(
        F.min("_idx").alias("_first_idx"), F.max("_idx").alias("_last_idx"))
    active = spans.filter(F.col("_last_idx") > now - idle_months)
    steps = exponential_decline_fit(ngl, cfg=cfg).join(active, "well_id").withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    age = now + F.col("horizon") - F.col("_first_idx")
    per_well = steps.select(
        "well_id", "horizon", X.month_from_index(now + F.col("horizon")).alias("forecast_month"),
        (F.col("qi_boe") * F.exp(-F.col("decline_per_month") * age)).alias("boe_forecast"))
    form = (per_well.join(wells.select("well_id", "formation"), "well_id")
            .filter(F.col("formation").isNotNull())
            .groupBy("formation", "forecast_month", "horizon")
            .agg(F.sum("boe_forecast").alias("boe_forecast"), F.count(F.lit(1)).alias("wells")))
    return (per_well.select(F.lit("well").alias("level"), F.col("well_id").alias("entity"),
                            "forecast_month", "horizon", "boe_forecast", F.lit(1).cast("long").alias("wells"))
            .unionByName(form.select(F.lit("formation").alias("level"),
                                     F.col("formation").alias("entity"), "forecast_month",
                                     "horizon", "boe_forecast", "wells")))


def type_curve_points(ngl: DataFrame, wells: DataFrame, after: str = "2024-01",
                      cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """BOE per (formation, well, k) for wells that started after ``after``."""
    new = wells.filter(F.col("formation").isNotNull()
                       & (F.col("first_production_month") > after)).select(
        "well_id", "formation", X.month_index("first_production_month").alias("_first"))
    return (well_month_boe(ngl, cfg).join(new, "well_id")
            .select("formation", "well_id",
                    (X.month_index("production_month") - F.col("_first")).cast("int").alias("k"),
                    "boe"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
                      names: tuple[str, ...]) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolating linearly at p x (n - 1).

    No task holds a whole group: rows are range-partitioned and sorted on (keys, value)
    and stored once, row counts per (range partition, group) give each partition's offset
    within its group, and only the rows at the needed ranks are kept and interpolated.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.select(*keys, value).repartitionByRange(parts, *keys, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    per_part = ranged.groupBy("_pid", *keys).count()
    offsets = per_part.withColumns({
        "_offset": F.coalesce(F.sum("count").over(Window.partitionBy(*keys).orderBy("_pid")
                                                  .rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)),
        "_n": F.sum("count").over(Window.partitionBy(*keys))})
    wanted = offsets.select("_pid", *keys, "_offset", "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(p).alias("p")) for i, p in enumerate(probs)]))
        .alias("_q"))
    wanted = wanted.withColumn("_pos", F.col("_q.p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    local = Window.partitionBy("_pid", *keys).orderBy(value)
    ranked = ranged.withColumn("_local", F.row_number().over(local) - 1)
    picked = ranked.join(wanted, ["_pid", *keys]).withColumn("_rank", F.col("_offset") + F.col("_local"))
    ends = picked.filter((F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi")))
    per_q = ends.groupBy(*keys, F.col("_q.i").alias("_i"), "_pos", "_lo").agg(
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("_hi"), F.col(value))).alias("_vhi"))
    per_q = per_q.withColumn("_v", F.col("_vlo") + (F.col("_pos") - F.col("_lo"))
                             * (F.col("_vhi") - F.col("_vlo")))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)])


def formation_type_curves(ngl: DataFrame, wells: DataFrame, after: str = "2024-01",
                          cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Exact p10/p50/p90 of BOE per formation and month since first production, with linear
    interpolation at p x (n - 1), computed without gathering a group in one task."""
    pts = type_curve_points(ngl, wells, after, cfg).checkpoint()
    counts = pts.groupBy("formation", "k").agg(F.countDistinct("well_id").alias("well_count"))
    bands = exact_percentiles(pts, ["formation", "k"], "boe", (0.1, 0.5, 0.9),
                              ("p10", "p50", "p90"))
    return counts.join(bands, ["formation", "k"]).select("formation", "k", "well_count",
                                                         "p10", "p50", "p90")


def formation_type_curves_approx(ngl: DataFrame, wells: DataFrame, after: str = "2024-01",
                                 accuracy: int = 10000, cfg: C.ScreenerConfig = SCREENER
                                 ) -> DataFrame:
    """Type-curve bands from a bounded-memory quantile sketch (rank error <= n / accuracy)."""
    pts = type_curve_points(ngl, wells, after, cfg)
    g = pts.groupBy("formation", "k").agg(
        F.countDistinct("well_id").alias("well_count"),
        F.percentile_approx("boe", [0.1, 0.5, 0.9], accuracy).alias("_p"))
    return g.select("formation", "k", "well_count", F.col("_p")[0].alias("p10"),
                    F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"))


def well_type_curve_comparison(ngl: DataFrame, wells: DataFrame, after: str = "2024-01",
                               cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Each new well's production against the median of its formation at the same age.

    Only months that the well reported count, on both sides. Ranks come from the counts of equal
    performances, so no task sorts all wells of a formation.
    """
    pts = type_curve_points(ngl, wells, after, cfg).checkpoint()
    medians = exact_percentiles(pts, ["formation", "k"], "boe", (0.5,), ("p50",))
    compared = pts.join(medians, ["formation", "k"]).groupBy("well_id", "formation").agg(
        F.count(F.lit(1)).alias("months"), F.sum("boe").alias("actual_boe"), F.sum("p50").alias("expected_boe"))
    compared = compared.withColumn(
        "performance", F.round(X.ratio(F.col("actual_boe"), F.col("expected_boe")), 3)).checkpoint()
    equal = compared.where("performance is not null").groupBy("formation", "performance").count()
    group = Window.partitionBy("formation")
    worse = F.sum("count").over(group.orderBy("performance").rowsBetween(Window.unboundedPreceding, -1))
    ranks = equal.select("formation", "performance", F.coalesce(
        X.safe_div(worse, F.sum("count").over(group) - 1), F.lit(0.0)).alias("pct_rank"))
    return compared.join(ranks, ["formation", "performance"], "left").select(
        "well_id", "formation", "months", "actual_boe", "expected_boe", "performance", "pct_rank")


# ---------------------------------------------------------------- screener analyses

def payback_screen(gold: DataFrame, price_per_flowing_boe: float = 50000.0,
                   within_months: float = 36) -> DataFrame:
    """Months to pay back a purchase at a price per flowing BOE/day."""
    cost = price_per_flowing_boe * F.col("recent_boe_per_day")
    cash = F.col("netback_cad_per_boe") * F.col("recent_boe_monthly")
    payback = F.when(cash > 0, cost / cash)
    return gold.select("well_id", cost.alias("acquisition_cost"), cash.alias("monthly_cash_flow"),
                       payback.alias("payback_months"),
                       F.coalesce(payback <= within_months, F.lit(False)).alias("within_3_years"))


DEFAULT_SHOCKS = (-0.3, -0.15, 0.0, 0.15, 0.3)


def price_sensitivity_scenarios(gold: DataFrame, shocks: tuple[float, ...] = DEFAULT_SHOCKS,
                                cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Each well's netback under oil and gas price shocks (fractions of the base price)."""
    oil, cond, gas = (F.col(c) for c in ("recent_oil_m3", "recent_cond_m3", "recent_gas_e3m3"))
    df = gold.select("well_id", "recent_oil_m3", "recent_cond_m3", "recent_gas_e3m3",
                     F.explode(F.array(*[F.lit(float(s)) for s in shocks])).alias("shock"))
    boe = X.total_boe(oil, cond, gas, cfg)
    up = 1 + F.col("shock")
    revenue = ((X.z(oil) + X.z(cond)) * cfg.bbl_per_m3 * cfg.oil_price * up * cfg.kept_share
               + X.z(gas) * cfg.gas_price * up * cfg.kept_share)
    netback = F.when(boe > 0, F.round((revenue - boe * cfg.opex_per_boe) / boe, 1))
    return df.select("shock", "well_id", netback.alias("netback_cad_per_boe"),
                     (netback > 0).alias("positive"))


def operator_peer_benchmark(gold: DataFrame) -> DataFrame:
    """Each company against peers of the same size bucket: percent rank of rate, liquids
    cut, trend and emissions among companies with a value."""
    g = (gold.filter(F.col("operator_baid").isNotNull())
         .groupBy("operator_baid", "operator_size_bucket").agg(
             F.count(F.lit(1)).alias("wells"), F.sum("recent_boe_per_day").alias("boe_per_day"),
             F.avg("liquids_cut").alias("avg_liquids_cut"),
             F.avg("production_trend_pct").alias("avg_trend"),
             F.avg("emissions_intensity").alias("avg_emissions")))

    def pct(c: str) -> Column:
        w = Window.partitionBy("operator_size_bucket", F.col(c).isNull())
        r = F.rank().over(w.orderBy(c))
        n = F.count(F.lit(1)).over(w)
        return F.when(F.col(c).isNotNull(),
                      F.when(n > 1, (r - 1).cast("double") / (n - 1)).otherwise(F.lit(0.0)))

    return g.select("operator_baid", "operator_size_bucket", "wells", "boe_per_day",
                    pct("boe_per_day").alias("boe_pct_rank"), "avg_liquids_cut",
                    pct("avg_liquids_cut").alias("liquids_pct_rank"), "avg_trend",
                    pct("avg_trend").alias("trend_pct_rank"), "avg_emissions",
                    pct("avg_emissions").alias("emissions_pct_rank"))


def _below(value: Column):
    """Predicate of probe values under ``value`` (one argument: the element)."""
    return lambda x: x < value


def approx_percent_ranks(gold: DataFrame, probes: int = 1000, accuracy: int = 20000,
                         cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """Approximate global percent ranks and deal score from one quantile sketch per column.

    One aggregation builds the sketches (bounded memory, map-side merged); each row then
    counts the probe quantiles below its value. The rank error is about 1 / probes plus
    1 / accuracy, scaled by n / (n - 1).
    """
    cols = {"liquids_rank": "liquids_cut", "boe_rank": "recent_boe_per_day",
            "netback_rank": "netback_cad_per_boe"}
    grid = [i / probes for i in range(probes + 1)]
    # The sketches' probe values are a fixed-size summary (probes + 1 numbers per column).
    summary = gold.agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(c, grid, accuracy).alias(out) for out, c in cols.items()]).first()
    n = summary["n"]
    df = gold
    for out, c in cols.items():
        probe_values = summary[out] or []
        q = F.array(*[F.lit(float(v)) for v in probe_values]) if probe_values else \
            F.array().cast("array<double>")
        below = F.size(F.filter(q, _below(F.col(c))))
        frac = F.greatest(below - 1, F.lit(0)) / F.lit(float(probes))
        rank = F.least(F.lit(1.0), frac * n / (n - 1)) if n > 1 else F.lit(0.0)
        df = df.withColumn(out, F.when(F.col(c).isNotNull(), rank).otherwise(F.lit(0.0)))
    w_liq, w_mot, w_boe, w_nb = cfg.weights
    mot = motivation_points(F.col("operator_well_count"), F.col("production_trend_pct"),
                            w_mot, cfg.declining_below)
    score = (w_liq * F.col("liquids_rank") + mot + w_boe * F.col("boe_rank")
             + w_nb * F.col("netback_rank"))
    return df.select("well_id", "liquids_rank", "boe_rank", "netback_rank",
                     score.alias("approx_score"))


# ---------------------------------------------------------------- similar wells

def _features(gold: DataFrame) -> DataFrame:
    return gold.select(
        "well_id", "formation",
        X.z("liquids_cut").alias("f1"), F.log1p(X.z("recent_boe_per_day")).alias("f2"),
        X.z("water_cut").alias("f3"), X.z("production_trend_pct").alias("f4"))


FEATURES = ("f1", "f2", "f3", "f4")


def similar_wells(gold: DataFrame, k: int = 10, cell: float = 0.05) -> DataFrame:
    """The k nearest other wells of the same formation by Euclidean distance of liquids
    cut, log rate, water cut and trend; ties by neighbour id.

    Exact without comparing all pairs: wells with identical features collapse to one point
    that keeps only its k + 1 smallest ids, and each point looks at points in its own and
    adjacent grid cells. A point is settled once its (k+1)-th nearest well lies within one
    cell width, since anything outside the adjacent cells is farther than that; unsettled
    points retry on a grid twice as coarse.
    """
    feats = _features(gold.filter(F.col("formation").isNotNull()))
    pid = F.sha2(F.concat_ws("|", F.col("formation"), *[F.col(f).cast("string") for f in FEATURES]), 256)
    feats = feats.withColumn("pid", pid)
    by_point = Window.partitionBy("pid").orderBy("well_id")
    ids = (feats.withColumn("_r", F.row_number().over(by_point)).filter(F.col("_r") <= k + 1)
           .select("pid", "well_id")).checkpoint()
    points = (feats.groupBy("pid", "formation", *FEATURES).agg(F.count(F.lit(1)).alias("m"))
              .checkpoint())
    sizes = points.groupBy("formation").agg(F.sum("m").alias("_formation_wells"))
    pending = points.join(sizes, "formation").select("pid", "formation", *FEATURES,
                                                     "_formation_wells")
    settled = None
    width = cell
    offsets = F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(f"o{i}") for i, v in enumerate(o, start=1)])
        for o in [(a, b, c, d) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
                  for d in (-1, 0, 1)]]))
    while True:
        cells = {f"c{i}": F.floor(F.col(f) / width) for i, f in enumerate(FEATURES, start=1)}
        grid = points.withColumns(cells).select("formation", *cells, F.col("pid").alias("cid"),
                                                *[F.col(f).alias(f"g{f}") for f in FEATURES])
        q = pending.withColumns(cells).withColumn("_o", offsets)
        q = q.withColumns({f"c{i}": F.col(f"c{i}") + F.col(f"_o.o{i}") for i in range(1, 5)})
        cand = q.join(grid, ["formation", "c1", "c2", "c3", "c4"])
        diffs = [F.col(f) - F.col(f"g{f}") for f in FEATURES]
        dist = F.sqrt(diffs[0] * diffs[0] + diffs[1] * diffs[1] + diffs[2] * diffs[2]
                      + diffs[3] * diffs[3])
        cand = cand.select("pid", "cid", "_formation_wells", dist.alias("distance"))
        wells_c = cand.join(ids.withColumnRenamed("pid", "cid"), "cid").withColumnRenamed(
            "well_id", "neighbor_id")
        top = Window.partitionBy("pid").orderBy("distance", "neighbor_id")
        best = (wells_c.withColumn("_n", F.row_number().over(top)).filter(F.col("_n") <= k + 1)
                .checkpoint())
        stat = best.groupBy("pid", "_formation_wells").agg(
            F.count(F.lit(1)).alias("_found"), F.max("distance").alias("_far"))
        done = stat.filter((F.col("_found") >= F.least(F.lit(k + 1), F.col("_formation_wells")))
                           & ((F.col("_far") <= width)
                              | (F.col("_found") >= F.col("_formation_wells")))).select("pid")
        got = best.join(done, "pid", "left_semi")
        settled = got if settled is None else settled.unionByName(got)
        pending = pending.join(done, "pid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width *= 2
    # Per well: the point's k + 1 nearest wells without the well itself, first k.
    per_well = feats.select("pid", "well_id").join(settled, "pid")
    per_well = per_well.filter(F.col("well_id") != F.col("neighbor_id"))
    rank = F.row_number().over(Window.partitionBy("well_id").orderBy("distance", "neighbor_id"))
    return (per_well.withColumn("neighbor_rank", rank).filter(F.col("neighbor_rank") <= k)
            .select("well_id", F.col("neighbor_rank").cast("int"), "neighbor_id", "distance"))


# ---------------------------------------------------------------- graphs

def _connected_min_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest reachable node label per node of an undirected graph (node, label).

    Min-label propagation with pointer jumping; each round's labels are checkpointed, and
    the loop ends when no label changes.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        via = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
               .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("_l")))
        step = (labels.join(via, "node", "left")
                .select("node", F.least("label", F.coalesce("_l", "label")).alias("label")))
        jump = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("_j")),
                         "label", "left")
        new = jump.select("node", F.least("label", F.coalesce("_j", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old"))
        labels = new
        if changed.isEmpty():
            return labels


def geographic_asset_packages(gold: DataFrame, cell: float = 0.1) -> DataFrame:
    """Facilities with screened wells grouped into contiguous packages.

    Facilities in equal or touching grid cells are linked. Components are found on the
    graph of occupied cells (each cell links to at most eight neighbours), so no pairs of
    facilities are formed.
    """
    fac = gold.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        "facility_id").agg(
        F.first("latitude").alias("lat"), F.first("longitude").alias("lon"),
        F.count(F.lit(1)).alias("_wells"), F.sum("deal_score").alias("_score_sum"),
        F.count("deal_score").alias("_scored"))
    fac = fac.withColumns({"ci": F.floor(F.col("lat") / cell).cast("long"),
                           "cj": F.floor(F.col("lon") / cell).cast("long")})
    fac = fac.withColumn("cell", F.concat_ws(":", "ci", "cj"))
    cells = fac.select("cell", "ci", "cj").distinct()
    off = F.explode(F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                              for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    near = cells.withColumn("_o", off).select(
        F.col("cell").alias("src"), F.concat_ws(":", F.col("ci") + F.col("_o.di"),
                                                F.col("cj") + F.col("_o.dj")).alias("dst"))
    edges = near.join(cells.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    comp = _connected_min_labels(edges, cells.select(F.col("cell").alias("node")))
    fac = fac.join(comp.withColumnRenamed("node", "cell"), "cell")
    pkg = fac.groupBy("label").agg(F.min("facility_id").alias("package_id"),
                                   F.sum("_wells").alias("package_wells"),
                                   (F.sum("_score_sum") / F.sum("_scored")).alias("package_score"))
    return fac.join(pkg, "label").select("facility_id", "package_id",
                                         F.col("package_wells").cast("long"), "package_score")


def gas_plant_catchments(volumetrics: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every facility whose gas reaches each gas plant through reported dispositions.

    Breadth-first search backwards from all plants at once: each round joins the frontier
    with the (distinct) disposition edges and drops pairs already reached, so a pair is
    kept at its shortest hop count.
    """
    lines = current_volumetrics(dated_lines(volumetrics).filter(
        (F.col("ActivityID") == "DISP") & F.col("FromToID").isNotNull()
        & (X.product_class("ProductID") == "Natural gas")))
    edges = lines.select(F.col("ReportingFacilityID").alias("src"),
                         F.col("FromToID").alias("dst")).distinct().checkpoint()
    plants = facilities.filter(F.col("facility_type_code") == "GP").select(
        F.col("facility_id").alias("plant_id"))
    frontier = plants.select("plant_id", F.col("plant_id").alias("node"))
    reached = None
    for hops in itertools.count(1):     # ends, as there are finitely many pairs to reach
        step = (frontier.join(edges, frontier.node == edges.dst)
                .select("plant_id", F.col("src").alias("source_id"))
                .filter(F.col("source_id") != F.col("plant_id")).distinct())
        if reached is not None:
            step = step.join(reached, ["plant_id", "source_id"], "left_anti")
        step = step.withColumn("hops", F.lit(hops)).checkpoint()
        if step.isEmpty():
            break
        reached = step if reached is None else reached.unionByName(step).checkpoint()
        frontier = step.select("plant_id", F.col("source_id").alias("node"))
    if reached is None:
        return plants.select("plant_id", F.lit(None).cast("string").alias("source_id"),
                             F.lit(None).cast("int").alias("hops")).limit(0)
    return reached.select("plant_id", "source_id", F.col("hops").cast("int"))


# ---------------------------------------------------------------- royalty forecast

def royalty_revenue_forecast(by_month: DataFrame, market_prices: DataFrame, horizon: int = 6,
                             window: int = 6) -> DataFrame:
    """Next months' royalty per company: its mean royalty over the last ``window`` months,
    scaled by the benchmark oil price (WTI in CAD) of each forecast month over its mean in
    that window. Months beyond the price table carry the latest known price.
    """
    idx = X.month_index("production_month")
    hist = by_month.withColumn("_idx", idx)
    last = hist.agg(F.max("_idx")).scalar()
    recent = hist.filter(F.col("_idx") > last - window)
    base = recent.groupBy("operator_baid").agg(
        (F.sum("royalty_cad") / F.lit(float(window))).alias("base_royalty_cad"))
    prices = market_prices.select(X.month_index("month").alias("_idx"),
                                  (F.col("wti_usd_bbl") * F.col("usd_cad")).alias("_oil"))
    base_price = prices.filter((F.col("_idx") > last - window) & (F.col("_idx") <= last)).agg(
        F.avg("_oil")).scalar()
    months = by_month.sparkSession.range(1, horizon + 1).select(
        F.col("id").cast("int").alias("horizon"))
    months = months.withColumn("_idx", F.lit(last) + F.col("horizon"))
    latest = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = prices.filter(F.col("_oil").isNotNull())
    priced = (months.join(known, "_idx", "left")
              .unionByName(known.filter(F.col("_idx") <= last).withColumn("horizon", F.lit(0)),
                           allowMissingColumns=True)
              .withColumn("_oil", F.last("_oil", ignorenulls=True).over(latest))
              .filter(F.col("horizon") > 0))
    factor = priced.select(F.struct(
        "horizon", X.month_from_index(F.col("_idx")).alias("forecast_month"),
        (F.col("_oil") / base_price).alias("price_factor")).alias("f"))
    # The horizon is a handful of months: carried to every company as one small array.
    steps = factor.agg(F.collect_list("f")).scalar()
    out = base.withColumn("f", F.explode(steps)).select("operator_baid", "base_royalty_cad", "f.*")
    return out.select("operator_baid", "forecast_month", "horizon", "base_royalty_cad",
                      "price_factor",
                      (F.col("base_royalty_cad") * F.col("price_factor")).alias("forecast_royalty_cad"))
