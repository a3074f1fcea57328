"""The acquisition screener: eligible wells, their economics and a global deal score.

The plan aggregates before it joins (one scan of the NGL lines gives both the recent and
the early window), joins per-well and per-facility tables on their keys and ranks with a
histogram of rounded values instead of a single-partition window, so no task ever holds
every well.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X

SCREENER_COLUMNS = [
    "well_id", "facility_id", "facility_name", "operator_baid", "operator_name",
    "field_display_name", "pool_name", "area_name", "formation", "first_production_month",
    "last_production_month", "active_months", "latitude", "longitude", "region",
    "facility_type", "total_oil_m3", "total_gas_e3m3", "total_condensate_m3", "total_water_m3",
    "cum_boe", "recent_oil_m3", "recent_gas_e3m3", "recent_cond_m3", "recent_water_m3",
    "recent_boe_monthly", "recent_boe_per_day", "liquids_cut", "water_cut",
    "production_trend_pct", "emissions_intensity", "operator_well_count",
    "operator_size_bucket", "netback_cad_per_boe", "deal_score",
]


def operator_well_counts(wells: DataFrame) -> DataFrame:
    """Wells per non-NULL company code, over all wells before eligibility."""
    return (wells.filter(F.col("operator_baid").isNotNull())
            .groupBy("operator_baid").agg(F.count(F.lit(1)).alias("operator_well_count")))


WINDOW_COLUMNS = ["recent_gas_e3m3", "recent_oil_m3", "recent_cond_m3", "recent_water_m3",
                  "recent_months", "early_gas_e3m3", "early_oil_m3", "early_cond_m3"]


def window_aggregates(cfg: C.ScreenerConfig = C.ScreenerConfig()) -> list[Column]:
    """Aggregates of the recent and early windows over a well's parsed lines.

    recent_months counts recent lines, blank ones included, while the means skip NULLs.
    Early means are NULL for a well without early lines. They can run in the same
    grouping as the well's lifetime totals.
    """
    m = F.col("ProductionMonth")
    recent, early = m >= cfg.recent_since, m < cfg.early_before

    def mean(cond: Column, c: str) -> Column:
        return X.exact_mean(F.when(cond, F.col(c)))

    return [
        mean(recent, "GasProduction").alias("recent_gas_e3m3"),
        mean(recent, "OilProduction").alias("recent_oil_m3"),
        mean(recent, "CondensateProduction").alias("recent_cond_m3"),
        mean(recent, "WaterProduction").alias("recent_water_m3"),
        F.count(F.when(recent, F.lit(1))).alias("recent_months"),
        mean(early, "GasProduction").alias("early_gas_e3m3"),
        mean(early, "OilProduction").alias("early_oil_m3"),
        mean(early, "CondensateProduction").alias("early_cond_m3")]


def production_windows(lines: DataFrame, cfg: C.ScreenerConfig = C.ScreenerConfig()) -> DataFrame:
    """Recent and early mean volumes per well in one pass over parsed, de-duplicated lines."""
    return lines.groupBy(F.col("WellID").alias("well_id")).agg(*window_aggregates(cfg))


def recent_production(lines: DataFrame, since: str = "2025-07") -> DataFrame:
    """Mean recent gas, oil, condensate and water per well and the number of recent lines."""
    cfg = C.ScreenerConfig(recent_since=since)
    return (production_windows(lines, cfg).filter(F.col("recent_months") > 0)
            .select("well_id", "recent_gas_e3m3", "recent_oil_m3", "recent_cond_m3",
                    "recent_water_m3", "recent_months"))


def early_production(lines: DataFrame, before: str = "2024-07") -> DataFrame:
    """Mean early gas, oil and condensate per well, for wells with early lines."""
    m = F.col("ProductionMonth") < before
    return (lines.filter(m).groupBy(F.col("WellID").alias("well_id"))
            .agg(F.avg("GasProduction").alias("early_gas_e3m3"),
                 F.avg("OilProduction").alias("early_oil_m3"),
                 F.avg("CondensateProduction").alias("early_cond_m3")))


def emissions_intensity(emissions: DataFrame) -> DataFrame:
    """Per facility, the mean of monthly total emissions / production over producing months."""
    monthly = X.ratio(F.col("total_emissions_volume"), F.col("production_volume"))
    return emissions.groupBy("facility_id").agg(F.avg(monthly).alias("emissions_intensity"))


def screening_candidates(wells: DataFrame, facilities: DataFrame, windows: DataFrame,
                         emissions: DataFrame, cfg: C.ScreenerConfig = C.ScreenerConfig()
                         ) -> DataFrame:
    """Eligible wells with their facility, production windows, intensity and company size.

    Wells must match a facility and recent production; early production, emissions and the
    company count are optional. Eligible: a formation, enough recent lines, positive
    unrounded recent BOE and a located facility. Per-well tables are joined on well_id and
    per-facility ones on facility_id, so each side keeps the partitioning it was built with.
    """
    counts = operator_well_counts(wells)
    recent = windows.filter(F.col("recent_months") >= cfg.min_recent_months)
    located = (facilities.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("facility_id", "latitude", "longitude", "region", "facility_type")
               .join(emissions_intensity(emissions), "facility_id", "left"))
    per_well = wells.filter(F.col("formation").isNotNull()).join(recent, "well_id")
    joined = per_well.join(located, "facility_id").join(counts, "operator_baid", "left")
    boe = X.total_boe(F.col("recent_oil_m3"), F.col("recent_cond_m3"), F.col("recent_gas_e3m3"), cfg)
    return joined.filter(boe > 0)


def motivation_points(count: Column, trend: Column, weight: float, declining_below: float
                      ) -> Column:
    """weight x seller motivation, with each product formed exactly in decimal."""
    declining = trend < declining_below
    w = Decimal(str(weight))

    def pts(v: float) -> Column:
        return F.lit(float(w * Decimal(str(v))))

    expr = None
    for bound, if_declining, otherwise in C.MOTIVATION:
        small = count < bound
        for cond, v in ((small & declining, if_declining), (small, otherwise)):
            expr = F.when(cond, pts(v)) if expr is None else expr.when(cond, pts(v))
    if_declining, otherwise = C.MOTIVATION_FALLBACK
    return expr.when(declining, pts(if_declining)).otherwise(pts(otherwise))


def well_economics(df: DataFrame, cfg: C.ScreenerConfig = C.ScreenerConfig()) -> DataFrame:
    """Cumulative BOE, recent rates, liquids and water cut, trend, size bucket and netback.

    Everything is rounded half away from zero, as the screener publishes it.
    """
    oil, cond, gas = F.col("recent_oil_m3"), F.col("recent_cond_m3"), F.col("recent_gas_e3m3")
    water = F.col("recent_water_m3")
    liquids = X.liquids_boe(oil, cond, cfg)
    boe = X.total_boe(oil, cond, gas, cfg)
    early_boe = X.total_boe(F.col("early_oil_m3"), F.col("early_cond_m3"),
                            F.col("early_gas_e3m3"), cfg)
    fluids = X.z(oil) + X.z(cond) + X.z(water)
    revenue = ((X.z(oil) + X.z(cond)) * cfg.bbl_per_m3 * cfg.oil_price * cfg.kept_share
               + X.z(gas) * cfg.gas_price * cfg.kept_share)
    netback = (revenue - boe * cfg.opex_per_boe) / boe
    count = F.col("operator_well_count")
    return df.withColumns({
        "cum_boe": F.round(X.total_boe(F.col("total_oil_m3"), F.col("total_condensate_m3"),
                                       F.col("total_gas_e3m3"), cfg), 1),
        "recent_boe_monthly": F.round(boe, 1),
        "recent_boe_per_day": F.round(boe / cfg.days_per_month, 1),
        "liquids_cut": F.when(boe > 0, F.round(liquids / boe, 3)),
        "water_cut": F.when(fluids > 0, F.round(X.z(water) / fluids, 3)),
        "production_trend_pct": F.when(F.col("early_oil_m3").isNotNull() & (early_boe > 0),
                                       F.round(boe / early_boe - 1, 3)),
        "operator_size_bucket": X.size_bucket(count),
        "netback_cad_per_boe": F.when(boe > 0, F.round(netback, 1)),
    })


def global_percent_ranks(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Adds, for each ``out: col`` pair, the ascending percent rank of ``col`` over all rows.

    rank = (rows with a smaller value) / (rows - 1), ties share the lowest rank, a single
    row gets 0 and NULL sorts first, as ``percent_rank``. Instead of one window over every
    row, each column's values are counted (map-side combined), the running count is taken
    over that histogram, and the small rank table is joined back on the value. The
    histogram holds one row per distinct value, which rounding keeps small; adaptive
    execution broadcasts it when its measured size allows and shuffles otherwise.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(out).alias("metric"), F.col(c).cast("double").alias("value"))
        for out, c in cols.items()]))
    hist = (df.select(pairs.alias("p")).select("p.metric", "p.value")
            .groupBy("metric", "value").count())
    by_metric = Window.partitionBy("metric")
    before = by_metric.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("count").over(before), F.lit(0))
    n = F.sum("count").over(by_metric)
    ranks = hist.select("metric", "value",
                        F.when(n > 1, smaller.cast("double") / (n - 1).cast("double"))
                        .otherwise(F.lit(0.0)).alias("rank"))
    out = df
    for name, c in cols.items():
        r = ranks.filter(F.col("metric") == name).select(
            F.col("value").alias(f"_v_{name}"), F.col("rank").alias(name))
        out = (out.join(r, F.col(c).cast("double").eqNullSafe(F.col(f"_v_{name}")), "left")
               .drop(f"_v_{name}"))
    return out


def deal_score(df: DataFrame, cfg: C.ScreenerConfig = C.ScreenerConfig()) -> DataFrame:
    """Weighted score of liquids rank, seller motivation, rate rank and netback rank."""
    ranked = global_percent_ranks(df, {"_r_liquids": "liquids_cut",
                                       "_r_boe": "recent_boe_per_day",
                                       "_r_netback": "netback_cad_per_boe"})
    w_liq, w_mot, w_boe, w_nb = cfg.weights
    mot = motivation_points(F.col("operator_well_count"), F.col("production_trend_pct"),
                            w_mot, cfg.declining_below)
    score = (w_liq * X.z("_r_liquids") + mot + w_boe * X.z("_r_boe")
             + w_nb * X.z("_r_netback"))
    return ranked.withColumn("deal_score", F.round(score, 1)).drop(
        "_r_liquids", "_r_boe", "_r_netback")


def score_wells(wells: DataFrame, facilities: DataFrame, lines: DataFrame | None,
                emissions: DataFrame, cfg: C.ScreenerConfig = C.ScreenerConfig(),
                windows: DataFrame | None = None) -> DataFrame:
    """The 35-column screener from built tables and parsed, de-duplicated NGL lines (or
    production windows already aggregated per well)."""
    windows = windows if windows is not None else production_windows(lines, cfg)
    base = well_economics(screening_candidates(wells, facilities, windows, emissions, cfg), cfg)
    return deal_score(base, cfg).select(*SCREENER_COLUMNS)
