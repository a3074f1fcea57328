"""Serving queries over the screener table: KPIs, rankings, shortlists and map layers.

Means and sums of the screener's rounded values are formed exactly in whole tenths, so a
result that lands on a rounding tie rounds the same way on any partitioning.

Top-k queries sort with a total order (ties by key) and let Spark plan them as a
``TakeOrderedAndProject``, so only k rows per partition travel to the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlens import functions as X

EXTRACT_COLUMNS = [
    "well_id", "facility_id", "facility_name", "operator_baid", "operator_name", "formation",
    "field_display_name", "pool_name", "region", "operator_size_bucket", "latitude",
    "longitude", "cum_boe", "recent_boe_per_day", "liquids_cut", "water_cut",
    "production_trend_pct", "netback_cad_per_boe", "emissions_intensity",
    "operator_well_count", "deal_score",
]


def summary_kpis(gold: DataFrame) -> DataFrame:
    """Wells screened, distinct company codes and the mean deal score (1 decimal)."""
    return gold.agg(F.count(F.lit(1)).alias("wells_screened"),
                    F.countDistinct("operator_baid").alias("operators_screened"),
                    X.tenths_mean("deal_score").alias("avg_deal_score"))


def top_operators(gold: DataFrame, max_wells: int = 100, min_wells: int = 3, n: int = 15
                  ) -> DataFrame:
    """Best-scoring small companies, grouped by stored name, with enough eligible wells."""
    groups = (gold.filter(F.col("operator_well_count") < max_wells)
              .groupBy("operator_name")
              .agg(X.tenths_mean("deal_score").alias("avg_score"),
                   F.count(F.lit(1)).alias("well_count"),
                   X.tenths_sum("recent_boe_per_day").alias("total_boe_per_day"))
              .filter(F.col("well_count") >= min_wells))
    return groups.orderBy(F.col("avg_score").desc_nulls_last(),
                          F.col("operator_name").asc_nulls_last()).limit(n)


def formation_ranking(gold: DataFrame, n: int = 12) -> DataFrame:
    """Formations with the best mean deal score, their well counts and mean netback."""
    groups = (gold.filter(F.col("formation").isNotNull()).groupBy("formation")
              .agg(X.tenths_mean("deal_score").alias("avg_score"),
                   F.count(F.lit(1)).alias("well_count"),
                   X.tenths_mean("netback_cad_per_boe").alias("avg_netback")))
    return groups.orderBy(F.col("avg_score").desc_nulls_last(), F.col("formation").asc()).limit(n)


def _by_score(gold: DataFrame) -> list:
    return [F.col("deal_score").desc_nulls_last(), F.col("well_id").asc()]


def top_wells(gold: DataFrame, n: int = 30) -> DataFrame:
    """Highest-scoring wells with liquids and trend scaled to whole percent."""
    return gold.orderBy(*_by_score(gold)).limit(n).select(
        "well_id", F.round("deal_score", 1).alias("deal_score"), "operator_name",
        "operator_size_bucket", "formation", "region", "recent_boe_per_day",
        F.round(F.col("liquids_cut") * 100, 0).alias("liquids_pct"),
        F.round(F.col("production_trend_pct") * 100, 0).alias("trend_pct"),
        F.round("netback_cad_per_boe", 1).alias("netback_cad_per_boe"))


def top_deals(gold: DataFrame, n: int = 10) -> DataFrame:
    """Highest-scoring wells with the nine screening fields, fractions unscaled."""
    return gold.orderBy(*_by_score(gold)).limit(n).select(
        "well_id", "deal_score", "operator_name", "formation", "region", "operator_size_bucket",
        "recent_boe_per_day", "liquids_cut", "production_trend_pct", "netback_cad_per_boe")


def filter_options(gold: DataFrame) -> DataFrame:
    """Distinct non-NULL choices of the formation, region and company-size filters."""
    cols = ["formation", "region", "operator_size_bucket"]
    long = gold.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("option_type"), F.col(c).alias("option_value")) for c in cols]))
        .alias("o")).select("o.*")
    return long.filter(F.col("option_value").isNotNull()).distinct()


def screener_extract(gold: DataFrame) -> DataFrame:
    """The serving columns, located wells only, coordinates as doubles."""
    return (gold.withColumns({"latitude": F.col("latitude").try_cast("double"),
                              "longitude": F.col("longitude").try_cast("double")})
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(*EXTRACT_COLUMNS))


def shortlist(extract: DataFrame, formation: str | None = None, region: str | None = None,
              size: str | None = None, min_score: float = 50, min_liquids_pct: float = 0,
              min_boe: float = 0, n: int = 100) -> DataFrame:
    """Filtered top-n of the extract by deal score, ties by well_id, numbered from 1.

    Scores and ranks are not recomputed after filtering.
    """
    df = extract
    for c, v in (("formation", formation), ("region", region), ("operator_size_bucket", size)):
        if v is not None:
            df = df.filter(F.col(c) == v)
    df = df.filter((F.col("deal_score") >= min_score)
                   & (X.z("liquids_cut") * 100 >= min_liquids_pct)
                   & (X.z("recent_boe_per_day") >= min_boe))
    top = df.orderBy(*_by_score(df)).limit(n)
    # The window runs over at most n rows, after the limit.
    order = Window.orderBy(F.col("deal_score").desc_nulls_last(), F.col("well_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *EXTRACT_COLUMNS)


def shortlist_table(short: DataFrame) -> DataFrame:
    """The nine display columns of the shortlist with their display names, in rank order."""
    return short.orderBy("rank").select(
        F.col("deal_score").alias("Score"), F.col("operator_name").alias("Operator"),
        F.col("operator_size_bucket").alias("Size"), F.col("formation").alias("Formation"),
        F.col("region").alias("Region"), F.col("recent_boe_per_day").alias("BOE/day"),
        F.col("liquids_cut").alias("Liquids"), F.col("production_trend_pct").alias("Trend"),
        F.col("netback_cad_per_boe").alias("Netback"))


def shortlist_kpis(short: DataFrame) -> DataFrame:
    """Wells, companies, mean score and total rate after the top-n cut; empty gives 0 counts."""
    return short.agg(F.count(F.lit(1)).alias("wells"),
                     F.countDistinct("operator_baid").alias("operators"),
                     F.avg("deal_score").alias("avg_deal_score"),
                     F.sum("recent_boe_per_day").alias("total_boe_per_day"))


def score_bands(gold: DataFrame) -> DataFrame:
    """Colour band and RGBA per well by deal score; NULL and NaN are grey."""
    floor, r, g, b, a = X.score_band(F.col("deal_score"))
    return gold.select("well_id", "deal_score", floor.alias("band_floor"), r.alias("red"),
                       g.alias("green"), b.alias("blue"), a.alias("alpha"))


def map_points(short: DataFrame) -> DataFrame:
    """Marker radius, colour and labels per shortlisted well; labels round half to even."""
    rate = X.z("recent_boe_per_day")
    radius = F.least(F.lit(9000.0), F.greatest(F.lit(800.0),
                                                300.0 * F.sqrt(F.greatest(rate, F.lit(0.0)))))
    floor, r, g, b, a = X.score_band(F.col("deal_score"))
    return short.select(
        "well_id", "latitude", "longitude", radius.alias("radius"), r.alias("red"),
        g.alias("green"), b.alias("blue"), a.alias("alpha"),
        F.bround(X.z("liquids_cut") * 100, 0).cast("int").alias("liquids_pct_label"),
        F.bround(X.z("production_trend_pct") * 100, 0).cast("int").alias("trend_pct_label"),
        F.bround("deal_score", 1).alias("deal_score_label"),
        F.bround(rate, 0).cast("int").alias("recent_boe_label"),
        F.bround(X.z("netback_cad_per_boe"), 1).alias("netback_label"))


def map_center(short: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the shortlist; NULL when it is empty."""
    return short.agg(F.avg("latitude").alias("center_latitude"),
                     F.avg("longitude").alias("center_longitude"))
