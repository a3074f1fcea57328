"""Comparisons that show what changed or doesn't agree: between months, filings, companies and
sources.

Each compares narrow aggregates by key. Two sources are stacked and grouped once where possible,
so no side is lost and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators.cleaning import current_volumetrics, dated_lines, production_only
from basinlens.operators.dimensions import company_names
from basinlens.operators.production import production_forecast_points
from basinlens.schemas import VOLUMETRICS_LINE_KEY

SCREENER = C.ScreenerConfig()
RECONCILED = {"Crude oil": "OilProduction", "Natural gas": "GasProduction",
              "Condensate": "CondensateProduction", "Produced water": "WaterProduction"}


def _ranked(screener: DataFrame, prefix: str) -> DataFrame:
    """Score and rank of each well; rank 1 is the highest score, and ties share a rank.

    The running count goes over distinct scores, of which rounding leaves about a thousand.
    """
    higher = Window.orderBy(F.col("deal_score").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = screener.groupBy("deal_score").count().select(
        F.col("deal_score").alias("_score"), (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1)
        .alias(f"{prefix}_rank"))
    return screener.join(ranks, F.col("deal_score").eqNullSafe(F.col("_score"))).select(
        "well_id", F.col("deal_score").alias(f"{prefix}_score"), f"{prefix}_rank")


def screener_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Wells that entered, left or stayed between two screener tables, with scores and ranks."""
    both = _ranked(previous, "previous").join(_ranked(current, "current"), "well_id", "full")
    status = (F.when(F.col("previous_rank").isNull(), "entered")
              .when(F.col("current_rank").isNull(), "left").otherwise("stayed"))
    return both.select("well_id", status.alias("status"), "previous_score", "current_score",
                       F.round(F.col("current_score") - F.col("previous_score"), 1).alias("score_change"),
                       "previous_rank", "current_rank")


def production_restatements(volumetrics: DataFrame) -> DataFrame:
    """Production as first filed and as filed now, per facility, month and product class.

    A line without a filing date counts as the earliest. Lines of one key and date add up.
    """
    lines = dated_lines(production_only(volumetrics)).dropDuplicates()
    filed = lines.groupBy(*VOLUMETRICS_LINE_KEY, "SubmissionDate").agg(X.exact_sum(X.z("Volume")).alias("volume"))
    dated = F.struct("SubmissionDate", "volume")      # NULL dates come first in this order
    keys = filed.groupBy(*VOLUMETRICS_LINE_KEY).agg(F.min(dated).alias("first"), F.max(dated).alias("last"))
    first, current = F.sum("first.volume"), F.sum("last.volume")
    moved = F.round(F.abs(F.col("last.volume") - F.col("first.volume")), 6) >= 0.001
    return keys.groupBy(F.col("ReportingFacilityID").alias("facility_id"),
                        F.col("ProductionMonth").alias("production_month"),
                        X.product_class("ProductID").alias("product_class")).agg(
        F.count(F.lit(1)).alias("line_keys"), F.count_if(moved).alias("restated_keys"),
        first.alias("first_volume"), current.alias("current_volume"),
        (100 * (X.ratio(current, first) - 1)).alias("change_pct"),
        F.max("last.SubmissionDate").alias("last_submission"))


def facility_ownership_changes(months: DataFrame, ngl: DataFrame, cfg: C.ScreenerConfig = SCREENER
                               ) -> DataFrame:
    """Every month in which a facility reports for another company than in its last month before.

    ``months`` comes from ``dimensions.company_months``. Months without a company are skipped, so
    a gap neither hides a sale nor makes one up.
    """
    key = ["facility_id", "production_month"]
    counts = months.groupBy(*key, "operator_baid").agg(
        F.sum("line_count").alias("n"), *(F.sum(c).alias(c) for c in ("oil_m3", "condensate_m3", "gas_e3m3")))
    boe = F.sum(X.total_boe(F.col("oil_m3"), F.col("condensate_m3"), F.col("gas_e3m3"), cfg))
    owners = counts.groupBy(*key).agg(
        F.min(F.when(F.col("operator_baid").isNotNull(), F.struct((-F.col("n")).alias("n"), "operator_baid")))
        .alias("most"), (boe / cfg.days_per_month).alias("boe_per_day")).where("most is not null")
    before = Window.partitionBy("facility_id").orderBy("production_month")
    sold = owners.select(
        "facility_id", F.col("production_month").alias("change_month"),
        F.lag("most.operator_baid").over(before).alias("seller_baid"),
        F.col("most.operator_baid").alias("buyer_baid"),
        F.lag("boe_per_day").over(before).alias("seller_boe_per_day")).where("seller_baid != buyer_baid")
    names = company_names(months)
    wells = (ngl.select(F.col("ReportingFacilityID").alias("facility_id"),
                        F.col("ProductionMonth").alias("change_month"), "WellID")
             .join(sold.select("facility_id", "change_month"), ["facility_id", "change_month"])
             .groupBy("facility_id", "change_month").agg(F.countDistinct("WellID").alias("well_count")))
    named = sold
    for side in ("seller", "buyer"):
        named = named.join(names.toDF(f"{side}_baid", f"{side}_name"), f"{side}_baid", "left")
    return named.join(wells, ["facility_id", "change_month"], "left").select(
        "facility_id", "change_month", "seller_baid", "seller_name", "buyer_baid", "buyer_name",
        F.coalesce("well_count", F.lit(0)).alias("well_count"), "seller_boe_per_day")


def well_facility_reconciliation(volumetrics: DataFrame, ngl: DataFrame) -> DataFrame:
    """Production as the wells and as their facility report it, per month and product class.

    Both sides are stacked and added up in one pass; a side without any volume stays NULL.
    """
    none = F.lit(None).cast("decimal(28,6)")
    volumes = F.explode(F.array(*(F.struct(F.lit(name).alias("product_class"),
                                           X.parse_measure(column).alias("volume"))
                                  for name, column in RECONCILED.items())))
    wells = ngl.dropDuplicates().select(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        volumes.alias("v")).select("facility_id", "production_month", "v.product_class",
                                   F.col("v.volume").cast("decimal(28,6)").alias("well"), none.alias("facility"))
    current = current_volumetrics(dated_lines(production_only(volumetrics)))
    facilities = current.select(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        X.product_class("ProductID").alias("product_class"), none.alias("well"),
        F.col("Volume").cast("decimal(28,6)").alias("facility")).where(F.col("product_class").isin(*RECONCILED))
    well, facility = F.col("well_volume"), F.col("facility_volume")
    status = F.when(facility.isNull(), "wells only").when(well.isNull(), "facility only").otherwise("both")
    sums = wells.union(facilities).groupBy("facility_id", "production_month", "product_class").agg(
        F.sum("well").cast("double").alias("well_volume"), F.sum("facility").cast("double").alias("facility_volume"))
    return sums.where(well.isNotNull() | facility.isNotNull()).select(
        "*", F.round(X.z("well_volume") - X.z("facility_volume"), 3).alias("difference"), status.alias("status"))


def decline_forecast_backtest(forecast: DataFrame, wells: DataFrame, ngl: DataFrame,
                              cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """How far a forecast made at an earlier date was from what was reported later, per formation.

    ``forecast`` and ``wells`` come from lines up to that date, and ``ngl`` has all lines. Months
    that a well didn't report are left out.
    """
    compared = production_forecast_points(forecast, ngl, cfg).join(
        wells.select("well_id", "formation"), "well_id", "left")
    actual, expected = F.sum("boe"), F.sum("boe_forecast")
    missed = F.sum(F.abs(F.col("boe_forecast") - F.col("boe")))
    return compared.groupBy("formation", "forecast_month").agg(
        F.count(F.lit(1)).alias("well_count"), actual.alias("actual_boe"), expected.alias("forecast_boe"),
        (X.ratio(expected, actual) - 1).alias("bias"), X.ratio(missed, actual).alias("abs_error"))
