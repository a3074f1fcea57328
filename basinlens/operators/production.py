"""Production aggregates, per-well-month ratios, enrichment joins and monitoring reports.

Per-row ratios are plain column arithmetic. Aggregates are grouped on their keys with
map-side combining; windows only ever run over already aggregated series (a facility's or
company's months), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators.cleaning import (current_volumetrics, dated_lines,
                                          well_monthly_components)

SCREENER = C.ScreenerConfig()
DOCUMENTED = C.DocumentedUnits()


def mode_per_key(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key, ties to the smallest; NULL if none."""
    counts = df.groupBy(*keys, F.col(value).alias("_v")).count()
    best = counts.groupBy(*keys).agg(F.min(F.when(
        F.col("_v").isNotNull(), F.struct((-F.col("count")).alias("n"), F.col("_v").alias("v")))
    ).alias("_best"))
    return best.select(*keys, F.col("_best.v").alias(out))


def distinct_components(ngl: DataFrame) -> DataFrame:
    """Well-month components of the NGL lines with exact repeats counted once."""
    return well_monthly_components(ngl.dropDuplicates())


def well_month_boe(ngl: DataFrame, cfg: C.ScreenerConfig = SCREENER) -> DataFrame:
    """One row per (well, month): volumes of its distinct lines summed with NULL as 0 and
    the screener BOE of the sums."""
    comp = distinct_components(ngl)
    sums = comp.groupBy("well_id", "production_month").agg(
        *[F.sum(X.z(c)).alias(c) for c in ("oil_m3", "condensate_m3", "gas_e3m3", "water_m3")])
    return sums.withColumn("boe", X.total_boe(F.col("oil_m3"), F.col("condensate_m3"),
                                              F.col("gas_e3m3"), cfg))


def production_forecast_points(forecast: DataFrame, ngl: DataFrame, cfg: C.ScreenerConfig = SCREENER
                               ) -> DataFrame:
    """A forecast's well rows beside the BOE that the well reported for that month."""
    reported = well_month_boe(ngl, cfg).select("well_id", F.col("production_month").alias("forecast_month"), "boe")
    wells = forecast.where(F.col("level") == "well").select(
        F.col("entity").alias("well_id"), "forecast_month", "boe_forecast")
    return wells.join(reported, ["well_id", "forecast_month"])


# ---------------------------------------------------------------- per-well-month ratios

def liquid_gas_ratio(monthly: DataFrame) -> DataFrame:
    """(Condensate + ethane + propane + butane + pentane) / raw gas, m3 per e3m3."""
    liquids = (F.col("condensate_m3") + F.col("ethane_m3") + F.col("propane_m3")
               + F.col("butane_m3") + F.col("pentane_m3"))
    return monthly.select("well_id", "production_month",
                          X.safe_div(liquids, F.col("gas_e3m3")).alias("lgr"))


def gas_oil_ratio(monthly: DataFrame) -> DataFrame:
    """Gas / oil in e3m3 per m3 and the implied class: below 1 oil, else gas; gas with no
    oil is a gas well."""
    gas, oil = F.col("gas_e3m3"), F.col("oil_m3")
    gor = F.when((oil > 0) & gas.isNotNull(), gas / oil)
    cls = (F.when(gor < 1.0, "Oil").when(gor >= 1.0, "Gas")
           .when(gor.isNull() & (gas > 0), "Gas"))
    return monthly.select("well_id", "production_month", gor.alias("gor"), cls.alias("well_class"))


def monthly_water_cut(monthly: DataFrame) -> DataFrame:
    """Water / (water + oil), without condensate."""
    water, oil = F.col("water_m3"), F.col("oil_m3")
    return monthly.select("well_id", "production_month",
                          X.safe_div(water, water + oil).alias("water_cut"))


def component_yields(monthly: DataFrame) -> DataFrame:
    """Each component per unit of raw gas, m3 per e3m3."""
    gas = F.col("gas_e3m3")
    return monthly.select(
        "well_id", "production_month",
        *[X.safe_div(F.col(f"{c}_m3"), gas).alias(f"{c}_yield")
          for c in ("ethane", "propane", "butane", "pentane", "condensate")])


def gas_shrinkage(monthly: DataFrame) -> DataFrame:
    """Residue gas / raw gas: the fraction kept after liquids extraction."""
    return monthly.select("well_id", "production_month",
                          X.safe_div(F.col("residue_gas_e3m3"), F.col("gas_e3m3"))
                          .alias("shrinkage"))


# ---------------------------------------------------------------- enrichment joins

def enrich_volumetrics(volumetrics: DataFrame, facilities: DataFrame, operators: DataFrame
                       ) -> DataFrame:
    """Facility and company attributes on every volumetrics line; no match gives NULL."""
    fac = facilities.select(F.col("facility_id").alias("ReportingFacilityID"), "facility_type",
                            "region", "latitude", "longitude")
    ops = operators.select(F.col("operator_baid").alias("OperatorBAID"),
                           F.col("operator_name").alias("company_name"),
                           F.col("facility_count").alias("company_facility_count"))
    return (volumetrics.join(fac, "ReportingFacilityID", "left").join(ops, "OperatorBAID", "left")
            .select("ProductionMonth", "ReportingFacilityID", "OperatorBAID", "ActivityID",
                    "ProductID", "FromToID", "SubmissionDate", "Volume", "facility_type",
                    "region", "latitude", "longitude", "company_name", "company_facility_count"))


def enrich_well_months(monthly: DataFrame, wells: DataFrame, facilities: DataFrame) -> DataFrame:
    """Formation, field, region and location on every well-month; no match gives NULL."""
    w = wells.select("well_id", F.col("facility_id").alias("_wf"), "formation",
                     "field_display_name")
    f = facilities.select(F.col("facility_id").alias("_wf"), "region", "latitude", "longitude")
    return (monthly.join(w, "well_id", "left").join(f, "_wf", "left")
            .select("well_id", "production_month", "formation", "field_display_name", "region",
                    "latitude", "longitude", "gas_e3m3", "oil_m3", "condensate_m3", "water_m3"))


def attach_prices(monthly: DataFrame, prices: DataFrame) -> DataFrame:
    """The month's benchmark prices on each well-month; months without a row get NULL.

    Prices hold one row per month, so the lookup is broadcast.
    """
    p = F.broadcast(prices.select(F.col("month").alias("production_month"), "wti_usd_bbl",
                                  "wcs_usd_bbl", "aeco_cad_gj", "usd_cad"))
    return (monthly.join(p, "production_month", "left")
            .select("well_id", "production_month", "gas_e3m3", "oil_m3", "condensate_m3",
                    "wti_usd_bbl", "wcs_usd_bbl", "aeco_cad_gj", "usd_cad"))


# ---------------------------------------------------------------- aggregates

def flare_intensity(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per facility: total flare, total gas production and their ratio (ratio of sums)."""
    sums = emissions.groupBy("facility_id").agg(F.sum("flare_volume").alias("total_flare"),
                                                F.sum("production_volume").alias("total_production"))
    fac = facilities.select("facility_id", "facility_name", "operator_name")
    return (sums.join(fac, "facility_id")
            .select("facility_id", "facility_name", "operator_name", "total_flare",
                    "total_production",
                    X.ratio(F.col("total_flare"), F.col("total_production")).alias("flare_intensity")))


def operator_daily_oil_rate(volumetrics: DataFrame, units: C.DocumentedUnits = DOCUMENTED
                            ) -> DataFrame:
    """Average daily oil rate in barrels per stored company name, over its oil months.

    Consumers sort by rate descending, then name.
    """
    lines = current_volumetrics(dated_lines(volumetrics).filter(
        (F.col("ActivityID") == "PROD")
        & (F.col("ProductID").contains("OIL") | F.col("ProductID").contains("CRD"))))
    g = lines.groupBy(F.col("OperatorName").alias("operator_name")).agg(
        F.sum("Volume").alias("_v"), F.countDistinct("ProductionMonth").alias("_m"))
    rate = F.round(F.col("_v") * units.bbl_per_m3 / (F.col("_m") * units.days_per_month), 0)
    return g.select("operator_name", rate.cast("double").alias("avg_bbl_per_day"))


def well_counts_by_region_month(ngl: DataFrame, facilities: DataFrame) -> DataFrame:
    """Reporting and producing wells per region and month; unknown region is its own group."""
    comp = distinct_components(ngl)
    fac = facilities.select("facility_id", "region")
    producing = (F.col("gas_e3m3") > 0) | (F.col("oil_m3") > 0) | (F.col("condensate_m3") > 0)
    return (comp.join(fac, "facility_id", "left")
            .groupBy("region", "production_month")
            .agg(F.countDistinct("well_id").alias("reporting_wells"),
                 F.countDistinct(F.when(producing, F.col("well_id"))).alias("producing_wells")))


def shut_in_wells(ngl: DataFrame) -> DataFrame:
    """Wells with a producing history followed only by idle reported months."""
    comp = distinct_components(ngl)
    producing = (F.col("gas_e3m3") > 0) | (F.col("oil_m3") > 0) | (F.col("condensate_m3") > 0)
    months = comp.groupBy("well_id", "production_month").agg(
        F.max(F.coalesce(producing, F.lit(False)).cast("int")).alias("producing"))
    last = F.max(F.when(F.col("producing") == 1, F.col("production_month"))).over(
        Window.partitionBy("well_id"))
    after = (months.withColumn("last_producing_month", last)
             .filter(F.col("production_month") > F.col("last_producing_month")))
    return after.groupBy("well_id", "last_producing_month").agg(
        F.min("production_month").alias("first_idle_month"),
        F.countDistinct("production_month").alias("idle_months"))


def operator_name_variants(volumetrics: DataFrame) -> DataFrame:
    """Company codes reported under several names, flagging case and spacing variants."""
    lines = volumetrics.filter(F.col("OperatorBAID").isNotNull() & F.col("OperatorName").isNotNull())
    dated = X.is_month("ProductionMonth")
    pairs = lines.groupBy(F.col("OperatorBAID").alias("operator_baid"),
                          F.col("OperatorName").alias("operator_name")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(F.when(dated, F.col("ProductionMonth"))).alias("first_month"),
        F.max(F.when(dated, F.col("ProductionMonth"))).alias("last_month"))
    norm = F.upper(F.regexp_replace(F.trim(F.col("operator_name")), " +", " "))
    pairs = (pairs.withColumn("_norm", norm)
             .withColumn("name_count", F.count(F.lit(1)).over(Window.partitionBy("operator_baid")))
             .withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy("operator_baid", "_norm"))))
    return (pairs.filter(F.col("name_count") >= 2)
            .select("operator_baid", "operator_name", "line_count", "first_month", "last_month",
                    F.col("name_count").cast("long").alias("name_count"),
                    (F.col("_same") > 1).alias("cosmetic")))


def facility_transfer_flows(volumetrics: DataFrame) -> DataFrame:
    """What each facility reports sending to another against what the receiver reports
    receiving, per month and product class, in one grouped pass (no join)."""
    lines = current_volumetrics(dated_lines(volumetrics).filter(
        F.col("FromToID").isNotNull() & F.col("ActivityID").isin("DISP", "REC")))
    act, me, other = F.col("ActivityID"), F.col("ReportingFacilityID"), F.col("FromToID")
    sent = act == "DISP"
    flows = lines.select(
        F.col("ProductionMonth").alias("production_month"),
        F.when(sent, me).otherwise(other).alias("from_facility"),
        F.when(sent, other).otherwise(me).alias("to_facility"),
        X.product_class("ProductID").alias("product_class"),
        sent.alias("_sent"), F.col("Volume"))
    g = flows.groupBy("production_month", "from_facility", "to_facility", "product_class").agg(
        F.sum(F.when(F.col("_sent"), F.col("Volume"))).alias("sent_volume"),
        F.sum(F.when(~F.col("_sent"), F.col("Volume"))).alias("received_volume"))
    return g.withColumn("imbalance", X.z("sent_volume") - X.z("received_volume"))


def production_rollup(volumetrics: DataFrame, facilities: DataFrame) -> DataFrame:
    """Produced volume per product class with subtotals over month, region and type.

    level 0 groups month, region and type; 1 month and region; 2 month; 3 the class.
    """
    lines = current_volumetrics(dated_lines(volumetrics).filter(F.col("ActivityID") == "PROD"))
    fac = facilities.select(F.col("facility_id").alias("ReportingFacilityID"), "region",
                            "facility_type")
    df = lines.join(fac, "ReportingFacilityID", "left").select(
        X.product_class("ProductID").alias("product_class"),
        F.col("ProductionMonth").alias("production_month"), "region", "facility_type",
        "Volume", "ReportingFacilityID")
    g = df.rollup("product_class", "production_month", "region", "facility_type").agg(
        F.grouping_id().alias("_gid"), F.sum("Volume").alias("total_volume"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("ReportingFacilityID").alias("facility_count"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).when(F.col("_gid") == 7, 3))
    return (g.withColumn("level", level.cast("int")).filter(F.col("level").isNotNull())
            .select("product_class", "production_month", "region", "facility_type", "level",
                    "total_volume", "line_count", "facility_count"))


def global_ranks(df: DataFrame, value: str) -> DataFrame:
    """Adds each row's descending competition rank and ascending percent rank by ``value``.

    Rows are range-partitioned by value and stored once, so equal values share a partition. The
    rows in lower partitions and the rank within the own one give the global rank, and no task
    sees all rows. A NULL value has no rank and doesn't count.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, value).withColumn("_pid", F.spark_partition_id()).checkpoint()
    lower = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)      # one row a partition
    sizes = ranged.groupBy("_pid").agg(F.count(value).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_n"))
    known = F.col(value).isNotNull()
    local = Window.partitionBy("_pid", known)
    smaller = F.col("_offset") + F.rank().over(local.orderBy(value)) - 1
    equal = F.count(F.lit(1)).over(Window.partitionBy("_pid", value))
    percent = F.when(F.col("_n") > 1, smaller / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranged.join(offsets, "_pid").withColumns({
        "_rank_desc": F.when(known, F.col("_n") - smaller - equal + 1).cast("int"),
        "_pct_asc": F.when(known, percent)}).drop("_pid", "_offset", "_n")


def plant_ngl_recovery_ranking(ngl: DataFrame) -> DataFrame:
    """Reporting facilities ranked by liquids recovered per unit of raw gas, whole period."""
    comp = distinct_components(ngl)
    four = [F.col(f"{c}_m3") for c in ("ethane", "propane", "butane", "pentane")]
    complete = four[0].isNotNull() & four[1].isNotNull() & four[2].isNotNull() & four[3].isNotNull()
    g = comp.groupBy("facility_id").agg(
        F.sum("gas_e3m3").alias("gas_e3m3"),
        F.sum(F.when(complete, four[0] + four[1] + four[2] + four[3])).alias("ngl_m3"))
    g = g.filter(F.col("gas_e3m3") > 0).withColumn("yield", F.col("ngl_m3") / F.col("gas_e3m3"))
    return global_ranks(g, "yield").select(
        "facility_id", "gas_e3m3", "ngl_m3", "yield",
        F.col("_rank_desc").alias("recovery_rank"), F.col("_pct_asc").alias("pct_rank"))


def ngl_yield_drift(ngl: DataFrame, months_back: int = 6, threshold: float = 0.2) -> DataFrame:
    """Facility-months whose liquids yield drifts from its trailing mean over the six
    calendar months before."""
    comp = distinct_components(ngl)
    four = [F.col(f"{c}_m3") for c in ("ethane", "propane", "butane", "pentane")]
    complete = four[0].isNotNull() & four[1].isNotNull() & four[2].isNotNull() & four[3].isNotNull()
    g = comp.groupBy("facility_id", "production_month").agg(
        F.sum("gas_e3m3").alias("_gas"),
        F.sum(F.when(complete, four[0] + four[1] + four[2] + four[3])).alias("_ngl"))
    g = g.withColumns({"yield": X.safe_div(F.col("_ngl"), F.col("_gas")),
                       "_idx": X.month_index("production_month")})
    trailing = Window.partitionBy("facility_id").orderBy("_idx").rangeBetween(-months_back, -1)
    g = g.withColumn("trailing_yield", F.avg("yield").over(trailing))
    drift = X.safe_div(F.col("yield"), F.col("trailing_yield")) - 1
    return g.select("facility_id", "production_month", "yield", "trailing_yield",
                    drift.alias("drift"), (F.abs(drift) > threshold).alias("flagged"))


def facility_flare_trend(emissions: DataFrame, first: str = "2024", second: str = "2025",
                         band: float = 0.1) -> DataFrame:
    """Flaring per facility labelled improving, stable or worsening between two years."""
    year = F.substring("production_month", 1, 4)

    def intensity(y: str) -> Column:
        return X.ratio(F.sum(F.when(year == y, F.col("flare_volume"))),
                       F.sum(F.when(year == y, F.col("production_volume"))))

    g = emissions.groupBy("facility_id").agg(intensity(first).alias("intensity_2024"),
                                             intensity(second).alias("intensity_2025"))
    change = X.safe_div(F.col("intensity_2025"), F.col("intensity_2024")) - 1
    g = g.withColumn("change", change)
    label = (F.when(F.col("change") > band, "worsening").when(F.col("change") < -band, "improving")
             .when(F.col("change").isNotNull(), "stable"))
    return g.withColumn("label", label)


def flare_vent_operator_ranking(emissions: DataFrame, facilities: DataFrame, band: float = 0.1
                                ) -> DataFrame:
    """Companies ranked by flare intensity, with vent intensity and the latest monthly trend.

    The two latest months come from the distinct months (bounded by the calendar) and are
    broadcast as a two-row table that labels the matching facility-months.
    """
    fac = facilities.filter(F.col("operator_baid").isNotNull()).select("facility_id", "operator_baid")
    months = emissions.select("production_month").distinct()
    latest_two = (months.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("production_month").desc()))).filter(F.col("_r") <= 2))
    em = (emissions.join(fac, "facility_id")
          .join(F.broadcast(latest_two), "production_month", "left"))
    r = F.col("_r")

    def month_intensity(which: int) -> Column:
        return X.safe_div(F.sum(F.when(r == which, F.col("flare_volume"))),
                          F.sum(F.when(r == which, F.col("production_volume"))))

    g = em.groupBy("operator_baid").agg(
        F.sum("flare_volume").alias("_flare"), F.sum("vent_volume").alias("_vent"),
        F.sum("production_volume").alias("_prod"),
        month_intensity(1).alias("last_flare_intensity"),
        month_intensity(2).alias("prev_flare_intensity"))
    g = g.filter(F.col("_prod") > 0).withColumns({
        "flare_intensity": F.col("_flare") / F.col("_prod"),
        "vent_intensity": F.col("_vent") / F.col("_prod")})
    g = global_ranks(g, "flare_intensity")
    lastc, prevc = F.col("last_flare_intensity"), F.col("prev_flare_intensity")
    trend = (F.when(lastc.isNull() | prevc.isNull(), F.lit(None))
             .when(lastc > (1 + band) * prevc, "worsening")
             .when(lastc < (1 - band) * prevc, "improving").otherwise("stable"))
    return g.select("operator_baid", "flare_intensity", "vent_intensity",
                    F.col("_rank_desc").alias("flare_rank"), "last_flare_intensity",
                    "prev_flare_intensity", trend.alias("trend"))


def operator_monthly_production(current_lines: DataFrame) -> DataFrame:
    """Produced oil, gas, condensate and water per company and month from current lines."""
    lines = dated_lines(current_lines).filter(
        (F.col("ActivityID") == "PROD") & F.col("OperatorBAID").isNotNull())
    cls = X.product_class("ProductID")

    def produced(name: str) -> Column:
        return F.coalesce(F.sum(F.when(cls == name, F.col("Volume"))), F.lit(0.0))

    return lines.groupBy(F.col("OperatorBAID").alias("operator_baid"),
                         F.col("ProductionMonth").alias("production_month")).agg(
        produced("Crude oil").alias("oil_m3"), produced("Natural gas").alias("gas_e3m3"),
        produced("Condensate").alias("condensate_m3"), produced("Produced water").alias("water_m3"),
        F.count(F.lit(1)).alias("line_count"))


def operator_production_trend(monthly: DataFrame, cfg: C.ScreenerConfig = SCREENER,
                              band: float = 0.05) -> DataFrame:
    """Monthly BOE per company and the change from the previous calendar month."""
    boe = (F.col("oil_m3") + F.col("condensate_m3")) * cfg.bbl_per_m3 + F.col("gas_e3m3") * cfg.boe_per_e3m3
    df = monthly.select("operator_baid", "production_month", boe.alias("boe"),
                        X.month_index("production_month").alias("_idx"))
    w = Window.partitionBy("operator_baid").orderBy("_idx")
    prev_ok = F.lag("_idx").over(w) == F.col("_idx") - 1
    df = df.withColumn("prev_boe", F.when(prev_ok, F.lag("boe").over(w)))
    change = X.safe_div(F.col("boe"), F.col("prev_boe")) - 1
    trend = (F.when(change > band, "growing").when(change < -band, "declining")
             .when(change.isNotNull(), "flat"))
    return df.select("operator_baid", "production_month", "boe", "prev_boe",
                     change.alias("change_pct"), trend.alias("trend"))


def approx_operator_well_counts(ngl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting wells per company and month (HyperLogLog++)."""
    lines = ngl.filter(F.col("OperatorBAID").isNotNull() & F.col("WellID").isNotNull())
    return lines.groupBy(F.col("OperatorBAID").alias("operator_baid"),
                         F.col("ProductionMonth").alias("production_month")).agg(
        F.approx_count_distinct("WellID", rsd).cast("long").alias("approx_wells"))
