"""Cleaning and per-line preparation of the two fact tables.

Volumetrics lines are resolved to their current filing; NGL well-month lines are
de-duplicated and their text measures parsed. Per-line jobs (classes, labels, unit
conversions, enrichment) keep one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.schemas import NGL_MEASURES, VOLUMETRICS_LINE_KEY

# Parsed well-month measure names, keyed by the stored column.
COMPONENT_NAMES = {
    "GasProduction": "gas_e3m3", "OilProduction": "oil_m3",
    "CondensateProduction": "condensate_m3", "WaterProduction": "water_m3",
    "ResidueGasVolume": "residue_gas_e3m3", "Energy": "energy_gj",
}
NGL_COMPONENTS = ("Ethane", "Propane", "Butane", "Pentane")


def clean_measures(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Text measures to doubles; blank, NULL and junk text become NULL, never 0."""
    cols = cols or [c for c in NGL_MEASURES if c in df.columns]
    return df.withColumns({c: X.parse_measure(c) for c in cols})


def line_digest(df: DataFrame) -> Column:
    """A short text-free stand-in for a whole line: equal lines, and only these, share it."""
    def plain(name: str, kind: str) -> Column:
        return (F.col(name) + F.lit(0.0)).alias(name) if kind == "double" else F.col(name)     # -0.0 is 0.0

    return F.unhex(F.md5(F.to_json(F.struct(*(plain(*column) for column in df.dtypes)))))


def current_volumetrics(volumetrics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest filing of every volumetrics line key, each exact repeat once.

    A line key is (ProductionMonth, ReportingFacilityID, ActivityID, ProductID, FromToID)
    with NULL equal to NULL; dates compare as text with NULL lowest. Lines that share the
    greatest date of their key are all kept. Lines are moved once, to where their facility's
    month is, and everything else happens there; sorting spills, so a month may be of any size.

    With ``columns`` the result has only these and the line key. Then only they are moved, and
    a digest of the whole line tells repeats apart. Filters on key columns keep or drop whole
    keys, so apply them to the input.
    """
    wanted = volumetrics.columns if columns is None else list(dict.fromkeys([*VOLUMETRICS_LINE_KEY, *columns]))
    lines = volumetrics if columns is None else volumetrics.select(
        *dict.fromkeys([*wanted, "SubmissionDate"]), line_digest(volumetrics).alias("_line"))
    latest = Window.partitionBy(*VOLUMETRICS_LINE_KEY).orderBy(F.col("SubmissionDate").desc_nulls_last())
    return (lines.repartition("ReportingFacilityID", "ProductionMonth")
            .withColumn("_age", F.rank().over(latest)).where("_age = 1").drop("_age")
            .distinct().select(*wanted))


def dated_lines(df: DataFrame, month_col: str = "ProductionMonth") -> DataFrame:
    """Lines whose production month is written YYYY-MM."""
    return df.filter(X.is_month(month_col))


def ngl_lines(ngl: DataFrame) -> DataFrame:
    """NGL lines with exact repeats once and no NULL or blank WellID, measures parsed.

    Each well's lines come together here, so grouping them by well moves nothing again.
    """
    named = ngl.filter(F.col("WellID").isNotNull() & (F.trim(F.col("WellID")) != ""))
    return clean_measures(named.repartition("WellID").dropDuplicates())


def production_only(volumetrics: DataFrame) -> DataFrame:
    """Production lines only, so transfers, fuel, flare, vent and injection are not double
    counted. Rows come back unchanged, repeats included."""
    return volumetrics.filter(F.col("ActivityID") == "PROD")


def classify_products(volumetrics: DataFrame) -> DataFrame:
    """Product class and line count per stored product code."""
    return (volumetrics.groupBy(F.col("ProductID").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("product_id", X.product_class("product_id").alias("product_class"),
                    "line_count"))


def label_activities(volumetrics: DataFrame) -> DataFrame:
    """Activity name, line count and summed volume per stored activity code."""
    return (volumetrics.groupBy(F.col("ActivityID").alias("activity_id"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("Volume").alias("total_volume"))
            .select("activity_id", X.activity_name("activity_id").alias("activity_name"),
                    "line_count", "total_volume"))


def component_sum(prefix: str, parsed: bool = True) -> Column:
    """Mix + Spec volume of one NGL component; NULL when either is NULL."""
    mix, spec = F.col(f"{prefix}MixVolume"), F.col(f"{prefix}SpecVolume")
    if not parsed:
        mix, spec = X.parse_measure(mix), X.parse_measure(spec)
    return mix + spec


def well_monthly_components(ngl: DataFrame) -> DataFrame:
    """Numeric volumes per NGL line: one row per line with a WellID, repeats kept.

    Ethane, propane, butane and pentane are Mix + Spec; light ends are left out and
    nothing is zero-filled.
    """
    lines = ngl.filter(F.col("WellID").isNotNull())
    return lines.select(
        F.col("WellID").alias("well_id"),
        F.col("ProductionMonth").alias("production_month"),
        F.col("ReportingFacilityID").alias("facility_id"),
        *[X.parse_measure(src).alias(dst) for src, dst in COMPONENT_NAMES.items()],
        *[component_sum(c, parsed=False).alias(f"{c.lower()}_m3") for c in NGL_COMPONENTS],
    )


def convert_units(monthly: DataFrame, units: C.DocumentedUnits = C.DocumentedUnits()) -> DataFrame:
    """Field units for well-month volumes: barrels, MCF, daily rates and BOE.

    Uses the documented factors; the gas BOE factor (6.2898 / 5.6146, about 1.12 BOE per
    e3m3) is kept as documented even though it is not the usual 6 MCF per BOE.
    """
    oil, cond, gas = F.col("oil_m3"), F.col("condensate_m3"), F.col("gas_e3m3")
    boe = F.when(oil.isNotNull() | cond.isNotNull() | gas.isNotNull(),
                 (X.z(oil) + X.z(cond)) * units.bbl_per_m3
                 + X.z(gas) * units.bbl_per_m3 / units.gas_boe_divisor)
    return monthly.select(
        "well_id", "production_month",
        (oil * units.bbl_per_m3).alias("oil_bbl"),
        (cond * units.bbl_per_m3).alias("condensate_bbl"),
        (F.col("water_m3") * units.bbl_per_m3).alias("water_bbl"),
        (gas * units.mcf_per_e3m3).alias("gas_mcf"),
        (oil * units.bbl_per_m3 / units.days_per_month).alias("oil_bbl_per_day"),
        (gas * units.mcf_per_e3m3 / units.days_per_month).alias("gas_mcf_per_day"),
        boe.alias("boe"),
        (boe / units.days_per_month).alias("boe_per_day"),
    )


def royalty_well_months(ngl: DataFrame) -> DataFrame:
    """One row per (well, month): exact repeats once, measures parsed with NULL and junk as
    0, and summed over the remaining lines of the well-month."""
    lines = ngl.filter(F.col("WellID").isNotNull()).repartition("WellID").dropDuplicates()

    def zsum(c: str) -> Column:
        return F.sum(F.coalesce(X.parse_measure(c), F.lit(0.0)))

    agg = [zsum(src).alias(dst) for src, dst in COMPONENT_NAMES.items()]
    agg += [(zsum(f"{c}MixVolume") + zsum(f"{c}SpecVolume")).alias(f"{c.lower()}_m3")
            for c in NGL_COMPONENTS]
    return (lines.groupBy(F.col("WellID").alias("well_id"),
                          F.col("ProductionMonth").alias("production_month"))
            .agg(*agg))
