"""Derived dimension tables: facilities, wells, companies and facility emissions.

All builders are single declarative plans over the fact tables. Attributes come from an
entity's latest month, as the most frequent non-NULL value among that month's lines,
ties to the smallest value. That choice is computed from pre-aggregated counts, so a
facility or well with a huge share of lines never has its lines gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlens import functions as X
from basinlens.operators.cleaning import current_volumetrics, dated_lines, ngl_lines

FACILITY_ATTRIBUTES = {
    "facility_name": "ReportingFacilityName",
    "facility_type_code": "ReportingFacilityType",
    "facility_subtype": "ReportingFacilitySubTypeDesc",
    "operator_baid": "OperatorBAID",
    "operator_name": "OperatorName",
    "township": "FacilityTownship",
    "range_num": "FacilityRange",
    "meridian": "FacilityMeridian",
    "section": "FacilitySection",
    "lsd": "FacilityLegalSubdivision",
    "dls_location": "ReportingFacilityLocation",
}
FACILITY_COLUMNS = ["facility_id", "facility_name", "facility_type_code", "facility_subtype",
                    "operator_baid", "operator_name", "township", "range_num", "meridian",
                    "section", "lsd", "dls_location", "latitude", "longitude", "region",
                    "facility_type"]

WELL_ATTRIBUTES = {
    "facility_id": "ReportingFacilityID",
    "facility_name": "ReportingFacilityName",
    "operator_baid": "OperatorBAID",
    "operator_name": "OperatorName",
    "field_name": "Field",
    "pool_name": "Pool",
    "area_name": "Area",
}
# Lifetime totals of a well, keyed by output column.
WELL_TOTALS = {
    "total_gas_e3m3": "GasProduction", "total_oil_m3": "OilProduction",
    "total_condensate_m3": "CondensateProduction", "total_water_m3": "WaterProduction",
    "total_ethane_mix_m3": "EthaneMixVolume", "total_ethane_spec_m3": "EthaneSpecVolume",
    "total_propane_mix_m3": "PropaneMixVolume", "total_propane_spec_m3": "PropaneSpecVolume",
    "total_butane_mix_m3": "ButaneMixVolume", "total_butane_spec_m3": "ButaneSpecVolume",
    "total_pentane_mix_m3": "PentaneMixVolume", "total_pentane_spec_m3": "PentaneSpecVolume",
}
WELL_COLUMNS = (["well_id", *WELL_ATTRIBUTES, "formation", "field_display_name",
                 "first_production_month", "last_production_month", "active_months"]
                + list(WELL_TOTALS))


def latest_mode(df: DataFrame, key: str, month: str, attrs: dict[str, str]) -> DataFrame:
    """Per key, each attribute's most frequent non-NULL value in the key's latest month.

    Ties go to the smallest value; an attribute that is NULL on every line of that month
    is NULL. Lines with equal attributes are first counted (map-side combined), which leaves
    about one row per key and month. Only these are brought together by key, where the latest
    month is kept and its values are counted.
    """
    sources = {f"_{i}": F.col(src).cast("string") for i, src in enumerate(attrs.values())}
    alike = df.groupBy(F.col(key).alias("_k"), F.col(month).alias("_m"),
                       *(c.alias(n) for n, c in sources.items())).agg(F.count(F.lit(1)).alias("_n"))
    newest = Window.partitionBy("_k").orderBy(F.col("_m").desc_nulls_last())
    recent = alike.withColumn("_age", F.rank().over(newest)).where("_age = 1")
    known = F.col("_k").isNotNull() & F.col("_m").isNotNull()
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("a"), F.when(known, F.col(n)).alias("v"))
                                for i, n in enumerate(sources))))
    counts = recent.select("_k", "_n", pairs.alias("_p")).groupBy(
        "_k", F.col("_p.a").alias("a"), F.col("_p.v").alias("v")).agg(F.sum("_n").alias("n"))
    best = counts.groupBy("_k", "a").agg(
        F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("n"), "v"))).alias("best"))
    return best.groupBy(F.col("_k").alias(key)).agg(
        *(F.max(F.when(F.col("a") == i, F.col("best.v"))).alias(n) for i, n in enumerate(attrs)))


def geocode_facilities(volumetrics: DataFrame) -> DataFrame:
    """Approximate coordinates of every distinct survey location reported in volumetrics."""
    parts = volumetrics.select(
        F.col("FacilityLegalSubdivision").alias("lsd"), F.col("FacilitySection").alias("section"),
        F.col("FacilityTownship").alias("township"), F.col("FacilityRange").alias("range_num"),
        F.col("FacilityMeridian").alias("meridian")).distinct()
    lat, lon = X.dls_coordinates(F.col("lsd"), F.col("section"), F.col("township"),
                                 F.col("range_num"), F.col("meridian"))
    return parts.select("lsd", "section", "township", "range_num", "meridian",
                        lat.alias("latitude"), lon.alias("longitude"))


def locate(df: DataFrame) -> DataFrame:
    """Adds latitude, longitude and region from the lsd..meridian columns."""
    lat, lon = X.dls_coordinates(F.col("lsd"), F.col("section"), F.col("township"),
                                 F.col("range_num"), F.col("meridian"))
    df = df.withColumns({"latitude": lat, "longitude": lon})
    return df.withColumn("region", X.region(F.col("latitude"), F.col("longitude")))


def build_facilities(volumetrics: DataFrame) -> DataFrame:
    """One row per reporting facility: latest attributes, display type, location, region."""
    lines = dated_lines(volumetrics)
    attrs = latest_mode(lines, "ReportingFacilityID", "ProductionMonth", FACILITY_ATTRIBUTES)
    fac = locate(attrs.withColumnRenamed("ReportingFacilityID", "facility_id"))
    fac = fac.withColumn("facility_type", X.facility_type_name(F.col("facility_type_code")))
    return fac.select(*FACILITY_COLUMNS)


def build_wells(ngl: DataFrame, formations: DataFrame, field_codes: DataFrame) -> DataFrame:
    """One row per well from its de-duplicated NGL lines.

    Lifetime totals skip NULL measures (NULL when all are NULL); first and last month and
    the number of distinct months; latest-month attributes; formation from the first four
    characters of the pool code and the field's display name, both NULL when unmatched.
    The two lookups are keyed by four-character codes, so they are small by construction
    and are broadcast.
    """
    lines = ngl_lines(ngl)
    return wells_from_lines(lines, formations, field_codes)


def wells_from_lines(lines: DataFrame, formations: DataFrame, field_codes: DataFrame,
                     extra: list | None = None) -> DataFrame:
    """build_wells over lines that are already de-duplicated and parsed.

    ``extra`` aggregates are computed in the same grouping and kept after the well columns.
    """
    extra = extra or []
    totals = lines.groupBy(F.col("WellID").alias("well_id")).agg(
        F.min("ProductionMonth").alias("first_production_month"),
        F.max("ProductionMonth").alias("last_production_month"),
        F.countDistinct("ProductionMonth").alias("active_months"),
        *[X.exact_sum(F.col(src)).alias(dst) for dst, src in WELL_TOTALS.items()], *extra)
    attrs = latest_mode(lines, "WellID", "ProductionMonth", WELL_ATTRIBUTES)
    attrs = attrs.withColumnRenamed("WellID", "well_id")
    wells = attrs.join(totals, "well_id")
    forms = F.broadcast(formations.select(F.col("pool_prefix"), F.col("formation")))
    fields = F.broadcast(field_codes.select(F.col("field_code"), F.col("field_display_name")))
    wells = (wells.join(forms, F.substring(wells.pool_name, 1, 4) == forms.pool_prefix, "left")
             .join(fields, wells.field_name == fields.field_code, "left"))
    kept = [c for c in totals.columns if c not in WELL_COLUMNS]
    return wells.select(*WELL_COLUMNS, *kept)


def company_months(volumetrics: DataFrame) -> DataFrame:
    """Current dated lines per facility, month, company code and name: their number, and the volume
    produced per product class (0 when none).

    Everything about companies follows from this table, so filings are resolved once.
    """
    lines = current_volumetrics(dated_lines(volumetrics), ["OperatorBAID", "OperatorName", "Volume"])
    cls = X.product_class("ProductID")

    def produced(name: str):
        return F.coalesce(F.sum(F.when((F.col("ActivityID") == "PROD") & (cls == name), F.col("Volume"))),
                          F.lit(0.0))

    return lines.groupBy(F.col("ReportingFacilityID").alias("facility_id"),
                         F.col("ProductionMonth").alias("production_month"),
                         F.col("OperatorBAID").alias("operator_baid"),
                         F.col("OperatorName").alias("operator_name")).agg(
        F.count(F.lit(1)).alias("line_count"), produced("Crude oil").alias("oil_m3"),
        produced("Natural gas").alias("gas_e3m3"), produced("Condensate").alias("condensate_m3"),
        produced("Produced water").alias("water_m3"))


def company_names(months: DataFrame) -> DataFrame:
    """Per company code, the most frequent name in its latest month, ties to the smallest."""
    counts = months.where(F.col("operator_baid").isNotNull()).groupBy(
        "operator_baid", "production_month", "operator_name").agg(F.sum("line_count").alias("n"))
    by_month = counts.groupBy("operator_baid", "production_month").agg(
        F.min(F.when(F.col("operator_name").isNotNull(), F.struct((-F.col("n")).alias("n"), "operator_name")))
        .alias("most"))
    return by_month.groupBy("operator_baid").agg(
        F.max_by("most.operator_name", "production_month").alias("operator_name"))


def build_operators(months: DataFrame) -> DataFrame:
    """One row per company code from ``company_months``: latest name, facility count, first and
    last month and produced volume per product class."""
    volumes = ("oil_m3", "gas_e3m3", "condensate_m3", "water_m3")
    stats = months.where(F.col("operator_baid").isNotNull()).groupBy("operator_baid").agg(
        F.countDistinct("facility_id").alias("facility_count"),
        F.min("production_month").alias("first_month"), F.max("production_month").alias("last_month"),
        *(F.sum(c).alias(c) for c in volumes))
    return stats.join(company_names(months), "operator_baid").select(
        "operator_baid", "operator_name", "facility_count", "first_month", "last_month", *volumes)


def build_facility_emissions(volumetrics: DataFrame, current: bool = False) -> DataFrame:
    """Flare, vent and fuel gas and gas production per facility and month, in e3m3.

    Only natural-gas lines count; missing sums are 0. Pass ``current=True`` when the input
    is already resolved to current filings. Activity and product are part of the line key, so
    only lines that count are resolved. The others just name their facility and month.
    """
    lines = dated_lines(volumetrics)
    key = [F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month")]
    act = F.col("ActivityID")
    counted = lines.where((X.product_class("ProductID") == "Natural gas")
                          & act.isin("FLARE", "VENT", "FUEL", "PROD"))
    counted = counted if current else current_volumetrics(counted, ["Volume"])
    volumes = {"flare_volume": "FLARE", "vent_volume": "VENT", "fuel_volume": "FUEL", "production_volume": "PROD"}
    sums = counted.groupBy(*key).agg(
        *(F.sum(F.when(act == activity, F.col("Volume"))).alias(c) for c, activity in volumes.items()))
    em = lines.select(*key).distinct().join(sums, ["facility_id", "production_month"], "left").withColumns(
        {c: X.z(c) for c in volumes})
    return em.select("facility_id", "production_month", "flare_volume", "vent_volume",
                     "fuel_volume",
                     (F.col("flare_volume") + F.col("vent_volume") + F.col("fuel_volume"))
                     .alias("total_emissions_volume"),
                     "production_volume")
