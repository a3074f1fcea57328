"""Declared schemas of the raw tables.

Raw tables are read with these schemas and never inferred. Measures of the NGL table
arrive as text and are parsed by the jobs that use them.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType)


def _schema(strings: list[str] = (), doubles: list[str] = (), **others) -> list[StructField]:
    fields = [StructField(c, StringType()) for c in strings]
    fields += [StructField(c, DoubleType()) for c in doubles]
    fields += [StructField(c, t) for c, t in others.items()]
    return fields


VOLUMETRICS_COLUMNS = [
    ("ProductionMonth", StringType()), ("OperatorBAID", StringType()),
    ("OperatorName", StringType()), ("ReportingFacilityID", StringType()),
    ("ReportingFacilityProvinceState", StringType()), ("ReportingFacilityType", StringType()),
    ("ReportingFacilityIdentifier", StringType()), ("ReportingFacilityName", StringType()),
    ("ReportingFacilitySubType", StringType()), ("ReportingFacilitySubTypeDesc", StringType()),
    ("ReportingFacilityLocation", StringType()), ("FacilityLegalSubdivision", StringType()),
    ("FacilitySection", StringType()), ("FacilityTownship", StringType()),
    ("FacilityRange", StringType()), ("FacilityMeridian", StringType()),
    ("SubmissionDate", StringType()), ("ActivityID", StringType()), ("ProductID", StringType()),
    ("FromToID", StringType()), ("FromToIDProvinceState", StringType()),
    ("FromToIDType", StringType()), ("FromToIDIdentifier", StringType()),
    ("Volume", DoubleType()), ("Energy", DoubleType()), ("Hours", DoubleType()),
    ("CCICode", StringType()), ("ProrationProduct", StringType()),
    ("ProrationFactor", DoubleType()), ("Heat", DoubleType()),
]
VOLUMETRICS = StructType([StructField(n, t) for n, t in VOLUMETRICS_COLUMNS])

# Text measures of the NGL table, in stored order.
NGL_MEASURES = [
    "GasProduction", "OilProduction", "CondensateProduction", "WaterProduction",
    "ResidueGasVolume", "Energy", "EthaneMixVolume", "EthaneSpecVolume", "PropaneMixVolume",
    "PropaneSpecVolume", "ButaneMixVolume", "ButaneSpecVolume", "PentaneMixVolume",
    "PentaneSpecVolume", "LiteMixVolume",
]
NGL_VOLUMES = StructType(
    [StructField(c, StringType()) for c in
     ["ReportingFacilityID", "ReportingFacilityName", "OperatorBAID", "OperatorName",
      "ProductionMonth", "WellID", "WellLicenseNumber", "Field", "Pool", "Area"]]
    + [StructField("Hours", DoubleType())]
    + [StructField(c, StringType()) for c in NGL_MEASURES])

COMPLETIONS = StructType([
    StructField("well_id", StringType()), StructField("spud_date", DateType()),
    StructField("leg_count", IntegerType()),
    *[StructField(c, DoubleType()) for c in ["acci", "tvd_max", "tvd_avg", "tll", "tmd", "tppe"]],
])
FIELD_CODES = StructType(_schema(["field_code", "field_display_name"]))
FORMATIONS = StructType(_schema(["pool_prefix", "formation"]))
MARKET_PRICES = StructType(_schema(["month"], ["wti_usd_bbl", "wcs_usd_bbl", "aeco_cad_gj",
                                                "usd_cad"]))
PAR_PRICES = StructType(_schema(["month"], ["oil_cad_m3", "gas_cad_gj", "propane_cad_m3",
                                             "butane_cad_m3"]))

RAW_SCHEMAS: dict[str, StructType] = {
    "volumetrics": VOLUMETRICS,
    "ngl_volumes": NGL_VOLUMES,
    "completions": COMPLETIONS,
    "field_codes": FIELD_CODES,
    "formations": FORMATIONS,
    "market_prices": MARKET_PRICES,
    "par_prices": PAR_PRICES,
}
RAW_TABLES = tuple(RAW_SCHEMAS)

# The line key of a volumetrics filing: a later filing of the same key replaces it.
VOLUMETRICS_LINE_KEY = ["ProductionMonth", "ReportingFacilityID", "ActivityID", "ProductID",
                        "FromToID"]
