"""DuckDB statements that state what jobs return, over views named as the raw tables.

They restate each job's definition independently of the Spark plans and serve to test
them. Two details keep them comparable with Spark: rounding goes through the decimal text
of the double (as Spark rounds half away from zero on the shortest decimal form), and
every top-k has a total order.
"""

from __future__ import annotations

DECIMAL_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
MONTH_RE = r"[0-9]{4}-(0[1-9]|1[0-2])"


def parsed(x: str) -> str:
    """A text measure as a double: a decimal number after trimming, otherwise NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def rnd(x: str, n: int) -> str:
    """Half-away-from-zero rounding of the double's shortest decimal text."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def is_month(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{MONTH_RE}'), false)"


PRODUCT_CLASS = """(CASE WHEN ProductID LIKE '%OIL%' OR ProductID LIKE '%CRD%' THEN 'Crude oil'
 WHEN ProductID LIKE '%GAS%' THEN 'Natural gas'
 WHEN ProductID LIKE '%CND%' OR ProductID LIKE '%COND%' THEN 'Condensate'
 WHEN ProductID LIKE '%WTR%' OR ProductID LIKE '%WATER%' THEN 'Produced water'
 ELSE 'Other' END)"""

CURRENT_VOLUMETRICS = """current_lines AS (
  SELECT DISTINCT * EXCLUDE (_latest) FROM (
    SELECT *, max(SubmissionDate) OVER (PARTITION BY ProductionMonth, ReportingFacilityID,
           ActivityID, ProductID, FromToID) AS _latest
    FROM volumetrics)
  WHERE SubmissionDate IS NOT DISTINCT FROM _latest)"""

NGL_TOTALS = {
    "total_gas_e3m3": "GasProduction", "total_oil_m3": "OilProduction",
    "total_condensate_m3": "CondensateProduction", "total_water_m3": "WaterProduction",
    "total_ethane_mix_m3": "EthaneMixVolume", "total_ethane_spec_m3": "EthaneSpecVolume",
    "total_propane_mix_m3": "PropaneMixVolume", "total_propane_spec_m3": "PropaneSpecVolume",
    "total_butane_mix_m3": "ButaneMixVolume", "total_butane_spec_m3": "ButaneSpecVolume",
    "total_pentane_mix_m3": "PentaneMixVolume", "total_pentane_spec_m3": "PentaneSpecVolume",
}


def _latest_mode(src: str, key: str, month: str, col: str, out: str) -> str:
    """Per key: most frequent non-NULL col among lines of the key's latest month."""
    return f"""(SELECT k, v AS {out} FROM (
      SELECT s.{key} AS k, s.{col} AS v,
             row_number() OVER (PARTITION BY s.{key} ORDER BY count(*) DESC, s.{col}) AS rn
      FROM {src} s JOIN (SELECT {key} AS k2, max({month}) AS m FROM {src} GROUP BY 1) x
        ON s.{key} = x.k2 AND s.{month} = x.m
      WHERE s.{col} IS NOT NULL GROUP BY s.{key}, s.{col}) WHERE rn = 1)"""


def _attrs(src: str, key: str, month: str, attrs: dict[str, str], keyname: str) -> str:
    keys = f"(SELECT DISTINCT {key} AS k FROM {src})"
    joins = "".join(f" LEFT JOIN {_latest_mode(src, key, month, c, o)} a{i} ON a{i}.k = ks.k"
                    for i, (o, c) in enumerate(attrs.items()))
    sel = ", ".join(f"a{i}.{o}" for i, o in enumerate(attrs))
    return f"(SELECT ks.k AS {keyname}, {sel} FROM {keys} ks{joins})"


NGL_LINES = f"""ngl_lines AS (
  SELECT * REPLACE ({', '.join(f"{parsed(c)} AS {c}" for c in NGL_TOTALS.values())})
  FROM (SELECT DISTINCT * FROM ngl_volumes)
  WHERE WellID IS NOT NULL AND trim(WellID) <> '')"""

WELL_ATTRS = {"facility_id": "ReportingFacilityID", "facility_name": "ReportingFacilityName",
              "operator_baid": "OperatorBAID", "operator_name": "OperatorName",
              "field_name": "Field", "pool_name": "Pool", "area_name": "Area"}

WELLS = f"""wells AS (
  SELECT a.well_id, a.facility_id, a.facility_name, a.operator_baid, a.operator_name,
         a.field_name, a.pool_name, a.area_name, f.formation, fc.field_display_name,
         t.first_production_month, t.last_production_month, t.active_months,
         {', '.join(f't.{o}' for o in NGL_TOTALS)}
  FROM {_attrs('ngl_lines', 'WellID', 'ProductionMonth', WELL_ATTRS, 'well_id')} a
  JOIN (SELECT WellID AS well_id, min(ProductionMonth) AS first_production_month,
               max(ProductionMonth) AS last_production_month,
               CAST(count(DISTINCT ProductionMonth) AS BIGINT) AS active_months,
               {', '.join(f'sum({c}) AS {o}' for o, c in NGL_TOTALS.items())}
        FROM ngl_lines GROUP BY WellID) t ON t.well_id = a.well_id
  LEFT JOIN formations f ON f.pool_prefix = substr(a.pool_name, 1, 4)
  LEFT JOIN field_codes fc ON fc.field_code = a.field_name)"""

FACILITY_ATTRS = {
    "facility_name": "ReportingFacilityName", "facility_type_code": "ReportingFacilityType",
    "facility_subtype": "ReportingFacilitySubTypeDesc", "operator_baid": "OperatorBAID",
    "operator_name": "OperatorName", "township": "FacilityTownship", "range_num": "FacilityRange",
    "meridian": "FacilityMeridian", "section": "FacilitySection",
    "lsd": "FacilityLegalSubdivision", "dls_location": "ReportingFacilityLocation"}


def _part(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _geo(lsd: str, sec: str, twp: str, rng: str, mer: str) -> tuple[str, str, str]:
    """Latitude, longitude and validity of survey parts, as SQL expressions."""
    l, s, t, r, m = (_part(x) for x in (lsd, sec, twp, rng, mer))
    valid = (f"coalesce(({l} BETWEEN 1 AND 16) AND ({s} BETWEEN 1 AND 36) AND ({t} BETWEEN 1 AND 126)"
             f" AND ({r} BETWEEN 1 AND 34) AND ({m} BETWEEN 1 AND 6), false)")

    def snake(k: str, n: int) -> tuple[str, str]:
        row = f"floor(({k} - 1) / {n})"
        raw = f"(({k} - 1) % {n})"
        return row, f"(CASE WHEN {row} % 2 = 1 THEN {n} - 1 - {raw} ELSE {raw} END)"

    sr, sc = snake(s, 6)
    lr, lc = snake(l, 4)
    north = f"({t} - 1 + ({sr} + ({lr} + 0.5) / 4) / 6)"
    west = f"({r} - 1 + ({sc} + ({lc} + 0.5) / 4) / 6)"
    lat = f"(49.0 + 0.0873 * {north})"
    mlon = (f"(CASE {m} WHEN 1 THEN 97.458 WHEN 2 THEN 102.0 WHEN 3 THEN 106.0 WHEN 4 THEN 110.0 "
            f"WHEN 5 THEN 114.0 WHEN 6 THEN 118.0 END)")
    lon = f"(-({mlon} + 0.0873 * {west} / cos(radians({lat}))))"
    return (f"(CASE WHEN {valid} THEN {rnd(lat, 5)} END)",
            f"(CASE WHEN {valid} THEN {rnd(lon, 5)} END)", valid)


_LAT, _LON, _ = _geo("lsd", "section", "township", "range_num", "meridian")
REGION = """(CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
  WHEN latitude >= 55 THEN (CASE WHEN longitude < -115 THEN 'Peace Country' ELSE 'Athabasca' END)
  WHEN latitude >= 52 THEN (CASE WHEN longitude < -114 THEN 'West-Central' ELSE 'Central' END)
  ELSE (CASE WHEN longitude < -113.5 THEN 'Foothills' ELSE 'Southeast' END) END)"""

FACILITIES = f"""dated_lines AS (SELECT * FROM volumetrics WHERE {is_month('ProductionMonth')}),
fac_attrs AS {_attrs('dated_lines', 'ReportingFacilityID', 'ProductionMonth', FACILITY_ATTRS, 'facility_id')},
fac_geo AS (SELECT *, {_LAT} AS latitude, {_LON} AS longitude FROM fac_attrs),
facilities AS (
  SELECT facility_id, facility_name, facility_type_code, facility_subtype, operator_baid,
         operator_name, township, range_num, meridian, section, lsd, dls_location, latitude,
         longitude, {REGION} AS region,
         (CASE facility_type_code WHEN 'BT' THEN 'Battery' WHEN 'GP' THEN 'Gas Plant'
           WHEN 'GS' THEN 'Gas Gathering System' WHEN 'IF' THEN 'Injection Facility'
           ELSE 'Other' END) AS facility_type
  FROM fac_geo)"""

EMISSIONS = f"""{CURRENT_VOLUMETRICS},
facility_emissions AS (
  SELECT ReportingFacilityID AS facility_id, ProductionMonth AS production_month,
    coalesce(sum(CASE WHEN gas AND ActivityID = 'FLARE' THEN Volume END), 0.0) AS flare_volume,
    coalesce(sum(CASE WHEN gas AND ActivityID = 'VENT' THEN Volume END), 0.0) AS vent_volume,
    coalesce(sum(CASE WHEN gas AND ActivityID = 'FUEL' THEN Volume END), 0.0) AS fuel_volume,
    coalesce(sum(CASE WHEN gas AND ActivityID = 'FLARE' THEN Volume END), 0.0)
      + coalesce(sum(CASE WHEN gas AND ActivityID = 'VENT' THEN Volume END), 0.0)
      + coalesce(sum(CASE WHEN gas AND ActivityID = 'FUEL' THEN Volume END), 0.0)
      AS total_emissions_volume,
    coalesce(sum(CASE WHEN gas AND ActivityID = 'PROD' THEN Volume END), 0.0) AS production_volume
  FROM (SELECT *, {PRODUCT_CLASS} = 'Natural gas' AS gas FROM current_lines
        WHERE {is_month('ProductionMonth')})
  GROUP BY 1, 2)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


COLUMNS_WELLS = ", ".join(["well_id", *WELL_ATTRS, "formation", "field_display_name",
                           "first_production_month", "last_production_month", "active_months",
                           *NGL_TOTALS])

WELLS_SQL = _with(f"{NGL_LINES},\n{WELLS}", f"SELECT {COLUMNS_WELLS} FROM wells")
FACILITIES_SQL = _with(FACILITIES, "SELECT * FROM facilities")
FACILITY_EMISSIONS_SQL = _with(EMISSIONS, "SELECT * FROM facility_emissions")

GEOCODE_SQL = (
    "SELECT lsd, section, township, range_num, meridian, "
    + f"{_LAT} AS latitude, {_LON} AS longitude FROM (SELECT DISTINCT "
    "FacilityLegalSubdivision AS lsd, FacilitySection AS section, FacilityTownship AS township, "
    "FacilityRange AS range_num, FacilityMeridian AS meridian FROM volumetrics)")

OPERATORS_SQL = _with(f"""{CURRENT_VOLUMETRICS},
op_lines AS (SELECT *, {PRODUCT_CLASS} AS cls FROM current_lines
             WHERE {is_month('ProductionMonth')} AND OperatorBAID IS NOT NULL)""", f"""
SELECT s.OperatorBAID AS operator_baid, n.operator_name, s.facility_count, s.first_month,
       s.last_month, s.oil_m3, s.gas_e3m3, s.condensate_m3, s.water_m3
FROM (SELECT OperatorBAID, CAST(count(DISTINCT ReportingFacilityID) AS BIGINT) AS facility_count,
        min(ProductionMonth) AS first_month, max(ProductionMonth) AS last_month,
        coalesce(sum(CASE WHEN ActivityID = 'PROD' AND cls = 'Crude oil' THEN Volume END), 0.0) AS oil_m3,
        coalesce(sum(CASE WHEN ActivityID = 'PROD' AND cls = 'Natural gas' THEN Volume END), 0.0) AS gas_e3m3,
        coalesce(sum(CASE WHEN ActivityID = 'PROD' AND cls = 'Condensate' THEN Volume END), 0.0) AS condensate_m3,
        coalesce(sum(CASE WHEN ActivityID = 'PROD' AND cls = 'Produced water' THEN Volume END), 0.0) AS water_m3
      FROM op_lines GROUP BY 1) s
LEFT JOIN {_latest_mode('op_lines', 'OperatorBAID', 'ProductionMonth', 'OperatorName', 'operator_name')} n
  ON n.k = s.OperatorBAID""")

COMPONENTS = f"""components AS (
  SELECT WellID AS well_id, ProductionMonth AS production_month, ReportingFacilityID AS facility_id,
    {parsed('GasProduction')} AS gas_e3m3, {parsed('OilProduction')} AS oil_m3,
    {parsed('CondensateProduction')} AS condensate_m3, {parsed('WaterProduction')} AS water_m3,
    {parsed('ResidueGasVolume')} AS residue_gas_e3m3, {parsed('Energy')} AS energy_gj,
    {parsed('EthaneMixVolume')} + {parsed('EthaneSpecVolume')} AS ethane_m3,
    {parsed('PropaneMixVolume')} + {parsed('PropaneSpecVolume')} AS propane_m3,
    {parsed('ButaneMixVolume')} + {parsed('ButaneSpecVolume')} AS butane_m3,
    {parsed('PentaneMixVolume')} + {parsed('PentaneSpecVolume')} AS pentane_m3
  FROM ngl_volumes WHERE WellID IS NOT NULL)"""

COMPONENTS_SQL = _with(COMPONENTS, "SELECT * FROM components")
LIQUID_GAS_RATIO_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  (condensate_m3 + ethane_m3 + propane_m3 + butane_m3 + pentane_m3) / nullif(gas_e3m3, 0) AS lgr
  FROM components""")
GAS_OIL_RATIO_SQL = _with(COMPONENTS, """SELECT well_id, production_month, gor,
  CASE WHEN gor < 1.0 THEN 'Oil' WHEN gor >= 1.0 THEN 'Gas' WHEN gas_e3m3 > 0 THEN 'Gas' END AS well_class
  FROM (SELECT *, CASE WHEN oil_m3 > 0 AND gas_e3m3 IS NOT NULL THEN gas_e3m3 / oil_m3 END AS gor
        FROM components)""")
MONTHLY_WATER_CUT_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  water_m3 / nullif(water_m3 + oil_m3, 0) AS water_cut FROM components""")
COMPONENT_YIELDS_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  ethane_m3 / nullif(gas_e3m3, 0) AS ethane_yield, propane_m3 / nullif(gas_e3m3, 0) AS propane_yield,
  butane_m3 / nullif(gas_e3m3, 0) AS butane_yield, pentane_m3 / nullif(gas_e3m3, 0) AS pentane_yield,
  condensate_m3 / nullif(gas_e3m3, 0) AS condensate_yield FROM components""")
GAS_SHRINKAGE_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  residue_gas_e3m3 / nullif(gas_e3m3, 0) AS shrinkage FROM components""")
CONVERT_UNITS_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  oil_m3 * 6.2898 AS oil_bbl, condensate_m3 * 6.2898 AS condensate_bbl, water_m3 * 6.2898 AS water_bbl,
  gas_e3m3 * 35.3147 AS gas_mcf, oil_m3 * 6.2898 / 30.44 AS oil_bbl_per_day,
  gas_e3m3 * 35.3147 / 30.44 AS gas_mcf_per_day, boe, boe / 30.44 AS boe_per_day
  FROM (SELECT *, CASE WHEN oil_m3 IS NOT NULL OR condensate_m3 IS NOT NULL OR gas_e3m3 IS NOT NULL
    THEN (coalesce(oil_m3, 0.0) + coalesce(condensate_m3, 0.0)) * 6.2898
         + coalesce(gas_e3m3, 0.0) * 6.2898 / 5.6146 END AS boe FROM components)""")
OIL_EQUIVALENT_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  oil_m3 + condensate_m3 + pentane_m3 + 0.6817 * propane_m3 + 0.7908 * butane_m3 AS oil_equiv_m3e
  FROM components""")
GAS_EQUIVALENT_SQL = _with(COMPONENTS, """SELECT well_id, production_month,
  gas_e3m3 + ethane_m3 + 5.6146 * (oil_m3 + condensate_m3 + pentane_m3) + 0.003829 * propane_m3
  + 0.004441 * butane_m3 AS gas_equiv_e3m3e FROM components""")


def _rate(price: str, q: str, base: float, tiers, threshold: float, k: float, cap: float) -> str:
    rp = f"CASE WHEN {price} <= {tiers[0][0]} THEN {base}"
    for i, (b, s, c) in enumerate(tiers):
        expr = f"(({price} - {b}) * {s} + {c}) * 100.0"
        rp += (f" WHEN {price} <= {tiers[i + 1][0]} THEN {expr}" if i + 1 < len(tiers)
               else f" ELSE {expr} END")
    rq = f"(CASE WHEN {q} < {threshold} THEN ({q} - {threshold}) * {k} * 100.0 ELSE 0.0 END)"
    return (f"(CASE WHEN {price} IS NULL OR {q} IS NULL THEN NULL "
            f"ELSE least({cap}, greatest(5.0, ({rp}) + {rq})) END)")


OIL_TIERS = ((251.70, 0.00071, 0.10), (409.02, 0.00039, 0.21170), (723.64, 0.00020, 0.33440))
GAS_TIERS = ((2.40, 0.06, 0.05), (3.00, 0.0425, 0.086), (6.75, 0.0225, 0.24538))
PROPANE_TIERS = ((88.10, 0.00202, 0.10), (143.16, 0.00111, 0.21122), (253.28, 0.00059, 0.33347))
BUTANE_TIERS = ((176.19, 0.00101, 0.10), (286.31, 0.00055, 0.21122), (506.55, 0.00031, 0.33235))
_OEQ = "oil_m3 + condensate_m3 + pentane_m3 + 0.6817 * propane_m3 + 0.7908 * butane_m3"
_GEQ = ("gas_e3m3 + ethane_m3 + 5.6146 * (oil_m3 + condensate_m3 + pentane_m3)"
        " + 0.003829 * propane_m3 + 0.004441 * butane_m3")


def _rates_sql(qexpr: str, price_col: str, base: float, tiers, threshold: float, k: float,
               cap: float, out: str) -> str:
    return _with(COMPONENTS, f"""SELECT well_id, production_month, price, quantity,
  {_rate('price', 'quantity', base, tiers, threshold, k, cap)} AS {out}
  FROM (SELECT c.well_id, c.production_month, p.{price_col} AS price, {qexpr} AS quantity
        FROM components c LEFT JOIN par_prices p ON p.month = c.production_month)""")


OIL_RATES_SQL = _rates_sql(_OEQ, "oil_cad_m3", 10.0, OIL_TIERS, 194.0, 0.001350, 40.0, "oil_rate_pct")
GAS_RATES_SQL = _rates_sql(_GEQ, "gas_cad_gj", 5.0, GAS_TIERS, 345.5, 0.0004937, 36.0, "gas_rate_pct")
PROPANE_RATES_SQL = _rates_sql(_OEQ, "propane_cad_m3", 10.0, PROPANE_TIERS, 194.0, 0.001350, 36.0,
                               "propane_rate_pct")
BUTANE_RATES_SQL = _rates_sql(_OEQ, "butane_cad_m3", 10.0, BUTANE_TIERS, 194.0, 0.001350, 36.0,
                              "butane_rate_pct")

_Y = ("(CASE WHEN tmd / nullif(tvd_avg, 0) < 10 THEN 1.0 WHEN tmd / nullif(tvd_avg, 0) IS NOT NULL "
      "THEN greatest(0.24, 1.39 - 0.04 * (tmd / nullif(tvd_avg, 0))) END)")
DRILLING_COST_ALLOWANCE_SQL = f"""SELECT well_id, {_Y} AS y_factor,
  acci * (1170.0 * (tvd_max - 249.0) + 3120.0 * greatest(tvd_max - 2000.0, 0.0)
          + 800.0 * {_Y} * tll + 0.6 * tvd_avg * tppe) AS c_star FROM completions"""

ROYALTY_MONTHS = f"""royalty_months AS (
  SELECT WellID AS well_id, ProductionMonth AS production_month,
    {', '.join(f"sum(coalesce({parsed(c)}, 0.0)) AS {o}" for c, o in (
        ('GasProduction', 'gas_e3m3'), ('OilProduction', 'oil_m3'),
        ('CondensateProduction', 'condensate_m3'), ('Energy', 'energy_gj')))},
    {', '.join(f"sum(coalesce({parsed(p + 'MixVolume')}, 0.0)) + sum(coalesce({parsed(p + 'SpecVolume')}, 0.0)) AS {p.lower()}_m3"
               for p in ('Ethane', 'Propane', 'Butane', 'Pentane'))}
  FROM (SELECT DISTINCT * FROM ngl_volumes WHERE WellID IS NOT NULL) GROUP BY 1, 2),
revenue AS (
  SELECT m.*, coalesce((oil_m3 + condensate_m3 + pentane_m3) * p.oil_cad_m3, 0.0)
    + coalesce(propane_m3 * p.propane_cad_m3, 0.0) + coalesce(butane_m3 * p.butane_cad_m3, 0.0)
    + coalesce(energy_gj * p.gas_cad_gj, 0.0) AS month_revenue
  FROM royalty_months m LEFT JOIN par_prices p ON p.month = m.production_month)"""

CUMULATIVE_REVENUE_SQL = _with(ROYALTY_MONTHS, """SELECT well_id, production_month, month_revenue,
  0.0 + sum(month_revenue) OVER (PARTITION BY well_id ORDER BY production_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
  FROM revenue""")

CLASSIFY_PRODUCTS_SQL = f"""SELECT ProductID AS product_id, {PRODUCT_CLASS} AS product_class,
  CAST(count(*) AS BIGINT) AS line_count FROM volumetrics GROUP BY ProductID"""
LABEL_ACTIVITIES_SQL = """SELECT ActivityID AS activity_id,
  CASE ActivityID WHEN 'PROD' THEN 'Production' WHEN 'DISP' THEN 'Disposition (sent out)'
    WHEN 'REC' THEN 'Received' WHEN 'FUEL' THEN 'Fuel gas consumed' WHEN 'VENT' THEN 'Vented gas'
    WHEN 'INJ' THEN 'Injection' WHEN 'FLARE' THEN 'Flared gas' END AS activity_name,
  CAST(count(*) AS BIGINT) AS line_count, sum(Volume) AS total_volume
  FROM volumetrics GROUP BY ActivityID"""
PRODUCTION_ONLY_SQL = "SELECT * FROM volumetrics WHERE ActivityID = 'PROD'"

OPERATOR_DAILY_OIL_RATE_SQL = _with(CURRENT_VOLUMETRICS, f"""SELECT OperatorName AS operator_name,
  {rnd("sum(Volume) * 6.2898 / (count(DISTINCT ProductionMonth) * 30.44)", 0)} AS avg_bbl_per_day
  FROM current_lines WHERE {is_month('ProductionMonth')} AND ActivityID = 'PROD'
    AND (ProductID LIKE '%OIL%' OR ProductID LIKE '%CRD%')
  GROUP BY OperatorName""")

FLARE_INTENSITY_SQL = _with(f"{FACILITIES},\n{EMISSIONS}", """SELECT e.facility_id, f.facility_name,
  f.operator_name, e.total_flare, e.total_production,
  CASE WHEN e.total_production > 0 THEN e.total_flare / e.total_production END AS flare_intensity
  FROM (SELECT facility_id, sum(flare_volume) AS total_flare, sum(production_volume) AS total_production
        FROM facility_emissions GROUP BY 1) e JOIN facilities f ON f.facility_id = e.facility_id""")

_DISTINCT_COMPONENTS = COMPONENTS.replace("FROM ngl_volumes WHERE", "FROM (SELECT DISTINCT * FROM ngl_volumes) WHERE")

WELL_COUNTS_BY_REGION_MONTH_SQL = _with(f"{FACILITIES},\n{_DISTINCT_COMPONENTS}", """SELECT f.region,
  c.production_month, CAST(count(DISTINCT c.well_id) AS BIGINT) AS reporting_wells,
  CAST(count(DISTINCT CASE WHEN c.gas_e3m3 > 0 OR c.oil_m3 > 0 OR c.condensate_m3 > 0
        THEN c.well_id END) AS BIGINT) AS producing_wells
  FROM components c LEFT JOIN facilities f ON f.facility_id = c.facility_id GROUP BY 1, 2""")

SHUT_IN_WELLS_SQL = _with(_DISTINCT_COMPONENTS, """, months AS (
  SELECT well_id, production_month,
         bool_or(coalesce(gas_e3m3 > 0 OR oil_m3 > 0 OR condensate_m3 > 0, false)) AS producing
  FROM components GROUP BY 1, 2),
last AS (SELECT well_id, max(production_month) AS last_producing_month FROM months
         WHERE producing GROUP BY 1)
SELECT m.well_id, l.last_producing_month, min(m.production_month) AS first_idle_month,
  CAST(count(DISTINCT m.production_month) AS BIGINT) AS idle_months
FROM months m JOIN last l ON l.well_id = m.well_id AND m.production_month > l.last_producing_month
GROUP BY 1, 2""")


EXPONENTIAL_DECLINE_FIT_SQL = _with(_DISTINCT_COMPONENTS, f""", wm AS (
  SELECT well_id, production_month,
    (sum(coalesce(oil_m3, 0.0)) + sum(coalesce(condensate_m3, 0.0))) * 6.293
      + sum(coalesce(gas_e3m3, 0.0)) * 5.886 AS boe
  FROM components GROUP BY 1, 2),
pts AS (SELECT well_id, ln(boe) AS y,
  CAST(CAST(substr(production_month, 1, 4) AS INT) * 12 + CAST(substr(production_month, 6, 2) AS INT)
    - min(CAST(substr(production_month, 1, 4) AS INT) * 12 + CAST(substr(production_month, 6, 2) AS INT))
      OVER (PARTITION BY well_id) AS DOUBLE) AS t
  FROM wm WHERE boe > 0)
SELECT well_id, CAST(count(*) AS BIGINT) AS n_points, exp(regr_intercept(y, t)) AS qi_boe,
  -regr_slope(y, t) AS decline_per_month, CASE WHEN var_pop(y) > 0 THEN power(corr(y, t), 2) END AS r2
FROM pts GROUP BY 1 HAVING count(*) >= 6""")


ATTACH_PRICES_SQL = _with(COMPONENTS, """SELECT c.well_id, c.production_month, c.gas_e3m3, c.oil_m3,
  c.condensate_m3, p.wti_usd_bbl, p.wcs_usd_bbl, p.aeco_cad_gj, p.usd_cad
  FROM components c LEFT JOIN market_prices p ON p.month = c.production_month""")

ENRICH_WELL_MONTHS_SQL = _with(f"{NGL_LINES},\n{WELLS},\n{FACILITIES},\n{COMPONENTS}", """SELECT
  c.well_id, c.production_month, w.formation, w.field_display_name, f.region, f.latitude,
  f.longitude, c.gas_e3m3, c.oil_m3, c.condensate_m3, c.water_m3
  FROM components c LEFT JOIN wells w ON w.well_id = c.well_id
  LEFT JOIN facilities f ON f.facility_id = w.facility_id""")

OPERATOR_TABLE = f"""op_lines AS (SELECT *, {PRODUCT_CLASS} AS cls FROM current_lines
             WHERE {is_month('ProductionMonth')} AND OperatorBAID IS NOT NULL),
operators AS (
  SELECT s.OperatorBAID AS operator_baid, n.operator_name, s.facility_count
  FROM (SELECT OperatorBAID, CAST(count(DISTINCT ReportingFacilityID) AS BIGINT) AS facility_count
        FROM op_lines GROUP BY 1) s
  LEFT JOIN {_latest_mode('op_lines', 'OperatorBAID', 'ProductionMonth', 'OperatorName', 'operator_name')} n
    ON n.k = s.OperatorBAID)"""

ENRICH_VOLUMETRICS_SQL = _with(f"{FACILITIES},\n{CURRENT_VOLUMETRICS},\n{OPERATOR_TABLE}", """SELECT
  v.ProductionMonth, v.ReportingFacilityID, v.OperatorBAID, v.ActivityID, v.ProductID, v.FromToID,
  v.SubmissionDate, v.Volume, f.facility_type, f.region, f.latitude, f.longitude,
  o.operator_name AS company_name, o.facility_count AS company_facility_count
  FROM volumetrics v LEFT JOIN facilities f ON f.facility_id = v.ReportingFacilityID
  LEFT JOIN operators o ON o.operator_baid = v.OperatorBAID""")

FACILITY_TRANSFER_FLOWS_SQL = _with(CURRENT_VOLUMETRICS, f"""SELECT production_month, from_facility,
  to_facility, product_class, sum(CASE WHEN sent THEN Volume END) AS sent_volume,
  sum(CASE WHEN NOT sent THEN Volume END) AS received_volume,
  coalesce(sum(CASE WHEN sent THEN Volume END), 0.0)
    - coalesce(sum(CASE WHEN NOT sent THEN Volume END), 0.0) AS imbalance
  FROM (SELECT ProductionMonth AS production_month, ActivityID = 'DISP' AS sent,
          CASE WHEN ActivityID = 'DISP' THEN ReportingFacilityID ELSE FromToID END AS from_facility,
          CASE WHEN ActivityID = 'DISP' THEN FromToID ELSE ReportingFacilityID END AS to_facility,
          {PRODUCT_CLASS} AS product_class, Volume
        FROM current_lines WHERE {is_month('ProductionMonth')} AND FromToID IS NOT NULL
          AND ActivityID IN ('DISP', 'REC'))
  GROUP BY 1, 2, 3, 4""")

OPERATOR_NAME_VARIANTS_SQL = """SELECT operator_baid, operator_name, line_count, first_month,
  last_month, name_count, same > 1 AS cosmetic FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY operator_baid) AS BIGINT) AS name_count,
         count(*) OVER (PARTITION BY operator_baid, norm) AS same
  FROM (SELECT OperatorBAID AS operator_baid, OperatorName AS operator_name,
          CAST(count(*) AS BIGINT) AS line_count,
          min(CASE WHEN regexp_full_match(ProductionMonth, '[0-9]{4}-(0[1-9]|1[0-2])') THEN ProductionMonth END) AS first_month,
          max(CASE WHEN regexp_full_match(ProductionMonth, '[0-9]{4}-(0[1-9]|1[0-2])') THEN ProductionMonth END) AS last_month,
          upper(regexp_replace(trim(OperatorName), ' +', ' ', 'g')) AS norm
        FROM volumetrics WHERE OperatorBAID IS NOT NULL AND OperatorName IS NOT NULL
        GROUP BY 1, 2))
  WHERE name_count >= 2"""

_NGL_SUM = ("CASE WHEN ethane_m3 IS NOT NULL AND propane_m3 IS NOT NULL AND butane_m3 IS NOT NULL"
            " AND pentane_m3 IS NOT NULL THEN ethane_m3 + propane_m3 + butane_m3 + pentane_m3 END")

PLANT_NGL_RECOVERY_RANKING_SQL = _with(_DISTINCT_COMPONENTS, f""", g AS (
  SELECT facility_id, sum(gas_e3m3) AS gas_e3m3, sum({_NGL_SUM}) AS ngl_m3 FROM components
  GROUP BY 1 HAVING sum(gas_e3m3) > 0),
y AS (SELECT *, ngl_m3 / gas_e3m3 AS yield FROM g),
r AS (SELECT facility_id, CAST(rank() OVER (ORDER BY yield DESC) AS INTEGER) AS recovery_rank,
             percent_rank() OVER (ORDER BY yield) AS pct_rank FROM y WHERE yield IS NOT NULL)
SELECT y.facility_id, y.gas_e3m3, y.ngl_m3, y.yield, r.recovery_rank, r.pct_rank
FROM y LEFT JOIN r ON r.facility_id = y.facility_id""")

FACILITY_FLARE_TREND_SQL = _with(EMISSIONS, """, y AS (
  SELECT facility_id,
    sum(CASE WHEN substr(production_month, 1, 4) = '2024' THEN flare_volume END)
      / nullif(sum(CASE WHEN substr(production_month, 1, 4) = '2024' THEN production_volume END), 0) AS intensity_2024,
    sum(CASE WHEN substr(production_month, 1, 4) = '2025' THEN flare_volume END)
      / nullif(sum(CASE WHEN substr(production_month, 1, 4) = '2025' THEN production_volume END), 0) AS intensity_2025
  FROM facility_emissions GROUP BY 1)
SELECT facility_id, intensity_2024, intensity_2025, change,
  CASE WHEN change > 0.1 THEN 'worsening' WHEN change < -0.1 THEN 'improving'
       WHEN change IS NOT NULL THEN 'stable' END AS label
FROM (SELECT *, intensity_2025 / nullif(intensity_2024, 0) - 1 AS change FROM y)""")

_ROYALTY_RATES = {
    "oil_rate_pct": ("oil_cad_m3", "q_oil", 10.0, OIL_TIERS, 194.0, 0.001350, 40.0),
    "gas_rate_pct": ("gas_cad_gj", "q_gas", 5.0, GAS_TIERS, 345.5, 0.0004937, 36.0),
    "propane_rate_pct": ("propane_cad_m3", "q_oil", 10.0, PROPANE_TIERS, 194.0, 0.001350, 36.0),
    "butane_rate_pct": ("butane_cad_m3", "q_oil", 10.0, BUTANE_TIERS, 194.0, 0.001350, 36.0),
}
_SCHEDULE = f"""{ROYALTY_MONTHS},
allowance AS (SELECT well_id, c_star FROM ({DRILLING_COST_ALLOWANCE_SQL})
              WHERE c_star IS NOT NULL AND well_id IN (
                SELECT well_id FROM completions WHERE spud_date >= DATE '2017-01-01')),
sched AS (
  SELECT r.*, a.c_star, p.oil_cad_m3, p.gas_cad_gj, p.propane_cad_m3, p.butane_cad_m3,
    0.0 + coalesce(sum(r.month_revenue) OVER (PARTITION BY r.well_id ORDER BY r.production_month
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS revenue_before,
    r.oil_m3 + r.condensate_m3 + r.pentane_m3 + 0.6817 * r.propane_m3 + 0.7908 * r.butane_m3 AS q_oil,
    r.gas_e3m3 + r.ethane_m3 + 5.6146 * (r.oil_m3 + r.condensate_m3 + r.pentane_m3)
      + 0.003829 * r.propane_m3 + 0.004441 * r.butane_m3 AS q_gas
  FROM revenue r JOIN allowance a ON a.well_id = r.well_id
  LEFT JOIN par_prices p ON p.month = r.production_month),
rates AS (
  SELECT *, revenue_before > c_star AS payout,
    {', '.join(f"CASE WHEN revenue_before > c_star THEN {_rate(pc, q, b, t, th, k, cap)} ELSE 5.0 END AS {out}"
               for out, (pc, q, b, t, th, k, cap) in _ROYALTY_RATES.items())}
  FROM sched)"""

ROYALTY_SCHEDULE_SQL = _with(_SCHEDULE, """SELECT well_id, production_month, revenue_before, c_star,
  payout, oil_rate_pct, gas_rate_pct, propane_rate_pct, butane_rate_pct FROM rates""")

ROYALTY_BY_OPERATOR_MONTH_SQL = _with(_SCHEDULE, """, company AS (
  SELECT k_w AS well_id, k_m AS production_month, v AS operator_baid FROM (
    SELECT WellID AS k_w, ProductionMonth AS k_m, OperatorBAID AS v,
      row_number() OVER (PARTITION BY WellID, ProductionMonth ORDER BY count(*) DESC, OperatorBAID) AS rn
    FROM (SELECT DISTINCT * FROM ngl_volumes WHERE WellID IS NOT NULL)
    WHERE OperatorBAID IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
rows AS (
  SELECT r.*, c.operator_baid,
    coalesce((oil_m3 + condensate_m3 + pentane_m3) * oil_cad_m3, 0.0) * oil_rate_pct / 100
    + coalesce(propane_m3 * propane_cad_m3, 0.0) * propane_rate_pct / 100
    + coalesce(butane_m3 * butane_cad_m3, 0.0) * butane_rate_pct / 100
    + coalesce(energy_gj * gas_cad_gj, 0.0) * gas_rate_pct / 100 AS royalty
  FROM rates r LEFT JOIN company c ON c.well_id = r.well_id AND c.production_month = r.production_month
  WHERE oil_rate_pct IS NOT NULL AND gas_rate_pct IS NOT NULL AND propane_rate_pct IS NOT NULL
    AND butane_rate_pct IS NOT NULL)
SELECT operator_baid, production_month, CAST(count(DISTINCT well_id) AS BIGINT) AS well_count,
  sum(month_revenue) AS revenue_cad, sum(royalty) AS royalty_cad,
  100 * sum(royalty) / nullif(sum(month_revenue), 0) AS effective_rate_pct
FROM rows GROUP BY 1, 2""")

FORMATION_TYPE_CURVES_SQL = _with(f"{NGL_LINES},\n{WELLS},\n{_DISTINCT_COMPONENTS}", """, wm AS (
  SELECT well_id, production_month,
    (sum(coalesce(oil_m3, 0.0)) + sum(coalesce(condensate_m3, 0.0))) * 6.293
      + sum(coalesce(gas_e3m3, 0.0)) * 5.886 AS boe
  FROM components GROUP BY 1, 2),
pts AS (
  SELECT w.formation, wm.well_id,
    CAST((CAST(substr(wm.production_month, 1, 4) AS INT) * 12 + CAST(substr(wm.production_month, 6, 2) AS INT))
       - (CAST(substr(w.first_production_month, 1, 4) AS INT) * 12
          + CAST(substr(w.first_production_month, 6, 2) AS INT)) AS INTEGER) AS k, wm.boe
  FROM wm JOIN wells w ON w.well_id = wm.well_id
  WHERE w.formation IS NOT NULL AND w.first_production_month > '2024-01')
SELECT formation, k, CAST(count(DISTINCT well_id) AS BIGINT) AS well_count,
  quantile_cont(boe, 0.1) AS p10, quantile_cont(boe, 0.5) AS p50, quantile_cont(boe, 0.9) AS p90
FROM pts GROUP BY 1, 2""")


FLARE_VENT_OPERATOR_RANKING_SQL = _with(f"{FACILITIES},\n{EMISSIONS}", """, months AS (
  SELECT max(production_month) AS last FROM facility_emissions),
prev AS (SELECT max(production_month) AS prev FROM facility_emissions
         WHERE production_month < (SELECT last FROM months)),
g AS (
  SELECT f.operator_baid, sum(e.flare_volume) AS fl, sum(e.vent_volume) AS ve,
    sum(e.production_volume) AS pr,
    sum(CASE WHEN e.production_month = (SELECT last FROM months) THEN e.flare_volume END)
      / nullif(sum(CASE WHEN e.production_month = (SELECT last FROM months) THEN e.production_volume END), 0)
      AS last_flare_intensity,
    sum(CASE WHEN e.production_month = (SELECT prev FROM prev) THEN e.flare_volume END)
      / nullif(sum(CASE WHEN e.production_month = (SELECT prev FROM prev) THEN e.production_volume END), 0)
      AS prev_flare_intensity
  FROM facility_emissions e JOIN facilities f ON f.facility_id = e.facility_id
  WHERE f.operator_baid IS NOT NULL GROUP BY 1 HAVING sum(e.production_volume) > 0)
SELECT operator_baid, fl / pr AS flare_intensity, ve / pr AS vent_intensity,
  CAST(rank() OVER (ORDER BY fl / pr DESC) AS INTEGER) AS flare_rank,
  last_flare_intensity, prev_flare_intensity,
  CASE WHEN last_flare_intensity IS NULL OR prev_flare_intensity IS NULL THEN NULL
       WHEN last_flare_intensity > 1.1 * prev_flare_intensity THEN 'worsening'
       WHEN last_flare_intensity < 0.9 * prev_flare_intensity THEN 'improving'
       ELSE 'stable' END AS trend
FROM g""")

OPERATOR_MONTHLY = f"""{CURRENT_VOLUMETRICS},
op_month AS (
  SELECT OperatorBAID AS operator_baid, ProductionMonth AS production_month,
    coalesce(sum(CASE WHEN cls = 'Crude oil' THEN Volume END), 0.0) AS oil_m3,
    coalesce(sum(CASE WHEN cls = 'Natural gas' THEN Volume END), 0.0) AS gas_e3m3,
    coalesce(sum(CASE WHEN cls = 'Condensate' THEN Volume END), 0.0) AS condensate_m3,
    coalesce(sum(CASE WHEN cls = 'Produced water' THEN Volume END), 0.0) AS water_m3,
    CAST(count(*) AS BIGINT) AS line_count
  FROM (SELECT *, {PRODUCT_CLASS} AS cls FROM current_lines
        WHERE {is_month('ProductionMonth')} AND ActivityID = 'PROD' AND OperatorBAID IS NOT NULL)
  GROUP BY 1, 2)"""

OPERATOR_PRODUCTION_TREND_SQL = _with(OPERATOR_MONTHLY, """, b AS (
  SELECT operator_baid, production_month, (oil_m3 + condensate_m3) * 6.293 + gas_e3m3 * 5.886 AS boe,
    CAST(substr(production_month, 1, 4) AS INT) * 12 + CAST(substr(production_month, 6, 2) AS INT) AS idx
  FROM op_month)
SELECT c.operator_baid, c.production_month, c.boe, p.boe AS prev_boe,
  c.boe / nullif(p.boe, 0) - 1 AS change_pct,
  CASE WHEN c.boe / nullif(p.boe, 0) - 1 > 0.05 THEN 'growing'
       WHEN c.boe / nullif(p.boe, 0) - 1 < -0.05 THEN 'declining'
       WHEN c.boe / nullif(p.boe, 0) - 1 IS NOT NULL THEN 'flat' END AS trend
FROM b c LEFT JOIN b p ON p.operator_baid = c.operator_baid AND p.idx = c.idx - 1""")

PRODUCTION_ROLLUP_SQL = _with(f"{FACILITIES},\n{CURRENT_VOLUMETRICS}", f"""SELECT product_class,
  production_month, region, facility_type,
  CAST(CASE grouping(production_month, region, facility_type) WHEN 0 THEN 0 WHEN 1 THEN 1
       WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  sum(Volume) AS total_volume, CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(DISTINCT ReportingFacilityID) AS BIGINT) AS facility_count
FROM (SELECT {PRODUCT_CLASS} AS product_class, v.ProductionMonth AS production_month, f.region,
        f.facility_type, v.Volume, v.ReportingFacilityID
      FROM current_lines v LEFT JOIN facilities f ON f.facility_id = v.ReportingFacilityID
      WHERE {is_month('v.ProductionMonth')} AND v.ActivityID = 'PROD')
GROUP BY GROUPING SETS ((product_class, production_month, region, facility_type),
  (product_class, production_month, region), (product_class, production_month), (product_class))""")

ROYALTY_BY_FACILITY_MONTH_SQL = ROYALTY_BY_OPERATOR_MONTH_SQL.replace(
    "OperatorBAID AS v", "ReportingFacilityID AS v").replace(
    "ORDER BY count(*) DESC, OperatorBAID", "ORDER BY count(*) DESC, ReportingFacilityID").replace(
    "WHERE OperatorBAID IS NOT NULL GROUP BY", "WHERE ReportingFacilityID IS NOT NULL GROUP BY").replace(
    "v AS operator_baid", "v AS facility_id").replace(
    "c.operator_baid", "c.facility_id").replace(
    "SELECT operator_baid, production_month, CAST(count(DISTINCT well_id)",
    "SELECT facility_id, production_month, CAST(count(DISTINCT well_id)")

VALIDATE_VOLUMETRICS_SQL = f"""SELECT rule, CAST(failed_lines AS BIGINT) AS failed_lines FROM (
  SELECT 'bad_month' AS rule, count(*) FILTER (WHERE NOT {is_month('ProductionMonth')}) AS failed_lines
    FROM volumetrics
  UNION ALL SELECT 'bad_activity', count(*) FILTER (WHERE NOT coalesce(ActivityID IN
    ('PROD', 'DISP', 'REC', 'FUEL', 'VENT', 'INJ', 'FLARE'), false)) FROM volumetrics
  UNION ALL SELECT 'missing_facility', count(*) FILTER (WHERE coalesce(trim(ReportingFacilityID) = '', true))
    FROM volumetrics
  UNION ALL SELECT 'missing_volume', count(*) FILTER (WHERE Volume IS NULL) FROM volumetrics
  UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM volumetrics)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM volumetrics)))"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {
        "build_wells": WELLS_SQL,
        "build_facilities": FACILITIES_SQL,
        "build_facility_emissions": FACILITY_EMISSIONS_SQL,
        "build_operators": OPERATORS_SQL,
        "geocode_facilities": GEOCODE_SQL,
        "production_only": PRODUCTION_ONLY_SQL,
        "classify_products": CLASSIFY_PRODUCTS_SQL,
        "label_activities": LABEL_ACTIVITIES_SQL,
        "well_monthly_components": COMPONENTS_SQL,
        "convert_units": CONVERT_UNITS_SQL,
        "liquid_gas_ratio": LIQUID_GAS_RATIO_SQL,
        "gas_oil_ratio": GAS_OIL_RATIO_SQL,
        "monthly_water_cut": MONTHLY_WATER_CUT_SQL,
        "component_yields": COMPONENT_YIELDS_SQL,
        "gas_shrinkage": GAS_SHRINKAGE_SQL,
        "oil_equivalent_volumes": OIL_EQUIVALENT_SQL,
        "gas_equivalent_volumes": GAS_EQUIVALENT_SQL,
        "oil_royalty_rates": OIL_RATES_SQL,
        "gas_royalty_rates": GAS_RATES_SQL,
        "propane_royalty_rates": PROPANE_RATES_SQL,
        "butane_royalty_rates": BUTANE_RATES_SQL,
        "drilling_cost_allowance": DRILLING_COST_ALLOWANCE_SQL,
        "cumulative_revenue": CUMULATIVE_REVENUE_SQL,
        "operator_daily_oil_rate": OPERATOR_DAILY_OIL_RATE_SQL,
        "flare_intensity": FLARE_INTENSITY_SQL,
        "well_counts_by_region_month": WELL_COUNTS_BY_REGION_MONTH_SQL,
        "shut_in_wells": SHUT_IN_WELLS_SQL,
        "exponential_decline_fit": EXPONENTIAL_DECLINE_FIT_SQL,
        "attach_prices": ATTACH_PRICES_SQL,
        "enrich_well_months": ENRICH_WELL_MONTHS_SQL,
        "enrich_volumetrics": ENRICH_VOLUMETRICS_SQL,
        "facility_transfer_flows": FACILITY_TRANSFER_FLOWS_SQL,
        "operator_name_variants": OPERATOR_NAME_VARIANTS_SQL,
        "plant_ngl_recovery_ranking": PLANT_NGL_RECOVERY_RANKING_SQL,
        "facility_flare_trend": FACILITY_FLARE_TREND_SQL,
        "royalty_schedule": ROYALTY_SCHEDULE_SQL,
        "royalty_by_operator_month": ROYALTY_BY_OPERATOR_MONTH_SQL,
        "formation_type_curves": FORMATION_TYPE_CURVES_SQL,
        "flare_vent_operator_ranking": FLARE_VENT_OPERATOR_RANKING_SQL,
        "operator_production_trend": OPERATOR_PRODUCTION_TREND_SQL,
        "production_rollup": PRODUCTION_ROLLUP_SQL,
        "royalty_by_facility_month": ROYALTY_BY_FACILITY_MONTH_SQL,
        "validate_volumetrics": VALIDATE_VOLUMETRICS_SQL,
    }
