"""Jobs over a folder of raw tables: each takes a session and the folder and returns a
DataFrame. Table names are the raw names (``volumetrics``, ``ngl_volumes``, ...), each a
Parquet dataset ``<root>/<name>.parquet`` or ``<root>/<name>``.

Jobs that publish write catalog tables into ``DEFAULT_DATABASE``; jobs that write files
put them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import sources as io
from basinlens.operators import (analytics, changes, cleaning, dimensions, economics, production, quality,
                                 royalty, screening, serving)
from basinlens.schemas import RAW_TABLES
from basinlens.streaming import merges

DEFAULT_DATABASE = "basinlens"
SCREENER = "gold_deal_screener"
SCREENER_SOURCES = ("ngl_volumes", "volumetrics", "formations", "field_codes")
#: The dashboard's datasets, each a published table named ``dashboard_<dataset>``.
DASHBOARD = {"summary": serving.summary_kpis, "top_operators": serving.top_operators,
             "by_formation": serving.formation_ranking, "top_wells": serving.top_wells}


class Raw:
    """Lazily read raw tables of one folder, each with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._cache = spark, root, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = io.read_table(self.spark, self.root, name)
        return self._cache[name]

    def before(self, month: str) -> Raw:
        """The same folder with only those lines of both fact tables that are older than ``month``."""
        older = Raw(self.spark, self.root)
        for name in ("volumetrics", "ngl_volumes"):
            older._cache[name] = getattr(self, name).where(F.col("ProductionMonth") < month)
        return older


def _publish(df: DataFrame, name: str, database: str = DEFAULT_DATABASE, catalog: str | None = None,
             tag: str = "") -> DataFrame:
    return df.sparkSession.table(io.publish_table(df, name, database, catalog, tag))


# ---------------------------------------------------------------- derived tables

def build_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _publish(dimensions.build_facilities(Raw(spark, root).volumetrics), "facilities")


def build_wells(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return _publish(dimensions.build_wells(r.ngl_volumes, r.formations, r.field_codes), "wells")


def _company_months(r: Raw) -> DataFrame:
    io.checkpoint_root(r.spark)
    return dimensions.company_months(r.volumetrics).checkpoint()


def build_operators(spark: SparkSession, root: str) -> DataFrame:
    return _publish(dimensions.build_operators(_company_months(Raw(spark, root))), "operators")


def build_facility_emissions(spark: SparkSession, root: str) -> DataFrame:
    return _publish(dimensions.build_facility_emissions(Raw(spark, root).volumetrics),
                    "facility_emissions")


def geocode_facilities(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.geocode_facilities(Raw(spark, root).volumetrics)


def _facilities(r: Raw) -> DataFrame:
    return dimensions.build_facilities(r.volumetrics)


def _wells(r: Raw) -> DataFrame:
    return dimensions.build_wells(r.ngl_volumes, r.formations, r.field_codes)


def _emissions(r: Raw) -> DataFrame:
    return dimensions.build_facility_emissions(r.volumetrics)


def _concurrently(steps: dict) -> dict:
    """Runs independent Spark actions from separate threads so their stages share the
    cluster; returns each step's result under its name."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {k: pool.submit(fn) for k, fn in steps.items()}
        return {k: f.result() for k, f in futures.items()}


def _scored(spark: SparkSession, r: Raw, cfg: C.ScreenerConfig, database: str | None,
            catalog: str | None = None) -> DataFrame:
    """Builds facilities, wells (with the production windows in the same aggregation) and
    facility emissions, each materialised once, then scores the wells.

    With a database the three tables are published there and read back; without one they
    are checkpointed to the shared checkpoint folder.
    """
    io.checkpoint_root(spark)
    lines = cleaning.ngl_lines(r.ngl_volumes)
    wells_plus = dimensions.wells_from_lines(lines, r.formations, r.field_codes,
                                             extra=screening.window_aggregates(cfg))
    built = {"facilities": _facilities(r), "wells": wells_plus, "facility_emissions": _emissions(r)}
    if database is None:
        t = _concurrently({k: v.checkpoint for k, v in built.items()})
        wells = t["wells"].select(*dimensions.WELL_COLUMNS)
    else:
        def publish(name: str, df: DataFrame):
            return lambda: _publish(df, name, database, catalog)

        wells_plus = wells_plus.checkpoint()
        built["wells"] = wells_plus.select(*dimensions.WELL_COLUMNS)
        t = _concurrently({k: publish(k, v) for k, v in built.items()})
        wells = t["wells"]
        t["wells"] = wells_plus
    windows = t["wells"].select("well_id", *screening.WINDOW_COLUMNS)
    return screening.score_wells(wells, t["facilities"], None, t["facility_emissions"], cfg,
                                 windows=windows)


def screener(spark: SparkSession, root: str, cfg: C.ScreenerConfig = C.ScreenerConfig()
             ) -> DataFrame:
    """The scored screener over the raw tables, without publishing.

    The derived tables it joins (one row per facility, per well, per facility-month) are
    each materialised once in the checkpoint folder, and the production windows come out
    of the same aggregation as the well totals, so scoring reads small stored tables only.
    """
    return _scored(spark, Raw(spark, root), cfg, None)


def build_deal_screener(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                        cfg: C.ScreenerConfig = C.ScreenerConfig(), catalog: str | None = None
                        ) -> DataFrame:
    """Builds and publishes wells, facilities and facility emissions, then scores the wells
    from the published tables and publishes the screener; returns it. Reruns replace every
    table."""
    tag = io.source_tag(spark, root, SCREENER_SOURCES, cfg)
    out = _publish(_scored(spark, Raw(spark, root), cfg, database, catalog), SCREENER, database, catalog, tag)
    io.log.info("%s: %d rows", SCREENER, out.count())
    return out


def published_screener(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                       catalog: str | None = None) -> DataFrame:
    """The published screener of the raw tables under ``root``.

    It is read as it was published. Only if there is none yet, or raw files or the settings
    changed since, it is built and published first.
    """
    tag = io.source_tag(spark, root, SCREENER_SOURCES, C.ScreenerConfig())
    known = io.published_table(spark, SCREENER, database, catalog, tag)
    return build_deal_screener(spark, root, database, catalog=catalog) if known is None else known


# ---------------------------------------------------------------- per-line preparation

def production_only(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.production_only(Raw(spark, root).volumetrics)


def classify_products(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_products(Raw(spark, root).volumetrics)


def label_activities(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.label_activities(Raw(spark, root).volumetrics)


def _components(r: Raw) -> DataFrame:
    return cleaning.well_monthly_components(r.ngl_volumes)


def well_monthly_components(spark: SparkSession, root: str) -> DataFrame:
    return _components(Raw(spark, root))


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.convert_units(_components(Raw(spark, root)))


def enrich_volumetrics(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.enrich_volumetrics(r.volumetrics, _facilities(r),
                                         dimensions.build_operators(_company_months(r)))


def enrich_well_months(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.enrich_well_months(_components(r), _wells(r), _facilities(r))


def attach_prices(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.attach_prices(_components(r), r.market_prices)


def liquid_gas_ratio(spark: SparkSession, root: str) -> DataFrame:
    return production.liquid_gas_ratio(_components(Raw(spark, root)))


def gas_oil_ratio(spark: SparkSession, root: str) -> DataFrame:
    return production.gas_oil_ratio(_components(Raw(spark, root)))


def monthly_water_cut(spark: SparkSession, root: str) -> DataFrame:
    return production.monthly_water_cut(_components(Raw(spark, root)))


def component_yields(spark: SparkSession, root: str) -> DataFrame:
    return production.component_yields(_components(Raw(spark, root)))


def gas_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    return production.gas_shrinkage(_components(Raw(spark, root)))


# ---------------------------------------------------------------- aggregates and reports

def flare_intensity(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.flare_intensity(_emissions(r), _facilities(r))


def operator_daily_oil_rate(spark: SparkSession, root: str) -> DataFrame:
    return production.operator_daily_oil_rate(Raw(spark, root).volumetrics)


def well_counts_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.well_counts_by_region_month(r.ngl_volumes, _facilities(r))


def shut_in_wells(spark: SparkSession, root: str) -> DataFrame:
    return production.shut_in_wells(Raw(spark, root).ngl_volumes)


def operator_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return production.operator_name_variants(Raw(spark, root).volumetrics)


def facility_transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    return production.facility_transfer_flows(Raw(spark, root).volumetrics)


def production_rollup(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return production.production_rollup(r.volumetrics, _facilities(r))


def plant_ngl_recovery_ranking(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    return production.plant_ngl_recovery_ranking(Raw(spark, root).ngl_volumes)


def ngl_yield_drift(spark: SparkSession, root: str) -> DataFrame:
    return production.ngl_yield_drift(Raw(spark, root).ngl_volumes)


def facility_flare_trend(spark: SparkSession, root: str) -> DataFrame:
    return production.facility_flare_trend(_emissions(Raw(spark, root)))


def flare_vent_operator_ranking(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    r = Raw(spark, root)
    return production.flare_vent_operator_ranking(_emissions(r), _facilities(r))


def operator_production_trend(spark: SparkSession, root: str) -> DataFrame:
    current = cleaning.current_volumetrics(Raw(spark, root).volumetrics)
    return production.operator_production_trend(production.operator_monthly_production(current))


def approx_operator_well_counts(spark: SparkSession, root: str) -> DataFrame:
    return production.approx_operator_well_counts(Raw(spark, root).ngl_volumes)


# ---------------------------------------------------------------- royalty

def oil_equivalent_volumes(spark: SparkSession, root: str) -> DataFrame:
    return royalty.oil_equivalent_volumes(_components(Raw(spark, root)))


def gas_equivalent_volumes(spark: SparkSession, root: str) -> DataFrame:
    return royalty.gas_equivalent_volumes(_components(Raw(spark, root)))


def oil_royalty_rates(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.oil_royalty_rates(_components(r), r.par_prices)


def gas_royalty_rates(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.gas_royalty_rates(_components(r), r.par_prices)


def propane_royalty_rates(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.propane_royalty_rates(_components(r), r.par_prices)


def butane_royalty_rates(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.butane_royalty_rates(_components(r), r.par_prices)


def drilling_cost_allowance(spark: SparkSession, root: str) -> DataFrame:
    return royalty.drilling_cost_allowance(Raw(spark, root).completions)


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.cumulative_revenue(r.ngl_volumes, r.par_prices)


def royalty_schedule(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.royalty_schedule(r.ngl_volumes, r.par_prices, r.completions)


def royalty_by_operator_month(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.royalty_by_operator_month(r.ngl_volumes, r.par_prices, r.completions)


def royalty_by_facility_month(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return royalty.royalty_by_facility_month(r.ngl_volumes, r.par_prices, r.completions)


def royalty_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    by_month = royalty.royalty_by_operator_month(r.ngl_volumes, r.par_prices, r.completions)
    return analytics.royalty_revenue_forecast(by_month, r.market_prices)


# ---------------------------------------------------------------- serving

def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return serving.summary_kpis(published_screener(spark, root))


def top_operators(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_operators(published_screener(spark, root))


def formation_ranking(spark: SparkSession, root: str) -> DataFrame:
    return serving.formation_ranking(published_screener(spark, root))


def top_wells(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_wells(published_screener(spark, root))


def top_deals(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_deals(published_screener(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return serving.filter_options(published_screener(spark, root))


def screener_extract(spark: SparkSession, root: str) -> DataFrame:
    return serving.screener_extract(published_screener(spark, root))


def shortlist(spark: SparkSession, root: str, **criteria) -> DataFrame:
    return serving.shortlist(serving.screener_extract(published_screener(spark, root)), **criteria)


def shortlist_kpis(spark: SparkSession, root: str, **criteria) -> DataFrame:
    return serving.shortlist_kpis(shortlist(spark, root, **criteria))


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    return serving.score_bands(published_screener(spark, root))


def map_points(spark: SparkSession, root: str, **criteria) -> DataFrame:
    return serving.map_points(shortlist(spark, root, **criteria))


def map_center(spark: SparkSession, root: str, **criteria) -> DataFrame:
    return serving.map_center(shortlist(spark, root, **criteria))


def shortlist_table(spark: SparkSession, root: str, **criteria) -> DataFrame:
    """The shortlist's nine display columns with display names, in rank order."""
    return serving.shortlist_table(shortlist(spark, root, **criteria))


def export_shortlist_csv(spark: SparkSession, root: str, path: str | None = None,
                         **criteria) -> DataFrame:
    """Writes the shortlist's display table as one CSV file and returns its read-back."""
    path = path or io.scratch_path(spark, "shortlist-csv")
    return io.export_csv(serving.shortlist_table(shortlist(spark, root, **criteria)), path)


def publish_dashboard_datasets(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                               catalog: str | None = None) -> DataFrame:
    """Publishes the screener, then the dashboard's datasets from it, and returns these stacked.

    Each dataset is a table of its own with a ``position`` in its order. A dashboard reads those
    few rows and never the raw data.
    """
    gold = build_deal_screener(spark, root, database, catalog=catalog)
    names = {"summary": F.lit(None).cast("string"), "top_operators": F.col("operator_name"),
             "by_formation": F.col("formation"), "top_wells": F.col("well_id")}
    same = {"avg_deal_score": "score", "avg_score": "score", "deal_score": "score",
            "wells_screened": "well_count", "operators_screened": "operator_count",
            "total_boe_per_day": "boe_per_day", "recent_boe_per_day": "boe_per_day",
            "avg_netback": "netback_cad_per_boe"}
    columns = ["score", "well_count", "operator_count", "boe_per_day", "netback_cad_per_boe"]
    stacked = None
    for dataset, build in DASHBOARD.items():
        rows = build(gold)
        score = next(F.col(c) for c in rows.columns if same.get(c) == "score")
        order = Window.orderBy(score.desc_nulls_last(), names[dataset].asc_nulls_last())     # of 30 rows at most
        ranked = rows.withColumn("position", F.row_number().over(order))
        table = _publish(ranked, f"dashboard_{dataset}", database, catalog)
        renamed = table.withColumn("name", names[dataset]).withColumnsRenamed(
            {old: new for old, new in same.items() if old in table.columns})
        part = renamed.select(F.lit(dataset).alias("dataset"), "position", "name",
                              *(c for c in columns if c in renamed.columns))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select("dataset", "position", "name", *columns)


# ---------------------------------------------------------------- changes and comparisons

def screener_month_changes(spark: SparkSession, root: str, month: str = "2025-12",
                           recent_since: str = "2025-06") -> DataFrame:
    """Wells that entered, left or moved in the screener since the one of the month before.

    The earlier screener is built from the lines before ``month`` alone, with recent production
    from ``recent_since`` on.
    """
    earlier = Raw(spark, root).before(month)
    previous = _scored(spark, earlier, C.ScreenerConfig(recent_since=recent_since), None)
    return changes.screener_changes(previous, published_screener(spark, root))


def production_restatements(spark: SparkSession, root: str) -> DataFrame:
    return changes.production_restatements(Raw(spark, root).volumetrics)


def facility_ownership_changes(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return changes.facility_ownership_changes(_company_months(r), r.ngl_volumes)


def well_facility_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return changes.well_facility_reconciliation(r.volumetrics, r.ngl_volumes)


def decline_forecast_backtest(spark: SparkSession, root: str, cutoff: str = "2025-06") -> DataFrame:
    """Compares what the lines up to ``cutoff`` forecast with what was reported after it."""
    r = Raw(spark, root)
    known = r.ngl_volumes.where(F.col("ProductionMonth") <= cutoff)
    wells = dimensions.build_wells(known, r.formations, r.field_codes)
    return changes.decline_forecast_backtest(analytics.production_forecast(known, wells), wells, r.ngl_volumes)


# ---------------------------------------------------------------- balances and values

def _current(r: Raw) -> DataFrame:
    return cleaning.current_volumetrics(cleaning.dated_lines(r.volumetrics), ["OperatorBAID", "Volume"])


def facility_material_balance(spark: SparkSession, root: str) -> DataFrame:
    return economics.facility_material_balance(_current(Raw(spark, root)))


def facility_month_economics(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    royalties = royalty.royalty_by_facility_month(r.ngl_volumes, r.par_prices, r.completions)
    return economics.facility_month_economics(_current(r), royalties, r.market_prices)


def screener_price_royalty_netback(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    schedule = royalty.royalty_schedule(r.ngl_volumes, r.par_prices, r.completions)
    return economics.price_royalty_netback(published_screener(spark, root), r.ngl_volumes, schedule, r.market_prices)


def asset_package_values(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    gold = published_screener(spark, root)
    return economics.asset_package_values(gold, analytics.geographic_asset_packages(gold),
                                          analytics.exponential_decline_fit(Raw(spark, root).ngl_volumes))


def bolt_on_buyers(spark: SparkSession, root: str) -> DataFrame:
    gold = published_screener(spark, root)
    return economics.bolt_on_buyers(gold, _facilities(Raw(spark, root)))


# ---------------------------------------------------------------- screener analyses

def similar_wells(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    return analytics.similar_wells(published_screener(spark, root))


def geographic_asset_packages(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    return analytics.geographic_asset_packages(published_screener(spark, root))


def approx_percent_ranks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_percent_ranks(published_screener(spark, root))


def price_sensitivity_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_sensitivity_scenarios(published_screener(spark, root))


def operator_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return analytics.operator_peer_benchmark(published_screener(spark, root))


def payback_screen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payback_screen(published_screener(spark, root))


# ---------------------------------------------------------------- decline and type curves

def exponential_decline_fit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.exponential_decline_fit(Raw(spark, root).ngl_volumes)


def hyperbolic_decline_fit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hyperbolic_decline_fit(Raw(spark, root).ngl_volumes)


def production_forecast(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return analytics.production_forecast(r.ngl_volumes, _wells(r))


def formation_type_curves(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    r = Raw(spark, root)
    return analytics.formation_type_curves(r.ngl_volumes, _wells(r))


def formation_type_curves_approx(spark: SparkSession, root: str) -> DataFrame:
    r = Raw(spark, root)
    return analytics.formation_type_curves_approx(r.ngl_volumes, _wells(r))


def well_type_curve_comparison(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    r = Raw(spark, root)
    return analytics.well_type_curve_comparison(r.ngl_volumes, _wells(r))


def gas_plant_catchments(spark: SparkSession, root: str) -> DataFrame:
    io.checkpoint_root(spark)
    r = Raw(spark, root)
    return analytics.gas_plant_catchments(r.volumetrics, _facilities(r))


# ---------------------------------------------------------------- loading and quality

def load_production_tables(spark: SparkSession, root: str,
                           names: tuple[str, ...] = RAW_TABLES,
                           database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reads every raw table with its declared schema (all checked first), publishes each
    under its own name and returns its published row count."""
    tables = io.load_tables(spark, root, names)
    published = _concurrently({n: functools.partial(_publish, df, n, database) for n, df in tables.items()})
    return io.table_row_counts(published)


def stage_raw_datasets(spark: SparkSession, root: str, dst_root: str | None = None,
                       names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    return io.stage_datasets(spark, root, dst_root or io.scratch_path(spark, "staged"), names)


def refresh_screener_tables(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                            cfg: C.ScreenerConfig = C.ScreenerConfig()) -> DataFrame:
    """Loads the raw tables, rebuilds the derived tables from the published copies and then
    the screener, publishing each in dependency order; a failure stops the run there."""
    io.checkpoint_root(spark)
    tag = io.source_tag(spark, root, SCREENER_SOURCES, cfg)
    load_production_tables(spark, root, RAW_TABLES, database)
    t = {n: spark.table(f"`{database}`.`{n}`") for n in RAW_TABLES}
    derived = {
        "facilities": lambda: dimensions.build_facilities(t["volumetrics"]),
        "wells": lambda: dimensions.build_wells(t["ngl_volumes"], t["formations"],
                                                t["field_codes"]),
        "operators": lambda: dimensions.build_operators(
            dimensions.company_months(t["volumetrics"]).checkpoint()),
        "facility_emissions": lambda: dimensions.build_facility_emissions(t["volumetrics"]),
    }
    for name, build in derived.items():
        t[name] = spark.table(io.publish_table(build(), name, database))
    gold = screening.score_wells(t["wells"], t["facilities"], cleaning.ngl_lines(t["ngl_volumes"]),
                                 t["facility_emissions"], cfg)
    t[SCREENER] = _publish(gold, SCREENER, database, tag=tag)
    return io.table_row_counts(t)


def _validated(spark: SparkSession, checked: quality.Checked, out_dir: str) -> DataFrame:
    """Evaluates the checks once into ``out_dir/checked``, then writes the valid lines and
    the quarantine from that copy and returns the failures per rule."""
    checked.flagged.write.mode("overwrite").parquet(f"{out_dir}/checked")
    stored = checked.from_flagged(spark.read.parquet(f"{out_dir}/checked"))
    stored.valid.write.mode("overwrite").parquet(f"{out_dir}/valid")
    stored.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored.counts


def validate_volumetrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes valid lines and a quarantine with rule names; returns failures per rule."""
    out_dir = out_dir or io.scratch_path(spark, "validated-volumetrics")
    lines = io.read_table(spark, root, "volumetrics")
    return _validated(spark, quality.validate_volumetrics(lines), out_dir)


def validate_ngl_volumes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes valid typed lines and a quarantine with rule names; returns failures per rule."""
    out_dir = out_dir or io.scratch_path(spark, "validated-ngl")
    lines = io.read_table(spark, root, "ngl_volumes")
    return _validated(spark, quality.validate_ngl_volumes(lines), out_dir)


def monthly_column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles every column of both fact tables, month by month, as stored."""
    return quality.monthly_column_profiles(io.load_tables(spark, root, ("volumetrics", "ngl_volumes")))


def publish_monthly_partitions(spark: SparkSession, root: str, path: str | None = None
                               ) -> DataFrame:
    """Publishes the current volumetrics lines as a month-partitioned table."""
    path = path or io.scratch_path(spark, "volumetrics-by-month")
    current = cleaning.current_volumetrics(Raw(spark, root).volumetrics)
    return merges.publish_monthly_partitions(current, path)
