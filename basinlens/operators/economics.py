"""What production is worth, and to whom: balances, revenue at benchmark prices, royalties, the
value of asset packages and the companies that could run a neighbour's wells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators.cleaning import royalty_well_months

SCREENER = C.ScreenerConfig()
BENCHMARKS = C.BenchmarkConfig()
EARTH_RADIUS_KM = 6371.0

#: Balance column of each activity, and whether it brings product in (1) or takes it away (-1).
BALANCE = {"REC": ("received", 1), "PROD": ("produced", 1), "DISP": ("sent", -1), "FUEL": ("fuel", -1),
           "FLARE": ("flared", -1), "VENT": ("vented", -1), "INJ": ("injected", -1)}


def facility_material_balance(current: DataFrame) -> DataFrame:
    """What came in, what went out and the rest, per facility, month and product class.

    ``current`` holds the current filings. Other activities than those of ``BALANCE`` add nothing,
    but their facility, month and class still have a row.
    """
    activity, volume = F.col("ActivityID"), F.col("Volume")
    sums = [F.coalesce(X.exact_sum(F.when(activity == code, volume)), F.lit(0.0)).alias(name)
            for code, (name, _) in BALANCE.items()]
    names = [name for name, _ in BALANCE.values()]
    g = current.groupBy(F.col("ReportingFacilityID").alias("facility_id"),
                        F.col("ProductionMonth").alias("production_month"),
                        X.product_class("ProductID").alias("product_class")).agg(*sums)
    rest = sum((F.col(name) * sign for name, sign in BALANCE.values()), F.lit(0.0))
    g = g.withColumn("imbalance", F.round(rest, 3))
    return g.select("facility_id", "production_month", "product_class", *names, "imbalance",
                    (100 * X.ratio(F.col("imbalance"), F.col("received") + F.col("produced"))).alias("imbalance_pct"))


def _benchmarks(market_prices: DataFrame, worth: C.BenchmarkConfig) -> DataFrame:
    """CAD for a barrel of liquids and for 1,000 m3 of gas, one row per month."""
    return market_prices.select(F.col("month").alias("production_month"),
                                (F.col("wcs_usd_bbl") * F.col("usd_cad")).alias("_barrel"),
                                (F.col("aeco_cad_gj") * worth.gj_per_e3m3).alias("_e3m3"))


def facility_month_economics(current: DataFrame, royalties: DataFrame, market_prices: DataFrame,
                             cfg: C.ScreenerConfig = SCREENER, worth: C.BenchmarkConfig = BENCHMARKS) -> DataFrame:
    """Revenue, royalty, netback and the value of lost gas per facility and month.

    ``current`` holds the current filings, ``royalties`` comes from ``royalty_by_facility_month``.
    Months without a price keep their row; what needs the price is NULL.
    """
    key = ["facility_id", "production_month"]
    activity, kind = F.col("ActivityID"), X.product_class("ProductID")
    gas = kind == "Natural gas"
    wanted = {"liquids_m3": (activity == "PROD") & kind.isin("Crude oil", "Condensate"),
              "gas_e3m3": (activity == "PROD") & gas, "_lost": activity.isin("FLARE", "VENT") & gas}
    companies = current.groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        "OperatorBAID").agg(F.count(F.lit(1)).alias("n"),
                            *(X.exact_sum(F.when(rows, F.col("Volume"))).alias(c) for c, rows in wanted.items()))
    most = F.min(F.when(F.col("OperatorBAID").isNotNull(), F.struct((-F.col("n")).alias("n"), "OperatorBAID")))
    months = companies.groupBy(*key).agg(most["OperatorBAID"].alias("operator_baid"),
                                         *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in wanted))
    priced = months.join(_benchmarks(market_prices, worth), "production_month", "left").join(
        royalties.select(*key, "effective_rate_pct"), key, "left")
    liquids, gas_volume = F.col("liquids_m3"), F.col("gas_e3m3")
    rate = F.coalesce("effective_rate_pct", F.lit(worth.usual_royalty_pct))
    priced = priced.withColumn("revenue_cad", liquids * cfg.bbl_per_m3 * F.col("_barrel")
                               + gas_volume * F.col("_e3m3")).withColumn("royalty_cad", F.col("revenue_cad") * rate / 100)
    boe = X.total_boe(liquids, F.lit(0.0), gas_volume, cfg)
    netback = X.ratio(F.col("revenue_cad") - F.col("royalty_cad"), boe) - cfg.opex_per_boe
    return priced.select(*key, "operator_baid", "liquids_m3", "gas_e3m3", "revenue_cad", "royalty_cad",
                         netback.alias("netback_cad_per_boe"), (F.col("_lost") * F.col("_e3m3")).alias("lost_gas_cad"))


def price_royalty_netback(gold: DataFrame, ngl: DataFrame, schedule: DataFrame, market_prices: DataFrame,
                          cfg: C.ScreenerConfig = SCREENER, worth: C.BenchmarkConfig = BENCHMARKS) -> DataFrame:
    """Each screened well's netback at each month's prices and its own royalty rates, beside the
    screener's netback at fixed ones. ``schedule`` comes from ``royalty_schedule``."""
    key = ["well_id", "production_month"]
    recent = F.col("production_month") >= cfg.recent_since
    prices = _benchmarks(market_prices, worth).where("_barrel is not null and _e3m3 is not null")
    months = (royalty_well_months(ngl).where(recent).join(prices, "production_month")
              .join(schedule.where(recent).select(*key, "oil_rate_pct", "gas_rate_pct"), key, "left"))
    liquids = X.liquids_boe(F.col("oil_m3"), F.col("condensate_m3"), cfg) * F.col("_barrel")
    gas = F.col("gas_e3m3") * F.col("_e3m3")

    def rate(c: str) -> Column:
        return F.coalesce(c, F.lit(worth.usual_royalty_pct))

    boe = X.total_boe(F.col("oil_m3"), F.col("condensate_m3"), F.col("gas_e3m3"), cfg)
    wells = months.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(liquids + gas).alias("revenue"),
        F.sum((liquids * rate("oil_rate_pct") + gas * rate("gas_rate_pct")) / 100).alias("royalty"),
        F.sum(boe).alias("boe"))
    revenue, royalty = X.z("revenue"), X.z("royalty")
    return gold.select("well_id", "netback_cad_per_boe").join(wells, "well_id", "left").select(
        "well_id", F.coalesce("n", F.lit(0)).alias("priced_months"), revenue.alias("revenue_cad"),
        royalty.alias("royalty_cad"), (100 * X.safe_div(royalty, revenue)).alias("royalty_pct"),
        (X.ratio(revenue - royalty, F.col("boe")) - cfg.opex_per_boe).alias("netback_cad_per_boe"),
        F.col("netback_cad_per_boe").alias("fixed_netback_cad_per_boe"))


def asset_package_values(gold: DataFrame, packages: DataFrame, fits: DataFrame, months: int = 240,
                         yearly_discount: float = 0.1, price_per_flowing_boe: float = 50000.0) -> DataFrame:
    """Discounted value of each package's wells, against what their flowing barrels usually cost.

    Production falls by the fitted decline each month; wells whose production rises stay level.
    Wells without a fit are counted, not valued. Wells outside any package share the NULL package.
    """
    def months_left(shrink: Column) -> Column:
        """Sum of exp(-shrink x k) over the months k = 1, 2, ..., as a geometric series."""
        return F.when(shrink == 0, F.lit(float(months))).otherwise(
            F.exp(-shrink) * F.expm1(-shrink * months) / F.expm1(-shrink))

    netback, rate, fitted = F.col("netback_cad_per_boe"), F.col("recent_boe_monthly"), F.col("_decline").isNotNull()
    decline = F.greatest("_decline", F.lit(0.0))
    pays = fitted & (netback > 0)
    wells = gold.join(packages.select("facility_id", "package_id"), "facility_id", "left").join(
        fits.select("well_id", F.col("decline_per_month").alias("_decline")), "well_id", "left")

    def total(rows: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0.0))

    g = wells.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("well_count"), F.count_if(fitted).alias("valued_wells"),
        total(fitted, F.col("recent_boe_per_day")).alias("boe_per_day"),
        total(pays, rate * months_left(decline)).alias("remaining_boe"),
        total(pays, rate * netback * months_left(decline + math.log1p(yearly_discount) / 12)).alias("value_cad"))
    g = g.withColumn("asking_cad", F.col("boe_per_day") * price_per_flowing_boe)
    return g.withColumn("value_ratio", X.safe_div(F.col("value_cad"), F.col("asking_cad")))


def _on_globe(sites: DataFrame, cell_km: float) -> DataFrame:
    """Adds each site's position in km from the earth's centre, and the cube of ``cell_km`` it is in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = sites.withColumns({c: EARTH_RADIUS_KM * v for c, v in at.items()})
    return placed.withColumns({f"i{c}": F.floor(F.col(c) / cell_km) for c in at})


def bolt_on_buyers(gold: DataFrame, facilities: DataFrame, within_km: float = 25.0) -> DataFrame:
    """For each pair of companies, the seller's screened wells near the buyer's own facilities.

    Wells and facilities at one place count as one site of their company. Each facility is sent to
    the cubes around it, which are as wide as the distance, so distant sites never meet and the pairs
    of near ones aren't moved.
    """
    placed = F.col("operator_baid").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = ["latitude", "longitude"]
    wells = gold.where(placed).groupBy(F.col("operator_baid").alias("seller_baid"), *place).agg(
        F.count(F.lit(1)).alias("wells"), F.sum("recent_boe_per_day").alias("boe"),
        F.sum("deal_score").alias("score"), F.count("deal_score").alias("scored"))
    own = facilities.where(placed).select(F.col("operator_baid").alias("buyer_baid"), *place).distinct()
    steps = F.explode(F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(step, "xyz")))
                                for step in ((a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)))))
    cubes = ["ix", "iy", "iz"]
    around = _on_globe(own, within_km).drop(*place).withColumn("step", steps).withColumns(
        {f"i{c}": F.col(f"i{c}") + F.col(f"step.{c}") for c in "xyz"}).alias("f")
    met = _on_globe(wells, within_km).alias("w").join(around, cubes).where("seller_baid != buyer_baid")
    chord = F.sqrt(sum(((F.col(f"w.{c}") - F.col(f"f.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
    near = met.withColumn("km", 2 * EARTH_RADIUS_KM * F.asin(chord / (2 * EARTH_RADIUS_KM))).where(
        F.col("km") <= within_km)
    # A place of wells is in one cube, so its facilities are counted where the join found them.
    sites = near.groupBy(*cubes, "buyer_baid", "seller_baid", *place).agg(
        F.min("km").alias("km"), *(F.first(c).alias(c) for c in ("wells", "boe", "score", "scored")))
    return sites.groupBy("buyer_baid", "seller_baid").agg(
        F.sum("wells").alias("near_wells"), F.sum("boe").alias("boe_per_day"),
        X.safe_div(F.sum("score"), F.sum("scored")).alias("avg_deal_score"),
        F.round(F.min("km"), 2).alias("nearest_km"))
