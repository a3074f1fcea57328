"""Royalty estimates: equivalent volumes, formula rates, drilling cost allowance, running
revenue at par prices and the flat-rate-until-payout schedule.

Monthly price tables hold one row per month and are broadcast. Running revenue is a
window per well over its (well, month) aggregate, so a window partition holds one row per
month of one well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens import config as C
from basinlens import functions as X
from basinlens.operators.cleaning import royalty_well_months
from basinlens.operators.production import mode_per_key

ROYALTY = C.RoyaltyConfig()


def oil_equivalent(oil: Column, cond: Column, pentane: Column, propane: Column, butane: Column,
                   eq: C.EquivalenceFactors = ROYALTY.equivalence) -> Column:
    return oil + cond + pentane + eq.propane_to_oil * propane + eq.butane_to_oil * butane


def gas_equivalent(gas: Column, ethane: Column, oil: Column, cond: Column, pentane: Column,
                   propane: Column, butane: Column,
                   eq: C.EquivalenceFactors = ROYALTY.equivalence) -> Column:
    """Gas + ethane (as reported) + weighted liquids."""
    return (gas + ethane + eq.liquids_to_gas * (oil + cond + pentane)
            + eq.propane_to_gas * propane + eq.butane_to_gas * butane)


def _vols(prefix: str = ""):
    return [F.col(prefix + c) for c in ("oil_m3", "condensate_m3", "pentane_m3", "propane_m3",
                                        "butane_m3")]


def oil_equivalent_volumes(monthly: DataFrame, eq: C.EquivalenceFactors = ROYALTY.equivalence
                           ) -> DataFrame:
    """Oil-equivalent royalty quantity per well-month; any NULL part gives NULL."""
    return monthly.select("well_id", "production_month",
                          oil_equivalent(*_vols(), eq=eq).alias("oil_equiv_m3e"))


def gas_equivalent_volumes(monthly: DataFrame, eq: C.EquivalenceFactors = ROYALTY.equivalence
                           ) -> DataFrame:
    """Gas-equivalent royalty quantity per well-month; any NULL part gives NULL."""
    oil, cond, pent, prop, but = _vols()
    q = gas_equivalent(F.col("gas_e3m3"), F.col("ethane_m3"), oil, cond, pent, prop, but, eq)
    return monthly.select("well_id", "production_month", q.alias("gas_equiv_e3m3e"))


def _priced(volumes: DataFrame, par_prices: DataFrame, price_col: str) -> DataFrame:
    prices = F.broadcast(par_prices.select(F.col("month").alias("production_month"),
                                           F.col(price_col).alias("price")))
    return volumes.join(prices, "production_month", "left")


def _rates(volumes: DataFrame, par_prices: DataFrame, qty: str, price_col: str,
           curve: C.RoyaltyCurve, out: str) -> DataFrame:
    df = _priced(volumes, par_prices, price_col)
    return df.select("well_id", "production_month", "price", F.col(qty).alias("quantity"),
                     X.royalty_rate(F.col("price"), F.col(qty), curve).alias(out))


def oil_royalty_rates(monthly: DataFrame, par_prices: DataFrame, cfg: C.RoyaltyConfig = ROYALTY
                      ) -> DataFrame:
    """Rate for oil, pentane and condensate from the oil par price and oil equivalent."""
    return _rates(oil_equivalent_volumes(monthly, cfg.equivalence), par_prices, "oil_equiv_m3e",
                  "oil_cad_m3", cfg.oil, "oil_rate_pct")


def gas_royalty_rates(monthly: DataFrame, par_prices: DataFrame, cfg: C.RoyaltyConfig = ROYALTY
                      ) -> DataFrame:
    """Rate for methane and ethane from the gas par price and gas equivalent."""
    return _rates(gas_equivalent_volumes(monthly, cfg.equivalence), par_prices,
                  "gas_equiv_e3m3e", "gas_cad_gj", cfg.gas, "gas_rate_pct")


def propane_royalty_rates(monthly: DataFrame, par_prices: DataFrame,
                          cfg: C.RoyaltyConfig = ROYALTY) -> DataFrame:
    """Rate for propane from the propane par price and oil equivalent."""
    return _rates(oil_equivalent_volumes(monthly, cfg.equivalence), par_prices, "oil_equiv_m3e",
                  "propane_cad_m3", cfg.propane, "propane_rate_pct")


def butane_royalty_rates(monthly: DataFrame, par_prices: DataFrame,
                         cfg: C.RoyaltyConfig = ROYALTY) -> DataFrame:
    """Rate for butane from the butane par price and oil equivalent."""
    return _rates(oil_equivalent_volumes(monthly, cfg.equivalence), par_prices, "oil_equiv_m3e",
                  "butane_cad_m3", cfg.butane, "butane_rate_pct")


def drilling_cost_allowance(completions: DataFrame, f: C.AllowanceFactors = ROYALTY.allowance
                            ) -> DataFrame:
    """C* and the multi-leg factor Y per completed well; NULL inputs give NULL values."""
    tvd_max, tvd_avg, tll, tmd, tppe, acci = (F.col(c) for c in
                                             ("tvd_max", "tvd_avg", "tll", "tmd", "tppe", "acci"))
    r = X.safe_div(tmd, tvd_avg)
    y = F.when(r < f.ratio_limit, F.lit(1.0)).when(
        r.isNotNull(), F.greatest(F.lit(f.y_floor), f.y_a - f.y_b * r))
    deep = F.when(tvd_max.isNotNull(), F.greatest(tvd_max - f.deep_from, F.lit(0.0)))
    c_star = acci * (f.per_metre * (tvd_max - f.depth_offset) + f.deep_per_metre * deep
                     + f.per_lateral_metre * y * tll + f.per_proppant * tvd_avg * tppe)
    return completions.select("well_id", y.alias("y_factor"), c_star.alias("c_star"))


def _revenues(months: DataFrame, par_prices: DataFrame) -> DataFrame:
    """Per royalty well-month: revenue by product group at the month's par prices; a month
    without a price row earns 0."""
    prices = F.broadcast(par_prices.select(F.col("month").alias("production_month"),
                                           "oil_cad_m3", "propane_cad_m3", "butane_cad_m3",
                                           "gas_cad_gj"))
    df = months.join(prices, "production_month", "left")
    oil_group = F.col("oil_m3") + F.col("condensate_m3") + F.col("pentane_m3")
    return df.withColumns({
        "_rev_oil": X.z(oil_group * F.col("oil_cad_m3")),
        "_rev_propane": X.z(F.col("propane_m3") * F.col("propane_cad_m3")),
        "_rev_butane": X.z(F.col("butane_m3") * F.col("butane_cad_m3")),
        "_rev_gas": X.z(F.col("energy_gj") * F.col("gas_cad_gj")),
    }).withColumn("month_revenue", F.col("_rev_oil") + F.col("_rev_propane")
                  + F.col("_rev_butane") + F.col("_rev_gas"))


def cumulative_revenue(ngl: DataFrame, par_prices: DataFrame, opening_balance: float = 0.0,
                       keep_detail: bool = False) -> DataFrame:
    """Running par-price revenue per well through each month, plus an opening balance."""
    df = _revenues(royalty_well_months(ngl), par_prices)
    w = Window.partitionBy("well_id").orderBy("production_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({
        "cumulative_revenue": F.lit(opening_balance) + F.sum("month_revenue").over(running),
        "revenue_before": F.lit(opening_balance) + X.z(F.sum("month_revenue").over(before)),
    })
    if keep_detail:
        return df
    return df.select("well_id", "production_month", "month_revenue", "cumulative_revenue")


def royalty_schedule(ngl: DataFrame, par_prices: DataFrame, completions: DataFrame,
                     cfg: C.RoyaltyConfig = ROYALTY, keep_detail: bool = False) -> DataFrame:
    """Flat rate until revenue through the previous month exceeds C*, then formula rates."""
    allowance = drilling_cost_allowance(
        completions.filter(F.col("spud_date") >= F.lit(cfg.regime_start).cast("date")),
        cfg.allowance).filter(F.col("c_star").isNotNull())
    rev = cumulative_revenue(ngl, par_prices, cfg.opening_balance, keep_detail=True)
    df = rev.join(allowance.select("well_id", "c_star"), "well_id")
    oil, cond, pent, prop, but = _vols()
    q_oil = oil_equivalent(oil, cond, pent, prop, but, cfg.equivalence)
    q_gas = gas_equivalent(F.col("gas_e3m3"), F.col("ethane_m3"), oil, cond, pent, prop, but,
                           cfg.equivalence)
    payout = F.col("revenue_before") > F.col("c_star")
    flat = F.lit(cfg.flat_rate)

    def rate(price: str, q: Column, curve: C.RoyaltyCurve) -> Column:
        return F.when(payout, X.royalty_rate(F.col(price), q, curve)).otherwise(flat)

    df = df.withColumns({
        "payout": payout,
        "oil_rate_pct": rate("oil_cad_m3", q_oil, cfg.oil),
        "gas_rate_pct": rate("gas_cad_gj", q_gas, cfg.gas),
        "propane_rate_pct": rate("propane_cad_m3", q_oil, cfg.propane),
        "butane_rate_pct": rate("butane_cad_m3", q_oil, cfg.butane),
    })
    cols = ["well_id", "production_month", "revenue_before", "c_star", "payout", "oil_rate_pct",
            "gas_rate_pct", "propane_rate_pct", "butane_rate_pct"]
    if keep_detail:
        cols += ["_rev_oil", "_rev_propane", "_rev_butane", "_rev_gas", "month_revenue"]
    return df.select(*cols)


def _royalty_rows(ngl: DataFrame, par_prices: DataFrame, completions: DataFrame,
                  cfg: C.RoyaltyConfig) -> DataFrame:
    sched = royalty_schedule(ngl, par_prices, completions, cfg, keep_detail=True)
    rates = ["oil_rate_pct", "gas_rate_pct", "propane_rate_pct", "butane_rate_pct"]
    sched = sched.filter(F.col(rates[0]).isNotNull() & F.col(rates[1]).isNotNull()
                         & F.col(rates[2]).isNotNull() & F.col(rates[3]).isNotNull())
    royalty = (F.col("_rev_oil") * F.col("oil_rate_pct") / 100
               + F.col("_rev_propane") * F.col("propane_rate_pct") / 100
               + F.col("_rev_butane") * F.col("butane_rate_pct") / 100
               + F.col("_rev_gas") * F.col("gas_rate_pct") / 100)
    return sched.withColumn("royalty", royalty)


def _grouped(rows: DataFrame, key: str) -> DataFrame:
    g = rows.groupBy(key, "production_month").agg(
        F.countDistinct("well_id").alias("well_count"),
        F.sum("month_revenue").alias("revenue_cad"), F.sum("royalty").alias("royalty_cad"))
    return g.withColumn("effective_rate_pct",
                        X.safe_div(100 * F.col("royalty_cad"), F.col("revenue_cad")))


def royalty_by_operator_month(ngl: DataFrame, par_prices: DataFrame, completions: DataFrame,
                              cfg: C.RoyaltyConfig = ROYALTY) -> DataFrame:
    """Par-price revenue and royalty per company and month; a NULL company is one group."""
    rows = _royalty_rows(ngl, par_prices, completions, cfg)
    lines = ngl.filter(F.col("WellID").isNotNull()).dropDuplicates().select(
        F.col("WellID").alias("well_id"), F.col("ProductionMonth").alias("production_month"),
        "OperatorBAID")
    company = mode_per_key(lines, ["well_id", "production_month"], "OperatorBAID", "operator_baid")
    return _grouped(rows.join(company, ["well_id", "production_month"], "left"), "operator_baid")


def royalty_by_facility_month(ngl: DataFrame, par_prices: DataFrame, completions: DataFrame,
                              cfg: C.RoyaltyConfig = ROYALTY) -> DataFrame:
    """Par-price revenue and royalty per reporting facility and month."""
    rows = _royalty_rows(ngl, par_prices, completions, cfg)
    lines = ngl.filter(F.col("WellID").isNotNull()).dropDuplicates().select(
        F.col("WellID").alias("well_id"), F.col("ProductionMonth").alias("production_month"),
        "ReportingFacilityID")
    fac = mode_per_key(lines, ["well_id", "production_month"], "ReportingFacilityID", "facility_id")
    return _grouped(rows.join(fac, ["well_id", "production_month"], "left"), "facility_id")
