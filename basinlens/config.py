"""Constants of the screener, the documented unit conversions and the royalty framework.

Every value lives in a frozen dataclass so that a job can be rerun with different
assumptions without touching its code. The defaults are the published figures.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScreenerConfig:
    """Assumptions of the acquisition screener (gold table)."""

    # First month of the "recent" window and the month that ends the "early" window.
    recent_since: str = "2025-07"
    early_before: str = "2024-07"
    # Screener unit factors: barrels per m3, BOE per e3m3 of gas, days per month.
    bbl_per_m3: float = 6.293
    boe_per_e3m3: float = 5.886
    days_per_month: float = 30.4
    # Netback: oil price CAD/bbl, gas price CAD/e3m3, share kept after royalty, cost CAD/BOE.
    oil_price: float = 75.0
    gas_price: float = 87.5
    kept_share: float = 0.85
    opex_per_boe: float = 12.0
    # Score weights: liquids rank, seller motivation, rate rank, netback rank.
    weights: tuple[float, float, float, float] = (35.0, 25.0, 20.0, 20.0)
    # A trend below this counts as declining.
    declining_below: float = -0.1
    min_recent_months: int = 3


@dataclass(frozen=True)
class BenchmarkConfig:
    """Valuing production at the months' benchmark prices."""

    # Energy in 1,000 m3 of gas, and the royalty where no rate is known.
    gj_per_e3m3: float = 35.0
    usual_royalty_pct: float = 15.0


@dataclass(frozen=True)
class DocumentedUnits:
    """Unit conversions as documented for field reporting (not the screener's)."""

    bbl_per_m3: float = 6.2898
    mcf_per_e3m3: float = 35.3147
    days_per_month: float = 30.44
    # Gas BOE = e3m3 x 6.2898 / 5.6146, about 1.12 BOE per e3m3, kept as documented.
    gas_boe_divisor: float = 5.6146


@dataclass(frozen=True)
class RoyaltyCurve:
    """One product's price-and-quantity royalty curve; rates are percentages."""

    base: float
    # (break, slope, intercept) in ascending order of break.
    tiers: tuple[tuple[float, float, float], ...]
    threshold: float
    k: float
    cap: float
    floor: float = 5.0


# Royalty curves per product: base rate, price tiers, quantity threshold and factor, cap.
OIL_CURVE = RoyaltyCurve(
    base=10.0,
    tiers=((251.70, 0.00071, 0.10), (409.02, 0.00039, 0.21170), (723.64, 0.00020, 0.33440)),
    threshold=194.0, k=0.001350, cap=40.0)
GAS_CURVE = RoyaltyCurve(
    base=5.0,
    tiers=((2.40, 0.06, 0.05), (3.00, 0.0425, 0.086), (6.75, 0.0225, 0.24538)),
    threshold=345.5, k=0.0004937, cap=36.0)
PROPANE_CURVE = RoyaltyCurve(
    base=10.0,
    tiers=((88.10, 0.00202, 0.10), (143.16, 0.00111, 0.21122), (253.28, 0.00059, 0.33347)),
    threshold=194.0, k=0.001350, cap=36.0)
BUTANE_CURVE = RoyaltyCurve(
    base=10.0,
    tiers=((176.19, 0.00101, 0.10), (286.31, 0.00055, 0.21122), (506.55, 0.00031, 0.33235)),
    threshold=194.0, k=0.001350, cap=36.0)


@dataclass(frozen=True)
class EquivalenceFactors:
    """Royalty quantity factors: propane and butane to oil, and liquids to gas."""

    propane_to_oil: float = 0.6817
    butane_to_oil: float = 0.7908
    liquids_to_gas: float = 5.6146
    propane_to_gas: float = 0.003829
    butane_to_gas: float = 0.004441


@dataclass(frozen=True)
class AllowanceFactors:
    """Drilling cost allowance C* coefficients."""

    per_metre: float = 1170.0
    depth_offset: float = 249.0
    deep_per_metre: float = 3120.0
    deep_from: float = 2000.0
    per_lateral_metre: float = 800.0
    per_proppant: float = 0.6
    # Multi-leg factor: 1 below the ratio, else max(floor, a - b x ratio).
    ratio_limit: float = 10.0
    y_floor: float = 0.24
    y_a: float = 1.39
    y_b: float = 0.04


@dataclass(frozen=True)
class RoyaltyConfig:
    """Settings of the royalty schedule."""

    flat_rate: float = 5.0
    regime_start: str = "2017-01-01"
    opening_balance: float = 0.0
    oil: RoyaltyCurve = OIL_CURVE
    gas: RoyaltyCurve = GAS_CURVE
    propane: RoyaltyCurve = PROPANE_CURVE
    butane: RoyaltyCurve = BUTANE_CURVE
    equivalence: EquivalenceFactors = field(default_factory=EquivalenceFactors)
    allowance: AllowanceFactors = field(default_factory=AllowanceFactors)


# Facility type codes and their display names; any other code is "Other".
FACILITY_TYPES = {"BT": "Battery", "GP": "Gas Plant", "GS": "Gas Gathering System",
                  "IF": "Injection Facility"}

# Activity codes and their names.
ACTIVITY_NAMES = {"PROD": "Production", "DISP": "Disposition (sent out)", "REC": "Received",
                  "FUEL": "Fuel gas consumed", "VENT": "Vented gas", "INJ": "Injection",
                  "FLARE": "Flared gas"}

# Product classes by substring of the product code, first match wins, in this order.
PRODUCT_CLASS_RULES = (
    (("OIL", "CRD"), "Crude oil"),
    (("GAS",), "Natural gas"),
    (("CND", "COND"), "Condensate"),
    (("WTR", "WATER"), "Produced water"),
)
OTHER_PRODUCT = "Other"

# Longitude of each survey meridian 1 to 6, degrees west.
MERIDIAN_LONGITUDES = (97.458, 102.0, 106.0, 110.0, 114.0, 118.0)
# Degrees of latitude per township (and of longitude per range at the equator).
DEGREES_PER_TOWNSHIP = 0.0873
BASE_LATITUDE = 49.0

# Regions, first match: (minimum latitude, west-of longitude, western name, eastern name).
REGION_RULES = (
    (55.0, -115.0, "Peace Country", "Athabasca"),
    (52.0, -114.0, "West-Central", "Central"),
    (None, -113.5, "Foothills", "Southeast"),
)

# Company size buckets by well count: (upper bound, label); NULL counts fall to the last label.
SIZE_BUCKETS = ((30, "Micro (<30)"), (100, "Small (30-99)"), (500, "Mid (100-499)"))
LARGEST_BUCKET = "Large (500+)"

# Seller motivation by size: (upper bound, if declining, otherwise); then the fallback pair.
MOTIVATION = ((30, 1.00, 0.65), (100, 0.55, 0.35))
MOTIVATION_FALLBACK = (0.20, 0.05)

# Score colour bands: (floor, red, green, blue, alpha); NULL or NaN scores get NO_SCORE_COLOUR.
SCORE_BANDS = ((85, 22, 163, 74, 220), (70, 132, 204, 22, 210), (55, 234, 179, 8, 200),
               (40, 249, 115, 22, 190), (0, 239, 68, 68, 180))
NO_SCORE_COLOUR = (156, 163, 175, 140)

VALID_ACTIVITIES = tuple(ACTIVITY_NAMES)
