"""Column expressions shared by the jobs.

Everything here returns a native Spark ``Column`` so that it stays inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from basinlens import config as C

# A decimal number: optional sign, digits with an optional fraction, surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A production month written YYYY-MM with a month 01 to 12.
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# A survey part: digits with surrounding white space.
INTEGER_TEXT = r"^\s*[0-9]+\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c: str | Column) -> Column:
    """Text measure to double: a decimal number after trimming, else NULL ('' and junk too)."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def z(c: str | Column) -> Column:
    """NULL read as zero."""
    return F.coalesce(col(c), F.lit(0.0))


def ratio(a: Column, b: Column) -> Column:
    """a / b when b > 0, otherwise NULL (never an error or infinity)."""
    return F.when(b > 0, a / b)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is NULL or zero."""
    return F.when(b != 0, a / b)


def is_month(c: str | Column) -> Column:
    """True when the text is a YYYY-MM month; NULL text gives False."""
    return F.coalesce(col(c).rlike(MONTH_TEXT), F.lit(False))


def month_index(c: str | Column) -> Column:
    """Months since year 0 of a YYYY-MM text: consecutive calendar months differ by one."""
    c = col(c)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def month_from_index(i: Column) -> Column:
    """Inverse of month_index."""
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def any_contains(c: Column, needles: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [c.contains(n) for n in needles])


def product_class(c: str | Column) -> Column:
    """Product class by case-sensitive substring of the stored code, first match wins."""
    c = col(c)
    expr = None
    for needles, name in C.PRODUCT_CLASS_RULES:
        cond = any_contains(c, needles)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(C.OTHER_PRODUCT)


def lookup(c: str | Column, mapping: dict[str, str]) -> Column:
    """Exact-match code lookup; an unknown code gives NULL."""
    c = col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr


def activity_name(c: str | Column) -> Column:
    return lookup(c, C.ACTIVITY_NAMES)


def facility_type_name(c: str | Column) -> Column:
    return F.coalesce(lookup(c, C.FACILITY_TYPES), F.lit("Other"))


def liquids_boe(oil: Column, cond: Column, cfg: C.ScreenerConfig) -> Column:
    """Screener liquids in BOE: (oil + condensate) x bbl per m3, NULLs as zero."""
    return (z(oil) + z(cond)) * cfg.bbl_per_m3


def total_boe(oil: Column, cond: Column, gas: Column, cfg: C.ScreenerConfig) -> Column:
    """Screener BOE: liquids plus gas x BOE per e3m3, NULLs as zero."""
    return (z(oil) + z(cond)) * cfg.bbl_per_m3 + z(gas) * cfg.boe_per_e3m3


def size_bucket(count: Column) -> Column:
    """Company size by well count; a NULL count falls to the largest bucket."""
    expr = None
    for bound, label in C.SIZE_BUCKETS:
        expr = F.when(count < bound, label) if expr is None else expr.when(count < bound, label)
    return expr.otherwise(C.LARGEST_BUCKET)


def seller_motivation(count: Column, trend: Column, declining_below: float) -> Column:
    """Motivation to sell: small and declining companies score highest."""
    declining = trend < declining_below
    expr = None
    for bound, if_declining, otherwise in C.MOTIVATION:
        small = count < bound
        step = [(small & declining, if_declining), (small, otherwise)]
        for cond, v in step:
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if_declining, otherwise = C.MOTIVATION_FALLBACK
    return expr.when(declining, F.lit(if_declining)).otherwise(F.lit(otherwise))


def royalty_rate(price: Column, quantity: Column, curve: C.RoyaltyCurve) -> Column:
    """Formula royalty rate in percent: clamp(price part + quantity part, floor, cap).

    A NULL price or quantity gives NULL rather than the cap.
    """
    (b0, _, _) = curve.tiers[0]
    rp = F.when(price <= b0, F.lit(curve.base))
    for i, (b, slope, intercept) in enumerate(curve.tiers):
        tier = ((price - b) * slope + intercept) * 100.0
        if i + 1 < len(curve.tiers):
            rp = rp.when(price <= curve.tiers[i + 1][0], tier)
        else:
            rp = rp.otherwise(tier)
    rq = F.when(quantity < curve.threshold,
                (quantity - curve.threshold) * curve.k * 100.0).otherwise(F.lit(0.0))
    rate = F.least(F.lit(curve.cap), F.greatest(F.lit(curve.floor), rp + rq))
    return F.when(price.isNotNull() & quantity.isNotNull(), rate)


def survey_int(c: str | Column) -> Column:
    """A survey part read as an integer after trimming; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("long"))


def _snake(k: Column, width: int) -> tuple[Column, Column]:
    """Row and westward column of cell k in a snaking grid numbered from the south-east."""
    row = F.floor((k - 1) / width)
    raw = (k - 1) % width
    col_ = F.when(row % 2 == 1, width - 1 - raw).otherwise(raw)
    return row, col_


def dls_coordinates(lsd: Column, section: Column, township: Column, range_: Column,
                    meridian: Column) -> tuple[Column, Column]:
    """Approximate latitude and longitude of a survey location, rounded to 5 places.

    Invalid or missing parts give NULL for both coordinates.
    """
    l, s, t, r, m = (survey_int(c) for c in (lsd, section, township, range_, meridian))
    valid = (l.between(1, 16) & s.between(1, 36) & t.between(1, 126) & r.between(1, 34)
             & m.between(1, 6))
    sec_row, sec_col = _snake(s, 6)
    lsd_row, lsd_col = _snake(l, 4)
    north = t - 1 + (sec_row + (lsd_row + 0.5) / 4) / 6
    west = r - 1 + (sec_col + (lsd_col + 0.5) / 4) / 6
    lat = C.BASE_LATITUDE + C.DEGREES_PER_TOWNSHIP * north
    meridian_lon = lookup_number(m, C.MERIDIAN_LONGITUDES)
    lon = -(meridian_lon + C.DEGREES_PER_TOWNSHIP * west / F.cos(F.radians(lat)))
    valid = F.coalesce(valid, F.lit(False))
    return F.when(valid, F.round(lat, 5)), F.when(valid, F.round(lon, 5))


def lookup_number(i: Column, values: tuple[float, ...]) -> Column:
    """values[i - 1] for i in 1..len(values)."""
    expr = None
    for n, v in enumerate(values, start=1):
        expr = F.when(i == n, F.lit(v)) if expr is None else expr.when(i == n, F.lit(v))
    return expr


def region(lat: Column, lon: Column) -> Column:
    """Region by ordered latitude bands split at a longitude; NULL without coordinates."""
    expr = None
    for min_lat, west_of, west_name, east_name in C.REGION_RULES:
        name = F.when(lon < west_of, west_name).otherwise(east_name)
        if min_lat is None:
            expr = expr.otherwise(name)
        else:
            cond = lat >= min_lat
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(lat.isNotNull() & lon.isNotNull(), expr)


def score_band(score: Column) -> tuple[Column, Column, Column, Column, Column]:
    """Band floor and RGBA of a deal score; NULL and NaN are tested first."""
    missing = score.isNull() | F.isnan(score)
    *upper, lowest = C.SCORE_BANDS
    floor = None
    channels: list[Column | None] = [None, None, None, None]
    for band in upper:
        cond = score >= band[0]
        floor = F.when(cond, F.lit(band[0])) if floor is None else floor.when(cond, F.lit(band[0]))
        for i in range(4):
            v = F.lit(band[i + 1])
            channels[i] = F.when(cond, v) if channels[i] is None else channels[i].when(cond, v)
    floor = floor.otherwise(F.lit(lowest[0]))
    channels = [ch.otherwise(F.lit(lowest[i + 1])) for i, ch in enumerate(channels)]
    out_floor = F.when(~missing, floor).cast("int")
    out = [F.when(missing, F.lit(C.NO_SCORE_COLOUR[i])).otherwise(channels[i]).cast("int")
           for i in range(4)]
    return out_floor, out[0], out[1], out[2], out[3]


def _half_up_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, for whole-number num and positive den."""
    q = F.floor((2 * F.abs(num) + den) / (2 * den))
    return F.when(num < 0, -q).otherwise(q)


def tenths_mean(c: str | Column, digits: int = 1) -> Column:
    """Mean of one-decimal values rounded to ``digits`` (0 or 1), computed exactly in whole
    tenths so that neither summation order nor binary fractions move a tie."""
    c = col(c)
    tenths = F.sum(F.round(c * 10).cast("long"))
    n = F.count(c)
    if digits == 1:
        return F.when(n > 0, _half_up_quotient(tenths, n) / 10.0)
    return F.when(n > 0, _half_up_quotient(tenths, n * 10).cast("double"))


def tenths_sum(c: str | Column) -> Column:
    """Sum of one-decimal values rounded to a whole number, computed exactly in tenths."""
    tenths = F.sum(F.round(col(c) * 10).cast("long"))
    return _half_up_quotient(tenths, F.lit(10)).cast("double")


def exact_sum(c: Column) -> Column:
    """Sum of a double column as a double, the same in whatever order rows are added up."""
    return F.sum(c.cast("decimal(28,6)")).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of a double column, the same in whatever order rows are added up."""
    number = c.cast("decimal(28,6)")
    return F.sum(number).cast("double") / F.nullif(F.count(number), F.lit(0))
