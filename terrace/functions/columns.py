"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.schema import (
    BUILD_STATUS_LABELS,
    LONDON_COUNTY,
    PPD_CATEGORY_LABELS,
    PRICE_BANDS,
    PROPERTY_TYPE_LABELS,
    TENURE_LABELS,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code, labels: dict[str, str]) -> Column:
    """Map each code to its label; any other value, in any case, gives NULL."""
    code = _col(code)
    out = None
    for key, label in labels.items():
        out = F.when(code == F.lit(key), F.lit(label)) if out is None else out.when(code == F.lit(key), F.lit(label))
    return out


def decode_property_type(code) -> Column:
    return decode(code, PROPERTY_TYPE_LABELS)


def decode_build_status(old_new) -> Column:
    return decode(old_new, BUILD_STATUS_LABELS)


def decode_tenure(duration) -> Column:
    return decode(duration, TENURE_LABELS)


def decode_ppd_category(code) -> Column:
    return decode(code, PPD_CATEGORY_LABELS)


def parse_sale_date(text) -> Column:
    """The first 10 characters read as a date; an unreadable date fails the job."""
    return F.substring(_col(text), 1, 10).cast("date")


def blank_to_null(c) -> Column:
    """Exactly '' becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def price_band(price) -> Column:
    """Price band label; lower bounds inclusive, a NULL price lands in the top band."""
    price = _col(price)
    out = None
    for label, _low, high in PRICE_BANDS:
        if high is None:
            return out.otherwise(F.lit(label))
        cond = price < F.lit(high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def band_bounds_hold(band, price) -> Column:
    """True when ``price`` lies inside the bounds of its ``band`` label."""
    band, price = _col(band), _col(price)
    out = None
    for label, low, high in PRICE_BANDS:
        ok = price >= F.lit(low)
        if high is not None:
            ok = ok & (price < F.lit(high))
        out = F.when(band == F.lit(label), ok) if out is None else out.when(band == F.lit(label), ok)
    return out


def is_london(county) -> Column:
    return _col(county) == F.lit(LONDON_COUNTY)


def postcode_sector(postcode) -> Column:
    """Trimmed postcode without its last two characters; NULL unless longer than 2."""
    t = F.trim(_col(postcode))
    return F.when(F.length(t) > 2, F.substring(t, F.lit(1), F.length(t) - F.lit(2)))


def has_postcode(postcode) -> Column:
    """True when the trimmed postcode has more than 2 characters; never NULL."""
    p = _col(postcode)
    return F.coalesce(F.length(F.trim(p)) > 2, F.lit(False))


def postcode_district(postcode) -> Column:
    """The first three characters of the raw postcode, untrimmed."""
    return F.substring(_col(postcode), 1, 3)


def postcode_missing_reason(postcode) -> Column:
    """'null', 'empty_string' (nothing but white space) or 'too_short' (untrimmed length at most 2), else NULL."""
    p = _col(postcode)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(~p.rlike(r"\S"), F.lit("empty_string"))
        .when(F.length(p) <= 2, F.lit("too_short"))
    )


def postcode_key(postcode) -> Column:
    """Postcode upper-cased with all white space removed, for matching."""
    return F.upper(F.regexp_replace(_col(postcode), r"\s+", ""))


def lower_median(c) -> Column:
    """Lower median: the smallest value with at least half the non-NULL values at or below it."""
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("lower_median takes a column name; project the expression first")
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)").cast("long")


def lower_quantile(name: str, q: float) -> Column:
    """Discrete quantile: the smallest value with at least a share ``q`` of the non-NULL values at or below it."""
    if not 0.0 < q <= 1.0:
        raise ValueError("q must be in (0, 1]")
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{name}`)").cast("long")


def round_half_away(x, places: int = 0) -> Column:
    """Round half away from zero; scaling first keeps ties stable across engines."""
    x = _col(x)
    if places == 0:
        return F.round(x, 0)
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def percent_change(new, base, places: int | None = None) -> Column:
    """(new - base) / base * 100; NULL when the base is NULL or 0."""
    pct = F.try_divide(_col(new) - _col(base), _col(base)) * F.lit(100.0)
    return pct if places is None else round_half_away(pct, places)


def absolute_premium(new, base) -> Column:
    """Difference of two prices in whole pounds, half away from zero."""
    return round_half_away(_col(new) - _col(base), 0)


def percent_premium(new, base) -> Column:
    """Premium of ``new`` over ``base`` in percent, to two places; NULL on a zero base."""
    return percent_change(new, base, 2)


def median_price(price: str, approx: bool = False, accuracy: int = 10000) -> Column:
    """Median price of a group: the exact lower median, or Spark's quantile sketch when ``approx``."""
    if approx:
        return F.percentile_approx(price, 0.5, accuracy).cast("long")
    return lower_median(price)
