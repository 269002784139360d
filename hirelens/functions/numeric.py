"""Numeric helpers: exact rounded percentages, buckets and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MI = 3961.0     # radius used for great-circle miles
KM_PER_MILE = 1.60934        # miles to kilometres


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * n / d rounded half up to 2 decimals, computed on integers.

    With x = 20000 * n + d and y = 2 * d, ``x div y`` is the percentage in
    hundredths.  ``(x - pmod(x, y)) / y`` is an exact integer quotient, so
    no rounding error creeps in however large the counts are.  NULL when d
    is 0 or NULL.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    x = n * 20000 + d
    y = d * 2
    hundredths = (x - F.pmod(x, y)) / y
    return F.when(d != 0, hundredths / F.lit(100.0))


def width_bucket(col: Column | str, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket 1..n over [lo, hi); 0 below lo, n + 1 from hi up."""
    x = _c(col)
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(x < F.lit(lo), F.lit(0))
            .when(x >= F.lit(hi), F.lit(n + 1))
            .otherwise((F.floor((x - F.lit(lo)) * F.lit(n) / F.lit(hi - lo)) + 1).cast("int")))


def haversine_miles(lat1: Column | str, lon1: Column | str,
                    lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in miles; angles are degrees."""
    la1, lo1, la2, lo2 = (F.radians(_c(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
