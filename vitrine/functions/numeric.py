"""Numeric enrichment expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the mile-to-kilometre factor used by the distance rule.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def safe_add(*cols: str | Column) -> Column:
    """Sum treating NULL as 0; all NULL gives 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_c(c), F.lit(0))
    return total


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """True division, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def width_bucket(value: str | Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below ``min_value``, ``num_buckets + 1`` at or above ``max_value``."""
    return F.width_bucket(_c(value), F.lit(min_value), F.lit(max_value), F.lit(num_buckets)).cast("int")


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles; ``unit`` is ``mi`` or ``km``."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    half = F.sqrt(a)
    # Rounding can lift opposite points above 1; least() would also turn a missing coordinate into 1.
    dist = 2 * EARTH_RADIUS_MILES * F.asin(F.when(half > 1, 1.0).otherwise(half))
    return dist * KM_PER_MILE if unit == "km" else dist


def log_natural(c: str | Column) -> Column:
    """Natural log with 0, negative and NULL mapped to 0."""
    x = _c(c).cast("double")
    return F.when(x > 0, F.ln(x)).otherwise(F.lit(0.0))
