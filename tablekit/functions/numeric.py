"""Exact decimal arithmetic.

Spark's avg() of a decimal keeps 4 extra places, and rounding that result
again to 2 places can round twice. A mean here is sum / count at Spark's
widest scale (20 places), which rounds to 2 places exactly for any count
below 10**17. Factors are Decimal literals: a Python float would turn the
whole product into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def money(precision: int, scale: int = 2) -> T.DecimalType:
    """A decimal type for amounts, two places by default."""
    return T.DecimalType(precision, scale)


def exact_mean(col: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values; NULL if there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c) / F.count(c).cast(T.DecimalType(20, 0))


def rounded(col: Column, places: int, dtype: T.DataType) -> Column:
    """Round half away from zero, then cast to the declared type."""
    return F.round(col, places).cast(dtype)


def cents_per(total: Column, count: Column) -> Column:
    """total (two places) / count, rounded once to whole cents, half away from zero; NULL where count is 0.

    A decimal division keeps only six places here, and rounding its result
    again could round twice. So the remainder of the whole cents decides."""
    cents = (total.cast(T.DecimalType(38, 2)) * 100).cast(T.DecimalType(38, 0))
    n = F.nullif(count.cast(T.DecimalType(20, 0)), F.lit(0).cast(T.DecimalType(20, 0)))
    rest = cents % n
    whole = ((cents - rest) / n).cast(T.DecimalType(36, 0))
    up = F.when(F.abs(rest) * 2 >= n, F.signum(rest).cast(T.DecimalType(1, 0))).otherwise(F.lit(0).cast(T.DecimalType(1, 0)))
    return ((whole + up) * F.lit(Decimal("0.01"))).cast(T.DecimalType(38, 2))


def scaled(col: Column | str, factor: str, dtype: T.DecimalType) -> Column:
    """col times an exact decimal factor, rounded to dtype's scale."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(Decimal(factor)), dtype.scale).cast(dtype)
