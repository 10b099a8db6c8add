"""Join helpers that SQL spells with keywords Spark's DataFrame API lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Column names both sides have, in the left side's order."""
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names]


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """a NATURAL JOIN b: equi-join on every shared column name, each shared
    column appearing once (as with USING). Without shared columns it is a
    cross join, as in SQL."""
    keys = shared_columns(left, right)
    if not keys:
        return left.crossJoin(right)
    return left.join(right, keys, how)
