"""Collapsing repeated loads and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables where rows equal in key are exact copies.

    A hash aggregate on the key: partial aggregation runs before the
    shuffle, and the key (a unique id) spreads evenly whatever the skew of
    the other columns.
    """
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each key, the row whose order column is largest.

    max_by keeps one struct per key in the aggregation buffer, so no group
    is ever collected whole; a hot key costs one buffer per map task.
    """
    cols = [c for c in df.columns]
    winner = F.max_by(F.struct(*cols), F.col(order)).alias("_w")
    return df.groupBy(key).agg(winner).select("_w.*")
