"""Bulk table changes that return the rows they affect.

Nothing changes in place. Each operator takes the current table and
returns the new table together with the affected rows; the caller
publishes the new table as a new version. A row is hit only where its
predicate is true on the old row: NULL spares it, as in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def hit(predicate: Column) -> Column:
    """True only where predicate is true; NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


@dataclass
class Change:
    """The table after a change and the rows the change touched."""

    table: DataFrame
    affected: DataFrame


def update_where(df: DataFrame, predicate: Column | None, assignments: dict[str, Column],
                 returning: list[Column] | None = None) -> Change:
    """SET col = expr for rows where predicate holds (every row if None).

    All expressions read the old row, like one SQL UPDATE setting several
    columns: withColumns evaluates them together, never one after another.
    Each value is cast to its column's type, as an assignment does.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True) if predicate is None else hit(predicate)
    new_cols = {c: F.when(cond, e.cast(types[c]) if c in types else e).otherwise(
        F.col(c) if c in types else F.lit(None)) for c, e in assignments.items()}
    table = df.withColumns(new_cols)
    affected = df.where(cond)
    if returning is not None:
        affected = affected.select(*returning)
    return Change(table, affected)


def delete_where(df: DataFrame, predicate: Column) -> Change:
    """DELETE ... WHERE predicate RETURNING *: kept rows and deleted rows."""
    cond = hit(predicate)
    return Change(df.where(~cond), df.where(cond))


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Shape rows to a table's schema: present columns are cast, absent ones
    take their default (or NULL). An explicit NULL in a present column stays
    NULL; defaults fill by absence, never by value."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_rows(table: DataFrame, batch: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """INSERT INTO table (batch columns): the table with the batch appended."""
    return table.unionByName(conform(batch, table.schema, defaults))


def assign_serial(batch: DataFrame, order: str, key: str, start_after: Column | int | DataFrame,
                  partitions: int | None = None) -> DataFrame:
    """Number the batch start_after+1, +2, ... in the order of a unique column.

    A global row_number would pull the batch into one task. Instead the
    batch is range-partitioned and sorted on the order column, each
    partition counts its rows (one small row per partition), and every row
    gets its partition's offset plus its position inside the partition,
    which monotonically_increasing_id carries in its lower 33 bits. The
    ranged batch is checkpointed, so the numbering is computed once and a
    lost executor cannot renumber rows. start_after may be a one-row
    DataFrame (such as the largest existing key); it is broadcast into the
    numbering instead of being collected first.
    """
    spark = batch.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (batch.repartitionByRange(n, F.col(order))
              .sortWithinPartitions(order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_pid").count().collect()  # one row per partition
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    # One row per partition: a proven bound, so the table is broadcast.
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    numbered = ranged.join(F.broadcast(table), "_pid")
    if isinstance(start_after, DataFrame):
        first = start_after.columns[0]
        numbered = numbered.crossJoin(F.broadcast(start_after.select(F.col(first).alias("_start"))))
        base = F.col("_start")
    else:
        base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (numbered.withColumn(key, (base + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_off", "_start"))


def archive_rows(table: DataFrame, predicate: Column,
                 archive: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move rows where predicate holds into an archive with the same columns.

    Returns (remaining table, new archive, moved rows). A missing archive
    starts empty with the table's columns.
    """
    split = delete_where(table, predicate)
    base = archive if archive is not None else table.limit(0)
    return split.table, base.unionByName(split.affected), split.affected
