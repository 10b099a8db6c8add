"""Running sums without sorting any group in one task.

SUM(x) OVER (PARTITION BY g ORDER BY ...) puts each group into one task. Here
the rows are range-partitioned by group and order, so a large group spreads
over many partitions. Each partition sums up its own rows and adds what the
same group holds in earlier partitions (a table of at most partitions + groups rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.session import ensure_checkpoint_dir


def sum_before(df: DataFrame, group: str, order: list[Column], amount: str, name: str) -> DataFrame:
    """df with column name = the sum of amount over the group's rows that come earlier in order (0 for the first).

    order must tell the rows of a group apart. NULL amounts count as 0; NULL groups form one group."""
    ensure_checkpoint_dir(df.sparkSession)
    # Fixed once: partition ids must not change between the two uses below.
    dealt = (df.repartitionByRange(F.col(group).asc_nulls_first(), *order)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(F.col("_part").alias("_of"), F.col(group).alias("_group")).agg(F.sum(amount).alias("_sum"))
               .select("_of", "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    return (dealt.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(offsets, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*df.columns, (F.col("_inside") + F.col("_offset")).alias(name)))
