"""RANK() without sorting any group in one task.

RANK() OVER (PARTITION BY g ORDER BY v DESC) equals 1 + the number of rows
of the same group with a larger v. Rows are first counted per (g, v) with a
map-side aggregate. The counts are then range-partitioned on (g, v) in rank
order, so a large group spreads over many partitions, and the rank is a
distributed prefix sum: each partition adds up the counts before a value
inside itself, and adds the totals of the same group in earlier
partitions (a table of at most partitions + groups rows). The ranks join
back to the rows on (g, v).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablekit.session import ensure_checkpoint_dir


def rank_desc(df: DataFrame, group: str, value: str, name: str, nulls_high: bool = True,
              partitions: int | None = None) -> DataFrame:
    """df with column name = RANK() OVER (PARTITION BY group ORDER BY value
    DESC), NULL values ranking highest when nulls_high (else lowest).
    NULL groups form one group; ties share a rank."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.col("_v").desc_nulls_first() if nulls_high else F.col("_v").desc_nulls_last()
    counts = df.groupBy(F.col(group).alias("_g"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    # Fixed once: partition ids must not change between the two uses below.
    ranked = (counts.repartitionByRange(n, F.col("_g").asc_nulls_first(), order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_pid", "_g").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("_pid", "_g").agg(F.sum("_n").alias("_tot"))
               .withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).drop("_tot"))
    offsets = offsets.select(F.col("_pid").alias("_opid"), F.col("_g").alias("_og"), "_off")
    ranks = (local.join(offsets, (F.col("_pid") == F.col("_opid")) & F.col("_g").eqNullSafe(F.col("_og")))
             .select("_g", "_v", (F.col("_before") + F.col("_off") + 1).cast("int").alias(name)))
    cond = F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v"))
    return df.join(ranks, cond, "left").drop("_g", "_v")
