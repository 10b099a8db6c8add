"""Micro-batch sinks that never overwrite.

Each attempt of a micro-batch writes to its own folder,
sink_dir/batch_id=N/attempt=<id>. A batch replayed after a failure reads
the same offsets from the same state version, so every attempt of batch N
holds the same rows; readers keep the newest batch per key and any one
finished attempt of it, so replays neither lose nor double count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.sources.storage import write_table


def batch_folder_writer(sink_dir: str):
    """foreachBatch function writing each attempt of a micro-batch apart."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{sink_dir.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def finished_attempts(spark: SparkSession, sink_dir: str) -> list[str]:
    """Folders of the attempts whose write ended, as its success marker tells."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{sink_dir.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return [status.getPath().getParent().toString() for status in found or []]


def emitted(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the sink holds, one finished attempt per batch: (batch_id, rows...)."""
    df = spark.read.option("basePath", sink_dir).parquet(*finished_attempts(spark, sink_dir))
    first_attempt = df.groupBy("batch_id").agg(F.min("attempt").alias("_a"))
    return (df.join(first_attempt, (df["batch_id"] == first_attempt["batch_id"]) & (F.col("attempt") == F.col("_a")),
                    "left_semi").drop("attempt"))


def latest_per_key(spark: SparkSession, sink_dir: str, key: str) -> DataFrame:
    """The newest emitted row per key over all batches of a sink."""
    df = emitted(spark, sink_dir)
    cols = [c for c in df.columns if c != "batch_id"]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
            .select("_r.*"))
