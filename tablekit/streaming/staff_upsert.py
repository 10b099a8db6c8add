"""Applying the staff change feed to employees as batches arrive.

The state store keeps, per emp_id, the change with the largest change_seq
seen so far (max of a struct led by change_seq). Order of arrival does not
matter, a repeated delivery changes nothing, and an older change arriving
late cannot overwrite a newer one. Each micro-batch writes the winners it
touched; the current employees table is the base table merged with the
latest winner per emp_id, and can be compacted into a new version at any
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.plans.changes import IMAGE_COLUMNS, apply_changes
from tablekit.sources.schemas import SCHEMAS
from tablekit.streaming.sinks import batch_folder_writer, emitted


def winners_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Per emp_id, the change with the largest change_seq seen so far."""
    feed = (spark.readStream.schema(SCHEMAS["staff_changes"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir))
    latest = F.max(F.struct("change_seq", "op", *IMAGE_COLUMNS, "changed_at")).alias("w")
    return feed.groupBy("emp_id").agg(latest).select("emp_id", "w.*")


def run_staff_upsert(spark: SparkSession, feed_dir: str, checkpoint_dir: str, sink_dir: str,
                     files_per_trigger: int = 1) -> None:
    """Process every change file now in the feed, then stop."""
    query = (winners_stream(spark, feed_dir, files_per_trigger).writeStream
             .outputMode("update")
             .foreachBatch(batch_folder_writer(sink_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_employees(spark: SparkSession, employees: DataFrame, sink_dir: str) -> DataFrame:
    """employees with every change applied so far."""
    return apply_changes(employees, emitted(spark, sink_dir).drop("batch_id"))
