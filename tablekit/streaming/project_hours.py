"""Running hours and assignment counts per project over the assignment feed.

A reloaded row repeats its assignment_id, so each id counts once, however
late it or its copy arrives: the ids seen stay in the state store for good
(RocksDB in the recommended settings, so they needn't fit memory). Totals per
project live there too and are emitted as they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.sources.schemas import SCHEMAS
from tablekit.streaming.sinks import batch_folder_writer, latest_per_key


def project_hours_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The streaming aggregate: project_id, assignments, total_hours."""
    feed = (spark.readStream.schema(SCHEMAS["assignments"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir))
    once = feed.dropDuplicates(["assignment_id"])
    return (once.groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("assignments"),
                 F.sum("hours_worked").cast(T.DecimalType(25, 1)).alias("total_hours")))


def run_project_hours(spark: SparkSession, feed_dir: str, checkpoint_dir: str, sink_dir: str,
                      files_per_trigger: int = 1) -> None:
    """Process every file now in the feed, then stop; call again as files arrive."""
    query = (project_hours_stream(spark, feed_dir, files_per_trigger).writeStream
             .outputMode("update")
             .foreachBatch(batch_folder_writer(sink_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def project_hours_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current totals: the latest emitted row of each project."""
    return latest_per_key(spark, sink_dir, "project_id").select("project_id", "assignments", "total_hours")
