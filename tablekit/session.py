"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every tablekit job relies on: adaptive execution (runtime
# coalescing, skew splitting, broadcast conversion from measured sizes) and
# UTC so that dates and timestamps never shift with the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Adaptive execution merges shuffle partitions to about 128 MB each and
    # scans split files into pieces of the same size, so a task's input
    # fits executor memory at any data size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (running totals, latest change per key) can outgrow
    # executor memory; RocksDB keeps it on local disk with checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# On a cluster, shuffles start wide enough for the largest stage and
# adaptive execution coalesces them; a local session keeps its own default.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
}


def build_session(master: str | None = None, app_name: str = "tablekit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = bool(master) and master.startswith("local")
    settings = {**RECOMMENDED_CONF, **({} if local else CLUSTER_CONF), **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs write their tables and checkpoints below it, so every executor can
    read what another wrote and a lost executor loses nothing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor can reach before running jobs that write tables")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tablekit-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as they end.

    Otherwise the files stay until the driver collects garbage, so a job of
    many written steps would hold the shuffles of all of them on disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
