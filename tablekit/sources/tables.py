"""Reading the raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where a table's Parquet file sits in data_dir."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of data_dir, read with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of data_dir, each under its declared schema."""
    return [read_table(spark, data_dir, name) for name in names]
