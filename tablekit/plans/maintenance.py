"""Copying a set of tables and proving each copy equal to its source."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.plans.common import load
from tablekit.session import run_dir
from tablekit.sources.storage import write_table

STAFF_SHOP_ACCESS = ["departments", "employees", "projects", "assignments", "staff_changes", "shop_customers",
                     "products", "shop_orders", "order_lines", "db_roles", "db_objects", "access_log"]


def compare_copy(name: str, source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: table_name, row_count and verified.

    Both sides are tagged +1 and -1 and grouped on every column, so each
    distinct row's multiplicity is compared in one aggregation, in both
    directions at once, with NULLs equal (as exceptAll would). Column
    names and types are compared from the schemas."""
    same_schema = [(f.name, f.dataType) for f in source.schema.fields] == \
                  [(f.name, f.dataType) for f in copy.schema.fields]
    if not same_schema:
        return source.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(False).alias("verified"))
    cols = source.columns
    tagged = (source.select(*cols, F.lit(1).alias("_t"))
              .unionByName(copy.select(*cols, F.lit(-1).alias("_t"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_t").alias("_d"),
                                         F.sum(F.when(F.col("_t") == 1, 1).otherwise(0)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                       F.coalesce(F.max(F.abs("_d")), F.lit(0)).alias("_worst")).select(
        F.lit(name).alias("table_name"), "row_count",
        (F.col("_worst") == 0).alias("verified"))


def backup(spark: SparkSession, data_dir: str, backup_dir: str, tables: list[str],
           parallel: int = 4) -> DataFrame:
    """Write each table's copy under backup_dir, then verify every copy.

    The copies are independent jobs, so they are submitted from a few
    threads at once and Spark schedules their tasks side by side; the
    verification of all tables then runs as one job."""
    root = backup_dir.rstrip("/")

    def copy(name: str) -> None:
        write_table(load(spark, data_dir, name), f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(copy, tables))
    reports = [compare_copy(name, load(spark, data_dir, name), spark.read.parquet(f"{root}/{name}"))
               for name in tables]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def backup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every staffing, shop and access table and verify the copies."""
    return backup(spark, data_dir, run_dir(spark, "backup_tables"), STAFF_SHOP_ACCESS)


BACKUP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, true AS verified FROM {t}" for t in STAFF_SHOP_ACCESS)
