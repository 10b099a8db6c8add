"""Helpers shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.session import run_dir
from tablekit.sources.storage import Workspace
from tablekit.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame] | DataFrame:
    """The named tables of data_dir, read under their declared schemas."""
    frames = [read_table(spark, data_dir, n) for n in names]
    return frames[0] if len(frames) == 1 else frames


def job_workspace(spark: SparkSession, job: str, out_dir: str | None = None, **tables: DataFrame) -> Workspace:
    """Where a job publishes: out_dir when given, else a fresh run folder
    under the shared folder. tables are attached as the current versions,
    unless an earlier run has left newer ones in out_dir."""
    ws = Workspace(spark, out_dir or run_dir(spark, job))
    for name, df in tables.items():
        if not ws.has(name):
            ws.attach(name, df)
    return ws


def open_tables(spark: SparkSession, job: str, data_dir: str, out_dir: str | None, *names: str) -> list:
    """The job's workspace and the named tables: as an earlier run left them
    in out_dir, else as data_dir holds them."""
    ws = job_workspace(spark, job, out_dir, **{n: read_table(spark, data_dir, n) for n in names})
    return [ws, *(ws.table(n) for n in names)]


def dept_ids_named(departments: DataFrame, name: str) -> DataFrame:
    """dept_id of every department whose name is exactly name."""
    return departments.where(F.col("dept_name") == F.lit(name)).select("dept_id")


def in_dept_named(employees: DataFrame, departments: DataFrame, name: str) -> DataFrame:
    """Employees whose dept_id names a department called exactly name."""
    return employees.join(dept_ids_named(departments, name), "dept_id", "left_semi")


def sql_round_div(num: str, den: str, places: int = 2) -> str:
    """SQL text for num / den rounded half away from zero to places, computed
    on integers so that no engine's floating division can round it wrong.
    num and den are integer SQL expressions, den positive."""
    n = f"(({num}) * {10 ** places})"
    d = f"({den})"
    return (f"(CAST(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})) AS DECIMAL(38,0))"
            f" * CAST({10 ** -places if places else 1} AS DECIMAL(38,{places})))")


def sql_mean(col: str, scale: int, places: int = 2, factor_num: int = 1, factor_den: int = 1) -> str:
    """SQL text for factor * mean(col) rounded to places, exactly."""
    num = f"CAST(sum({col}) * {10 ** scale} AS HUGEINT) * {factor_num}"
    den = f"count({col}) * {10 ** scale} * {factor_den}"
    return sql_round_div(num, den, places)
