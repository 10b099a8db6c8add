"""Management hierarchy over employees.manager_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.operators.graph import descendant_counts, walk_to_top
from tablekit.plans.common import load


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employee, the top of its management chain and the levels to
    it; self-management and cycles end the walk before a repeat."""
    e = load(spark, data_dir, "employees")
    return walk_to_top(e.select("emp_id", "manager_id"), "emp_id", "manager_id").withColumnRenamed(
        "top", "top_manager_id").select("emp_id", "top_manager_id", "levels")


def management_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: direct reports and all employees below them, each counted
    once, following the same walk as management_chain (unknown managers end
    a chain; a cycle ends it before a repeat)."""
    e = load(spark, data_dir, "employees")
    spans = descendant_counts(e.select("emp_id", "manager_id"), "emp_id", "manager_id")
    return spans.select(F.col("emp_id").alias("manager_id"), F.col("direct").alias("direct_reports"),
                        F.col("total").alias("total_reports"))


MANAGEMENT_SPAN_SQL = """
WITH RECURSIVE links AS (
  SELECT e.emp_id AS n, m.emp_id AS p FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id),
walk(start, cur, path) AS (
  SELECT n, n, [n] FROM links
  UNION ALL
  SELECT w.start, l.p, list_append(w.path, l.p) FROM walk w JOIN links l ON l.n = w.cur
  WHERE l.p IS NOT NULL AND NOT list_contains(w.path, l.p)),
direct AS (SELECT p AS manager_id, count(*) AS direct_reports FROM links WHERE p IS NOT NULL AND p <> n GROUP BY p),
total AS (SELECT cur AS manager_id, count(*) AS total_reports FROM walk WHERE start <> cur GROUP BY cur)
SELECT d.manager_id, d.direct_reports, COALESCE(t.total_reports, 0) AS total_reports
FROM direct d LEFT JOIN total t ON t.manager_id = d.manager_id"""
