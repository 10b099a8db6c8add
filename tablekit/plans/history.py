"""What was true at the time: salaries and departments traced through the staff change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.operators.dedupe import drop_copies
from tablekit.plans.common import load


def salary_history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary change in the staff change feed with the salary before and after it.

    A delete leaves no salary. Before its first change an employee has the
    salary of the employees table."""
    c, e = load(spark, data_dir, "staff_changes", "employees")
    in_order = Window.partitionBy("emp_id").orderBy("change_seq")
    after = F.when(F.col("op") != "D", F.col("salary"))
    steps = (drop_copies(c, "change_seq").select("emp_id", "change_seq", "changed_at", after.alias("new_salary"))
             .withColumn("_first", F.row_number().over(in_order) == 1)
             .withColumn("_before", F.lag("new_salary").over(in_order)))
    start = e.select("emp_id", F.col("salary").alias("_start"))
    old = F.when(F.col("_first"), F.col("_start")).otherwise(F.col("_before"))
    return (steps.join(start, "emp_id", "left").withColumn("old_salary", old)
            .where(~F.col("old_salary").eqNullSafe(F.col("new_salary")))
            .select("emp_id", "change_seq", "changed_at", "old_salary", "new_salary"))


SALARY_HISTORY_FROM_FEED_SQL = """
WITH c AS (SELECT DISTINCT emp_id, change_seq, changed_at, CASE WHEN op <> 'D' THEN salary END AS new_salary FROM staff_changes),
s AS (SELECT c.*, CASE WHEN row_number() OVER w = 1 THEN (SELECT salary FROM employees e WHERE e.emp_id = c.emp_id)
                       ELSE lag(new_salary) OVER w END AS old_salary
      FROM c WINDOW w AS (PARTITION BY emp_id ORDER BY change_seq))
SELECT emp_id, change_seq, changed_at, old_salary, new_salary FROM s WHERE old_salary IS DISTINCT FROM new_salary"""


def dept_hours_as_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per department and year, credited to the department that each
    employee belonged to on the day of work.

    Assignments shrink to one row per employee and day before they meet the
    changes, so a busy employee costs no more rows than days. A running maximum
    over both then finds the deciding change without pairing days with changes."""
    a, c, e = load(spark, data_dir, "assignments", "staff_changes", "employees")
    days = (drop_copies(a, "assignment_id").groupBy(F.col("employee_id").alias("emp_id"), F.col("assignment_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("hours_worked").alias("hours")))
    moves = drop_copies(c, "change_seq").select("emp_id", F.to_date("changed_at").alias("day"), F.struct(
        "change_seq", F.when(F.col("op") != "D", F.col("dept_id")).alias("dept")).alias("move"))
    so_far = Window.partitionBy("emp_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (days.unionByName(moves, allowMissingColumns=True).withColumn("last", F.max("move").over(so_far))
              .where("n IS NOT NULL").join(e.select("emp_id", F.col("dept_id").alias("_now")), "emp_id", "left"))
    dept = F.when(F.col("last").isNotNull(), F.col("last.dept")).otherwise(F.col("_now"))
    return (placed.groupBy(dept.alias("dept_id"), F.year("day").alias("year"))
            .agg(F.sum("n").alias("assignments"), F.sum("hours").cast("decimal(25,1)").alias("total_hours")))


DEPT_HOURS_AS_WORKED_SQL = """
WITH a AS (SELECT DISTINCT * FROM assignments),
c AS (SELECT DISTINCT change_seq, emp_id, CASE WHEN op <> 'D' THEN dept_id END AS dept_id, CAST(changed_at AS DATE) AS day FROM staff_changes),
m AS (SELECT a.assignment_id, max(c.change_seq) AS change_seq
      FROM a JOIN c ON c.emp_id = a.employee_id AND c.day <= a.assignment_date GROUP BY a.assignment_id)
SELECT CASE WHEN m.change_seq IS NULL THEN e.dept_id ELSE c.dept_id END AS dept_id, year(a.assignment_date) AS year,
       count(*) AS assignments, CAST(sum(a.hours_worked) AS DECIMAL(25,1)) AS total_hours
FROM a LEFT JOIN m USING (assignment_id) LEFT JOIN c ON c.change_seq = m.change_seq LEFT JOIN employees e ON e.emp_id = a.employee_id
GROUP BY 1, 2"""


def assignment_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day of assignments: rows loaded, repeated copies and rows more than 30 days late."""
    a = load(spark, data_dir, "assignments")
    day = F.to_date("loaded_at")
    late = F.when(F.datediff(day, "assignment_date") > 30, 1)
    per_row = a.groupBy(day.alias("load_date"), "assignment_id").agg(F.count(F.lit(1)).alias("n"), F.count(late).alias("late"))
    return per_row.groupBy("load_date").agg(
        F.sum("n").alias("rows_loaded"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"), F.sum("late").alias("late_rows"))


ASSIGNMENT_LOAD_AUDIT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows_loaded, count(*) - count(DISTINCT assignment_id) AS repeated_rows,
       count(*) FILTER (CAST(loaded_at AS DATE) - assignment_date > 30) AS late_rows
FROM assignments GROUP BY 1"""
