"""View jobs: published subsets, updates and inserts through checked
views, temporary snapshots and stored summaries with refresh."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.operators.changes import hit
from tablekit.operators.views import CheckedView, StoredSummary, ViewRegistry, keyed_diff
from tablekit.plans.changes import SALARY, hire_into, insert_batch, raise_all
from tablekit.plans.common import load, open_tables
from tablekit.plans.reports import project_overview
from tablekit.session import run_dir
from tablekit.sources.tables import table_path


HR_EMPLOYEE_VIEW_SQL = "SELECT * FROM employees WHERE dept_id = 102"
FINANCE_EMPLOYEE_VIEW_SQL = "SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary FROM employees"


def published_view(spark: SparkSession, data_dir: str, name: str, sql: str) -> DataFrame:
    """A view over the employees file, open to the session's SQL under its name; it follows later changes of the file."""
    views = ViewRegistry(spark, employees=table_path(data_dir, "employees"))
    views.define(name, sql.replace("FROM employees", "FROM {employees}"))
    return views.read(name)


def hr_employee_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR team's view: all columns of department 102."""
    return published_view(spark, data_dir, "hr_employees", HR_EMPLOYEE_VIEW_SQL)


def finance_employee_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finance team's view: identity and salary of every employee."""
    return published_view(spark, data_dir, "finance_employees", FINANCE_EMPLOYEE_VIEW_SQL)


def in_dept_101():
    """The filter of the department 101 view."""
    return F.col("dept_id") == 101


def view_update_through(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """UPDATE dept_101_view SET salary = salary + 1000 WHERE salary < 50000,
    written to employees; the view read afterwards shows the new salaries."""
    ws, e = open_tables(spark, "view_update_through", data_dir, out_dir, "employees")
    view = CheckedView(in_dept_101(), check_option=True)
    new_salary = (F.col("salary") + F.lit(Decimal(1000))).cast(SALARY)
    change = view.update(e, F.col("salary") < 50000, {"salary": new_salary},
                         ["emp_id", F.col("salary").alias("old_salary"), new_salary.alias("new_salary")])
    ws.publish("employees", change.table)
    return change.affected


VIEW_UPDATE_THROUGH_SQL = """
SELECT emp_id, salary AS old_salary, CAST(salary + 1000 AS DECIMAL(10,2)) AS new_salary
FROM employees WHERE dept_id = 101 AND salary < 50000"""


def view_insert_check_option(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """INSERT new hires through the checked view of department 101: rows the
    view would not show are rejected and written apart; accepted rows get
    new keys and the defaults of the columns the view hides."""
    ws, e, c = open_tables(spark, "view_insert_check_option", data_dir, out_dir, "employees", "staff_changes")
    batch = insert_batch(c).select("change_seq", "first_name", "last_name", "email", "dept_id")
    view = CheckedView(in_dept_101(), check_option=True)
    accepted, rejected = view.split_insert(batch)
    hire_into(ws, accepted)
    ws.publish("rejected_inserts", rejected)
    return batch.select("change_seq", "dept_id", hit(in_dept_101()).alias("accepted"))


VIEW_INSERT_CHECK_OPTION_SQL = """
SELECT DISTINCT change_seq, dept_id, COALESCE(dept_id = 101, false) AS accepted FROM staff_changes WHERE op = 'I'"""


def snapshot_it_staff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CREATE TEMP TABLE AS SELECT ... dept 101, then raise every salary:
    the snapshot is written before the change, so it keeps old salaries."""
    ws, e = open_tables(spark, "snapshot_it_staff", data_dir, out_dir, "employees")
    snapshot = ws.publish("it_staff_snapshot", e.where(F.col("dept_id") == 101))
    snapshot.createOrReplaceTempView("it_staff_snapshot")
    ws.publish("employees", raise_all(e, "1.10").table)
    return snapshot


SNAPSHOT_IT_STAFF_SQL = "SELECT * FROM employees WHERE dept_id = 101"


def project_stats_deferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored project summary created WITH NO DATA: reading it fails until
    the first refresh, which stores the per-project headcounts."""
    p, d, e = load(spark, data_dir, "projects", "departments", "employees")
    summary = StoredSummary(spark, run_dir(spark, "project_stats_deferred"),
                            lambda: project_overview(p, d, e, with_location=False), with_data=False)
    try:
        summary.read()
    except RuntimeError:
        pass
    else:
        raise AssertionError("an unpopulated summary must not be readable")
    return summary.refresh()


PROJECT_STATS_DEFERRED_SQL = """
WITH team AS (SELECT dept_id, count(*) AS n FROM employees GROUP BY dept_id)
SELECT p.project_name, p.budget, d.dept_name, CAST(COALESCE(sum(t.n), 0) AS BIGINT) AS employee_count
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id LEFT JOIN team t ON t.dept_id = d.dept_id
GROUP BY p.project_name, p.budget, d.dept_name"""

CUTOFF = date(2024, 1, 1)


def dept_summary(departments: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Per departments row: employees, their salary sum (0 if none), projects."""
    staff = employees.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_e"), F.sum("salary").alias("_s"))
    proj = projects.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_p"))
    return (departments.select("dept_id").join(staff, "dept_id", "left").join(proj, "dept_id", "left")
            .select("dept_id", F.coalesce("_e", F.lit(0)).cast("bigint").alias("employees"),
                    F.coalesce("_s", F.lit(Decimal(0))).cast(T.DecimalType(38, 2)).alias("salaries"),
                    F.coalesce("_p", F.lit(0)).cast("bigint").alias("projects")))


def refresh_dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary holds staff hired and projects started before
    2024; refreshing recomputes it over all rows into a new version, and
    the job reports per department how the versions differ."""
    d, e, p = load(spark, data_dir, "departments", "employees", "projects")
    state = {"e": e.where(F.col("hire_date") < F.lit(CUTOFF)), "p": p.where(F.col("start_date") < F.lit(CUTOFF))}
    summary = StoredSummary(spark, run_dir(spark, "refresh_dept_summary"),
                            lambda: dept_summary(d, state["e"], state["p"]), with_data=True)
    old = summary.read()
    state["e"], state["p"] = e, p
    new = summary.refresh()
    return keyed_diff(old, new, ["dept_id"], ["employees", "salaries", "projects"])


REFRESH_DEPT_SUMMARY_SQL = """
WITH o AS (SELECT d.dept_id,
             (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id AND e.hire_date < DATE '2024-01-01') AS employees,
             CAST(COALESCE((SELECT sum(salary) FROM employees e WHERE e.dept_id = d.dept_id
                            AND e.hire_date < DATE '2024-01-01'), 0) AS DECIMAL(38,2)) AS salaries,
             (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id AND p.start_date < DATE '2024-01-01') AS projects
           FROM departments d),
n AS (SELECT d.dept_id,
             (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id) AS employees,
             CAST(COALESCE((SELECT sum(salary) FROM employees e WHERE e.dept_id = d.dept_id), 0) AS DECIMAL(38,2)) AS salaries,
             (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id) AS projects
      FROM departments d)
SELECT o.dept_id, 'update' AS change, o.employees AS old_employees, n.employees AS new_employees,
       o.salaries AS old_salaries, n.salaries AS new_salaries, o.projects AS old_projects, n.projects AS new_projects
FROM o JOIN n ON o.dept_id = n.dept_id
WHERE o.employees <> n.employees OR o.salaries <> n.salaries OR o.projects <> n.projects"""
