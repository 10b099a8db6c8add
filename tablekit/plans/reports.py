"""The saved department and project reports.

Reports that combine a department's employees with its projects aggregate
each child table per dept_id first and join the small aggregates to
departments. That gives the same numbers as summing over the
employee-by-project join, without producing that join: a department's
salary sum over the join is its true sum times its project count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.functions import full_name
from tablekit.functions.numeric import cents_per
from tablekit.operators.views import ViewRegistry
from tablekit.plans.common import load, sql_mean, sql_round_div
from tablekit.plans.staff_reports import FULL_NAME_SQL


def _zero():
    return F.lit(Decimal(0))


def _grade(salary: str = "salary"):
    return (F.when(F.col(salary) > 60000, "high").when(F.col(salary) > 50000, "medium")
            .otherwise("Standard"))


def employee_details_v1(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """First version of the employee details view: four columns."""
    return (employees.select("emp_id", full_name().alias("emp_name"), "salary", "dept_id")
            .join(departments.select("dept_id", "dept_name", "location"), "dept_id")
            .select("emp_id", "emp_name", "salary", "dept_name", "location"))


def employee_details_v2(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Replacement view: the earlier columns in order, then salary_grade."""
    return employee_details_v1(employees, departments).withColumn("salary_grade", _grade())


def report_employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with department, location and pay grade, via the replaced view."""
    e, d = load(spark, data_dir, "employees", "departments")
    views = ViewRegistry(spark)
    views.define("employee_details", lambda: employee_details_v1(e, d))
    views.replace("employee_details", lambda: employee_details_v2(e, d))
    return views.read("employee_details")


REPORT_EMPLOYEE_DETAILS_SQL = f"""
SELECT e.emp_id, {FULL_NAME_SQL} AS emp_name, e.salary, d.dept_name, d.location,
       CASE WHEN e.salary > 60000 THEN 'high' WHEN e.salary > 50000 THEN 'medium' ELSE 'Standard' END AS salary_grade
FROM employees e JOIN departments d ON e.dept_id = d.dept_id"""


def report_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid above 55000 with their department's name."""
    e, d = load(spark, data_dir, "employees", "departments")
    return (e.where(F.col("salary") > 55000)
            .select("emp_id", full_name().alias("emp_name"), "salary", "dept_id")
            .join(d.select("dept_id", "dept_name"), "dept_id")
            .select("emp_id", "emp_name", "salary", "dept_name"))


REPORT_HIGH_EARNERS_SQL = f"""
SELECT e.emp_id, {FULL_NAME_SQL} AS emp_name, e.salary, d.dept_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE e.salary > 55000"""


def report_budget_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects above 75000 with their department and approval tier."""
    p, d = load(spark, data_dir, "projects", "departments")
    tier = (F.when(F.col("budget") > 150000, "Critical Review Required")
            .when(F.col("budget") > 100000, "Management Approval Needed")
            .otherwise("Standard Process"))
    return (p.where(F.col("budget") > 75000)
            .join(d.select("dept_id", "dept_name"), "dept_id")
            .select("project_id", "project_name", "budget", "dept_name", tier.alias("approval_status")))


REPORT_BUDGET_APPROVAL_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name,
       CASE WHEN p.budget > 150000 THEN 'Critical Review Required'
            WHEN p.budget > 100000 THEN 'Management Approval Needed'
            ELSE 'Standard Process' END AS approval_status
FROM projects p JOIN departments d ON p.dept_id = d.dept_id WHERE p.budget > 75000"""


def report_dept_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department name: headcount and salary statistics, zeros where a
    name has no staff. Employees are aggregated per dept_id (partial
    aggregation), then the per-id partial sums are combined per name."""
    d, e = load(spark, data_dir, "departments", "employees")
    per_id = e.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("salary").alias("_s"),
                                      F.count("salary").alias("_c"), F.max("salary").alias("_mx"),
                                      F.min("salary").alias("_mn"))
    g = (d.select("dept_id", "dept_name").join(per_id, "dept_id", "left")
         .groupBy("dept_name")
         .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_c").alias("_c"),
              F.max("_mx").alias("_mx"), F.min("_mn").alias("_mn")))
    mean = F.col("_s") / F.col("_c").cast(T.DecimalType(20, 0))
    return g.select("dept_name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("employee_count"),
                    F.coalesce(mean.cast("double"), F.lit(0.0)).alias("avg_salary"),
                    F.coalesce(F.col("_mx"), _zero()).cast(T.DecimalType(10, 2)).alias("max_salary"),
                    F.coalesce(F.col("_mn"), _zero()).cast(T.DecimalType(10, 2)).alias("min_salary"))


REPORT_DEPT_STATISTICS_SQL = """
SELECT d.dept_name, count(e.emp_id) AS employee_count,
       COALESCE(avg(e.salary)::DOUBLE, 0) AS avg_salary,
       CAST(COALESCE(max(e.salary), 0) AS DECIMAL(10,2)) AS max_salary,
       CAST(COALESCE(min(e.salary), 0) AS DECIMAL(10,2)) AS min_salary
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_name"""


def _headcounts(e: DataFrame) -> DataFrame:
    return e.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_team"))


def project_overview(p: DataFrame, d: DataFrame, e: DataFrame, with_location: bool = True) -> DataFrame:
    """Projects with their department's headcount, grouped on name, budget,
    department name (and location); NULL group keys group together."""
    keys = ["project_name", "budget", "dept_name"] + (["location"] if with_location else [])
    # The team is counted for the matched department only: a project whose
    # dept_id names no department has team 0 even if employees share that id.
    depts = d.select(F.col("dept_id").alias("_did"), "dept_name", "location")
    teams = _headcounts(e).withColumnRenamed("dept_id", "_tid")
    return (p.select("project_name", "budget", "dept_id")
            .join(depts, F.col("dept_id") == F.col("_did"), "left")
            .join(teams, F.col("_did") == F.col("_tid"), "left")
            .groupBy(*keys)
            .agg(F.coalesce(F.sum("_team"), F.lit(0)).cast("bigint").alias(
                "team_size" if with_location else "employee_count")))


def report_project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project groups with the headcount of their matched departments."""
    p, d, e = load(spark, data_dir, "projects", "departments", "employees")
    return project_overview(p, d, e, with_location=True)


PROJECT_OVERVIEW_SQL = """
WITH team AS (SELECT dept_id, count(*) AS n FROM employees GROUP BY dept_id)
SELECT p.project_name, p.budget, d.dept_name, d.location, CAST(COALESCE(sum(t.n), 0) AS BIGINT) AS team_size
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id LEFT JOIN team t ON t.dept_id = d.dept_id
GROUP BY p.project_name, p.budget, d.dept_name, d.location"""


def dept_child_totals(d: DataFrame, e: DataFrame, p: DataFrame) -> DataFrame:
    """Per departments row: staff and project counts, true salary and
    budget sums, and the sums the employee-by-project join would give."""
    staff = e.groupBy("dept_id").agg(F.count(F.lit(1)).alias("ne"), F.sum("salary").alias("se"),
                                     F.count("salary").alias("ce"))
    proj = p.groupBy("dept_id").agg(F.count(F.lit(1)).alias("np"), F.sum("budget").alias("sp"))
    j = d.join(staff, "dept_id", "left").join(proj, "dept_id", "left")
    ne = F.coalesce(F.col("ne"), F.lit(0)).cast("bigint")
    np_ = F.coalesce(F.col("np"), F.lit(0)).cast("bigint")
    se = F.coalesce(F.col("se"), _zero())
    sp = F.coalesce(F.col("sp"), _zero())
    return j.select("dept_id", "dept_name", "location", ne.alias("total_employees"), np_.alias("total_projects"),
                    se.alias("true_total_salaries"), sp.alias("true_total_budget"),
                    F.coalesce(F.col("ce"), F.lit(0)).alias("salary_count"),
                    (se * F.greatest(np_, F.lit(1))).alias("joined_salaries"),
                    (sp * F.greatest(ne, F.lit(1))).alias("joined_budget"),
                    (F.coalesce(F.col("ce"), F.lit(0)) * F.greatest(np_, F.lit(1))).alias("joined_salary_count"))


def report_dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: counts and both the joined and the true salary and budget totals."""
    d, e, p = load(spark, data_dir, "departments", "employees", "projects")
    dec = T.DecimalType(38, 2)
    t = dept_child_totals(d, e, p)
    return t.select("dept_id", "dept_name", "total_employees",
                    F.col("joined_salaries").cast(dec).alias("total_salaries"), "total_projects",
                    F.col("joined_budget").cast(dec).alias("total_project_budget"),
                    F.col("true_total_salaries").cast(dec).alias("true_total_salaries"),
                    F.col("true_total_budget").cast(dec).alias("true_total_budget"))


REPORT_DEPT_SUMMARY_SQL = """
SELECT d.dept_id, d.dept_name,
       (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id) AS total_employees,
       CAST(COALESCE((SELECT sum(e.salary) FROM employees e JOIN projects p ON p.dept_id = e.dept_id
                      WHERE e.dept_id = d.dept_id), 0)
            + CASE WHEN (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id) = 0
                   THEN COALESCE((SELECT sum(e.salary) FROM employees e WHERE e.dept_id = d.dept_id), 0) ELSE 0 END
            AS DECIMAL(38,2)) AS total_salaries,
       (SELECT count(*) FROM projects p WHERE p.dept_id = d.dept_id) AS total_projects,
       CAST(COALESCE((SELECT sum(p.budget) FROM employees e JOIN projects p ON p.dept_id = e.dept_id
                      WHERE p.dept_id = d.dept_id), 0)
            + CASE WHEN (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id) = 0
                   THEN COALESCE((SELECT sum(p.budget) FROM projects p WHERE p.dept_id = d.dept_id), 0) ELSE 0 END
            AS DECIMAL(38,2)) AS total_project_budget,
       CAST(COALESCE((SELECT sum(e.salary) FROM employees e WHERE e.dept_id = d.dept_id), 0) AS DECIMAL(38,2))
            AS true_total_salaries,
       CAST(COALESCE((SELECT sum(p.budget) FROM projects p WHERE p.dept_id = d.dept_id), 0) AS DECIMAL(38,2))
            AS true_total_budget
FROM departments d"""


def report_dept_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard per (dept_name, location) over each department's
    employee-by-project join rows, computed from per-department aggregates:
    the join has max(projects,1) rows per employee and max(staff,1) per
    project, so its sums and counts follow from the child totals. Distinct
    employee and project ids are counted per department and added, since
    an id belongs to one department only."""
    d, e, p = load(spark, data_dir, "departments", "employees", "projects")
    t = dept_child_totals(d, e, p)
    g = (t.groupBy("dept_name", "location")
         .agg(F.sum("total_employees").alias("employee_count"),
              F.sum("total_projects").alias("active_projects"),
              F.sum("joined_salaries").alias("_s"), F.sum("joined_salary_count").alias("_c"),
              F.sum("joined_budget").alias("_b")))
    avg = F.coalesce(cents_per(F.col("_s"), F.col("_c")), _zero()).cast(T.DecimalType(16, 2))
    budget = F.coalesce(F.col("_b"), _zero()).cast(T.DecimalType(38, 2))
    per_head = F.coalesce(cents_per(F.col("total_project_budget"), F.col("employee_count")), _zero())
    return (g.select("dept_name", "location", F.col("employee_count").cast("bigint"), avg.alias("avg_salary"),
                     F.col("active_projects").cast("bigint"), budget.alias("total_project_budget"))
            .withColumn("budget_per_employee", per_head.cast(T.DecimalType(38, 2))))


REPORT_DEPT_DASHBOARD_SQL = f"""
SELECT d.dept_name, d.location, count(DISTINCT e.emp_id) AS employee_count,
       CAST(COALESCE({sql_mean("e.salary", 2)}, 0) AS DECIMAL(16,2)) AS avg_salary,
       count(DISTINCT p.project_id) AS active_projects,
       CAST(COALESCE(sum(p.budget), 0) AS DECIMAL(38,2)) AS total_project_budget,
       CAST(CASE WHEN count(DISTINCT e.emp_id) = 0 THEN 0
                 ELSE {sql_round_div("CAST(COALESCE(sum(p.budget), 0) * 100 AS HUGEINT)", "count(DISTINCT e.emp_id) * 100")} END
            AS DECIMAL(38,2)) AS budget_per_employee
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id LEFT JOIN projects p ON p.dept_id = d.dept_id
GROUP BY d.dept_name, d.location"""
