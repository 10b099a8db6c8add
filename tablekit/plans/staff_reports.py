"""Read-only reports over the staffing tables: projections, filters,
labels, scalar functions, aggregates, ranking and set operations."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.functions import completed_years, exact_mean, full_name, month_start, plain_format, rounded
from tablekit.operators.dedupe import drop_copies
from tablekit.operators.ranking import rank_desc
from tablekit.plans.common import in_dept_named, load, sql_mean, sql_round_div

FULL_NAME_SQL = "first_name || ' ' || last_name"


def employee_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's full name, department and salary."""
    e = load(spark, data_dir, "employees")
    return e.select("emp_id", full_name().alias("full_name"), "dept_id", "salary")


EMPLOYEE_FULL_NAMES_SQL = f"SELECT emp_id, {FULL_NAME_SQL} AS full_name, dept_id, salary FROM employees"


def distinct_employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct dept_id values employees hold, NULL and unknown ids included."""
    return load(spark, data_dir, "employees").select("dept_id").distinct()


DISTINCT_EMPLOYEE_DEPARTMENTS_SQL = "SELECT DISTINCT dept_id FROM employees"


def project_budget_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large above 150000, Medium from 100000 to 150000, Small otherwise (NULL too)."""
    p = load(spark, data_dir, "projects")
    cat = (F.when(F.col("budget") > 150000, "Large")
           .when(F.col("budget").between(100000, 150000), "Medium")
           .otherwise("Small"))
    return p.select("project_id", "project_name", "budget", cat.alias("budget_category"))


PROJECT_BUDGET_CATEGORY_SQL = """
SELECT project_id, project_name, budget,
       CASE WHEN budget > 150000 THEN 'Large'
            WHEN budget BETWEEN 100000 AND 150000 THEN 'Medium'
            ELSE 'Small' END AS budget_category
FROM projects"""


def employee_email_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's email, or 'No email provided' when it is NULL."""
    e = load(spark, data_dir, "employees")
    return e.select("emp_id", full_name().alias("full_name"),
                    F.coalesce(F.col("email"), F.lit("No email provided")).alias("email"))


EMPLOYEE_EMAIL_FALLBACK_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, COALESCE(email, 'No email provided') AS email FROM employees"""


def hired_after_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees hired after 2020-01-01."""
    e = load(spark, data_dir, "employees")
    return (e.where(F.col("hire_date") > F.lit(date(2020, 1, 1)))
            .select("emp_id", full_name().alias("full_name"), "dept_id", "hire_date"))


HIRED_AFTER_2020_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, dept_id, hire_date FROM employees
WHERE hire_date > DATE '2020-01-01'"""


def salary_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid from 60000 to 70000, both ends included."""
    e = load(spark, data_dir, "employees")
    return (e.where(F.col("salary").between(60000, 70000))
            .select("emp_id", full_name().alias("full_name"), "dept_id", "salary"))


SALARY_BETWEEN_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, dept_id, salary FROM employees
WHERE salary BETWEEN 60000 AND 70000"""


def last_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """last_name LIKE 'S%' OR last_name LIKE 'J' (no wildcard: exactly J)."""
    e = load(spark, data_dir, "employees")
    return (e.where(F.col("last_name").like("S%") | F.col("last_name").like("J"))
            .select("emp_id", full_name().alias("full_name"), "last_name", "dept_id"))


LAST_NAME_PATTERN_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, last_name, dept_id FROM employees
WHERE last_name LIKE 'S%' OR last_name LIKE 'J'"""


def managed_it_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees of departments named IT who have a manager."""
    e, d = load(spark, data_dir, "employees", "departments")
    return (in_dept_named(e.where(F.col("manager_id").isNotNull()), d, "IT")
            .select("emp_id", full_name().alias("full_name"), "dept_id", "manager_id"))


MANAGED_IT_STAFF_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, dept_id, manager_id FROM employees e
WHERE manager_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id AND d.dept_name = 'IT')"""


def name_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case full name, code-point length of last_name, first three code points of email."""
    e = load(spark, data_dir, "employees")
    return e.select("emp_id", F.upper(full_name()).alias("full_name_upper"),
                    F.length("last_name").cast("int").alias("last_name_length"),
                    F.substring("email", 1, 3).alias("email_prefix"))


NAME_TEXT_FUNCTIONS_SQL = f"""
SELECT emp_id, upper({FULL_NAME_SQL}) AS full_name_upper,
       CAST(length(last_name) AS INTEGER) AS last_name_length,
       substring(email, 1, 3) AS email_prefix
FROM employees"""


def salary_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly, monthly and raise amounts of each salary in exact decimals."""
    e = load(spark, data_dir, "employees")
    s = F.col("salary")
    return e.select("emp_id", s.alias("base_salary"),
                    (s * F.lit(12)).cast(T.DecimalType(14, 2)).alias("annual_salary"),
                    rounded(s / F.lit(Decimal(12)), 2, T.DecimalType(12, 2)).alias("monthly_salary"),
                    (s * F.lit(Decimal("0.10"))).cast(T.DecimalType(13, 3)).alias("raise_amount"))


SALARY_ARITHMETIC_SQL = f"""
SELECT emp_id, salary AS base_salary,
       CAST(salary * 12 AS DECIMAL(14,2)) AS annual_salary,
       CAST({sql_round_div("CAST(salary * 100 AS HUGEINT)", "1200")} AS DECIMAL(12,2)) AS monthly_salary,
       CAST(salary * 0.10 AS DECIMAL(13,3)) AS raise_amount
FROM employees"""


def project_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Project: <name> - Budget: $<budget> - Status: <status>', NULL parts as nothing."""
    p = load(spark, data_dir, "projects")
    return p.select("project_id", plain_format("Project: ", F.col("project_name"), " - Budget: $",
                                               F.col("budget"), " - Status: ", F.col("status"))
                    .alias("project_summary"))


PROJECT_SUMMARY_TEXT_SQL = """
SELECT project_id,
       'Project: ' || COALESCE(project_name, '') || ' - Budget: $' || COALESCE(CAST(budget AS VARCHAR), '')
       || ' - Status: ' || COALESCE(status, '') AS project_summary
FROM projects"""

AS_OF = date(2027, 1, 1)


def years_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed years of service of each employee on the fixed as-of date."""
    e = load(spark, data_dir, "employees")
    return e.select("emp_id", full_name().alias("full_name"), "hire_date",
                    completed_years(AS_OF, "hire_date").alias("years_with_company"))


YEARS_OF_SERVICE_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, hire_date,
       CAST(date_part('year', age(DATE '2027-01-01', hire_date)) AS INTEGER) AS years_with_company
FROM employees"""


def avg_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean salary per dept_id, rounded to cents."""
    e = load(spark, data_dir, "employees")
    return e.groupBy("dept_id").agg(rounded(exact_mean("salary"), 2, T.DecimalType(16, 2)).alias("avg_salary"))


AVG_SALARY_BY_DEPARTMENT_SQL = f"""
SELECT dept_id, CAST({sql_mean("salary", 2)} AS DECIMAL(16,2)) AS avg_salary
FROM employees GROUP BY dept_id"""


def project_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per project name. Assignments are deduplicated and summed per
    project_id before the join, so the skewed project collapses to one row
    per map task before any shuffle and the join sees one row per project."""
    a, p = load(spark, data_dir, "assignments", "projects")
    per_project = (drop_copies(a.select("assignment_id", "project_id", "hours_worked"), "assignment_id")
                   .groupBy("project_id").agg(F.sum("hours_worked").alias("h"), F.count(F.lit(1)).alias("n")))
    return (per_project.join(p.select("project_id", "project_name"), "project_id")
            .groupBy("project_name")
            .agg(F.sum("h").cast(T.DecimalType(25, 1)).alias("total_hours")))


PROJECT_TOTAL_HOURS_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, project_id, hours_worked FROM assignments)
SELECT p.project_name, CAST(sum(a.hours_worked) AS DECIMAL(25,1)) AS total_hours
FROM a JOIN projects p ON p.project_id = a.project_id
GROUP BY p.project_name"""


def large_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department ids held by more than one employee."""
    e = load(spark, data_dir, "employees")
    return (e.groupBy("dept_id").agg(F.count(F.lit(1)).alias("employee_count"))
            .where(F.col("employee_count") > 1))


LARGE_DEPARTMENTS_SQL = """
SELECT dept_id, count(*) AS employee_count FROM employees GROUP BY dept_id HAVING count(*) > 1"""


def payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, smallest and total salary over all employees."""
    e = load(spark, data_dir, "employees")
    return e.agg(F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
                 F.sum("salary").cast(T.DecimalType(20, 2)).alias("total_payroll"))


PAYROLL_TOTALS_SQL = """
SELECT max(salary) AS max_salary, min(salary) AS min_salary,
       CAST(sum(salary) AS DECIMAL(20,2)) AS total_payroll FROM employees"""


def _id_name_salary(e: DataFrame) -> DataFrame:
    return e.select("emp_id", full_name().alias("full_name"), "salary")


def union_high_paid_or_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """UNION (distinct) of two filters, as one filter over a single scan."""
    e = load(spark, data_dir, "employees")
    either = (F.col("salary") > 65000) | (F.col("hire_date") > F.lit(date(2020, 1, 1)))
    return _id_name_salary(e.where(either)).distinct()


UNION_HIGH_PAID_OR_RECENT_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, salary FROM employees WHERE salary > 65000
UNION
SELECT emp_id, {FULL_NAME_SQL} AS full_name, salary FROM employees WHERE hire_date > DATE '2020-01-01'"""


def intersect_it_high_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """INTERSECT of IT staff and staff paid above 65000: ids are unique, so one scan passes both tests."""
    e, d = load(spark, data_dir, "employees", "departments")
    return _id_name_salary(in_dept_named(e.where(F.col("salary") > 65000), d, "IT")).distinct()


INTERSECT_IT_HIGH_PAID_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, salary FROM employees e
WHERE EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id AND d.dept_name = 'IT')
INTERSECT
SELECT emp_id, {FULL_NAME_SQL} AS full_name, salary FROM employees WHERE salary > 65000"""


def unassigned_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """EXCEPT (distinct): all employees minus those an assignment names."""
    e, a = load(spark, data_dir, "employees", "assignments")
    assigned = a.select(F.col("employee_id").alias("emp_id")).distinct()
    return e.join(assigned, "emp_id", "left_anti").select("emp_id", full_name().alias("full_name")).distinct()


UNASSIGNED_EMPLOYEES_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name FROM employees
EXCEPT
SELECT emp_id, {FULL_NAME_SQL} AS full_name FROM employees e
WHERE emp_id IN (SELECT employee_id FROM assignments)"""


def employees_with_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """EXISTS as a semi join: each employee once, however many assignments.
    The assignment side is reduced to distinct employee ids map-side first,
    so a busy employee's rows never meet in one task."""
    e, a = load(spark, data_dir, "employees", "assignments")
    return (e.join(a.select(F.col("employee_id").alias("emp_id")).distinct(), "emp_id", "left_semi")
            .select("emp_id", full_name().alias("full_name")))


EMPLOYEES_WITH_ASSIGNMENTS_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name FROM employees e
WHERE EXISTS (SELECT 1 FROM assignments a WHERE a.employee_id = e.emp_id)"""


def employees_on_active_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN over a join: assignments semi-joined to Active projects, then to employees."""
    e, a, p = load(spark, data_dir, "employees", "assignments", "projects")
    active = p.where(F.col("status") == "Active").select("project_id")
    staff = (a.select("project_id", "employee_id").distinct()
             .join(active, "project_id", "left_semi").select(F.col("employee_id").alias("emp_id")).distinct())
    return e.join(staff, "emp_id", "left_semi").select("emp_id", full_name().alias("full_name"))


EMPLOYEES_ON_ACTIVE_PROJECTS_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name FROM employees
WHERE emp_id IN (SELECT a.employee_id FROM assignments a JOIN projects p ON p.project_id = a.project_id
                 WHERE p.status = 'Active')"""


def paid_above_any_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """salary > ANY (Sales salaries) is salary > the smallest Sales salary.

    The minimum is a one-row aggregate, so the comparison is a broadcast
    nested-loop join against a single row, not a pairing of employees."""
    e, d = load(spark, data_dir, "employees", "departments")
    floor = (in_dept_named(e, d, "Sales").where(F.col("salary").isNotNull())
             .agg(F.min("salary").alias("_floor")))
    return (e.join(F.broadcast(floor), F.col("salary") > F.col("_floor"), "inner")
            .select("emp_id", full_name().alias("full_name"), "salary"))


PAID_ABOVE_ANY_SALES_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, salary FROM employees
WHERE salary > ANY (SELECT e.salary FROM employees e JOIN departments d ON d.dept_id = e.dept_id
                    WHERE d.dept_name = 'Sales' AND e.salary IS NOT NULL)"""


def salary_rank_with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours per employee (pre-aggregated) and RANK by salary within
    dept_id, NULL salaries ranking first. The rank is computed from salary
    counts per department (see rank_desc), so no department is sorted
    row by row in one task."""
    e, a = load(spark, data_dir, "employees", "assignments")
    hours = (drop_copies(a.select("assignment_id", "employee_id", "hours_worked"), "assignment_id")
             .groupBy(F.col("employee_id").alias("emp_id"))
             .agg(rounded(exact_mean("hours_worked"), 2, T.DecimalType(16, 2)).alias("avg_hours_worked")))
    ranked = rank_desc(e.select("emp_id", full_name().alias("full_name"), "dept_id", "salary"),
                       "dept_id", "salary", "salary_rank", nulls_high=True)
    return (ranked.join(hours, "emp_id", "left")
            .select("emp_id", "full_name", "dept_id", "avg_hours_worked", "salary_rank"))


SALARY_RANK_WITH_HOURS_SQL = f"""
WITH a AS (SELECT DISTINCT assignment_id, employee_id, hours_worked FROM assignments),
h AS (SELECT employee_id, CAST({sql_mean("hours_worked", 1)} AS DECIMAL(16,2)) AS avg_hours_worked
      FROM a GROUP BY employee_id)
SELECT e.emp_id, {FULL_NAME_SQL} AS full_name, e.dept_id, h.avg_hours_worked,
       CAST(rank() OVER (PARTITION BY e.dept_id ORDER BY e.salary DESC NULLS FIRST) AS INTEGER) AS salary_rank
FROM employees e LEFT JOIN h ON h.employee_id = e.emp_id"""


def busy_projects_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project name: hours and distinct staff, kept above 150 hours.

    One chain of aggregations: assignments are de-duplicated, summed per
    (project_id, employee_id) so the hot project spreads over its staff,
    named, summed again per (project_name, employee_id) because staff
    cannot be added across projects sharing a name, and finally per name,
    where the non-NULL employee ids are the distinct staff."""
    a, p = load(spark, data_dir, "assignments", "projects")
    pairs = (drop_copies(a.select("assignment_id", "project_id", "employee_id", "hours_worked"), "assignment_id")
             .groupBy("project_id", "employee_id").agg(F.sum("hours_worked").alias("_h")))
    per_name = (pairs.join(p.select("project_id", "project_name"), "project_id")
                .groupBy("project_name", "employee_id").agg(F.sum("_h").alias("_h")))
    return (per_name.groupBy("project_name")
            .agg(F.sum("_h").alias("total_hours"), F.count("employee_id").alias("employee_count"))
            .where(F.col("total_hours") > 150)
            .select("project_name", F.col("total_hours").cast(T.DecimalType(25, 1)).alias("total_hours"),
                    F.col("employee_count").cast("bigint").alias("employee_count")))


BUSY_PROJECTS_DISTINCT_STAFF_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, project_id, employee_id, hours_worked FROM assignments)
SELECT p.project_name, CAST(sum(a.hours_worked) AS DECIMAL(25,1)) AS total_hours,
       count(DISTINCT a.employee_id) AS employee_count
FROM a JOIN projects p ON p.project_id = a.project_id
GROUP BY p.project_name HAVING sum(a.hours_worked) > 150"""


def department_top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dept_id: headcount, exact mean, the top earner (NULL salary first)
    and the salary range, all in one aggregation: max_by keeps one
    candidate per group and task, so no group is collected."""
    e = load(spark, data_dir, "employees")
    # Rank key for the top earner: NULL salary counts as highest; ties go
    # to the smallest emp_id so the answer is repeatable.
    top_key = F.struct(F.col("salary").isNull().alias("n"), F.col("salary").alias("s"),
                       (-F.col("emp_id")).alias("i"))
    return (e.groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("total_employees"),
                 rounded(exact_mean("salary"), 2, T.DecimalType(16, 2)).alias("avg_salary"),
                 F.max_by(full_name(), top_key).alias("highest_paid_employee"),
                 F.max("salary").alias("greatest_salary_value"),
                 F.min("salary").alias("least_salary_value")))


def dept_payroll_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's payroll against its budget."""
    d, e = load(spark, data_dir, "departments", "employees")
    pay = e.groupBy("dept_id").agg(F.sum("salary").alias("_pay"))
    payroll = F.coalesce(F.col("_pay"), F.lit(Decimal(0))).cast(T.DecimalType(38, 2))
    return (d.join(pay, "dept_id", "left")
            .select("dept_id", "dept_name", "budget", payroll.alias("payroll"))
            .withColumn("over_budget", F.col("payroll") > F.col("budget")))


DEPT_PAYROLL_VS_BUDGET_SQL = """
SELECT d.dept_id, d.dept_name, d.budget,
       CAST(COALESCE(s.pay, 0) AS DECIMAL(38,2)) AS payroll,
       COALESCE(s.pay, 0) > d.budget AS over_budget
FROM departments d LEFT JOIN (SELECT dept_id, sum(salary) AS pay FROM employees GROUP BY dept_id) s
  ON s.dept_id = d.dept_id"""


def dept_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """COUNT(child key) over a left join, computed as a pre-aggregated count."""
    d, e = load(spark, data_dir, "departments", "employees")
    counts = e.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_n"))
    return (d.join(counts, "dept_id", "left")
            .select("dept_id", "dept_name", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("employee_count")))


DEPT_HEADCOUNT_SQL = """
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name"""


def dept_mean_salary_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose staff's mean salary exceeds 50000."""
    d, e = load(spark, data_dir, "departments", "employees")
    means = e.groupBy("dept_id").agg(exact_mean("salary").alias("_m"))
    return (d.select("dept_id", "dept_name").join(means, "dept_id")
            .where(F.col("_m") > 50000)
            .select("dept_id", "dept_name", F.col("_m").cast("double").alias("avg_salary")))


DEPT_MEAN_SALARY_HAVING_SQL = """
SELECT d.dept_id, d.dept_name, avg(e.salary)::DOUBLE AS avg_salary
FROM employees e JOIN departments d ON d.dept_id = e.dept_id
GROUP BY d.dept_id, d.dept_name HAVING avg(e.salary) > 50000"""


def monthly_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and assignment counts per project and month, repeated loads once."""
    a = load(spark, data_dir, "assignments")
    return (drop_copies(a.select("assignment_id", "project_id", "assignment_date", "hours_worked"), "assignment_id")
            .groupBy("project_id", month_start("assignment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("assignments"),
                 F.sum("hours_worked").cast(T.DecimalType(25, 1)).alias("total_hours")))


MONTHLY_PROJECT_HOURS_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, project_id, assignment_date, hours_worked FROM assignments)
SELECT project_id, CAST(date_trunc('month', assignment_date) AS DATE) AS month, count(*) AS assignments,
       CAST(sum(hours_worked) AS DECIMAL(25,1)) AS total_hours
FROM a GROUP BY 1, 2"""


def employee_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known employee and year: hours and distinct projects.

    Aggregated per (employee, year, project) before the join with
    employees, so the join carries one row per distinct triple."""
    a, e = load(spark, data_dir, "assignments", "employees")
    per_project = (drop_copies(a.select("assignment_id", "employee_id", "project_id", "assignment_date",
                                        "hours_worked"), "assignment_id")
                   .groupBy(F.col("employee_id").alias("emp_id"), F.year("assignment_date").alias("year"), "project_id")
                   .agg(F.sum("hours_worked").alias("_h")))
    return (per_project.groupBy("emp_id", "year")
            .agg(F.sum("_h").cast(T.DecimalType(25, 1)).alias("total_hours"),
                 F.count(F.lit(1)).alias("projects"))
            .join(e.select("emp_id", "dept_id"), "emp_id")
            .select("emp_id", "dept_id", F.col("year").cast("int"), "total_hours", "projects"))


EMPLOYEE_UTILIZATION_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, employee_id, project_id, assignment_date, hours_worked FROM assignments)
SELECT e.emp_id, e.dept_id, CAST(year(a.assignment_date) AS INTEGER) AS year,
       CAST(sum(a.hours_worked) AS DECIMAL(25,1)) AS total_hours, count(DISTINCT a.project_id) AS projects
FROM a JOIN employees e ON e.emp_id = a.employee_id
GROUP BY e.emp_id, e.dept_id, year(a.assignment_date)"""


def late_assignment_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of work, rows and rows loaded more than 30 days late."""
    a = load(spark, data_dir, "assignments")
    late = F.datediff(F.to_date("loaded_at"), F.col("assignment_date"))
    return (drop_copies(a.select("assignment_id", "assignment_date", "loaded_at"), "assignment_id")
            .withColumn("_late", late)
            .groupBy(month_start("assignment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_late") > 30, 1)).alias("late_rows"),
                 F.max("_late").cast("int").alias("max_lateness_days")))


LATE_ASSIGNMENT_LOADS_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, assignment_date, loaded_at FROM assignments),
l AS (SELECT assignment_date, CAST(loaded_at AS DATE) - assignment_date AS late FROM a)
SELECT CAST(date_trunc('month', assignment_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE late > 30) AS late_rows, CAST(max(late) AS INTEGER) AS max_lateness_days
FROM l GROUP BY 1"""


def top_paid_employees(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-paid employees, highest first, ties by emp_id; NULL
    salaries are left out. ORDER BY ... LIMIT k runs as a distributed top-k:
    each partition keeps its k best rows and only those are merged."""
    e = load(spark, data_dir, "employees")
    return (e.where(F.col("salary").isNotNull())
            .select("emp_id", full_name().alias("full_name"), "dept_id", "salary")
            .orderBy(F.col("salary").desc(), F.col("emp_id").asc())
            .limit(k))


TOP_PAID_EMPLOYEES_SQL = f"""
SELECT emp_id, {FULL_NAME_SQL} AS full_name, dept_id, salary FROM employees
WHERE salary IS NOT NULL ORDER BY salary DESC, emp_id LIMIT 10"""


def project_staffing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and month of work: distinct staff and hours, each
    assignment once. Hours are summed per (project, month, employee) first,
    so the busiest project spreads over its staff before the final sums."""
    a = load(spark, data_dir, "assignments")
    per_person = (drop_copies(a.select("assignment_id", "project_id", "employee_id", "assignment_date",
                                       "hours_worked"), "assignment_id")
                  .groupBy("project_id", month_start("assignment_date").alias("month"), "employee_id")
                  .agg(F.sum("hours_worked").alias("_h")))
    return (per_person.groupBy("project_id", "month")
            .agg(F.count("employee_id").alias("staff"),
                 F.sum("_h").cast(T.DecimalType(25, 1)).alias("total_hours")))


PROJECT_STAFFING_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, project_id, employee_id, assignment_date, hours_worked FROM assignments)
SELECT project_id, CAST(date_trunc('month', assignment_date) AS DATE) AS month,
       count(DISTINCT employee_id) AS staff, CAST(sum(hours_worked) AS DECIMAL(25,1)) AS total_hours
FROM a GROUP BY 1, 2"""
