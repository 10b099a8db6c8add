"""Bulk change jobs on the staffing tables.

Each job reads the current tables, computes the new version of the table
it changes, writes it under a fresh run folder in the shared folder, and
returns the rows it affected (the RETURNING list). With out_dir, it starts
from the tables that earlier jobs left there and commits its own beside them.
All new values are computed from the old row; a row changes only where its
condition is true.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.functions import exact_mean, rounded, scaled
from tablekit.operators.changes import Change, archive_rows, assign_serial, conform, delete_where, update_where
from tablekit.operators.dedupe import drop_copies, latest_per_key
from tablekit.operators.schema import SchemaChange, evolve, misfits as schema_misfits
from tablekit.plans.common import dept_ids_named, open_tables, sql_mean
from tablekit.session import ensure_checkpoint_dir
from tablekit.sources.schemas import EMPLOYEE_DEFAULTS
from tablekit.sources.storage import Workspace
from tablekit.sources.values import defaults_of

SALARY = T.DecimalType(10, 2)
AS_OF = date(2027, 1, 1)


def _run(spark: SparkSession, job: str, data_dir: str, out_dir: str | None, change: Callable[..., Change],
         *names: str) -> DataFrame:
    """Change the first of the named tables and publish it; returns the affected rows."""
    ws, *tables = open_tables(spark, job, data_dir, out_dir, *names)
    done = change(*tables)
    ws.publish(names[0], done.table)
    return done.affected


# --- updates -----------------------------------------------------------------

def raise_all(employees: DataFrame, factor: str) -> Change:
    """UPDATE employees SET salary = salary * factor, exact and rounded to cents."""
    return update_where(employees, None, {"salary": scaled("salary", factor, SALARY)},
                        ["emp_id", F.col("salary").alias("old_salary"),
                         scaled("salary", factor, SALARY).alias("new_salary")])


def salary_increase_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """UPDATE employees SET salary = salary * 1.10 (exact, rounded half up)."""
    return _run(spark, "salary_increase_all", data_dir, out_dir, lambda e: raise_all(e, "1.10"), "employees")


SALARY_INCREASE_ALL_SQL = """
SELECT emp_id, salary AS old_salary, CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) AS new_salary FROM employees"""


def promote_senior(employees: DataFrame) -> Change:
    """SET status = 'Senior' for salaries above 60000 hired before 2020."""
    cond = (F.col("salary") > 60000) & (F.col("hire_date") < F.lit(date(2020, 1, 1)))
    return update_where(employees, cond, {"status": F.lit("Senior")},
                        ["emp_id", F.col("status").alias("old_status"), F.lit("Senior").alias("new_status")])


def promote_senior_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Promote long-serving high earners to Senior and write employees."""
    return _run(spark, "promote_senior_status", data_dir, out_dir, promote_senior, "employees")


PROMOTE_SENIOR_STATUS_SQL = """
SELECT emp_id, status AS old_status, 'Senior' AS new_status FROM employees
WHERE salary > 60000 AND hire_date < DATE '2020-01-01'"""


def salary_band(salary: Column) -> Column:
    """Management above 80000, Senior from 50000 to 80000, Junior otherwise (NULL too)."""
    return (F.when(salary > 80000, "Management").when(salary.between(50000, 80000), "Senior")
            .otherwise("Junior"))


def label_salary_bands(employees: DataFrame) -> Change:
    """SET salary_band = CASE ...: the band becomes a column of employees."""
    band = salary_band(F.col("salary"))
    return Change(employees.withColumn("salary_band", band),
                  employees.select("emp_id", band.alias("salary_band")))


def salary_band_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each employee's salary band into employees and return the bands."""
    return _run(spark, "salary_band_labels", data_dir, out_dir, label_salary_bands, "employees")


SALARY_BAND_LABELS_SQL = """
SELECT emp_id, CASE WHEN salary > 80000 THEN 'Management' WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior'
                    ELSE 'Junior' END AS salary_band FROM employees"""


def reset_inactive_dept(employees: DataFrame) -> Change:
    """SET dept_id = DEFAULT (NULL) WHERE status = 'Inactive'."""
    return update_where(employees, F.col("status") == "Inactive", {"dept_id": F.lit(None)},
                        ["emp_id", F.col("dept_id").alias("old_dept_id")])


def reset_dept_for_inactive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reset the department of inactive employees to NULL and write employees."""
    return _run(spark, "reset_dept_for_inactive", data_dir, out_dir, reset_inactive_dept, "employees")


RESET_DEPT_FOR_INACTIVE_SQL = "SELECT emp_id, dept_id AS old_dept_id FROM employees WHERE status = 'Inactive'"


def budget_from_mean_salary(departments: DataFrame, employees: DataFrame) -> Change:
    """SET budget = (SELECT AVG(salary) * 1.2 ... correlated on dept_id):
    the correlated subquery is a per-dept aggregate left-joined back, so a
    department with no salary gets NULL."""
    means = employees.groupBy("dept_id").agg(exact_mean("salary").alias("_m"))
    new_budget = rounded(F.col("_m") * F.lit(Decimal("1.2")), 2, T.DecimalType(15, 2))
    j = departments.join(means, "dept_id", "left")
    table = j.withColumn("budget", new_budget).select(*departments.columns)
    affected = j.select("dept_id", F.col("budget").alias("old_budget"), new_budget.alias("new_budget"))
    return Change(table, affected)


def dept_budget_from_avg_salary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set each department's budget to 1.2 times its mean salary and write departments."""
    return _run(spark, "dept_budget_from_avg_salary", data_dir, out_dir, budget_from_mean_salary, "departments", "employees")


DEPT_BUDGET_FROM_AVG_SALARY_SQL = f"""
SELECT d.dept_id, d.budget AS old_budget,
       CAST((SELECT {sql_mean("e.salary", 2, factor_num=12, factor_den=10)} FROM employees e
             WHERE e.dept_id = d.dept_id) AS DECIMAL(15,2)) AS new_budget
FROM departments d"""


def _in_named(departments: DataFrame, name: str) -> DataFrame:
    return dept_ids_named(departments, name).select(F.col("dept_id").alias("_named")).distinct()


def flag_named_dept(employees: DataFrame, departments: DataFrame, name: str) -> DataFrame:
    """employees plus _in: whether its department is named exactly name."""
    return (employees.join(_in_named(departments, name), F.col("dept_id") == F.col("_named"), "left")
            .withColumn("_in", F.col("_named").isNotNull()).drop("_named"))


def it_raise(employees: DataFrame, departments: DataFrame) -> Change:
    """SET salary = salary + 5000 for employees of departments named IT."""
    flagged = flag_named_dept(employees, departments, "IT")
    new_salary = (F.col("salary") + F.lit(Decimal(5000))).cast(SALARY)
    change = update_where(flagged, F.col("_in"), {"salary": new_salary},
                          ["emp_id", F.col("salary").alias("old_salary"), new_salary.alias("new_salary")])
    return Change(change.table.drop("_in"), change.affected)


def it_raise_returning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise IT salaries by 5000, write employees, return old and new salaries."""
    return _run(spark, "it_raise_returning", data_dir, out_dir, it_raise, "employees", "departments")


IT_RAISE_RETURNING_SQL = """
SELECT emp_id, salary AS old_salary, CAST(salary + 5000 AS DECIMAL(10,2)) AS new_salary FROM employees e
WHERE dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'IT')"""


def promote_sales(employees: DataFrame, departments: DataFrame) -> Change:
    """SET salary = salary * 1.15, status = 'Promoted' in one statement."""
    flagged = flag_named_dept(employees, departments, "Sales")
    new_salary = scaled("salary", "1.15", SALARY)
    change = update_where(flagged, F.col("_in"), {"salary": new_salary, "status": F.lit("Promoted")},
                          ["emp_id", F.col("salary").alias("old_salary"), new_salary.alias("new_salary"),
                           F.col("status").alias("old_status"), F.lit("Promoted").alias("new_status")])
    return Change(change.table.drop("_in"), change.affected)


def sales_promotion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise Sales salaries by 15% and mark them Promoted, write employees."""
    return _run(spark, "sales_promotion", data_dir, out_dir, promote_sales, "employees", "departments")


SALES_PROMOTION_SQL = """
SELECT emp_id, salary AS old_salary, CAST(round(salary * 1.15, 2) AS DECIMAL(10,2)) AS new_salary,
       status AS old_status, 'Promoted' AS new_status FROM employees
WHERE dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'Sales')"""


def raise_by_budget(employees: DataFrame, departments: DataFrame) -> Change:
    """SET salary = salary * CASE WHEN (dept budget) > 100000 THEN 1.10 ELSE 1.05 END.
    The scalar lookup is a left join on the department key."""
    budgets = departments.select(F.col("dept_id").alias("_d"), F.col("budget").alias("_b"))
    j = employees.join(budgets, F.col("dept_id") == F.col("_d"), "left")
    factor = F.when(F.col("_b") > 100000, F.lit(Decimal("1.10"))).otherwise(F.lit(Decimal("1.05")))
    new_salary = rounded(F.col("salary") * factor, 2, SALARY)
    table = j.withColumn("salary", new_salary).select(*employees.columns)
    affected = j.select("emp_id", F.col("salary").alias("old_salary"), new_salary.alias("new_salary"))
    return Change(table, affected)


def raise_by_department_budget(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise salaries by 10% or 5% by department budget and write employees."""
    return _run(spark, "raise_by_department_budget", data_dir, out_dir, raise_by_budget, "employees", "departments")


RAISE_BY_DEPARTMENT_BUDGET_SQL = """
SELECT e.emp_id, e.salary AS old_salary,
       CAST(round(e.salary * CASE WHEN d.budget > 100000 THEN 1.10 ELSE 1.05 END, 2) AS DECIMAL(10,2)) AS new_salary
FROM employees e LEFT JOIN departments d ON d.dept_id = e.dept_id"""


def extend_projects(projects: DataFrame, employees: DataFrame) -> Change:
    """end_date + 30 days where budget > 50000 and the department has more
    than three employees (correlated count as a pre-aggregated join)."""
    heads = employees.groupBy(F.col("dept_id").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    j = projects.join(heads, F.col("dept_id") == F.col("_d"), "left")
    cond = (F.col("budget") > 50000) & (F.coalesce(F.col("_n"), F.lit(0)) > 3)
    new_end = F.date_add("end_date", 30)
    change = update_where(j, cond, {"end_date": new_end},
                          ["project_id", F.col("end_date").alias("old_end_date"), new_end.alias("new_end_date")])
    return Change(change.table.select(*projects.columns), change.affected)


def extend_busy_projects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Push back well-funded, well-staffed projects by 30 days and write projects."""
    return _run(spark, "extend_busy_projects", data_dir, out_dir, extend_projects, "projects", "employees")


EXTEND_BUSY_PROJECTS_SQL = """
SELECT project_id, end_date AS old_end_date, CAST(end_date + INTERVAL 30 DAY AS DATE) AS new_end_date
FROM projects p
WHERE budget > 50000 AND (SELECT count(*) FROM employees e WHERE e.dept_id = p.dept_id) > 3"""


# --- deletes -----------------------------------------------------------------

def delete_terminated(employees: DataFrame) -> Change:
    """DELETE terminated staff and low-paid recent hires without department."""
    cond = (F.col("status") == "Terminated") | (
        (F.col("salary") < 40000) & (F.col("hire_date") > F.lit(date(2023, 1, 1))) & F.col("dept_id").isNull())
    return delete_where(employees, cond)


def delete_terminated_returning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete terminated and unplaced low-paid recent hires, returning them."""
    return _run(spark, "delete_terminated_returning", data_dir, out_dir, delete_terminated, "employees")


DELETE_TERMINATED_RETURNING_SQL = """
SELECT * FROM employees
WHERE status = 'Terminated' OR (salary < 40000 AND hire_date > DATE '2023-01-01' AND dept_id IS NULL)"""


def delete_unreferenced_departments(departments: DataFrame, projects: DataFrame) -> Change:
    """DELETE ... WHERE dept_id NOT IN (SELECT non-NULL dept_id FROM projects).
    The subquery has no NULLs, so NOT IN is exactly an anti join."""
    refs = projects.where(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    kept = departments.join(refs, "dept_id", "left_semi")
    gone = departments.join(refs, "dept_id", "left_anti")
    return Change(kept, gone.select("dept_id", "dept_name", "location"))


def delete_departments_without_projects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete departments no project refers to, returning them."""
    return _run(spark, "delete_departments_without_projects", data_dir, out_dir, delete_unreferenced_departments, "departments", "projects")


DELETE_DEPARTMENTS_WITHOUT_PROJECTS_SQL = """
SELECT dept_id, dept_name, location FROM departments
WHERE dept_id NOT IN (SELECT dept_id FROM projects WHERE dept_id IS NOT NULL)"""


def archive_inactive(employees: DataFrame, archive: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split employees into the rest, the grown archive and the moved Inactive rows."""
    return archive_rows(employees, F.col("status") == "Inactive", archive)


def archive_inactive_employees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move status 'Inactive' rows to employee_archive (created with the
    employees columns when absent) and remove them from employees. Both tables
    change in one commit and the archive only grows, so a run stopped halfway
    moves nothing and a repeated one adds nothing."""
    ws, e = open_tables(spark, "archive_inactive_employees", data_dir, out_dir, "employees")
    remaining, _, moved = archive_inactive(e)
    ws.publish_all({"employees": remaining}, append={"employee_archive": moved})
    return moved


ARCHIVE_INACTIVE_EMPLOYEES_SQL = "SELECT * FROM employees WHERE status = 'Inactive'"


# --- inserts -----------------------------------------------------------------

def insert_batch(staff_changes: DataFrame) -> DataFrame:
    """The insert changes of the feed, each change_seq once."""
    return drop_copies(staff_changes.where(F.col("op") == "I"), "change_seq")


def hire(employees: DataFrame, batch: DataFrame, as_of: date = AS_OF, defaults: dict[str, object] | None = None,
         highest_key: int = 0) -> tuple[DataFrame, DataFrame]:
    """INSERT new hires with SERIAL keys and column defaults.

    Keys continue in change_seq order after the largest emp_id, or after
    highest_key if that is larger (its row may be gone); the change's own
    emp_id is ignored. Omitted columns take the table's defaults, hire_date
    the fixed as-of date. Returns (new rows, the employees table with them
    appended)."""
    ensure_checkpoint_dir(employees.sparkSession)
    defaults = EMPLOYEE_DEFAULTS if defaults is None else defaults
    # The largest key so far: one row, broadcast into the numbering.
    start = employees.agg(F.greatest(F.coalesce(F.max("emp_id"), F.lit(0)), F.lit(highest_key)).alias("m"))
    keyed = assign_serial(batch.select("change_seq", "first_name", "last_name", "email", "dept_id"),
                          "change_seq", "emp_id", start)
    types = {f.name: f.dataType for f in employees.schema.fields}
    fill = {c: F.lit(v).cast(types[c]) for c, v in defaults.items() if c in types}
    hires = keyed.withColumn("hire_date", F.lit(as_of)).withColumns(fill)
    return hires, employees.unionByName(conform(hires, employees.schema, defaults))


def hire_into(ws: Workspace, batch: DataFrame) -> DataFrame:
    """Hire a batch into the workspace's employees and record the largest key given out.

    Only the new rows are written once the workspace holds the table."""
    e, facts = ws.table("employees"), ws.facts("employees")
    hires, table = hire(e, batch, defaults=facts.get("defaults"), highest_key=facts.get("highest_key", 0))
    last = hires.agg(F.max("emp_id")).first()[0]
    known = {"employees": {"highest_key": last} if last else {}}
    if ws.version("employees"):
        rows = conform(hires, e.schema, facts.get("defaults") or EMPLOYEE_DEFAULTS)
        ws.publish_all({}, append={"employees": rows}, facts=known)
    else:
        ws.publish_all({"employees": table}, facts=known)
    return hires


def hire_new_staff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hire the feed's insert changes with new keys and defaults, returning keys and names."""
    ws, _, c = open_tables(spark, "hire_new_staff", data_dir, out_dir, "employees", "staff_changes")
    return hire_into(ws, insert_batch(c)).select(
        "change_seq", "emp_id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "salary", "status", "hire_date")


HIRE_NEW_STAFF_SQL = """
WITH b AS (SELECT DISTINCT change_seq, first_name, last_name FROM staff_changes WHERE op = 'I'),
m AS (SELECT COALESCE(max(emp_id), 0) AS mx FROM employees)
SELECT b.change_seq, m.mx + row_number() OVER (ORDER BY b.change_seq) AS emp_id,
       b.first_name || ' ' || b.last_name AS full_name, CAST(40000.00 AS DECIMAL(10,2)) AS salary,
       'Active' AS status, DATE '2027-01-01' AS hire_date
FROM b, m"""


def insert_values(table: DataFrame, name: str, key: str, rows: list[dict[str, object]]) -> Change:
    """INSERT INTO name (columns) VALUES ...: a few literal rows with the next keys.

    A column that a row leaves out takes the table's default; an explicit NULL stays."""
    start = F.broadcast(table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_start")))
    columns = {f.name: f.dataType for f in table.schema.fields}
    defaults = defaults_of(name)
    complete = [{**defaults, **row} for row in rows]
    named = [c for c in columns if any(c in row for row in complete)]
    schema = T.StructType([T.StructField("_n", T.IntegerType())] + [T.StructField(c, columns[c]) for c in named])
    batch = table.sparkSession.createDataFrame([(i + 1, *(row.get(c) for c in named)) for i, row in enumerate(complete)], schema)
    new = conform(batch.crossJoin(start).withColumn(key, F.col("_start") + F.col("_n")), table.schema)
    return Change(table.unionByName(new), new)


def new_names_only(employees: DataFrame, batch: DataFrame) -> DataFrame:
    """INSERT ... WHERE NOT EXISTS (same first and last name): an anti join.
    A NULL name never equals, so such rows are always inserted."""
    names = employees.select("first_name", "last_name").dropna().distinct()
    return batch.join(names, ["first_name", "last_name"], "left_anti")


def insert_if_absent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hire the feed's insert changes whose names are new, returning them."""
    ws, e, c = open_tables(spark, "insert_if_absent", data_dir, out_dir, "employees", "staff_changes")
    return hire_into(ws, new_names_only(e, insert_batch(c))).select("change_seq", "first_name", "last_name")


INSERT_IF_ABSENT_SQL = """
SELECT DISTINCT change_seq, first_name, last_name FROM staff_changes c
WHERE op = 'I' AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.first_name = c.first_name
                                                           AND e.last_name = c.last_name)"""


# --- schema evolution --------------------------------------------------------

# The employees migration: middle_name and employment_status are added
# (the latter backfilled with, and defaulting to, 'ACTIVE'), dept_id is
# narrowed to smallint, salary widened to decimal(12,2), notes dropped.
EMPLOYEE_MIGRATION = SchemaChange(
    add={"middle_name": T.StringType(), "employment_status": T.StringType()},
    add_defaults={"employment_status": "ACTIVE"},
    alter={"dept_id": T.ShortType(), "salary": T.DecimalType(12, 2)},
    drop=("notes",),
    defaults={"employment_status": "ACTIVE"},
)
MIGRATED_ORDER = ["emp_id", "first_name", "last_name", "middle_name", "email", "phone", "dept_id", "salary",
                  "hire_date", "manager_id", "status", "employment_status", "updated_at"]
# Defaults of the migrated table: rows inserted after the migration get
# employment_status 'ACTIVE' when they leave it out, besides the old defaults.
MIGRATED_DEFAULTS = {**EMPLOYEE_DEFAULTS, **EMPLOYEE_MIGRATION.defaults}


def migrate_employees(employees: DataFrame) -> DataFrame:
    """Every employees row under the migrated schema, in one projection."""
    return evolve(employees, EMPLOYEE_MIGRATION, MIGRATED_ORDER)


def misfits(employees: DataFrame) -> DataFrame:
    """Rows whose values would not survive the narrowed types."""
    return schema_misfits(employees, EMPLOYEE_MIGRATION)


def migrate_employee_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Migrate employees to the new schema after checking every value fits.
    The new defaults are recorded with the table, for later hires."""
    ws, e = open_tables(spark, "migrate_employee_schema", data_dir, out_dir, "employees")
    if not misfits(e).isEmpty():
        raise ValueError("employees holds values that do not fit the new column types; nothing written")
    return ws.publish("employees", migrate_employees(e), defaults=MIGRATED_DEFAULTS)


MIGRATE_EMPLOYEE_SCHEMA_SQL = """
SELECT emp_id, first_name, last_name, CAST(NULL AS VARCHAR) AS middle_name, email, phone,
       CAST(dept_id AS SMALLINT) AS dept_id, CAST(salary AS DECIMAL(12,2)) AS salary, hire_date, manager_id,
       status, 'ACTIVE' AS employment_status, updated_at
FROM employees"""


# --- change feed -------------------------------------------------------------

IMAGE_COLUMNS = ["first_name", "last_name", "email", "dept_id", "salary", "status"]
KEPT_COLUMNS = ["phone", "hire_date", "manager_id", "notes"]


def apply_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into employees: per emp_id the change with the
    largest change_seq decides ('D' removes; 'I'/'U' upsert the image
    columns and keep the others). Repeated deliveries are harmless since
    picking the largest change_seq is idempotent. One aggregation on the
    feed and one full outer join with the table."""
    last = latest_per_key(changes.select("emp_id", "change_seq", "op", *IMAGE_COLUMNS, "changed_at"),
                          "emp_id", "change_seq")
    last = last.select(*[F.col(c).alias(f"_c_{c}") for c in last.columns])
    j = employees.join(last, F.col("emp_id") == F.col("_c_emp_id"), "full")
    changed = F.col("_c_emp_id").isNotNull()
    cols = []
    for f in employees.schema.fields:
        c = f.name
        if c == "emp_id":
            cols.append(F.coalesce(F.col("emp_id"), F.col("_c_emp_id")).alias(c))
        elif c in IMAGE_COLUMNS:
            cols.append(F.when(changed, F.col(f"_c_{c}")).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.col("_c_changed_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.where(~changed | (F.col("_c_op") != "D")).select(*cols)


@dataclass
class FeedState:
    """What a change-feed merge leaves behind for the next run: the new
    table, the batches applied so far, and per emp_id the change_seq of
    the change that decided its row."""

    table: DataFrame
    applied_batches: DataFrame
    marks: DataFrame


def merge_change_feed(employees: DataFrame, changes: DataFrame, applied_batches: DataFrame | None = None,
                      marks: DataFrame | None = None) -> FeedState:
    """Apply the batches of a change feed not applied before.

    Batches in applied_batches are skipped, so a restarted or repeated run
    applies none twice; a change no newer than the mark of its emp_id (the
    change_seq that last decided that row) is ignored, so a late, older
    change never overwrites a newer one."""
    fresh = changes
    if applied_batches is not None:
        fresh = fresh.join(applied_batches.select("batch_id"), "batch_id", "left_anti")
    if marks is not None:
        fresh = (fresh.join(marks.select("emp_id", F.col("change_seq").alias("_mark")), "emp_id", "left")
                 .where(F.col("_mark").isNull() | (F.col("change_seq") > F.col("_mark"))).drop("_mark"))
    table = apply_changes(employees, fresh)
    new_batches = fresh.select("batch_id").distinct()
    ledger = new_batches if applied_batches is None else applied_batches.select("batch_id").unionByName(
        new_batches).distinct()
    winners = fresh.groupBy("emp_id").agg(F.max("change_seq").alias("change_seq"))
    new_marks = winners if marks is None else (
        marks.select("emp_id", "change_seq").unionByName(winners)
        .groupBy("emp_id").agg(F.max("change_seq").alias("change_seq")))
    return FeedState(table, ledger, new_marks)


def upsert_staff_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the staff change feed into employees and write the new table,
    the ledger of applied batches and the per-employee change marks. A later
    run into the same folder applies only batches that the ledger lacks."""
    ws, e, c = open_tables(spark, "upsert_staff_changes", data_dir, out_dir, "employees", "staff_changes")
    earlier = [ws.table(n) if ws.has(n) else None for n in ("applied_batches", "change_marks")]
    state = merge_change_feed(e, c, *earlier)
    written = ws.publish_all({"employees": state.table, "applied_batches": state.applied_batches,
                              "change_marks": state.marks})
    return written["employees"]


UPSERT_STAFF_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM staff_changes),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_seq DESC) = 1)
SELECT e.* FROM employees e WHERE e.emp_id NOT IN (SELECT emp_id FROM last)
UNION ALL
SELECT l.emp_id, l.first_name, l.last_name, l.email, e.phone, l.dept_id, l.salary, e.hire_date, e.manager_id,
       l.status, e.notes, l.changed_at AS updated_at
FROM last l LEFT JOIN employees e ON e.emp_id = l.emp_id WHERE l.op <> 'D'"""
