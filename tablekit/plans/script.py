"""The payroll maintenance script as one job.

Replays the ordered statements of a payroll round on the staff tables:
snapshot, raises, status and band updates, department budget
recomputation, deletes, hires with generated keys, conditional inserts,
archiving and project extensions. Each statement reads the current version
left by its predecessors, so it sees every earlier change. A table is
published (written and read back) after every few statements that change
it and at the end, which bounds the plan a statement builds on without
paying a write per statement; serial keys are fixed by a checkpoint when
they are assigned. The job returns one row per statement with the number
of rows it affected.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions import scaled
from tablekit.operators.changes import Change, delete_where, update_where
from tablekit.plans import changes as ch
from tablekit.plans.common import load
from tablekit.sources.storage import Workspace
from tablekit.session import run_dir


#: Staff and departments that the round enters by hand, with made-up names. A column left out takes its default.
FIRST_STAFF = [{"first_name": "Ada", "last_name": "Field", "dept_id": 101}]
DATED_STAFF = [{"first_name": "Ben", "last_name": "Marsh", "dept_id": 102, "hire_date": date(2024, 4, 10)}]
NEW_DEPARTMENTS = [{"dept_name": "IT", "budget": Decimal(120_000), "manager_id": 1},
                   {"dept_name": "HR", "budget": Decimal(80_000), "manager_id": 2},
                   {"dept_name": "Sales", "budget": Decimal(150_000), "manager_id": 3}]
UNPLACED_STAFF = [{"first_name": "Cleo", "last_name": "Stone", "dept_id": None, "salary": None}]
LATE_STAFF = [{"first_name": first, "last_name": last, "dept_id": dept, "salary": Decimal(salary)} for first, last, dept, salary in (
    ("Dora", "Vale", 103, 120_000), ("Eli", "Brook", 101, 60_000), ("Fay", "Ridge", 104, 65_000),
    ("Gus", "Heath", 105, 58_000), ("Hal", "Combe", 101, 70_000))]
#: Department number of staff without a department, once the round has marked them.
UNASSIGNED = 0


def raise_named(employees: DataFrame, last_names: list[str]) -> Change:
    """SET salary = salary * 1.10 WHERE last_name IN (...)."""
    return update_where(employees, F.col("last_name").isin(last_names), {"salary": scaled("salary", "1.10", ch.SALARY)})


def _log(step: int, statement: str, table: str, affected: DataFrame) -> DataFrame:
    return affected.agg(F.count(F.lit(1)).alias("affected_rows")).select(
        F.lit(step).alias("step"), F.lit(statement).alias("statement"), F.lit(table).alias("table_name"),
        "affected_rows")


def run_payroll_script(ws: Workspace, as_of: date = ch.AS_OF, publish_every: int = 4) -> DataFrame:
    """Run the script on the workspace tables employees, departments,
    projects and staff_changes; returns the per-statement log."""
    log: list[DataFrame] = []
    pending: dict[str, int] = {}

    def apply(statement: str, table: str, change: Change) -> None:
        log.append(_log(len(log) + 1, statement, table, change.affected))
        ws.attach(table, change.table)
        pending[table] = pending.get(table, 0) + 1
        if pending[table] >= publish_every:
            ws.publish(table, ws.table(table))
            pending[table] = 0

    def e() -> DataFrame:
        return ws.table("employees")

    def d() -> DataFrame:
        return ws.table("departments")

    def p() -> DataFrame:
        return ws.table("projects")

    def enter(statement: str, rows: list[dict[str, object]]) -> None:
        apply(statement, "employees", ch.insert_values(e(), "employees", "emp_id", rows))

    today = {"hire_date": as_of}
    enter("enter one employee with defaults", FIRST_STAFF)
    enter("enter one employee with a hire date", DATED_STAFF)
    apply("enter departments", "departments", ch.insert_values(d(), "departments", "dept_id", NEW_DEPARTMENTS))
    enter("enter one employee on a computed salary",
          [{"first_name": "Ivy", "last_name": "Moor", "dept_id": 106, "salary": Decimal(42_500) * Decimal("1.1"), **today}])
    snap = ws.publish("it_staff_snapshot", e().where(F.col("dept_id") == 101))
    log.append(_log(len(log) + 1, "snapshot department 101 staff", "it_staff_snapshot", snap))
    apply("raise every salary by 10%", "employees", ch.raise_all(e(), "1.10"))
    apply("status Senior for long-serving high earners", "employees", ch.promote_senior(e()))
    apply("label salary bands", "employees", ch.label_salary_bands(e()))
    apply("reset department of inactive staff", "employees", ch.reset_inactive_dept(e()))
    apply("department budget from mean salary", "departments", ch.budget_from_mean_salary(d(), e()))
    apply("promote Sales staff", "employees", ch.promote_sales(e(), d()))
    apply("delete terminated and unplaced recent low earners", "employees", ch.delete_terminated(e()))
    apply("delete departments without projects", "departments",
          ch.delete_unreferenced_departments(d(), p()))
    apply("delete projects ended before 2023", "projects",
          delete_where(p(), F.col("end_date") < F.lit(date(2023, 1, 1))))
    enter("enter one employee without department and salary", [{**row, **today} for row in UNPLACED_STAFF])
    apply("mark staff without department", "employees",
          update_where(e(), F.col("dept_id").isNull(), {"dept_id": F.lit(UNASSIGNED)}))
    apply("delete staff without salary or department", "employees",
          delete_where(e(), F.col("salary").isNull() | F.col("dept_id").isNull()))
    batch = ch.insert_batch(ws.table("staff_changes"))
    hires, table = ch.hire(e(), batch, as_of)
    apply("hire new staff", "employees", Change(table, hires))
    apply("raise IT salaries by 5000", "employees", ch.it_raise(e(), d()))
    apply("delete staff hired before 2020", "employees",
          delete_where(e(), F.col("hire_date") < F.lit(date(2020, 1, 1))))
    fresh = ch.new_names_only(e(), batch)
    hires, table = ch.hire(e(), fresh, as_of)
    apply("hire staff whose names are new", "employees", Change(table, hires))
    apply("raise by department budget", "employees", ch.raise_by_budget(e(), d()))
    enter("enter five employees", [{**row, **today} for row in LATE_STAFF])
    apply("raise the five by 10%", "employees", raise_named(e(), [row["last_name"] for row in LATE_STAFF]))
    remaining, archive, moved = ch.archive_inactive(e())
    ws.publish("employee_archive", archive)
    apply("archive inactive staff", "employees", Change(remaining, moved))
    apply("extend well-staffed projects by 30 days", "projects", ch.extend_projects(p(), e()))
    ws.publish_all({name: ws.table(name) for name, n in pending.items() if n > 0})
    out = log[0]
    for part in log[1:]:
        out = out.unionByName(part)
    return out


def payroll_change_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole payroll script on the tables of data_dir."""
    e, d, p, c = load(spark, data_dir, "employees", "departments", "projects", "staff_changes")
    ws = Workspace(spark, run_dir(spark, "payroll_change_script"))
    for name, df in (("employees", e), ("departments", d), ("projects", p), ("staff_changes", c)):
        ws.attach(name, df)
    return run_payroll_script(ws)
