"""The payroll script job against the same statements executed by DuckDB
as real UPDATE, DELETE and INSERT statements on copies of the tables: the
per-statement counts and every table the job leaves behind must agree."""

from __future__ import annotations

import os

import duckdb
import pytest

from tablekit.plans.common import load, sql_mean
from tablekit.plans.script import run_payroll_script
from tablekit.sources.storage import Workspace
from tests.oracle import rows_of_spark, rows_of_sql

BATCH = "(SELECT DISTINCT change_seq, first_name, last_name, email, dept_id FROM staff_changes WHERE op = 'I')"
HIRE = """INSERT INTO employees (emp_id, first_name, last_name, email, dept_id, salary, status, hire_date)
SELECT m.mx + row_number() OVER (ORDER BY b.change_seq), b.first_name, b.last_name, b.email, b.dept_id,
       40000.00, 'Active', DATE '2027-01-01'
FROM {batch} b, (SELECT COALESCE(max(emp_id), 0) AS mx FROM employees) m"""

def enter(rows: str, salary: str = "40000.00", day: str = "DATE '2027-01-01'") -> str:
    """INSERT of literal (place, first_name, last_name, dept_id, salary or nothing) rows with the next keys."""
    pay = "v.salary" if salary == "own" else salary
    return (f"INSERT INTO employees (emp_id, first_name, last_name, dept_id, salary, status, hire_date) "
            f"SELECT m.mx + v.n, v.a, v.b, v.dept, {pay}, 'Active', {day} "
            f"FROM (VALUES {rows}) v(n, a, b, dept, salary), (SELECT max(emp_id) AS mx FROM employees) m")


STATEMENTS = [
    enter("(1, 'Ada', 'Field', 101, 0)", day="NULL"),
    enter("(1, 'Ben', 'Marsh', 102, 0)", day="DATE '2024-04-10'"),
    "INSERT INTO departments (dept_id, dept_name, budget, manager_id) SELECT m.mx + v.n, v.a, v.b, v.n "
    "FROM (VALUES (1, 'IT', 120000), (2, 'HR', 80000), (3, 'Sales', 150000)) v(n, a, b), "
    "(SELECT max(dept_id) AS mx FROM departments) m",
    enter("(1, 'Ivy', 'Moor', 106, 0)", salary="42500 * 1.1"),
    "CREATE TABLE it_staff_snapshot AS SELECT * FROM employees WHERE dept_id = 101",
    "UPDATE employees SET salary = round(salary * 1.10, 2)",
    "UPDATE employees SET status = 'Senior' WHERE salary > 60000 AND hire_date < DATE '2020-01-01'",
    "UPDATE employees SET salary_band = CASE WHEN salary > 80000 THEN 'Management' "
    "WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior' ELSE 'Junior' END",
    "UPDATE employees SET dept_id = NULL WHERE status = 'Inactive'",
    "UPDATE departments d SET budget = (SELECT " + sql_mean("e.salary", 2, factor_num=12, factor_den=10)
    + " FROM employees e WHERE e.dept_id = d.dept_id)",
    "UPDATE employees SET salary = round(salary * 1.15, 2), status = 'Promoted' "
    "WHERE dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'Sales')",
    "DELETE FROM employees WHERE status = 'Terminated' "
    "OR (salary < 40000 AND hire_date > DATE '2023-01-01' AND dept_id IS NULL)",
    "DELETE FROM departments WHERE dept_id NOT IN (SELECT dept_id FROM projects WHERE dept_id IS NOT NULL)",
    "DELETE FROM projects WHERE end_date < DATE '2023-01-01'",
    enter("(1, 'Cleo', 'Stone', NULL, 0)", salary="NULL"),
    "UPDATE employees SET dept_id = 0 WHERE dept_id IS NULL",
    "DELETE FROM employees WHERE salary IS NULL OR dept_id IS NULL",
    HIRE.format(batch=BATCH),
    "UPDATE employees SET salary = salary + 5000 "
    "WHERE dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'IT')",
    "DELETE FROM employees WHERE hire_date < DATE '2020-01-01'",
    HIRE.format(batch=f"(SELECT * FROM {BATCH} c WHERE NOT EXISTS (SELECT 1 FROM employees e "
                      "WHERE e.first_name = c.first_name AND e.last_name = c.last_name))"),
    "UPDATE employees e SET salary = round(salary * CASE WHEN (SELECT budget FROM departments d "
    "WHERE d.dept_id = e.dept_id) > 100000 THEN 1.10 ELSE 1.05 END, 2)",
    enter("(1, 'Dora', 'Vale', 103, 120000), (2, 'Eli', 'Brook', 101, 60000), (3, 'Fay', 'Ridge', 104, 65000), "
          "(4, 'Gus', 'Heath', 105, 58000), (5, 'Hal', 'Combe', 101, 70000)", salary="own"),
    "UPDATE employees SET salary = round(salary * 1.10, 2) WHERE last_name IN ('Vale', 'Brook', 'Ridge', 'Heath', 'Combe')",
    "CREATE TABLE employee_archive AS SELECT * FROM employees WHERE status = 'Inactive'",
    "DELETE FROM employees WHERE status = 'Inactive'",
    "UPDATE projects p SET end_date = end_date + 30 WHERE budget > 50000 "
    "AND (SELECT count(*) FROM employees e WHERE e.dept_id = p.dept_id) > 3",
]


def replay(data_dir: str):
    con = duckdb.connect()
    for t in ("employees", "departments", "projects", "staff_changes"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    con.execute("ALTER TABLE employees ADD COLUMN salary_band VARCHAR")
    counts = []
    for sql in STATEMENTS:
        if sql.startswith("CREATE TABLE"):
            con.execute(sql)
            name = sql.split()[2]
            counts.append(con.execute(f"SELECT count(*) FROM {name}").fetchone()[0])
        else:
            counts.append(con.execute(sql).fetchone()[0])
    # The archive statement is a CREATE plus a DELETE; the job logs the moved rows once.
    counts.pop(STATEMENTS.index("DELETE FROM employees WHERE status = 'Inactive'"))
    return con, counts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_script_matches_replay(spark, small_dir, odd_dir, tmp_path, which):
    data_dir = small_dir if which == "small" else odd_dir
    ws = Workspace(spark, str(tmp_path / "ws"))
    for name in ("employees", "departments", "projects", "staff_changes"):
        ws.attach(name, load(spark, data_dir, name))
    log = sorted(run_payroll_script(ws).collect(), key=lambda r: r["step"])
    con, counts = replay(data_dir)
    assert [r["affected_rows"] for r in log] == counts
    employees_cols = ", ".join(ws.table("employees").columns)
    for table in ("employees", "departments", "projects", "employee_archive", "it_staff_snapshot"):
        cols = employees_cols if table in ("employees", "employee_archive") else "*"
        if table == "it_staff_snapshot":
            cols = ", ".join(ws.table(table).columns)
        assert rows_of_spark(ws.table(table)) == rows_of_sql(con, f"SELECT {cols} FROM {table}"), table
