"""Hand-derived answers on small seed tables, run through the real queries.

The seeds are made up for these tests: names and emails are invented, and
only the values the answers depend on (departments, salaries, dates,
managers, hours, budgets, grants) are chosen to give known results.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tablekit.operators.changes import conform
from tablekit.plans import access, integrity, staff_reports as sr
from tablekit.sources.schemas import SCHEMAS

D = Decimal
TS = dt.datetime(2024, 6, 1, 12)


def write_tables(spark, root, tables: dict[str, tuple[str, list[tuple]]]) -> str:
    """Write each (ddl, rows) as <root>/<name>.parquet under the table's schema."""
    for name, (ddl, rows) in tables.items():
        df = conform(spark.createDataFrame(rows, ddl), SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def ids(df, col="emp_id"):
    return sorted(r[col] for r in df.collect())


@pytest.fixture(scope="module")
def staffing(spark, tmp_path_factory):
    """Six employees in IT (1), Sales (2) and HR (3); four projects; six assignments."""
    emp = "emp_id bigint, first_name string, last_name string, dept_id int, salary decimal(10,2), " \
          "hire_date date, manager_id bigint, email string, updated_at timestamp_ntz"
    rows = [(1, "Ann", "Alder", 1, D("75000"), dt.date(2020, 1, 15), None, "a@x", TS),
            (2, "Ben", "Birch", 1, D("65000"), dt.date(2020, 3, 20), 1, "b@x", TS),
            (3, "Cal", "Cedar", 2, D("55000"), dt.date(2019, 6, 10), None, "c@x", TS),
            (4, "Dee", "Dogwood", 3, D("60000"), dt.date(2021, 2, 1), None, "d@x", TS),
            (5, "Eve", "Elm", 1, D("70000"), dt.date(2020, 8, 15), 1, None, TS),
            (6, "Fay", "Fir", 2, D("58000"), dt.date(2021, 5, 20), 3, "f@x", TS)]
    proj = "project_id bigint, project_name string, budget decimal(12,2), status string"
    projects = [(1, "Site", D("150000"), "Active"), (2, "Crm", D("200000"), "Active"),
                (3, "Promo", D("80000"), "Completed"), (4, "Migration", D("120000"), "Active")]
    asg = "assignment_id bigint, employee_id bigint, project_id bigint, hours_worked decimal(5,1), " \
          "assignment_date date, loaded_at timestamp_ntz"
    assignments = [(1, 1, 1, D("120.5"), dt.date(2024, 1, 15), TS), (2, 2, 1, D("95.0"), dt.date(2024, 1, 20), TS),
                   (3, 1, 4, D("80.0"), dt.date(2024, 2, 1), TS), (4, 3, 3, D("60.0"), dt.date(2024, 3, 5), TS),
                   (5, 5, 2, D("110.0"), dt.date(2024, 2, 20), TS), (6, 6, 3, D("75.5"), dt.date(2024, 3, 10), TS)]
    depts = [(1, "IT", "Asterby", TS), (2, "Sales", "Dunmar", TS), (3, "HR", "Kestrin", TS)]
    root = str(tmp_path_factory.mktemp("staffing"))
    return write_tables(spark, root, {
        "employees": (emp, rows), "projects": (proj, projects), "assignments": (asg, assignments),
        "departments": ("dept_id int, dept_name string, location string, created_at timestamp_ntz", depts)})


def test_staffing_filters_and_labels(spark, staffing):
    cats = {r["project_id"]: r["budget_category"] for r in sr.project_budget_category(spark, staffing).collect()}
    assert cats == {1: "Medium", 2: "Large", 3: "Small", 4: "Medium"}
    assert ids(sr.salary_between(spark, staffing)) == [2, 4, 5]
    assert ids(sr.managed_it_staff(spark, staffing)) == [2, 5]


def test_staffing_aggregates(spark, staffing):
    means = {r["dept_id"]: r["avg_salary"] for r in sr.avg_salary_by_department(spark, staffing).collect()}
    assert means == {1: D("70000.00"), 2: D("56500.00"), 3: D("60000.00")}
    hours = {r["project_name"]: r["total_hours"] for r in sr.project_total_hours(spark, staffing).collect()}
    assert hours == {"Site": D("215.5"), "Crm": D("110.0"), "Promo": D("135.5"), "Migration": D("80.0")}
    large = {r["dept_id"]: r["employee_count"] for r in sr.large_departments(spark, staffing).collect()}
    assert large == {1: 3, 2: 2}
    totals = sr.payroll_totals(spark, staffing).first()
    assert (totals["max_salary"], totals["min_salary"], totals["total_payroll"]) == (D("75000"), D("55000"), D("383000"))


def test_staffing_sets_and_subqueries(spark, staffing):
    assert ids(sr.union_high_paid_or_recent(spark, staffing)) == [1, 2, 4, 5, 6]
    assert ids(sr.intersect_it_high_paid(spark, staffing)) == [1, 5]
    assert ids(sr.unassigned_employees(spark, staffing)) == [4]
    assert ids(sr.employees_with_assignments(spark, staffing)) == [1, 2, 3, 5, 6]
    assert ids(sr.employees_on_active_projects(spark, staffing)) == [1, 2, 5]
    assert ids(sr.paid_above_any_sales(spark, staffing)) == [1, 2, 4, 5, 6]


def test_staffing_ranks_and_top_rows(spark, staffing):
    ranked = {r["emp_id"]: (r["salary_rank"], r["avg_hours_worked"])
              for r in sr.salary_rank_with_hours(spark, staffing).collect()}
    assert [ranked[i][0] for i in range(1, 7)] == [1, 3, 2, 1, 2, 1]
    assert ranked[1][1] == D("100.25") and ranked[4][1] is None
    busy = [tuple(r) for r in sr.busy_projects_distinct_staff(spark, staffing).collect()]
    assert busy == [("Site", D("215.5"), 2)]
    top = {r["dept_id"]: r["highest_paid_employee"] for r in sr.department_top_earner(spark, staffing).collect()}
    assert top == {1: "Ann Alder", 2: "Fay Fir", 3: "Dee Dogwood"}


@pytest.fixture(scope="module")
def organisation(spark, tmp_path_factory):
    """Departments 101-104 (104 empty), five employees (5 without department)
    managed by employee 3, five projects (5 without department)."""
    emp = "emp_id bigint, first_name string, last_name string, dept_id int, salary decimal(10,2), " \
          "manager_id bigint, updated_at timestamp_ntz"
    rows = [(1, "Gus", "Gale", 101, D("50000"), 3, TS), (2, "Hal", "Hart", 102, D("60000"), 3, TS),
            (3, "Ida", "Ives", 101, D("55000"), None, TS), (4, "Jon", "Jay", 103, D("65000"), 3, TS),
            (5, "Kim", "Kerr", None, D("45000"), 3, TS)]
    depts = [(101, "IT", "Norvale", TS), (102, "HR", "Quillan", TS), (103, "Sales", "Tremlow", TS),
             (104, "Legal", "Velport", TS)]
    projects = [(1, "Portal", 101, D("100000")), (2, "Payroll", 102, D("50000")), (3, "Leads", 103, D("75000")),
                (4, "Cloud", 101, D("150000")), (5, "Audit", None, D("200000"))]
    root = str(tmp_path_factory.mktemp("organisation"))
    return write_tables(spark, root, {
        "employees": (emp, rows),
        "departments": ("dept_id int, dept_name string, location string, created_at timestamp_ntz", depts),
        "projects": ("project_id bigint, project_name string, dept_id int, budget decimal(12,2)", projects)})


def test_shop_cascade_leaves_four_of_each(spark, tmp_path):
    # Five customers with one order each; order 1 has two lines. Only
    # customer 1 registered before the cut-off date.
    customers = [(i, f"c{i}", f"c{i}@x", dt.date(2019, 1, 1) if i == 1 else dt.date(2020, 1, 1)) for i in range(1, 6)]
    orders = [(i, i, dt.date(2024, 1, i), D("10.00"), "pending") for i in range(1, 6)]
    lines = [(1, 1, 1, 1, D("5.00")), (2, 1, 2, 1, D("5.00"))] + [(i + 1, i, i, 1, D("10.00")) for i in range(2, 6)]
    products = [(i, f"p{i}", D("5.00"), 10) for i in range(1, 6)]
    data = write_tables(spark, str(tmp_path / "shop"), {
        "shop_customers": ("customer_id bigint, name string, email string, registration_date date", customers),
        "shop_orders": ("order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2), "
                        "status string", orders),
        "order_lines": ("line_id bigint, order_id bigint, product_id int, quantity int, unit_price decimal(10,2)",
                        lines),
        "products": ("product_id int, name string, price decimal(10,2), stock_quantity int", products)})
    out = str(tmp_path / "out")
    deleted = integrity.delete_customers_cascade(spark, data, out_dir=out)
    assert sorted((r["table_name"], r["row_id"]) for r in deleted.collect()) == [
        ("order_lines", 1), ("order_lines", 2), ("shop_customers", 1), ("shop_orders", 1)]
    for name in ("shop_customers", "shop_orders", "order_lines"):
        assert spark.read.parquet(os.path.join(out, name, "v1")).count() == 4


def test_nested_roles(spark, tmp_path):
    # Made-up roles: viewer < entry < analyst < manager, each adding one
    # privilege on two tables; three login users hold one role each.
    objects = [(1, "public", "staff", "table", "db_admin", 1), (2, "public", "tasks", "table", "db_admin", 2)]
    log = [(10, "GRANT", "privilege", "viewer_role", None, ["SELECT"], "public", None)]
    seq = 11
    for member, role, priv in (("entry_role", "viewer_role", "INSERT"), ("analyst_role", "entry_role", "UPDATE"),
                               ("manager_role", "analyst_role", "DELETE")):
        log.append((seq, "GRANT", "role", member, role, None, None, None))
        log.append((seq + 1, "GRANT", "privilege", member, None, [priv], "public", "staff"))
        log.append((seq + 2, "GRANT", "privilege", member, None, [priv], "public", "tasks"))
        seq += 3
    for user, role in (("user_view", "viewer_role"), ("user_analyst", "analyst_role"), ("user_manager", "manager_role")):
        log.append((seq, "GRANT", "role", user, role, None, None, None))
        seq += 1
    roles = [(r, False, r.startswith("user_"), 0) for r in
             ("db_admin", "viewer_role", "entry_role", "analyst_role", "manager_role",
              "user_view", "user_analyst", "user_manager")]
    data = write_tables(spark, str(tmp_path / "access"), {
        "db_objects": ("object_id bigint, schema_name string, object_name string, kind string, owner string, "
                       "created_seq bigint", objects),
        "access_log": ("seq bigint, action string, kind string, grantee string, granted_role string, "
                       "privileges array<string>, schema_name string, object_name string", log),
        "db_roles": ("role_name string, is_superuser boolean, can_login boolean, created_seq bigint", roles)})
    effective = {}
    for r in access.effective_access_audit(spark, data).collect():
        effective.setdefault(r["role_name"], set()).add((r["object_id"], r["privilege"]))

    def both(*privileges):
        return {(o, p) for o in (1, 2) for p in privileges}

    assert effective["user_view"] == both("SELECT")
    assert effective["user_analyst"] == both("SELECT", "INSERT", "UPDATE")
    assert effective["user_manager"] == both("SELECT", "INSERT", "UPDATE", "DELETE")
    depths = {(r["member"], r["role_name"]): r["depth"] for r in access.role_closure(spark, data).collect()}
    assert max(depths.values()) == 4 and depths[("user_manager", "viewer_role")] == 4


def test_revokes_and_schema_wide_grants(spark, tmp_path):
    # Made-up access history: a schema-wide grant before a view exists and
    # another after it; an UPDATE granted then revoked; one member revoked.
    objects = [(1, "public", "staff", "table", "auditors", 1), (2, "public", "staff_view", "view", "db_admin", 15)]
    log = [(10, "GRANT", "privilege", "hr_team", None, ["SELECT"], "public", None),
           (11, "GRANT", "privilege", "hr_team", None, ["UPDATE"], "public", "staff"),
           (12, "REVOKE", "privilege", "hr_team", None, ["UPDATE"], "public", "staff"),
           (13, "GRANT", "role", "member_one", "hr_team", None, None, None),
           (14, "GRANT", "role", "member_two", "hr_team", None, None, None),
           (16, "REVOKE", "role", "member_two", "hr_team", None, None, None),
           (20, "GRANT", "privilege", "report_team", None, ["SELECT"], "public", None)]
    roles = [(r, False, r.startswith("member"), 0) for r in
             ("auditors", "db_admin", "db_owners", "hr_team", "member_one", "member_two", "report_team")]
    data = write_tables(spark, str(tmp_path / "access"), {
        "db_objects": ("object_id bigint, schema_name string, object_name string, kind string, owner string, "
                       "created_seq bigint", objects),
        "access_log": ("seq bigint, action string, kind string, grantee string, granted_role string, "
                       "privileges array<string>, schema_name string, object_name string", log),
        "db_roles": ("role_name string, is_superuser boolean, can_login boolean, created_seq bigint", roles)})
    held = {}
    for r in access.effective_access_audit(spark, data).collect():
        held.setdefault(r["role_name"], set()).add((r["object_id"], r["privilege"]))
    assert held["hr_team"] == {(1, "SELECT")}
    assert held["member_one"] == {(1, "SELECT")}
    assert "member_two" not in held
    assert held["report_team"] == {(1, "SELECT"), (2, "SELECT")}
    reassigned = access.reassign_owner(spark, data, out_dir=str(tmp_path / "o"))
    owners = {r["object_id"]: r["owner"] for r in reassigned.collect()}
    assert owners == {1: "db_owners", 2: "db_admin"}
