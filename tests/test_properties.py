"""Properties of the operators, checked on small rows.

Every row in this module (employees, products, students, feeds) is made up
for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions import completed_years, exact_mean, rounded, scaled
from tablekit.operators.changes import assign_serial, conform, delete_where, update_where
from tablekit.operators.views import CheckedView, StoredSummary, ViewRegistry, keyed_diff
from tablekit.plans.changes import apply_changes, merge_change_feed, misfits
from tablekit.sources.schemas import SCHEMAS

EMP = SCHEMAS["employees"]


def emp_rows(spark, rows):
    """Employees with only the columns a test sets; the rest are NULL."""
    base = spark.createDataFrame(rows, "emp_id bigint, dept_id int, salary decimal(10,2), status string")
    return conform(base, EMP)


def test_serial_keys_are_gap_free_and_ordered(spark):
    batch = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq")).repartition(13)
    keyed = assign_serial(batch, "seq", "k", 1000, partitions=7).collect()
    pairs = sorted((r["seq"], r["k"]) for r in keyed)
    assert [k for _, k in pairs] == list(range(1001, 6001))


def test_update_reads_old_row_and_null_spares(spark):
    df = emp_rows(spark, [(1, 10, Decimal("100.00"), "A"), (2, None, Decimal("50.00"), "B")])
    ch = update_where(df, F.col("dept_id") == 10,
                      {"salary": F.col("salary") * 2, "status": F.concat(F.col("status"), F.col("salary").cast("string"))})
    rows = {r["emp_id"]: r for r in ch.table.collect()}
    assert rows[1]["salary"] == Decimal("200.00") and rows[1]["status"] == "A100.00"
    assert rows[2]["salary"] == Decimal("50.00") and ch.affected.count() == 1


def test_delete_keeps_plus_deleted_equal_input(spark):
    df = emp_rows(spark, [(i, i % 3 if i % 5 else None, Decimal(i), "x") for i in range(1, 60)])
    ch = delete_where(df, F.col("dept_id") == 1)
    assert ch.table.count() + ch.affected.count() == df.count()
    assert ch.table.unionByName(ch.affected).exceptAll(df).isEmpty()


def test_half_away_from_zero_and_exact_factor(spark):
    df = spark.createDataFrame([(Decimal("0.05"),), (Decimal("-0.05"),), (Decimal("50.00"),)], "s decimal(10,2)")
    got = [r[0] for r in df.select(scaled("s", "1.10", T.DecimalType(10, 2))).collect()]
    assert got == [Decimal("0.06"), Decimal("-0.06"), Decimal("55.00")]
    one = spark.createDataFrame([(Decimal("1.00"),), (Decimal("2.00"),), (Decimal("2.00"),)], "s decimal(10,2)")
    assert one.agg(rounded(exact_mean("s"), 2, T.DecimalType(16, 2))).first()[0] == Decimal("1.67")


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame([(date(2020, 2, 29),), (date(2020, 1, 1),), (date(2020, 1, 2),), (None,)], "d date")
    got = [r[0] for r in df.select(completed_years(date(2027, 1, 1), "d")).collect()]
    assert got == [6, 7, 6, None]
    feb = [r[0] for r in df.select(completed_years(date(2023, 2, 28), "d")).collect()]
    assert feb[0] == 2


def test_view_replace_must_keep_columns(spark):
    df = emp_rows(spark, [(1, 10, Decimal("1.00"), "A")])
    views = ViewRegistry(spark)
    views.define("v", lambda: df.select("emp_id", "salary"))
    views.replace("v", lambda: df.select("emp_id", "salary", "status"))
    with pytest.raises(ValueError):
        views.replace("v", lambda: df.select("salary", "emp_id"))


def test_check_option_rejects_rows_outside(spark):
    df = emp_rows(spark, [(1, 101, Decimal("1.00"), "A"), (2, 102, Decimal("1.00"), "A"), (3, None, None, "A")])
    view = CheckedView(F.col("dept_id") == 101)
    ok, bad = view.split_insert(df)
    assert [r[0] for r in ok.collect()] == [1]
    assert sorted(r[0] for r in bad.collect()) == [2, 3]
    with pytest.raises(ValueError):
        view.update(df, F.lit(True), {"dept_id": F.lit(102)}, ["emp_id"])


def test_stored_summary_deferred_and_diff_roundtrip(spark, tmp_path):
    state = {"df": spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k int, v int")}
    summary = StoredSummary(spark, str(tmp_path / "s"), lambda: state["df"], with_data=False)
    with pytest.raises(RuntimeError):
        summary.read()
    old = summary.refresh()
    state["df"] = spark.createDataFrame([(1, 10), (2, 25), (4, 40)], "k int, v int")
    new = summary.refresh()
    diff = {r["k"]: r["change"] for r in keyed_diff(old, new, ["k"], ["v"]).collect()}
    assert diff == {2: "update", 3: "delete", 4: "insert"}
    assert sorted(map(tuple, summary.read().collect())) == [(1, 10), (2, 25), (4, 40)]


def test_change_feed_is_idempotent_and_order_free(spark):
    # Made-up change feed: emp 1 updated twice (older change delivered last),
    # emp 2 deleted, emp 3 inserted, emp 4 untouched; one change delivered twice.
    employees = emp_rows(spark, [(1, 10, Decimal("1.00"), "A"), (2, 10, Decimal("2.00"), "A"),
                                 (4, 10, Decimal("4.00"), "A")])
    feed_schema = SCHEMAS["staff_changes"]
    rows = [(5, 1, "U", "N", "L", None, 11, Decimal("9.00"), "B", None, 1),
            (3, 1, "U", "O", "L", None, 12, Decimal("8.00"), "C", None, 2),
            (4, 2, "D", None, None, None, None, None, None, None, 1),
            (6, 3, "I", "X", "Y", None, None, None, "Active", None, 2),
            (6, 3, "I", "X", "Y", None, None, None, "Active", None, 2)]
    feed = spark.createDataFrame(rows, feed_schema)
    once = apply_changes(employees, feed)
    twice = apply_changes(once, feed)
    got = {r["emp_id"]: r for r in once.collect()}
    assert set(got) == {1, 3, 4}
    assert got[1]["salary"] == Decimal("9.00") and got[1]["dept_id"] == 11
    assert got[3]["phone"] is None and got[3]["status"] == "Active"
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_misfits_find_values_too_wide_for_smallint(spark):
    df = emp_rows(spark, [(1, 40000, Decimal("1.00"), "A"), (2, 12, Decimal("1.00"), "A")])
    assert [r["emp_id"] for r in misfits(df).collect()] == [1]


def test_feed_merge_skips_applied_batches_and_older_changes(spark):
    # Made-up feed in two deliveries; the second holds a change for emp 1
    # older than the one already applied, and a repeat of batch 1.
    employees = emp_rows(spark, [(1, 10, Decimal("1.00"), "A")])
    schema = SCHEMAS["staff_changes"]
    first = spark.createDataFrame([(5, 1, "U", "N", "L", None, 11, Decimal("9.00"), "B", None, 1)], schema)
    second = spark.createDataFrame([(5, 1, "U", "N", "L", None, 11, Decimal("9.00"), "B", None, 1),
                                    (3, 1, "U", "O", "L", None, 12, Decimal("8.00"), "C", None, 2),
                                    (7, 2, "I", "P", "Q", None, 13, None, "Active", None, 2)], schema)
    s1 = merge_change_feed(employees, first)
    s2 = merge_change_feed(s1.table, second, s1.applied_batches, s1.marks)
    got = {r["emp_id"]: r for r in s2.table.collect()}
    assert got[1]["salary"] == Decimal("9.00") and got[1]["dept_id"] == 11
    assert got[2]["last_name"] == "Q"
    assert sorted(r[0] for r in s2.applied_batches.collect()) == [1, 2]
    s3 = merge_change_feed(s2.table, second.unionByName(first), s2.applied_batches, s2.marks)
    assert sorted(map(tuple, s3.table.collect())) == sorted(map(tuple, s2.table.collect()))


def test_natural_join_uses_every_shared_name(spark):
    from tablekit.operators.joins import natural_join
    a = spark.createDataFrame([(1, 10, "x"), (2, 20, "y"), (3, None, "z")], "k int, m int, a string")
    b = spark.createDataFrame([(1, 10, "p"), (2, 21, "q"), (3, None, "r")], "k int, m int, b string")
    got = natural_join(a, b).collect()
    assert [tuple(r) for r in got] == [(1, 10, "x", "p")]
    assert natural_join(a, b).columns == ["k", "m", "a", "b"]
    c = spark.createDataFrame([("u",)], "c string")
    assert natural_join(a, c).count() == 3


def test_top_paid_is_sorted(spark, small_dir):
    from tablekit.plans.staff_reports import TOP_PAID_EMPLOYEES_SQL, top_paid_employees
    from tests.oracle import duck
    got = [tuple(r) for r in top_paid_employees(spark, small_dir).collect()]
    want = [tuple(r) for r in duck(small_dir).execute(TOP_PAID_EMPLOYEES_SQL).fetchall()]
    assert got == want


def test_project_overview_counts_matched_departments_only(spark):
    from tablekit.plans.reports import project_overview
    # Made-up rows: project 2 names department 99, which does not exist but
    # which two employees also carry; its team must be 0.
    d = spark.createDataFrame([(1, "IT", "X")], "dept_id int, dept_name string, location string")
    e = spark.createDataFrame([(1, 1), (2, 1), (3, 99), (4, 99)], "emp_id bigint, dept_id int")
    p = spark.createDataFrame([("A", Decimal("1.00"), 1), ("B", Decimal("2.00"), 99), ("C", None, None)],
                              "project_name string, budget decimal(12,2), dept_id int")
    got = {r["project_name"]: r["team_size"] for r in project_overview(p, d, e).collect()}
    assert got == {"A": 2, "B": 0, "C": 0}


def test_checked_insert_rejects_whole_batch(spark):
    from tablekit.operators.constraints import batch_violations, insert_checked
    from tablekit.sources.values import values
    table = values(spark, "products", ["product_id", "name", "price", "stock_quantity"],
                   [(1, "Desk", Decimal("10.00"), 3)])
    good = values(spark, "products", ["product_id", "name", "price", "stock_quantity"],
                  [(2, "Lamp", Decimal("5.00"), 1), (3, "Pen", Decimal("1.00"), 0)])
    rules = {"price_nonnegative": F.col("price") < 0}
    assert insert_checked(table, good, "products", "product_id", rules, ("name",)).count() == 3
    bad = values(spark, "products", ["product_id", "name", "price", "stock_quantity"],
                 [(1, "Desk", Decimal("10.00"), 3), (4, None, Decimal("-1.00"), 2), (5, "Cup", None, 1),
                  (5, "Cup", None, 1)])
    found = {(r["row_id"], r["rule"]) for r in batch_violations(bad, table, "products", "product_id", rules,
                                                                 ("name",)).collect()}
    assert found == {(1, "key_exists"), (4, "price_nonnegative"), (4, "name_not_null"), (5, "key_repeated")}
    with pytest.raises(ValueError):
        insert_checked(table, bad, "products", "product_id", rules, ("name",))


def test_defaults_fill_omitted_columns_after_migration(spark):
    from tablekit.operators.changes import insert_rows
    from tablekit.plans.changes import MIGRATED_DEFAULTS, migrate_employees
    from tablekit.sources.values import values
    old = emp_rows(spark, [(1, 10, Decimal("5.00"), "A")])
    migrated = migrate_employees(old)
    assert migrated.first()["employment_status"] == "ACTIVE" and migrated.first()["salary"] == Decimal("5.00")
    batch = values(spark, "employees", ["emp_id", "last_name"], [(2, "New")])
    after = {r["emp_id"]: r for r in insert_rows(migrated, batch, MIGRATED_DEFAULTS).collect()}
    assert after[2]["employment_status"] == "ACTIVE" and after[2]["salary"] == Decimal("40000.00")
    assert after[2]["middle_name"] is None and after[1]["employment_status"] == "ACTIVE"


def test_command_line_finds_queries():
    from tablekit.__main__ import find_query
    from tablekit.plans.reports import report_dept_dashboard
    assert find_query("report_dept_dashboard") is report_dept_dashboard
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_orphans_skip_null_references(spark):
    from tablekit.operators.constraints import orphans
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id int, parent int")
    parent = spark.createDataFrame([(10,), (10,), (11,)], "pk int")
    assert [r["id"] for r in orphans(child, "parent", parent, "pk").collect()] == [3]


def test_stored_summary_reopened_finds_committed_version(spark, tmp_path):
    root = str(tmp_path / "summary")
    state = {"df": spark.createDataFrame([(1, 10)], "k int, v int")}
    first = StoredSummary(spark, root, lambda: state["df"], with_data=False)
    assert not StoredSummary(spark, root, lambda: state["df"], with_data=False).populated
    first.refresh()
    state["df"] = spark.createDataFrame([(1, 11)], "k int, v int")
    first.refresh()
    again = StoredSummary(spark, root, lambda: state["df"], with_data=True)
    assert again.version == 2 and [tuple(r) for r in again.read().collect()] == [(1, 11)]


def test_schema_change_in_one_rewrite(spark):
    from tablekit.operators.schema import SchemaChange, evolve, misfits as schema_misfits
    # Made-up student rows; the change adds, alters, enforces a length and drops.
    students = spark.createDataFrame(
        [(1, "Ana", "555-0100", Decimal("3.50"), 2024, "x"), (2, "Bo", "555-0101-ext-12345", None, None, "y")],
        "student_id int, first_name string, phone string, gpa decimal(3,2), graduation_year int, notes string")
    change = SchemaChange(add={"middle_name": T.StringType(), "student_status": T.StringType()},
                          add_defaults={"student_status": "ACTIVE"},
                          alter={"graduation_year": T.ShortType(), "gpa": T.DecimalType(4, 2)},
                          max_lengths={"phone": 15}, drop=("notes",))
    out = evolve(students, change)
    assert out.columns == ["student_id", "first_name", "phone", "gpa", "graduation_year", "middle_name",
                           "student_status"]
    assert dict(out.dtypes)["graduation_year"] == "smallint" and dict(out.dtypes)["gpa"] == "decimal(4,2)"
    assert {r["student_status"] for r in out.collect()} == {"ACTIVE"}
    assert [r["student_id"] for r in schema_misfits(students, change).collect()] == [2]


def test_declared_types_survive_a_parquet_round_trip(spark, tmp_path):
    import datetime as dt
    from tablekit.sources.storage import Workspace
    schema = T.StructType([T.StructField("s", T.ShortType()), T.StructField("d", T.DecimalType(15, 2)),
                           T.StructField("b", T.BooleanType()), T.StructField("day", T.DateType()),
                           T.StructField("ntz", T.TimestampNTZType()), T.StructField("tz", T.TimestampType()),
                           T.StructField("iv", T.DayTimeIntervalType()), T.StructField("txt", T.StringType())])
    rows = [(1, Decimal("12.34"), True, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 8),
             dt.timedelta(days=30, hours=2), "ë"), (None,) * 8]
    df = spark.createDataFrame(rows, schema)
    back = Workspace(spark, str(tmp_path / "ws")).publish("types", df)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
