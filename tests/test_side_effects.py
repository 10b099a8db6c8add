"""What the writing jobs leave behind: the tables they publish, checked
against their inputs. Each job writes into a test folder (out_dir); every
published table is version v1 of its name there."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tablekit.plans import access, changes, integrity, views
from tablekit.plans.common import load
from tablekit.operators.dedupe import drop_copies
from tablekit.plans.maintenance import compare_copy
from tablekit.sources.schemas import SCHEMAS
from tablekit.sources.storage import Workspace


def table(spark, out_dir, name, version=1):
    return spark.read.parquet(os.path.join(out_dir, name, f"v{version}"))


def same_rows(a, b) -> bool:
    """Same rows with the same multiplicity (grouped +1/-1 comparison)."""
    return bool(compare_copy("t", a.select(*b.columns), b).first()["verified"])


def test_validate_shop_quarantine_is_complete_and_clean(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    violations = integrity.validate_shop_tables(spark, odd_dir, out_dir=out)
    for name, key in (("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("order_lines", "line_id")):
        src = load(spark, odd_dir, name)
        ok = table(spark, out, name)
        bad = table(spark, out, f"{name}_quarantine")
        assert same_rows(ok.unionByName(bad.drop("rules")), src)
        bad_ids = violations.where(F.col("table_name") == name).select(F.col("row_id").alias(key)).distinct()
        assert ok.join(bad_ids, key, "left_semi").isEmpty()


def test_ingest_clean_plus_quarantine_is_deduplicated_input(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    integrity.ingest_staff_tables(spark, odd_dir, out_dir=out)
    a = drop_copies(load(spark, odd_dir, "assignments"), "assignment_id")
    ok, bad = table(spark, out, "assignments"), table(spark, out, "assignments_quarantine")
    assert same_rows(ok.unionByName(bad.drop("rules")), a)
    e = load(spark, odd_dir, "employees")
    assert same_rows(table(spark, out, "employees").unionByName(table(spark, out, "employees_quarantine")
                                                                .drop("rules")), e)


def test_cascade_leaves_no_orphans(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    deleted = integrity.delete_customers_cascade(spark, odd_dir, out_dir=out)
    cu, so, ol = (table(spark, out, n) for n in ("shop_customers", "shop_orders", "order_lines"))
    gone_c = deleted.where("table_name = 'shop_customers'").select(F.col("row_id").alias("customer_id"))
    gone_o = deleted.where("table_name = 'shop_orders'").select(F.col("row_id").alias("order_id"))
    assert so.join(gone_c, "customer_id", "left_semi").isEmpty()
    assert ol.join(gone_o, "order_id", "left_semi").isEmpty()
    total = sum(load(spark, odd_dir, n).count() for n in ("shop_customers", "shop_orders", "order_lines"))
    assert cu.count() + so.count() + ol.count() + deleted.count() == total


def test_archive_plus_remaining_is_input(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    moved = changes.archive_inactive_employees(spark, odd_dir, out_dir=out)
    arch, rest = table(spark, out, "employee_archive"), table(spark, out, "employees")
    assert same_rows(arch, moved)
    assert same_rows(arch.unionByName(rest), load(spark, odd_dir, "employees"))


def test_insert_if_absent_twice_inserts_nothing(spark, odd_dir, tmp_path):
    first = str(tmp_path / "first")
    changes.insert_if_absent(spark, odd_dir, out_dir=first)
    employees = table(spark, first, "employees")
    batch = changes.insert_batch(load(spark, odd_dir, "staff_changes"))
    again = changes.new_names_only(employees, batch)
    assert again.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).isEmpty()


def test_hired_keys_continue_after_largest(spark, small_dir, tmp_path):
    out = str(tmp_path)
    hires = changes.hire_new_staff(spark, small_dir, out_dir=out)
    before = load(spark, small_dir, "employees").agg(F.max("emp_id")).first()[0]
    keys = sorted(r[0] for r in hires.select("emp_id").collect())
    assert keys == list(range(before + 1, before + 1 + len(keys)))
    after = table(spark, out, "employees")
    assert after.count() == load(spark, small_dir, "employees").count() + len(keys)
    assert after.agg(F.max("emp_id")).first()[0] == keys[-1]


def test_migration_refuses_values_that_do_not_fit(spark, tmp_path):
    # Made-up employees file whose dept_id does not fit a smallint.
    data = tmp_path / "data"
    rows = spark.createDataFrame([(1, "A", 40000), (2, "B", 7)], "emp_id bigint, last_name string, dept_id int")
    from tablekit.operators.changes import conform
    from tablekit.sources.schemas import SCHEMAS
    conform(rows, SCHEMAS["employees"]).write.parquet(str(data / "employees.parquet"))
    with pytest.raises(ValueError):
        changes.migrate_employee_schema(spark, str(data), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out" / "employees").exists()


def test_view_update_then_view_read_shows_new_salaries(spark, small_dir, tmp_path):
    out = str(tmp_path)
    changed = views.view_update_through(spark, small_dir, out_dir=out)
    after = table(spark, out, "employees").where("dept_id = 102")
    dept101 = table(spark, out, "employees").where("dept_id = 101")
    got = dept101.join(changed.select("emp_id", "new_salary"), "emp_id")
    assert got.where(F.col("salary") != F.col("new_salary")).isEmpty()
    assert after.count() == load(spark, small_dir, "employees").where("dept_id = 102").count()


def test_check_option_inserts_accepted_and_keeps_rejected(spark, small_dir, tmp_path):
    out = str(tmp_path)
    verdict = views.view_insert_check_option(spark, small_dir, out_dir=out)
    accepted = verdict.where("accepted").count()
    assert table(spark, out, "employees").count() == load(spark, small_dir, "employees").count() + accepted
    assert table(spark, out, "rejected_inserts").count() == verdict.count() - accepted


def test_snapshot_keeps_old_salaries(spark, small_dir, tmp_path):
    out = str(tmp_path)
    snap = views.snapshot_it_staff(spark, small_dir, out_dir=out)
    base = load(spark, small_dir, "employees").where("dept_id = 101")
    assert same_rows(snap, base)
    raised = table(spark, out, "employees").where("dept_id = 101").where(F.col("salary") > 0)
    if not raised.isEmpty():
        assert not same_rows(raised.select("salary"), base.where(F.col("salary") > 0).select("salary"))


def test_restrict_keeps_referenced_products(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    verdict = integrity.products_delete_restrict(spark, odd_dir, out_dir=out)
    kept = table(spark, out, "products")
    lines = load(spark, odd_dir, "order_lines").where(F.col("product_id").isNotNull())
    before = lines.join(load(spark, odd_dir, "products"), "product_id", "left_semi").count()
    assert lines.join(kept, "product_id", "left_semi").count() == before
    assert kept.count() == load(spark, odd_dir, "products").count() - verdict.where("deletable").count()


def test_reassign_owner_drops_departing_access(spark, small_dir, tmp_path):
    out = str(tmp_path)
    objects = access.reassign_owner(spark, small_dir, out_dir=out)
    assert objects.where("owner = 'auditors'").isEmpty()
    assert table(spark, out, "privileges_in_force").where("grantee = 'auditors'").isEmpty()
    assert table(spark, out, "memberships_in_force").where("member = 'auditors'").isEmpty()


def test_unique_rule_recorded_only_when_adopted(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    report = integrity.add_unique_email_constraint(spark, odd_dir, out_dir=out).first()
    adopted = table(spark, out, "adopted_constraints").count()
    assert adopted == (1 if report["adopted"] else 0)
    dups = duckdb.connect().execute(
        f"SELECT count(*) FROM (SELECT email FROM read_parquet('{odd_dir}/shop_customers.parquet') "
        "WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)").fetchone()[0]
    assert report["violating_values"] == dups


def test_second_run_continues_from_the_first(spark, small_dir, tmp_path):
    out = str(tmp_path)
    changes.salary_increase_all(spark, small_dir, out_dir=out)
    changes.salary_increase_all(spark, small_dir, out_dir=out)
    once = changes.raise_all(load(spark, small_dir, "employees"), "1.10").table
    assert same_rows(Workspace(spark, out).table("employees"), changes.raise_all(once, "1.10").table)


def test_generated_keys_are_never_given_twice(spark, small_dir, tmp_path):
    out = str(tmp_path)
    first = {r["emp_id"] for r in changes.hire_new_staff(spark, small_dir, out_dir=out).collect()}
    ws = Workspace(spark, out)
    ws.publish("employees", ws.table("employees").where(~F.col("emp_id").isin(sorted(first)[-3:])))  # the newest leave
    second = {r["emp_id"] for r in changes.hire_new_staff(spark, small_dir, out_dir=out).collect()}
    assert len(first) == len(second) and min(second) == max(first) + 1
    table_now = Workspace(spark, out).table("employees")
    assert table_now.count() == load(spark, small_dir, "employees").count() + 2 * len(first) - 3


def test_insert_if_absent_on_its_own_output_inserts_only_rows_without_a_name(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    changes.insert_if_absent(spark, odd_dir, out_dir=out)
    again = changes.insert_if_absent(spark, odd_dir, out_dir=out)
    batch = changes.insert_batch(load(spark, odd_dir, "staff_changes"))
    nameless = batch.where("first_name IS NULL OR last_name IS NULL").select("change_seq", "first_name", "last_name")
    assert same_rows(again, nameless)


def test_archive_grows_and_a_repeated_run_adds_nothing(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    first = changes.archive_inactive_employees(spark, odd_dir, out_dir=out).count()
    assert changes.archive_inactive_employees(spark, odd_dir, out_dir=out).count() == 0
    ws = Workspace(spark, out)
    ws.publish("employees", ws.table("employees").withColumn(
        "status", F.when(F.col("emp_id") % 10 == 0, "Inactive").otherwise(F.col("status"))))
    more = changes.archive_inactive_employees(spark, odd_dir, out_dir=out).count()
    ws = Workspace(spark, out)
    assert more > 0 and ws.table("employee_archive").count() == first + more
    assert ws.table("employee_archive").count() + ws.table("employees").count() == load(spark, odd_dir, "employees").count()


def test_stopped_run_leaves_tables_as_they_were(spark, small_dir, tmp_path):
    out = str(tmp_path)
    changes.salary_increase_all(spark, small_dir, out_dir=out)
    before = Workspace(spark, out).table("employees")
    load(spark, small_dir, "employees").limit(1).write.parquet(os.path.join(out, "employees", "v2"))  # never committed
    assert same_rows(Workspace(spark, out).table("employees"), before)
    changes.promote_senior_status(spark, small_dir, out_dir=out)
    assert same_rows(Workspace(spark, out).table("employees"), changes.promote_senior(before).table)


def test_change_feed_on_its_own_output_changes_nothing(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    first = changes.upsert_staff_changes(spark, odd_dir, out_dir=out)
    assert same_rows(changes.upsert_staff_changes(spark, odd_dir, out_dir=out), first)


def test_hires_after_the_migration_take_the_new_default(spark, small_dir, tmp_path):
    out = str(tmp_path)
    changes.migrate_employee_schema(spark, small_dir, out_dir=out)
    hired = changes.hire_new_staff(spark, small_dir, out_dir=out).select("emp_id")
    rows = Workspace(spark, out).table("employees").join(hired, "emp_id").select("employment_status", "status", "salary")
    assert {tuple(map(str, r)) for r in rows.collect()} == {("ACTIVE", "Active", "40000.00")}


def test_write_that_breaks_an_adopted_rule_is_rejected(spark, tmp_path):
    # Made-up customers without repeated addresses.
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    rows = [(i, f"n{i}", f"c{i}@example.com", None, None) for i in range(5)]
    customers = spark.createDataFrame(rows, SCHEMAS["shop_customers"])
    customers.write.parquet(f"{data}/shop_customers.parquet")
    assert integrity.add_unique_email_constraint(spark, data, out_dir=out).first()["adopted"]
    ws = Workspace(spark, out)
    ws.attach("shop_customers", customers)
    with pytest.raises(ValueError, match="shop_customers_email_key"):
        ws.publish("shop_customers", customers.withColumn("email", F.lit("same@example.com")))
    assert Workspace(spark, out).version("shop_customers") == 0
    assert ws.publish("shop_customers", customers).count() == 5


def test_published_view_shows_rows_added_later(spark, small_dir, tmp_path):
    data = str(tmp_path)
    staff = load(spark, small_dir, "employees").where("dept_id = 102")
    staff.write.parquet(f"{data}/employees.parquet")
    view = views.hr_employee_view(spark, data)
    n = view.count()
    staff.limit(2).write.mode("append").parquet(f"{data}/employees.parquet")
    assert spark.table("hr_employees").count() == n + 2 == views.hr_employee_view(spark, data).count()
