"""Loads under rules: verdicts against a replay in order, and what the jobs leave behind when they run twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekit.plans import loading
from tablekit.plans.common import load
from tablekit.plans.maintenance import compare_copy
from tablekit.sources.storage import Workspace

IMAGE = ["first_name", "last_name", "email", "dept_id", "salary", "status"]


def same_rows(a, b) -> bool:
    return bool(compare_copy("t", a.select(*b.columns), b).first()["verified"])


def replay(employees, changes, departments):
    """Each change as one statement on a dictionary of employees, in change_seq order."""
    staff = {r["emp_id"]: r.asDict() for r in employees.collect()}
    depts = {r["dept_id"] for r in departments.collect()}
    verdicts = {}
    for r in sorted({r["change_seq"]: r for r in changes.collect()}.values(), key=lambda r: r["change_seq"]):
        key, there = r["emp_id"], r["emp_id"] in staff
        broken = [name for name, bad in (
            ("name_required", r["last_name"] is None), ("salary_positive", r["salary"] is not None and r["salary"] <= 0),
            ("primary_key", r["op"] == "I" and there),
            ("dept_fk", r["dept_id"] is not None and r["dept_id"] not in depts)) if bad and r["op"] != "D"]
        outcome = "no_row" if r["op"] != "I" and not there else "rejected" if broken else "applied"
        if outcome == "applied":
            if r["op"] == "D":
                del staff[key]
            else:
                old = staff.get(key, {c: None for c in employees.columns})
                staff[key] = {**old, "emp_id": key, **{c: r[c] for c in IMAGE}, "updated_at": r["changed_at"]}
        verdicts[r["change_seq"]] = (outcome, broken[0] if outcome == "rejected" else None)
    return staff, verdicts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_changes_are_judged_as_if_applied_one_by_one(spark, small_dir, odd_dir, tmp_path, which):
    data = small_dir if which == "small" else odd_dir
    e, c, d = load(spark, data, "employees", "staff_changes", "departments")
    staff, verdicts = replay(e, c, d)
    for _ in range(2):  # the second run finds every change judged
        got = loading.load_staff_changes_checked(spark, data, out_dir=str(tmp_path)).collect()
        assert {r["change_seq"]: (r["outcome"], r["rule"]) for r in got} == verdicts and len(got) == len(verdicts)
        ws = Workspace(spark, str(tmp_path))
        assert {r["emp_id"]: r.asDict() for r in ws.table("employees").collect()} == staff
        assert ws.table("rejected_changes").count() == sum(v[0] == "rejected" for v in verdicts.values())


def test_shop_load_is_whole_consistent_and_repeatable(spark, odd_dir, tmp_path):
    names = {"shop_customers": "customer_id", "products": "product_id", "shop_orders": "order_id", "order_lines": "line_id"}
    counts = []
    for _ in range(2):
        verdicts = loading.load_shop_orders(spark, odd_dir, out_dir=str(tmp_path))
        ws = Workspace(spark, str(tmp_path))
        for name in names:
            parts = ws.table(name).unionByName(ws.table(f"{name}_rejected"))
            assert same_rows(parts, load(spark, odd_dir, name)), name
        counts.append({name: ws.table(name).count() for name in names})
        assert ws.table("shop_orders").count() == verdicts.where("loaded").count()
    assert counts[0] == counts[1]
    lines, orders = ws.table("order_lines"), ws.table("shop_orders")
    assert lines.join(orders, "order_id", "left_anti").isEmpty()
    assert lines.where("product_id IS NOT NULL").join(ws.table("products"), "product_id", "left_anti").isEmpty()
    assert orders.where("customer_id IS NOT NULL").join(ws.table("shop_customers"), "customer_id", "left_anti").isEmpty()


def test_merged_customers_lose_no_order(spark, odd_dir, tmp_path):
    removed = loading.merge_duplicate_customers(spark, odd_dir, out_dir=str(tmp_path))
    ws = Workspace(spark, str(tmp_path))
    orders = load(spark, odd_dir, "shop_orders")
    assert ws.table("shop_orders").count() == orders.count()
    assert ws.table("shop_orders").join(removed, "customer_id", "left_semi").isEmpty()
    before = load(spark, odd_dir, "shop_customers")
    assert same_rows(ws.table("shop_customers"), before.join(removed.select("customer_id"), "customer_id", "left_anti"))
    assert loading.merge_duplicate_customers(spark, odd_dir, out_dir=str(tmp_path)).isEmpty()


def test_month_end_moves_nothing_the_second_time(spark, odd_dir, tmp_path):
    first = loading.staff_month_end(spark, odd_dir, out_dir=str(tmp_path)).collect()
    archived = Workspace(spark, str(tmp_path)).table("employee_archive").count()
    again = loading.staff_month_end(spark, odd_dir, out_dir=str(tmp_path))
    assert again.where("archived > 0 OR deleted > 0").isEmpty()
    assert {(r["dept_id"], r["employees"]) for r in first} == {(r["dept_id"], r["employees"]) for r in again.collect()}
    assert Workspace(spark, str(tmp_path)).table("employee_archive").where(F.col("status") == "Inactive").count() == archived
