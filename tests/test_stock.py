"""Serving orders from stock: what is left, restocking, and running sums of groups that span partitions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablekit.operators.running import sum_before
from tablekit.plans.common import load
from tablekit.plans.stock import allocate_stock_to_orders
from tablekit.sources.storage import Workspace


def test_sums_before_each_row_match_a_loop(spark):
    pick = random.Random(4)
    # One group holds most rows; some groups and amounts are missing.
    rows = [(i, pick.choice([1, 1, 1, 1, 2, None]), pick.choice([None, 0, 3, 7])) for i in range(400)]
    want, sums = {}, defaultdict(int)
    for i, group, amount in rows:
        want[i] = sums[group]
        sums[group] += amount or 0
    got = sum_before(spark.createDataFrame(rows, "i int, g int, x int"), "g", [F.col("i")], "x", "before")
    assert {r["i"]: r["before"] for r in got.collect()} == want
    assert sum_before(got.limit(0).drop("before"), "g", [F.col("i")], "x", "before").isEmpty()


def test_stock_is_taken_once_and_new_stock_serves_what_lines_lack(spark, small_dir, tmp_path):
    first = {r["line_id"]: r for r in allocate_stock_to_orders(spark, small_dir, str(tmp_path)).collect()}
    ws = Workspace(spark, str(tmp_path))
    before = {r["product_id"]: r["stock_quantity"] for r in load(spark, small_dir, "products").collect()}
    taken = defaultdict(int)
    for r in first.values():
        taken[r["product_id"]] += r["allocated"]
    left = {r["product_id"]: r["stock_quantity"] for r in ws.table("products").collect()}
    assert left == {p: n - taken[p] for p, n in before.items()}

    again = {r["line_id"]: r for r in allocate_stock_to_orders(spark, small_dir, str(tmp_path)).collect()}
    assert again == first
    ws = Workspace(spark, str(tmp_path))
    ws.publish("products", ws.table("products").withColumn("stock_quantity", F.lit(1_000_000)))
    served = allocate_stock_to_orders(spark, small_dir, str(tmp_path)).collect()
    assert len(served) == len(first) and all(r["backordered"] == 0 for r in served)
