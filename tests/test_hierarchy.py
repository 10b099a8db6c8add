"""The management-chain walk against a brute-force walk, on made-up rows
with every shape a chain can take: tops, unknown managers, self-management,
cycles with and without tails, and long chains."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from tablekit.operators.graph import walk_to_top

SCHEMA = T.StructType([T.StructField("emp_id", T.LongType()), T.StructField("manager_id", T.LongType())])


def brute(rows):
    nxt = dict(rows)
    out = {}
    for e, _ in rows:
        seen, cur, levels = {e}, e, 0
        while True:
            m = nxt.get(cur)
            if m is None or m not in nxt or m in seen:
                break
            seen.add(m)
            cur, levels = m, levels + 1
        out[e] = (cur, levels)
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = walk_to_top(df, "emp_id", "manager_id").collect()
    return {r["emp_id"]: (r["top"], r["levels"]) for r in got}


def test_shapes(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3),          # chain to a top
            (5, 999), (6, 5),                           # manager that is no employee
            (7, 7), (8, 7),                             # self-management with a follower
            (9, 10), (10, 9), (11, 9), (12, 11),        # 2-cycle with a tail
            (13, 14), (14, 15), (15, 13), (16, 15)]     # 3-cycle with a tail
    assert run(spark, rows) == brute(rows)


def test_random_forest_with_cycles(spark):
    rng = random.Random(7)
    n = 400
    rows = []
    for e in range(1, n + 1):
        r = rng.random()
        m = None if r < 0.05 else (rng.randint(1, n + 20) if r < 0.9 else rng.randint(max(1, e - 3), e))
        rows.append((e, m))
    assert run(spark, rows) == brute(rows)


def test_long_chain(spark):
    rows = [(1, None)] + [(e, e - 1) for e in range(2, 300)]
    got = run(spark, rows)
    assert got == brute(rows)
    assert got[299] == (1, 298)


def test_real_tables_match_brute_force(spark, odd_dir):
    from tablekit.plans.hierarchy import management_chain
    from tests.oracle import duck
    rows = duck(odd_dir).execute("SELECT emp_id, manager_id FROM employees").fetchall()
    want = brute(rows)
    got = {r["emp_id"]: (r["top_manager_id"], r["levels"]) for r in management_chain(spark, odd_dir).collect()}
    assert got == want


def brute_spans(rows):
    nxt = dict(rows)
    direct, total = {}, {}
    for e, m in rows:
        if m is not None and m in nxt and m != e:
            direct[m] = direct.get(m, 0) + 1
    for e, _ in rows:
        seen, cur = [e], e
        while True:
            m = nxt.get(cur)
            if m is None or m not in nxt or m in seen:
                break
            seen.append(m)
            cur = m
        for a in seen[1:]:
            total[a] = total.get(a, 0) + 1
    return {m: (d, total.get(m, 0)) for m, d in direct.items()}


def test_descendant_counts_with_cycles(spark):
    from tablekit.operators.graph import descendant_counts
    rng = random.Random(11)
    n = 300
    rows = [(e, None if rng.random() < 0.05 else (rng.randint(1, n + 20) if rng.random() < 0.9
                                                    else rng.randint(max(1, e - 3), e)))
            for e in range(1, n + 1)]
    rows += [(1001, 1002), (1002, 1001), (1003, 1001), (1004, 1004), (1005, 1004)]
    got = {r["emp_id"]: (r["direct"], r["total"])
           for r in descendant_counts(spark.createDataFrame(rows, SCHEMA), "emp_id", "manager_id").collect()}
    assert got == brute_spans(rows)
