"""Queries whose answer SQL cannot state exactly, checked against plain
Python over the same small tables: ties, approximations and the effective
access audit."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from tablekit.operators.access import ALL_PRIVILEGES
from tablekit.plans import access, script, staff_reports
from tests.oracle import duck


def _fetch(data_dir, sql):
    return duck(data_dir).execute(sql).fetchall()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_department_top_earner(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    emps = _fetch(data_dir, "SELECT dept_id, first_name, last_name, salary FROM employees")
    groups = defaultdict(list)
    for d, f, l, s in emps:
        groups[d].append((f, l, s))
    got = {r["dept_id"]: r for r in staff_reports.department_top_earner(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for d, rows in groups.items():
        r = got[d]
        sal = [s for _, _, s in rows if s is not None]
        assert r["total_employees"] == len(rows)
        assert r["greatest_salary_value"] == (max(sal) if sal else None)
        assert r["least_salary_value"] == (min(sal) if sal else None)
        if sal:
            exact = sum(sal) / len(sal)
            assert abs(float(r["avg_salary"]) - float(exact)) <= 0.005 + 1e-9
        top = None if not rows else (max(rows, key=lambda x: (x[2] is None, x[2] or 0)))
        best_key = (top[2] is None, top[2] or 0)
        allowed = {(f + " " + l) if f is not None and l is not None else None
                   for f, l, s in rows if (s is None, s or 0) == best_key}
        assert r["highest_paid_employee"] in allowed


def _effective_by_replay(data_dir):
    con = duck(data_dir)
    roles = con.execute("SELECT role_name, is_superuser FROM db_roles").fetchall()
    objects = con.execute("SELECT object_id, schema_name, object_name, owner, created_seq FROM db_objects").fetchall()
    log = con.execute("SELECT seq, action, kind, grantee, granted_role, privileges, schema_name, object_name "
                      "FROM access_log ORDER BY seq").fetchall()
    member, priv = {}, {}
    for seq, action, kind, grantee, granted, privs, schema, obj in log:
        if kind == "role":
            if granted is not None:
                member[(grantee, granted)] = action
            continue
        if kind != "privilege":
            continue
        names = set()
        for p in privs or []:
            names |= set(ALL_PRIVILEGES) if p == "ALL" else {p}
        if obj is not None:
            targets = [o[0] for o in objects if o[1] == schema and o[2] == obj]
        else:
            targets = [o[0] for o in objects if o[1] == schema and o[4] < seq]
        for t in targets:
            for p in names:
                priv[(grantee, t, p)] = action
    edges = defaultdict(set)
    for (m, r), a in member.items():
        if a == "GRANT":
            edges[m].add(r)
    held = defaultdict(set)
    for (g, t, p), a in priv.items():
        if a == "GRANT":
            held[g].add((t, p))
    owned = defaultdict(set)
    for oid, _, _, owner, _ in objects:
        for p in ALL_PRIVILEGES:
            owned[owner].add((oid, p))
    out = set()
    for name, superuser in roles:
        reach, todo = {name}, [name]
        while todo:
            x = todo.pop()
            for y in edges[x]:
                if y not in reach:
                    reach.add(y)
                    todo.append(y)
        for x in reach:
            out |= {(name, t, p) for t, p in held[x] | owned[x]}
        if superuser:
            out |= {(name, o[0], p) for o in objects for p in ALL_PRIVILEGES}
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_effective_access_audit(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = [tuple(r) for r in access.effective_access_audit(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _effective_by_replay(data_dir)


def test_payroll_script_runs_every_statement(spark, small_dir):
    log = script.payroll_change_script(spark, small_dir).orderBy("step").collect()
    assert [r["step"] for r in log] == list(range(1, len(log) + 1))
    assert len(log) == 26
    assert all(r["affected_rows"] >= 0 for r in log)
    raised = next(r for r in log if r["statement"] == "raise every salary by 10%")
    emps = duckdb.connect().execute(
        f"SELECT count(*) FROM read_parquet('{small_dir}/employees.parquet')").fetchone()[0]
    assert raised["affected_rows"] == emps + 3  # entered by the statements before
