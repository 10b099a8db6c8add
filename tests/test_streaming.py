"""Streaming jobs on made-up feeds, stopped and restarted between files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablekit.sources.schemas import SCHEMAS
from tablekit.streaming.project_hours import project_hours_result, run_project_hours
from tablekit.streaming.staff_upsert import current_employees, run_staff_upsert
from tablekit.operators.changes import conform


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_project_hours_restart_counts_once(spark, tmp_path):
    # Made-up assignment loads; id 2 is loaded twice, id 4 is a late row
    # whose work date is long before its load.
    t0 = dt.datetime(2024, 1, 1, 8)
    a = SCHEMAS["assignments"]
    first = [(1, 10, 100, Decimal("2.0"), dt.date(2024, 1, 1), t0),
             (2, 11, 100, Decimal("3.5"), dt.date(2024, 1, 1), t0 + dt.timedelta(hours=1)),
             (2, 11, 100, Decimal("3.5"), dt.date(2024, 1, 1), t0 + dt.timedelta(hours=1))]
    second = [(3, 12, 200, None, dt.date(2024, 1, 2), t0 + dt.timedelta(days=1)),
              (4, 10, 100, Decimal("1.0"), dt.date(2023, 3, 1), t0 + dt.timedelta(days=2))]
    feed, ckpt, sink = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _write(spark, first, a, feed + "/part=1")
    run_project_hours(spark, feed, ckpt, sink)
    mid = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert mid == {100: (2, Decimal("5.5"))}
    _write(spark, second, a, feed + "/part=2")
    run_project_hours(spark, feed, ckpt, sink)
    run_project_hours(spark, feed, ckpt, sink)
    end = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert end == {100: (3, Decimal("6.5")), 200: (1, None)}


def test_staff_upsert_restart_and_late_old_change(spark, tmp_path):
    # Made-up change feed delivered in two files; the older change for emp 1
    # arrives after the newer one and must not win.
    employees = conform(spark.createDataFrame([(1, "A", Decimal("1.00")), (2, "B", Decimal("2.00"))],
                                              "emp_id bigint, last_name string, salary decimal(10,2)"),
                        SCHEMAS["employees"])
    c = SCHEMAS["staff_changes"]
    ts = dt.datetime(2024, 5, 1)
    first = [(10, 1, "U", "F", "New", None, 5, Decimal("9.00"), "Active", ts, 1),
             (11, 2, "D", None, None, None, None, None, None, ts, 1)]
    second = [(7, 1, "U", "F", "Old", None, 6, Decimal("3.00"), "Active", ts, 2),
              (12, 3, "I", "G", "H", None, 7, None, "Active", ts, 2)]
    feed, ckpt, sink = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _write(spark, first, c, feed + "/part=1")
    run_staff_upsert(spark, feed, ckpt, sink)
    _write(spark, second, c, feed + "/part=2")
    run_staff_upsert(spark, feed, ckpt, sink)
    run_staff_upsert(spark, feed, ckpt, sink)
    got = {r["emp_id"]: r for r in current_employees(spark, employees, sink).collect()}
    assert set(got) == {1, 3}
    assert got[1]["last_name"] == "New" and got[1]["salary"] == Decimal("9.00")
    assert got[3]["last_name"] == "H" and got[3]["salary"] is None


def test_replayed_attempt_counts_once(spark, tmp_path):
    # Made-up loads; a second attempt of batch 0 is written next to the
    # first, as a replay after a failed commit would.
    a = SCHEMAS["assignments"]
    t0 = dt.datetime(2024, 1, 1, 8)
    rows = [(1, 10, 100, Decimal("2.0"), dt.date(2024, 1, 1), t0), (2, 11, 100, Decimal("1.0"), dt.date(2024, 1, 1), t0)]
    feed, ckpt, sink = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _write(spark, rows, a, feed + "/part=1")
    run_project_hours(spark, feed, ckpt, sink)
    first = spark.read.parquet(sink).where("batch_id = 0").drop("batch_id", "attempt")
    first.write.parquet(sink + "/batch_id=0/attempt=zzzz")
    got = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert got == {100: (2, Decimal("3.0"))}


def test_copy_in_a_later_file_counts_once(spark, tmp_path):
    # Made-up loads: assignment 7 is loaded once in the first file and its
    # exact copy arrives in the second file, in the next micro-batch.
    a = SCHEMAS["assignments"]
    t0 = dt.datetime(2024, 3, 1, 9)
    row = (7, 10, 300, Decimal("4.5"), dt.date(2024, 3, 1), t0)
    later = (8, 11, 300, Decimal("1.5"), dt.date(2024, 3, 1), t0 + dt.timedelta(minutes=5))
    feed, ckpt, sink = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _write(spark, [row], a, feed + "/part=1")
    run_project_hours(spark, feed, ckpt, sink)
    _write(spark, [row, later], a, feed + "/part=2")
    run_project_hours(spark, feed, ckpt, sink)
    got = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert got == {300: (2, Decimal("6.0"))}


def test_rows_days_behind_the_newest_still_count(spark, tmp_path):
    # Made-up loads: the second file brings two assignments loaded three days
    # before the newest one, and a copy of a row from the first file.
    a = SCHEMAS["assignments"]
    t0 = dt.datetime(2024, 3, 9, 9)
    old = t0 - dt.timedelta(days=3)
    first = [(1, 10, 300, Decimal("1.0"), dt.date(2024, 3, 1), t0)]
    late = [(2, 10, 300, Decimal("2.0"), dt.date(2024, 3, 1), old), (3, 11, 300, Decimal("4.0"), dt.date(2024, 3, 1), old)]
    feed, ckpt, sink = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "sink")
    _write(spark, first, a, feed + "/part=1")
    run_project_hours(spark, feed, ckpt, sink)
    _write(spark, late + first, a, feed + "/part=2")
    run_project_hours(spark, feed, ckpt, sink)
    got = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert got == {300: (3, Decimal("7.0"))}
    # An attempt that stopped half-way left files without a success marker.
    spark.read.parquet(sink).where("false").drop("batch_id", "attempt").write.parquet(sink + "/batch_id=1/attempt=0000")
    (tmp_path / "sink" / "batch_id=1" / "attempt=0000" / "_SUCCESS").unlink()
    got = {r["project_id"]: (r["assignments"], r["total_hours"]) for r in project_hours_result(spark, sink).collect()}
    assert got == {300: (3, Decimal("7.0"))}
