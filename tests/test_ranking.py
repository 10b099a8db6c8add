"""The count-based RANK against a direct computation on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st

from tablekit.operators.ranking import rank_desc

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=40)


def direct_rank(rows, nulls_high):
    out = []
    for i, (g, v) in enumerate(rows):
        def higher(w):
            if v is None:
                return False if nulls_high else w is not None
            if w is None:
                return nulls_high
            return w > v
        out.append((i, 1 + sum(1 for h, w in rows if h == g and higher(w))))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, nulls_high=st.booleans())
def test_rank_matches_direct(spark, rows, nulls_high):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g int, v int")
    got = sorted((r["i"], r["r"]) for r in rank_desc(df, "g", "v", "r", nulls_high).collect())
    assert got == direct_rank(rows, nulls_high)


def test_rank_with_one_group_spread_over_partitions(spark):
    # One group holds most rows with many distinct values, so its values
    # land in several range partitions and the offsets must carry over.
    rows = [(i, 1 if i % 10 else 2, (i * 37) % 211 if i % 13 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "i int, g int, v int")
    got = sorted((r["i"], r["r"]) for r in rank_desc(df, "g", "v", "r", True, partitions=16).collect())
    assert got == direct_rank([(g, v) for _, g, v in rows], True)
