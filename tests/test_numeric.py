"""Means rounded once to whole cents."""

from decimal import Decimal

from pyspark.sql import functions as F

from tablekit.functions.numeric import cents_per


def test_cents_per_rounds_once(spark):
    rows = [("100.00", 20001), ("99.999", 3), ("-0.01", 2), ("0.01", 2), ("0.01", 3), ("5.00", 0), (None, 4)]
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)], "i int, total string, n bigint")
    got = [r[0] for r in df.orderBy("i").select(cents_per(F.col("total").cast("decimal(38,2)"), F.col("n"))).collect()]
    assert got == [Decimal("0.00"), Decimal("33.33"), Decimal("-0.01"), Decimal("0.01"), Decimal("0.00"), None, None]
