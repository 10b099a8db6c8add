"""Grouping vectors around centroids, in exact integer arithmetic.

Components become integers once. Distances are sums over zip_with of a vector
and literal centroid arrays, the smallest (distance, cluster) pair decides, and
column sums per cluster give the next centroids, so a round is one pass with
map-side aggregation and sends one row a cluster to the driver. Integers make
the result the same whatever the order of rows, partitions or retried tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within this size, so a squared distance of 64 components fits 64 bits.
LARGEST = 1 << 26


def to_integers(vectors: DataFrame, column: str, dims: int, scale: int = 1024) -> DataFrame:
    """The rows whose vector has exactly dims components, all of them finite, as floor(scale * component).

    Null vectors and vectors with a null, NaN or infinite component are left out."""
    x = F.transform(F.col(column), lambda v: v.cast("double"))
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    held = lambda v: F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), v * float(scale)))
    return (vectors.where(F.col(column).isNotNull() & (F.size(column) == dims) & ~unusable)
            .withColumn(column, F.transform(x, lambda v: F.floor(held(v)).cast("bigint"))))


def first_centroids(vectors: DataFrame, id_column: str, column: str, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose ids have the smallest SHA-256 with the seed: a draw that depends on ids alone."""
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.col(id_column).cast("string")), 256)
    return [r[0] for r in vectors.orderBy(drawn, column).limit(k).select(column).collect()]


def nearest(column: str, centroids: Sequence[Sequence[int]]) -> Column:
    """struct(distance, cluster) of the closest centroid by squared distance; ties go to the smaller number."""
    def distance(centroid: Sequence[int]) -> Column:
        fixed = F.expr(f"array({', '.join(f'{v}L' for v in centroid)})")
        squares = F.zip_with(column, fixed, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, v: total + v)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids))))


def fit(vectors: DataFrame, id_column: str, column: str, k: int = 8, rounds: int = 10, seed: int = 3) -> list[list[int]]:
    """Centroids of integer vectors after the given number of rounds; one without vectors stays where it is.

    Each round reads `vectors`, so pass a stored table. Fewer than k vectors give as many centroids."""
    centroids = first_centroids(vectors, id_column, column, k, seed)
    for _ in range(rounds if centroids else 0):
        sums = [F.expr(f"sum(`{column}`[{i}]) AS c{i}") for i in range(len(centroids[0]))]
        found = (vectors.select(column, nearest(column, centroids)["cluster"].alias("__cluster"))
                 .groupBy("__cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect())
        for cluster, n, *totals in found:
            centroids[cluster] = [total // n for total in totals]
    return centroids


def assign(vectors: DataFrame, id_column: str, column: str, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """(id, cluster, distance) of every integer vector; without centroids there is no row."""
    if not centroids:
        return vectors.select(id_column, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0)
    return (vectors.select(id_column, nearest(column, centroids).alias("__nearest"))
            .select(id_column, F.col("__nearest.cluster").alias("cluster"), F.col("__nearest.distance").alias("distance")))
