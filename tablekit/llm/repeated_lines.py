"""Removing passages that other documents already hold, found by windows of three lines.

Every three consecutive lines form a window; windows overlap. A text of one or
two lines forms one window of all its lines. Where the same
window occurs more than once in the corpus, the first occurrence (smallest
document id, then position) stays, and the lines that later ones cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _full_lines(text: str) -> Column:
    """Numbers and trimmed contents of the lines that hold anything but white space."""
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                        lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    return F.filter(lines, lambda x: x["line"].rlike(r"\S"))


def _windows(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, at, lines, high, low): each window's place, the numbers of its lines and its 128-bit hash."""
    lines = F.col("__lines")
    line = lambda i: F.get(lines, i)["line"]
    # Lines that a short text lacks are null, which the hashes pass over.
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - WINDOW, F.lit(0))), lambda i: F.struct(
        i.alias("at"), F.array_compact(F.array(*(F.get(lines, i + k)["at"] for k in range(WINDOW)))).alias("lines"),
        F.xxhash64(*(line(i + k) for k in range(WINDOW))).alias("high"),
        F.xxhash64(F.lit(1), *(line(i + k) for k in range(WINDOW))).alias("low")))
    return (docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), _full_lines(text).alias("__lines"))
            .where(F.size("__lines") > 0).select("id", F.inline(hashed)))


def repeated_lines(docs: DataFrame, store, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, __covered): per document, the numbers of the lines (from 0) that repeat an earlier window.

    store writes an intermediate result to the shared folder and reads it back."""
    windows = store(_windows(docs, id_column, text))
    place = F.struct("id", "at")
    firsts = (windows.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last").select("high", "low", "first"))
    later = windows.join(firsts, ["high", "low"]).where(place != F.col("first"))
    return (later.groupBy("id").agg(F.collect_list("lines").alias("lines"))  # at most a document's own lines
            .select("id", F.array_distinct(F.flatten("lines")).alias("__covered")))


def _unused(name: str, df: DataFrame) -> str:
    """name, made longer until df has no such column."""
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return name


def remove_repeated_lines(docs: DataFrame, store, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without the lines that repeat, with n_removed_lines added (a column of that name is replaced).

    Lines of white space only are no part of a window and stay. A text of fewer
    than three full lines loses them only if an earlier text consists of the same
    lines. A null or empty text or one without an id stays as it is; rows that
    share an id count as one document."""
    own, covered = (_unused(name, docs) for name in ("__id", "__covered"))
    found = repeated_lines(docs, store, id_column, text).toDF(own, covered)
    joined = docs.join(found, F.col(id_column) == F.col(own), "left")
    # The lambda reads a stored column only: a computed one would be worked out again for every line.
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(covered, i))
    return (joined.withColumn(text, F.when(F.col(covered).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed_lines", F.coalesce(F.size(covered), F.lit(0)).cast("bigint"))
            .select(*(c for c in docs.columns if c.lower() != "n_removed_lines"), "n_removed_lines"))
