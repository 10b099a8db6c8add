"""Text quality rules whose thresholds follow the data.

Each text is measured once. Mergeable quantile sketches of the measures,
kept per language and source and merged per language, say what is usual in
each group; a text far beyond it is rejected. No threshold on a measure is a
fixed number, apart from the slack below which a difference means nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"

#: Measures that grow with junk, and how far above the usual value each may lie in any group.
SLACK = {"symbol_share": 0.10, "repeat_share": 0.25, "dup_line_share": 0.34, "word_length": 4.0}


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice in the text.

    The windows' hashes, each with its position in the low bits, are sorted, so
    equal windows become neighbours; their words are then compared."""
    bits = F.when(F.size(words) < (1 << 20), F.lit(20)).otherwise(F.lit(31))
    low = F.when(F.size(words) < (1 << 20), F.lit((1 << 20) - 1)).otherwise(F.lit((1 << 31) - 1)).cast("bigint")

    def window(_, i: Column) -> Column:
        hashed = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return hashed.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))

    def equal(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        same = (a.bitwiseXOR(b)) <= low
        for k in range(3):
            same = same & (F.get(words, i + k) == F.get(words, j + k))
        return F.coalesce((a.bitwiseXOR(b) >= 0) & same, F.lit(False))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.sort_array(F.transform(starts, window))
    return F.struct(keys.alias("keys"), bits.alias("bits")), low, equal


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules look at: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space. word_chars counts
    their characters; n_symbols counts # * $ % & | < >; n_dup_lines counts lines
    with a word that equal an earlier line; n_repeat_words counts words inside
    3-word windows that occur twice or more, first occurrence included. A null
    or empty text measures zero throughout."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.col("__words")
    keys_of, low, equal = _repeated_words(words)
    keys = F.col("__keys")
    found = F.filter(keys, lambda x, k: equal(x, F.get(keys, k - 1)) | equal(x, F.get(keys, k + 1)))
    at = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(at, start, lambda acc, i: F.struct(
        (i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n")), lambda acc: acc["n"])
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (df.withColumn("__words", F.filter(F.split(whole, _SPACE), lambda w: w != ""))
            .withColumn("__keys", keys_of["keys"])
            .withColumn("__lines", lines)
            .withColumns({
                "n_words": F.size(words).cast("bigint"),
                "word_chars": F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)),
                "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, "[#*$%&|<>]+", ""))).cast("bigint"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
                "__n_lines": F.size("__lines").cast("bigint"),
                "n_repeat_words": covered})
            .withColumns({
                "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
                "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
                "dup_line_share": F.col("n_dup_lines") / F.greatest("__n_lines", F.lit(1)),
                "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1))})
            .drop("__words", "__keys", "__lines", "__n_lines"))


def thresholds(measured: DataFrame, spread: float = 6.0, least: int = 100) -> DataFrame:
    """The highest value of each measure still taken as usual, per lang and source.

    That is the median plus `spread` times the distance from the median to the
    90th percentile, at least the measure's slack. A group of fewer than `least` texts takes
    its language's values: the sources' sketches merge into the language's."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SLACK))
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in SLACK))

    def limit(m: str) -> Column:
        sketch = F.when(F.col("n") >= least, F.col(m)).otherwise(F.col(f"lang_{m}"))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.9))
        return (middle + F.greatest(F.lit(spread) * (high - middle), F.lit(SLACK[m]))).alias(f"most_{m}")

    a, b = sketches.alias("a"), merged.alias("b")
    return (a.join(b, F.col("a.lang").eqNullSafe(F.col("b.lang")))
            .select(F.col("a.lang").alias("__lang"), F.col("a.source").alias("__source"), *(limit(m) for m in SLACK)))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `usual`: whether each measure stays within its group's threshold."""
    fits = F.lit(True)
    for m in SLACK:
        fits = fits & (F.col(m) <= F.col(f"most_{m}"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("__lang"))
                           & F.col("source").eqNullSafe(F.col("__source")), "left")
    return joined.withColumn("usual", F.coalesce(fits, F.lit(True))).drop(*limits.columns)
