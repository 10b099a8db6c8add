"""Joining texts that share most of their word runs, by adaptive multi-match prefixes.

A text is the set of its runs of consecutive words, in one order for all texts
that puts frequent runs last. Two similar texts must share runs within short
prefixes of that order. A text whose prefix meets many others gets a longer one:
each further run makes one more common run necessary, so costly texts need
several matches before anything is compared, and cheap ones just one.

Pairs come from the lists of texts that hold a run. Lists of more than
LONG_LIST texts give no pairs. As several matches are needed, one of them nearly
always lies in a shorter list. Texts with so many long lists that these alone
could hold all matches, as in large groups of near copies, form families. Their
texts are first compared with leaders of a few of those lists, then in blocks. Either way
each link is confirmed on the full sets and none is missed. Texts with equal sets
are one from the start.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import map_arrow, mix, shingles, text_slices, word_hashes, words_of
from tablekit.llm.near_duplicates import block_pairs, compare_blocks, components, confirm, distinct_runs, join_leaders, merge

Store = Callable[[DataFrame], DataFrame]

#: Runs are counted in this many bins, whatever the size of the corpus; only the unusually full ones are told apart.
BINS = 1 << 20
#: How many common runs a prefix asks for, and what comparing two texts costs in steps along a list.
FEWEST_MATCHES, MOST_MATCHES, COMPARISON = 8, 16, 8
LONG_LIST = 32
#: In how many of its long lists a text of a family meets leaders. Blocks find what they leave.
LEADER_LISTS = 4


def text_runs(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of a slice of texts, and where each text's runs begin."""
    lowered = texts.lowered()
    words = words_of(lowered)
    return shingles(word_hashes(lowered, words), words.first, size)


def frequent_bins(docs: DataFrame, size: int, store: Store, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Bins that hold clearly more runs than an even share of all, and how many more.

    Every run of every text is counted. At most BINS rows reach the driver."""

    def count(batches):
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                total += np.bincount((text_runs(texts, size)[0] % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bin", "n"])

    bins = store(docs.select(text).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")))
    share = (bins.agg(F.sum("n")).first()[0] or 0) / BINS
    full = bins.where(F.col("n") > share + 8 * (share + 1) ** 0.5).toPandas()
    return full["bin"].to_numpy(np.int64), full["n"].to_numpy(np.float64) - share


def set_sketch(docs: DataFrame, size: int, id_column: str, text: str) -> DataFrame:
    """(id, n_shingles, high, low): the size of each text's set of runs and a 128-bit fingerprint of it."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("high", T.LongType()), T.StructField("low", T.LongType())])

    def start():
        def work(batch: pa.RecordBatch):
            for texts in text_slices(batch.column(1)):
                hashes, starts = distinct_runs(*text_runs(texts, size))
                full, marks = np.diff(starts) > 0, np.zeros((2, len(texts)), np.uint64)
                if full.any():
                    for row, salt in zip(marks, (0, 0xA5A5A5A5A5A5A5A5)):
                        row[full] = np.add.reduceat(mix(hashes ^ np.uint64(salt)), starts[:-1][full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(np.diff(starts), pa.int64()),
                     *(pa.array(m.view(np.int64)) for m in marks)], schema.names)

        return work

    return map_arrow(docs.select(id_column, text), schema, start)


def prefix(runs: np.ndarray, excess: np.ndarray, percent: int) -> np.ndarray:
    """The runs under which a text is listed: its least frequent ones, for FEWEST_MATCHES to MOST_MATCHES common runs.

    excess estimates how many other texts hold each run. With n runs, a similar text shares at least
    percent * n / 100 of them, so all but that many, and one more for each match asked for, hold the matches.
    A text of few runs asks for no more matches than it must share."""
    order = np.lexsort((runs, np.frexp(excess)[1]))
    n = len(runs)
    least = n - (n * percent + 99) // 100
    matches = np.arange(min(FEWEST_MATCHES, n - least), min(MOST_MATCHES, n - least) + 1)
    met = np.cumsum(excess[order])[least + matches - 1]
    cost = least + matches + met * (1 + COMPARISON / matches)
    return runs[order[:least + matches[np.argmin(cost)]]]


def listed_runs(texts: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(run, id, n, p) for texts (id, text): each run of a text's prefix, its number of runs and the prefix's length."""
    schema = T.StructType([T.StructField("run", T.LongType()), texts.schema["id"], T.StructField("n", T.IntegerType()),
                           T.StructField("p", T.IntegerType())])

    def start():
        excess = np.zeros(BINS)
        excess[frequent[0]] = frequent[1]

        def work(batch: pa.RecordBatch):
            for part in text_slices(batch.column(1)):
                hashes, starts = distinct_runs(*text_runs(part, size))
                above = excess[(hashes % np.uint64(BINS)).astype(np.int64)]
                chosen = [prefix(hashes[a:b], above[a:b], percent) if b > a else hashes[:0]
                          for a, b in zip(starts[:-1], starts[1:])]
                p = np.array([len(c) for c in chosen])
                row = np.repeat(np.arange(len(part)), p)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen).view(np.int64)), batch.column(0).slice(part.first_row, len(part)).take(pa.array(row)),
                     pa.array(np.diff(starts)[row], pa.int32()), pa.array(p[row], pa.int32())], schema.names)

        return work

    return map_arrow(texts.select("id", "text"), schema, start)


def crowded(listed: DataFrame, percent: int, store: Store) -> DataFrame:
    """(id, n, often, family, keys) of the texts in long lists: how many they are in, their family or null, and its first lists.

    A text has a family where its long lists could hold all matches with another text, which has at least
    percent hundredths as many runs. Long lists that share such a text belong to one family."""
    least = F.least(F.lit(FEWEST_MATCHES), F.greatest(F.lit(1), F.floor(F.col("n") * percent * percent / 10_000)))
    counted = store(listed.where(F.col("held") > LONG_LIST).groupBy("id", "n")
                    .agg(F.count(F.lit(1)).alias("often"), F.array_sort(F.collect_set("run")).alias("runs"))
                    .select("id", "n", "often", F.when(F.col("often") >= least, F.col("runs")).alias("runs")))
    first = F.col("runs")[0].alias("first")
    named = components(counted.select(first, F.explode("runs").alias("run")).distinct(), store)
    return store(counted.select("id", "n", "often", first, F.slice("runs", 1, LEADER_LISTS).alias("keys"))
                 .join(named.select(F.col("id").alias("first"), F.col("component").alias("family")), "first", "left")
                 .select("id", "n", "often", "family", "keys"))


def matched_pairs(listed: DataFrame, crowd: DataFrame, percent: int) -> DataFrame:
    """(a, b, group_a, group_b): pairs with as many common prefix runs as their sizes and prefixes require.

    If the text whose prefix ends first has n runs and p of them in it, at most n - p common runs lie beyond.
    Runs of long lists count as common where both texts have some."""
    member = F.struct("id", "n", "p", F.coalesce("often", F.lit(0)).alias("often"), "family")
    lists = (listed.where(F.col("held") <= LONG_LIST).join(crowd.drop("n", "keys"), "id", "left")
             .groupBy("run").agg(F.array_sort(F.collect_list(member)).alias("held")))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("pair.a"), F.col("pair.b")
    common = F.ceil(percent * (a["n"] + b["n"]) / (100 + percent) - 1e-9)
    needed = common - F.greatest(a["n"] - a["p"], b["n"] - b["p"]) - F.least(a["often"], b["often"])
    near = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
    apart = ~F.coalesce(a["family"] == b["family"], F.lit(False))
    return (lists.select(F.explode(pairs).alias("pair")).where(near & apart)
            .groupBy(a["id"].alias("a"), b["id"].alias("b")).agg(F.count(F.lit(1)).alias("matches"), F.first(needed).alias("needed"))
            .where(F.col("matches") >= F.col("needed")).select("a", "b", F.col("a").alias("group_a"), F.col("b").alias("group_b")))


def join_families(members: DataFrame, groups: DataFrame, texts: DataFrame, store: Store, size: int, percent: int) -> DataFrame:
    """groups (id, component) with the texts of families, members (id, n, family, keys), compared within each family.

    Only the families' own texts take part in the turns. What else is in their groups follows once, at the end."""
    members = members.withColumn("n_shingles", F.col("n").cast("long"))
    ids = members.select("id").distinct()
    own = store(texts.join(ids, "id", "left_semi"))
    before = store(ids.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component")))
    lists = store(members.select(F.explode("keys").alias("key"), "id", "n_shingles"))
    after = join_leaders(lists, before, None, own, store, size, percent)
    placed = members.select(F.col("family").alias("key"), "id", "n_shingles")
    links = store(compare_blocks(block_pairs(placed, after), own, size, percent))
    if not links.isEmpty():
        after = merge(after, links, store)
    moved = (before.join(after.select("id", F.col("component").alias("into")), "id")
             .where("into != component").select("component", "into").distinct())
    return store(groups.union(before).distinct().join(moved, "component", "left")
                 .select("id", F.coalesce("into", "component").alias("component")))


def similar_groups(docs: DataFrame, store: Store, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row: id, n_shingles and component_id, the smallest id that links lead to (its own where nothing is alike).

    Two texts are linked where 100 * common runs >= percent * all runs of both. A text of fewer than `size` words
    is one run; a null text or one without words is linked with nothing. Ids are to be unique: rows that share one
    count as one text, whichever of them is read first. A row without an id takes part only as a copy of others.
    store writes an intermediate result to the shared folder and reads it back."""
    sketched = store(set_sketch(docs, size, id_column, text))
    heads = store(sketched.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
                  .groupBy("high", "low").agg(F.min("id").alias("head")))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
             .join(heads.select(F.col("head").alias("id")), "id", "left_semi"))
    runs = store(listed_runs(texts, size, percent, frequent_bins(docs, size, store, text)))
    held = runs.groupBy("run").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    listed = store(runs.join(held, "run"))
    texts = store(texts.join(listed.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    crowd = crowded(listed, percent, store)
    # Texts that no link has reached yet are not in groups; each is a group of its own.
    groups = components(store(confirm(matched_pairs(listed, crowd, percent), texts, size, percent)), store)
    members = crowd.where("family is not null")
    if not members.isEmpty():
        groups = join_families(members, groups, texts, store, size, percent)
    named = heads.join(groups, F.col("head") == F.col("id"), "left").select(
        "high", "low", F.coalesce("component", "head").alias("group"))
    return (sketched.join(named, ["high", "low"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("id")).alias("component_id")))
