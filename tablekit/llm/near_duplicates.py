"""Groups of nearly equal texts by min-max hashing.

A text is the set of its runs of consecutive words. Each permutation of the
set's hashes gives two signature values, the smallest and the largest, so half
as many permutations are evaluated as values are needed. Bands of signature
values deal similar texts into common buckets. Linked texts form a group with
all they lead to. Within a bucket every text is first compared with a leader,
turn by turn, which joins most of what is alike at little cost. Texts of a
bucket that are still in different groups are then all compared with each
other, in blocks. Each link is confirmed on the full sets.

Texts with equal sets are one class from the start, so thousands of copies
cost as much as one text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import map_arrow, mix, shingles, text_slices, word_hashes, words_of

Store = Callable[[DataFrame], DataFrame]

PERMUTATIONS, ROWS = 60, 4
BANDS = 2 * PERMUTATIONS // ROWS
#: About how many texts, and runs of words, one block holds.
BLOCK_TEXTS, BLOCK_RUNS = 256, 1 << 20
#: A turn of leaders that links a smaller share of the texts is the last: blocks find what is left at less cost.
TURN_SHARE = 0.01
_FACTORS = np.random.default_rng(60_013).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_runs(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where they begin."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return (np.concatenate(sets) if sets else hashes[:0]), np.cumsum([0, *map(len, sets)])


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of 2 * PERMUTATIONS values per non-empty set."""
    begin = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(begin), 2 * PERMUTATIONS), np.uint64)
    if len(begin):
        for i, factor in enumerate(_FACTORS):
            permuted = hashes * factor
            out[:, i] = np.minimum.reduceat(permuted, begin)
            out[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, begin)
    return out


def sketch(docs: DataFrame, size: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_shingles, a 128-bit fingerprint of the set (high, low) and one key per band.

    A text of fewer than `size` words has its whole word sequence as its only
    run. A null text or one without words has n_shingles 0 and no keys."""
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
                           T.StructField("high", T.LongType()), T.StructField("low", T.LongType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def start():
        def work(batch: pa.RecordBatch):
            for texts in text_slices(batch.column(1)):
                texts = texts.lowered()
                words = words_of(texts)
                hashes, starts = distinct_runs(*shingles(word_hashes(texts, words), words.first, size))
                counts = np.diff(starts)
                full = counts > 0
                high, low = np.zeros((2, len(texts)), np.uint64)
                if full.any():
                    begin = starts[:-1][full]
                    high[full] = np.add.reduceat(mix(hashes), begin)
                    low[full] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), begin)
                rows = signatures(hashes, starts).reshape(-1, BANDS, ROWS)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(rows), axis=0)
                for i in range(ROWS):
                    keys = mix(keys * np.uint64(31) + rows[:, :, i])
                ends = np.cumsum([0, *(full * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first_row, len(texts)), pa.array(counts, pa.int64()),
                    pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))], schema.names)

        return work

    return map_arrow(docs.select(id_column, text), schema, start)


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(key, id, n_shingles) of the buckets that hold more than one text."""
    buckets = classes.select(F.explode("keys").alias("key"), "id", "n_shingles")
    return buckets.join(buckets.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")


def least_common_bands(share: float, risk: float = 1e-5) -> int:
    """The number of common bands that texts of this similarity have, but for the given risk."""
    p, tail = share ** ROWS, 0.0
    for n in range(BANDS):
        tail += math.comb(BANDS, n) * p ** n * (1 - p) ** (BANDS - n)
        if tail > risk:
            return max(1, n)
    return BANDS


def leader_pairs(buckets: DataFrame, groups: DataFrame, keys: DataFrame | None, share: float, turn: int) -> DataFrame:
    """Pairs (a, b) to compare, with their groups: each text with the leader of another group that it meets most often.

    In the first turn the smallest id leads a bucket, in later turns the first in an order that
    changes with the turn. The order is the same in all buckets, so similar texts mostly meet the same
    leader, and a text that is still apart meets further members of a group. A turn has at most one pair
    a text. Pairs whose sizes or, where keys has the texts' bands, number of common bands rule out the
    similarity are left out."""
    named = buckets.join(groups, "id")
    order = F.xxhash64(F.lit(turn), "id") if turn else F.lit(0)
    leaders = named.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct(order.alias("order"), "id", "n_shingles", "component")).alias("leader"))
    leaders = leaders.where("low != high").select("key", "leader")
    size, other = F.col("n_shingles"), F.col("leader.n_shingles")
    near = F.least(size, other) >= F.lit(share - 1e-9) * F.greatest(size, other)
    met = (named.join(leaders, "key").where((F.col("leader.component") != F.col("component")) & near)
           .groupBy("id", "component", "leader").agg(F.count(F.lit(1)).alias("buckets")))
    pairs = (met.groupBy("id", "component").agg(F.max(F.struct("buckets", "leader"))["leader"].alias("leader"))
             .select(F.col("id").alias("a"), F.col("leader.id").alias("b"), F.col("component").alias("group_a"),
                     F.col("leader.component").alias("group_b")))
    if keys is None:
        return pairs
    common = F.size(F.array_intersect("keys_a", "keys_b")) >= least_common_bands(share)
    return (pairs.join(keys.select(F.col("id").alias("a"), F.col("keys").alias("keys_a")), "a")
            .join(keys.select(F.col("id").alias("b"), F.col("keys").alias("keys_b")), "b")
            .where(common).drop("keys_a", "keys_b"))


def run_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct hashes of its runs of `size` words."""
    found = []
    for texts in text_slices(column):
        texts = texts.lowered()
        words = words_of(texts)
        hashes, starts = distinct_runs(*shingles(word_hashes(texts, words), words.first, size))
        found += [hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
    return found


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(group_a, group_b) of the pairs whose full sets have 100 * intersection >= percent * union."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("group_a", "group_b", "text_a", "text_b"))
    schema = T.StructType(pairs.select("group_a", "group_b").schema.fields)

    def start():
        def work(batch: pa.RecordBatch):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                linked = []
                for a, b in zip(run_sets(part.column(2), size), run_sets(part.column(3), size)):
                    joined = np.sort(np.concatenate([a, b]), kind="stable")
                    common = int((joined[1:] == joined[:-1]).sum())
                    linked.append(common > 0 and 100 * common >= percent * (len(joined) - common))
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

        return work

    return map_arrow(both, schema, start)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For all pairs of sets, whether 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[code] > 1
    row, code = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(held > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common, width = np.zeros((len(sets), len(sets))), 4096
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [first, first + width]))
        holds = np.zeros((len(sets), min(width, int(code[-1]) + 1 - first)), np.float32)
        holds[row[part], code[part] - first] = 1
        common += holds @ holds.T
    return (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def block_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, low, high, id, component): the texts of every two blocks that are to be compared with each other.

    Only buckets with several groups are left, one of those with the same texts.
    The largest group of a bucket has its own blocks, which are never compared
    with each other; all other blocks of the bucket meet each other and those."""
    named = buckets.join(groups, "id")
    parts = named.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("runs"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
    mixed = (parts.groupBy("key").agg(
        F.max(F.struct("n", "runs", "component")).alias("main"), F.sum("n").alias("n"), F.sum("runs").alias("runs"),
        F.count(F.lit(1)).alias("groups"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
        .where("groups > 1").groupBy("n", "x", "y").agg(F.min(F.struct("key", "main", "runs")).alias("b")))
    blocks = lambda n, runs: F.ceil(F.greatest(n / BLOCK_TEXTS, runs / BLOCK_RUNS)).cast("long")
    n, runs = F.col("b.main.n"), F.col("b.main.runs")
    mixed = mixed.select("b.key", F.col("b.main.component").alias("main"), blocks(n, runs).alias("own"),
                         blocks(F.col("n") - n, F.col("b.runs") - runs).alias("others"))
    inside, place, last = F.col("component") == F.col("main"), F.xxhash64("id"), F.col("own") + F.col("others") - 1
    met = F.when(inside, F.sequence("own", last)).otherwise(F.sequence(F.lit(0).cast("long"), last))
    block = F.when(inside, F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, "others"))
    return (named.join(mixed, "key").select("key", "id", "component", block.alias("block"), F.explode(met).alias("other"))
            .where("block != other")
            .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component"))


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest one that the links between a and b lead to."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def compare_blocks(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(group_a, group_b): links that join all groups with similar texts that meet in a pair of blocks.

    Two groups may be joined by way of others, so a pair of blocks has fewer links than texts."""
    cell = ["key", "low", "high"]
    dealt = (pairs.join(texts, "id").select(*cell, "component", "text").repartition(*cell).sortWithinPartitions(*cell))
    kind = pairs.schema["component"].dataType
    schema = T.StructType([T.StructField("group_a", kind), T.StructField("group_b", kind)])

    def links(groups: list, sets: list[np.ndarray]) -> set[tuple]:
        places = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        of = np.array([places[g] for g in groups])
        a, b = np.nonzero(np.triu(similar(sets, percent), 1))
        names, label = list(places), smallest_labels(len(places), of[a], of[b])
        return {(names[i], names[j]) for i, j in enumerate(label) if i != j}

    def run(batches):
        at, groups, sets, kinds = None, [], [], None
        for batch in batches:
            kinds, found = batch.schema.field(3).type, set()
            for start in range(0, len(batch), BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                places = zip(*(part.column(i).to_pylist() for i in range(3)))
                for place, group, runs in zip(places, part.column(3).to_pylist(), run_sets(part.column(4), size)):
                    if place != at:
                        found |= links(groups, sets) if sets else set()
                        at, groups, sets = place, [], []
                    groups.append(group)
                    sets.append(runs)
            yield _pairs_batch(found, kinds, schema.names)
        if sets:
            yield _pairs_batch(links(groups, sets), kinds, schema.names)

    return dealt.mapInArrow(run, schema)


def _pairs_batch(pairs: set[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], kind) for i in range(2)], names)


def merge(groups: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """groups (id, component) with linked components joined."""
    merged = components(links, store).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return store(groups.join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component")))


def components(links: DataFrame, store: Store) -> DataFrame:
    """(id, component) for every id in a link: the smallest id that links lead to.

    Each round takes the smallest label among the neighbours and then that
    label's own label, so long chains shrink by half."""
    a, b = links.columns
    links = store(links.union(links.select(b, a)).toDF("a", "b").distinct())
    labels = store(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                   .select("id", F.least("id", "m").alias("component")))
    while True:
        met = (links.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
               .agg(F.min("component").alias("met")))
        nearer = labels.join(met, "id").select("id", "component", F.least("component", "met").alias("next"))
        own = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        new = store(nearer.join(own, "next", "left")
                    .select("id", F.least("next", F.coalesce("jump", "next")).alias("component"),
                            (F.least("next", F.coalesce("jump", "next")) != F.col("component")).alias("moved")))
        labels = new.select("id", "component")
        if new.where("moved").isEmpty():
            return labels


def join_leaders(buckets: DataFrame, groups: DataFrame, keys: DataFrame | None, texts: DataFrame, store: Store, size: int,
                 percent: int) -> DataFrame:
    """groups after turns in which the texts of each bucket are compared with its leader, until one links few of them."""
    least, turn, found = buckets.select("id").distinct().count() * TURN_SHARE, 0, 0
    while found > least or turn < 2:
        links = store(confirm(leader_pairs(buckets, groups, keys, percent / 100, turn), texts, size, percent))
        found, turn = links.count(), turn + 1
        if found:
            groups = merge(groups, links, store)
    return groups


def near_duplicates(docs: DataFrame, store: Store, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per id: n_shingles and component_id, the smallest id of its group (its own where nothing is alike).

    Texts are linked where their sets of runs of `size` words overlap by at
    least `percent` hundredths of their union. Buckets that still hold several
    groups choose new leaders until a turn finds few links; then all their texts of
    different groups are compared, so a link is missed only where two texts share
    no bucket (less than one in a million at 80 hundredths). store writes an
    intermediate result to the shared folder and reads it back. Null and empty
    texts are linked with nothing. Rows without an id are left out; rows that
    share an id count as one text."""
    docs = docs.where(F.col(id_column).isNotNull())
    sketched = store(sketch(docs, size, id_column, text))
    full = sketched.where("n_shingles > 0")
    heads = store(full.groupBy("high", "low").agg(F.min("id").alias("head")))
    classes = full.join(heads.select(F.col("head").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    buckets = store(shared_buckets(classes))
    texts = store(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
                  .join(buckets.select("id").distinct(), "id").dropDuplicates(["id"]))
    keys = classes.select("id", "keys")
    groups = store(buckets.select("id", F.col("id").alias("component")).distinct())
    groups = join_leaders(buckets, groups, keys, texts, store, size, percent)
    links = store(compare_blocks(block_pairs(buckets, groups), texts, size, percent))
    if not links.isEmpty():
        groups = merge(groups, links, store)
    named = heads.join(groups, F.col("head") == F.col("id"), "left").select(
        "high", "low", F.coalesce("component", "head").alias("group"))
    return (sketched.join(named, ["high", "low"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("id")).alias("component_id")))
