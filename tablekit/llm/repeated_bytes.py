"""Removing every byte that lies in a long string which the corpus already holds.

A string of LENGTH bytes repeats if it also starts earlier: in a text with a
smaller id, or earlier in the same text. Comparing the string at every byte
would mean one row per byte. Instead, each string names an anchor, the place
inside it where the hash of the next GRAM bytes is smallest. Equal strings
name equal anchors, and neighbouring strings mostly share theirs, so a segment
of some thirty-five strings is one row. Segments whose anchor occurs once in
the corpus repeat nothing. Of the others, equal segments repeat as a whole.

Where segments with equal anchors differ, at the edges of a repeat, they are cut
into pieces of up to PIECE strings that lie alike around the anchor. The bytes
that all strings of a piece share take the anchor's part: pieces that have them
alone repeat nothing, and equal pieces repeat as a whole. Only the strings of
what is left, a few pieces an edge, are compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import Texts, map_arrow, prefix_hashes, range_hash, text_slices

LENGTH, GRAM, PIECE = 100, 32, 8
_SPAN = LENGTH - GRAM + 1


def anchors(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each string's anchor, and the hash of the GRAM bytes at every place; sums are prefix hashes."""
    at = np.arange(len(sums) - GRAM)
    grams = range_hash(sums, at, at + GRAM)
    # The smallest hash wins, then the leftmost place: both depend on the string alone.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    covered = 1
    while covered * 2 <= _SPAN:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    rest = _SPAN - covered
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), grams


def _content(sums: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hashes of all bytes of `count` strings, the first of which starts at `first`."""
    return range_hash(sums, first, first + count - 1 + LENGTH) ^ count.astype(np.uint64)


def segments(texts: Texts) -> tuple[np.ndarray, ...]:
    """Per segment: text, first string's start in the text, number of strings, and hashes of anchor and content."""
    size = len(texts.data)
    if size < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hashes(texts.data)
    places, grams = anchors(sums)
    change = np.zeros(size + 1, np.int64)
    long = np.diff(texts.offsets) >= LENGTH
    change[texts.offsets[:-1][long]] += 1
    change[texts.offsets[1:][long] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(change)[:size])
    anchor = places[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])
                         if len(starts) else np.zeros(0, bool))
    count = np.diff(np.append(new, len(starts)))
    first, anchor = starts[new], anchor[new]
    text = np.searchsorted(texts.offsets, first, "right") - 1
    return text, first - texts.offsets[text], count, grams[anchor], _content(sums, first, count)


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def pieces(sums: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per piece of the segments given by first string and number of strings: segment, first string, number of
    strings, and hashes of the bytes common to all strings of such a piece and of its content."""
    anchor = anchors(sums)[0][first]
    most, least = anchor - first, anchor - first - count + 1  # bytes before the anchor
    segment, number = _numbered(most // PIECE - least // PIECE + 1)
    last = anchor[segment] - (most[segment] // PIECE - number) * PIECE  # where a full piece's last string starts
    begin = np.maximum(first[segment], last - PIECE + 1)
    held = np.minimum((first + count)[segment], last + 1) - begin
    return segment, begin, held, range_hash(sums, last, last - PIECE + 1 + LENGTH), _content(sums, begin, held)


def _part_schema(docs: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("key", T.LongType()), T.StructField("content", T.LongType()),
                         docs.schema["id"], T.StructField("start", T.IntegerType()), T.StructField("n", T.ShortType())])


def _segment_rows(docs: DataFrame) -> DataFrame:
    """(key, content, id, start, n) of every segment, its anchor being the key; docs has id and text."""
    schema = _part_schema(docs)

    def start():
        def work(batch: pa.RecordBatch):
            for texts in text_slices(batch.column(1)):
                text, first, count, anchor, content = segments(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    batch.column(0).take(pa.array(text + texts.first_row)), pa.array(first.astype(np.int32)),
                    pa.array(count.astype(np.int16))], schema.names)

        return work

    return map_arrow(docs, schema, start)


def _listed_parts(batch: pa.RecordBatch):
    """Slices of a batch (id, text, parts) with prefix hashes, and each listed part's text, start in the slice and n."""
    for texts in text_slices(batch.column(1)):
        parts = batch.column(2).slice(texts.first_row, len(texts))
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
        start, n = (c.to_numpy().astype(np.int64) for c in parts.flatten().flatten())
        yield texts, prefix_hashes(texts.data), text, texts.offsets[text] + start, n


def _piece_rows(docs: DataFrame) -> DataFrame:
    """(key, content, id, start, n) of the pieces of the listed segments; docs has id, text and parts (start, n)."""
    schema = _part_schema(docs)

    def start():
        def work(batch: pa.RecordBatch):
            for texts, sums, text, first, n in _listed_parts(batch):
                segment, begin, held, shared, content = pieces(sums, first, n)
                text = text[segment]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shared.view(np.int64)), pa.array(content.view(np.int64)),
                    batch.column(0).take(pa.array(text + texts.first_row)),
                    pa.array((begin - texts.offsets[text]).astype(np.int32)), pa.array(held.astype(np.int16))], schema.names)

        return work

    return map_arrow(docs, schema, start)


def _string_rows(docs: DataFrame) -> DataFrame:
    """(key, content, id, start, n) of the single strings in the listed pieces; docs has id, text and parts (start, n)."""
    schema = _part_schema(docs)

    def start():
        def work(batch: pa.RecordBatch):
            for texts, sums, text, first, n in _listed_parts(batch):
                part, number = _numbered(n)
                text, at = text[part], first[part] + number
                string = pa.array(range_hash(sums, at, at + LENGTH).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    string, string, batch.column(0).take(pa.array(text + texts.first_row)),
                    pa.array((at - texts.offsets[text]).astype(np.int32)), pa.array(np.ones(len(at), np.int16))], schema.names)

        return work

    return map_arrow(docs, schema, start)


def _settle(rows: DataFrame, store) -> tuple[DataFrame, DataFrame]:
    """(id, start, end) of the rows that equal an earlier one, and the first of each (key, content)."""
    firsts = store(rows.groupBy("key", "content").agg(F.min(F.struct("id", "start", "n")).alias("first"),
                                                      F.count(F.lit(1)).alias("times")))
    repeated = firsts.where("times > 1").select("key", "content", "first")
    later = (rows.join(repeated, ["key", "content"]).where(F.struct("id", "start", "n") != F.col("first"))
             .select("id", "start", (F.col("start") + F.col("n") + LENGTH - 1).cast("int").alias("end")))
    return store(later), firsts


def _with_differing(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(id, text, parts): where texts hold parts that have their key, but not their content, in common with others."""
    differing = firsts.groupBy("key").count().where("count > 1").select("key")
    parts = (firsts.join(differing, "key", "left_semi").select("first.*")
             .groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("parts")))  # within one text
    return docs.join(parts, "id").select("id", "text", "parts")


def repeated_ranges(docs: DataFrame, store) -> DataFrame:
    """(id, ranges): byte ranges (start, end) that repeat, per text; docs has text and an id that tells texts apart.

    store writes an intermediate result to the shared folder and reads it back."""
    rows = _segment_rows(docs)
    common = store(rows.groupBy("key").count().where("count > 1").select("key"))
    whole, firsts = _settle(store(rows.join(common, "key", "left_semi")), store)
    partly, firsts = _settle(store(_piece_rows(_with_differing(docs, firsts))), store)
    single, _ = _settle(store(_string_rows(_with_differing(docs, firsts))), store)
    return store(whole.union(partly).union(single).groupBy("id")
                 .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))


def remove_repeats(docs: DataFrame, store, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per id: n_bytes, n_removed, n_spans (runs of removed bytes), kept (the remaining bytes) and their SHA-256.

    Strings are judged on the input, not on what is left. Different texts with one
    id are judged apart, in the order of a hash; equal rows count as one text and
    get equal results. A row without an id is left out, and a null text is empty.
    `kept` may end inside a character, so it is binary."""
    docs = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = not docs.groupBy("id").count().where("count > 1").isEmpty()
    if shared:  # longer keys, so only where ids don't tell texts apart
        docs = docs.withColumn("id", F.struct("id", F.xxhash64("text").alias("hash")))
    ranges = repeated_ranges(docs, store)
    schema = T.StructType([T.StructField(id_column, docs.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType()), T.StructField("kept_sha256", T.StringType())])

    def start():
        def cut(data: bytes, found: pa.Scalar) -> tuple[int, int, int, bytes, str]:
            kept, removed, spans = data, 0, 0
            if found.is_valid:
                change = np.zeros(len(data) + 1, np.int64)
                both = found.values.flatten()
                np.add.at(change, both[0].to_numpy(), 1)
                np.add.at(change, both[1].to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            return len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()

        def work(batch: pa.RecordBatch):
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [cut(t.as_py().encode(), r) for t, r in zip(part.column(1), part.column(2))]
                columns = [pa.array(c, f) for c, f in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                                                                       pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

        return work

    cut_texts = map_arrow(docs.join(ranges, "id", "left").select("id", "text", "ranges"), schema, start)
    return cut_texts.withColumn(id_column, F.col(id_column)["id"]) if shared else cut_texts
