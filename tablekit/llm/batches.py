"""Arrow batches of texts as NumPy arrays: bytes, words and their hashes.

Text operators that run in Python read whole Arrow batches and work on the
UTF-8 bytes of many texts at once. Batches are cut into slices of about
SLICE_BYTES so memory stays bounded whatever the batch; one text is never
cut, so a single very long text sets the peak.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Texts:
    """Consecutive texts: text i is data[offsets[i]:offsets[i + 1]] (a null text is empty)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """With A-Z in lower case; other letters stay."""
        return Texts(self.first_row, _LOWER[self.data], self.offsets)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = 20_000) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(ends, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, "right")) - 1)
        stop = min(stop, len(column), row + slice_rows)
        yield Texts(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


@dataclass
class Words:
    """Words of a slice, in order: byte range, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]


def words_of(texts: Texts) -> Words:
    """Maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
    inside = _IS_WORD[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = texts.offsets[1:] > texts.offsets[:-1]
    heads, tails = texts.offsets[:-1][full], texts.offsets[1:][full] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; range_hash takes any range's hash from them."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes start:end, equal for equal bytes wherever they lie."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """One 64-bit hash per word."""
    return range_hash(prefix_hashes(texts.data), words.start, words.end)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and where each text's runs begin.

    A text of fewer words has its whole word sequence as its only run; a text
    without words has none."""
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    stop = np.repeat(first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(at + i < stop, padded[at + i], np.uint64(7))
    return mix(total), starts


def map_arrow(df: DataFrame, schema: T.StructType,
              work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]]]) -> DataFrame:
    """Run a batch function over df; work() sets it up once per task."""

    def run(batches):
        step = work()
        for batch in batches:
            out = step(batch)
            yield from [out] if isinstance(out, pa.RecordBatch) else out

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, fields: list[T.StructField],
                work: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """df with further columns made from each batch; a column of the same name is replaced."""
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]

    def start():
        make = work()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept] + make(batch)
            return pa.RecordBatch.from_arrays(columns, [f.name for f in kept + fields])

        return step

    return map_arrow(df, T.StructType([*kept, *fields]), start)
