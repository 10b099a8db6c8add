"""Fill-in-the-middle examples: a text's middle moves to its end, behind marks, so a model learns to insert.

Cut places are counted in units, characters or words. Texts are UTF-8, where
the n-th unit has no fixed place, so a slice of texts is laid out in blocks of
fixed size and a Fenwick tree holds each block's units and code points. Binary
lifting finds the block of every cut at once; only that block is then searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import Texts, map_arrow, text_slices, words_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256


class UnitTree:
    """Counts of units and code points over blocks of BLOCK bytes."""

    def __init__(self, unit_starts: np.ndarray, point_starts: np.ndarray):
        self.units, self.points = unit_starts, point_starts
        blocks = -(-len(unit_starts) // BLOCK)
        at = np.arange(blocks + 1)
        counts = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            edges = at[:-1] * BLOCK
            counts[1:, 0] = np.cumsum(np.add.reduceat(unit_starts, edges, dtype=np.int64))
            counts[1:, 1] = np.cumsum(np.add.reduceat(point_starts, edges, dtype=np.int64))
        self.tree = counts - counts[at - (at & -at)]  # node i covers the blocks above i minus its lowest bit

    def locate(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte at which the unit of each rank (from 0) starts, and the number of code points before it.

        A rank past the last unit gives the end of the data."""
        node, left, points = np.zeros(len(rank), np.int64), rank.astype(np.int64), np.zeros(len(rank), np.int64)
        blocks = len(self.tree) - 1
        for step in (1 << np.arange(int(blocks).bit_length())[::-1]).tolist():
            ahead = np.minimum(node + step, blocks)
            go = (node + step <= blocks) & (self.tree[ahead, 0] <= left)
            left -= np.where(go, self.tree[ahead, 0], 0)
            points += np.where(go, self.tree[ahead, 1], 0)
            node = np.where(go, ahead, node)
        byte = np.minimum(node * BLOCK, len(self.units))
        inside = np.flatnonzero(node < blocks)
        for part in np.array_split(inside, max(1, len(inside) // 4096)):
            own = byte[part, None] + np.arange(BLOCK)
            there = own < len(self.units)
            own = np.minimum(own, len(self.units) - 1)
            offset = np.argmax(np.cumsum(self.units[own] & there, axis=1) > left[part, None], axis=1)
            points[part] += ((self.points[own] & there) & (np.arange(BLOCK) < offset[:, None])).sum(axis=1)
            byte[part] += offset
        return byte, points


def _starts(texts: Texts, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a unit, and which a code point."""
    points = (texts.data & 0xC0) != 0x80
    if unit == "character":
        return points, points
    begins = np.zeros(len(points), bool)
    begins[words_of(texts).start] = True
    return begins, points


def cut(texts: Texts, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its number of units, the bytes (n, 2) of both cuts, and the code points (n, 2) before them.

    draws (n, 2) are any non-negative numbers; modulo units + 1 they say how many units lie before a cut."""
    begins, points = _starts(texts, unit)
    tree = UnitTree(begins, points)
    before, before_points = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[texts.offsets] for x in (begins, points))
    units = np.diff(before)
    chosen = np.sort(draws % (units[:, None] + 1), axis=1)
    byte, at = (x.reshape(-1, 2) for x in tree.locate((before[:-1, None] + chosen).ravel()))
    # No unit before the cut: the start, also where white space precedes the first word. All of them: the end.
    for edge, places in ((chosen == units[:, None], slice(1, None)), (chosen == 0, slice(None, -1))):
        byte = np.where(edge, texts.offsets[places][:, None], byte)
        at = np.where(edge, before_points[places][:, None], at)
    return units, byte, at - before_points[:-1, None]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", unit: str = "character", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """docs with n_units, form, prefix_chars, middle_chars and output; columns of these names are replaced.

    form is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain', where output is the text as it is:
    for plain_percent of the texts, and for every text that is null, empty or holds a mark. Cuts and forms are
    drawn from a SHA-256 of seed and id, so repeated rows and repeated runs agree; a null id counts as ''."""
    new = T.StructType([T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()),
                        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                        T.StructField("output", T.StringType())])
    named = {f.name.lower() for f in new.fields}
    kept = [i for i, f in enumerate(docs.schema.fields) if f.name.lower() not in named]
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    body = F.coalesce(F.col(text), F.lit(""))
    whole = (body == "") | (draw(2) % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        whole = whole | body.contains(mark)
    form = F.when(whole, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    source = docs.select("*", body, form, draw(0), draw(1))
    n = len(docs.columns)
    schema = T.StructType([docs.schema.fields[i] for i in kept] + new.fields)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def start():
        def work(batch: pa.RecordBatch):
            draws = np.stack([batch.column(n + 2).to_numpy(), batch.column(n + 3).to_numpy()], axis=1)
            for texts in text_slices(batch.column(n)):
                own = slice(texts.first_row, texts.first_row + len(texts))
                units, byte, points = cut(texts, draws[own], unit)
                forms = batch.column(n + 1).slice(texts.first_row, len(texts))
                plain, data, outputs = forms.to_numpy(zero_copy_only=False) == "plain", texts.data.tobytes(), []
                for form_, a, b, c, d in zip(forms.to_pylist(), texts.offsets[:-1].tolist(), *byte.T.tolist(),
                                             texts.offsets[1:].tolist()):
                    prefix, middle, suffix = data[a:b], data[b:c], data[c:d]
                    outputs.append(data[a:d] if form_ == "plain" else
                                   b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle) if form_ == "psm" else
                                            (marks[1], suffix, marks[0], prefix, marks[2], middle)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(texts.first_row, len(texts)) for i in kept]
                    + [pa.array(units, pa.int64()), forms, pa.array(points[:, 0], pa.int64(), mask=plain),
                       pa.array(points[:, 1] - points[:, 0], pa.int64(), mask=plain),
                       pa.array(outputs, pa.binary()).cast(pa.string())], schema.names)

        return work

    return map_arrow(source, schema, start)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from an output and its form."""
    out = F.col(output)
    between = lambda start, end: F.substring_index(F.substring_index(out, end, 1), start, -1)
    middle = F.substring_index(out, MIDDLE, -1)
    return (F.when(F.col(form) == "plain", out)
            .when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
