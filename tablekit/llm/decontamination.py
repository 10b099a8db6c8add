"""Finding benchmark items inside training documents.

The benchmark is a BM25 inverted index over item words. Every document is
read as overlapping passages, and each passage is a query: words' highest
possible contributions, kept per block of items, bound what any item can reach,
so blocks and passages that cannot reach the threshold are skipped (block-max
WAND). Items above it are then compared with the document word by word: both
halves, question and answer, must be there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import Texts, map_arrow, shingles, text_slices, word_hashes, words_of

K1, B = 1.2, 0.75
RUN = 5  # words compared at a time


class Index:
    """Inverted index of benchmark items in blocks, with the highest contribution of each word per block."""

    def __init__(self, ids: list, texts: list[str], share: float, block: int = 16):
        order = sorted(range(len(ids)), key=lambda i: (len(texts[i].split()), i))  # alike lengths share a block
        ids, texts = [ids[i] for i in order], [texts[i] for i in order]
        self.ids, self.share = ids, share
        column = next(text_slices(pc.utf8_lower(pa.array(texts, pa.string())), 1 << 40, len(texts)), None)
        column = column or Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))
        words = words_of(column)
        hashes = word_hashes(column, words)
        lengths = np.diff(words.first)
        halves = [self._halves(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        self.parts, self.sizes = [h[0] for h in halves], [h[1] for h in halves]
        item = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(np.stack([hashes, item.astype(np.uint64)], axis=1), axis=0, return_counts=True)
        self.words, word = np.unique(pairs[:, 0], return_inverse=True)
        item = pairs[:, 1].astype(np.int64)
        held = np.bincount(word, minlength=len(self.words))
        idf = np.log(1 + (len(texts) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1e-9, lengths.mean() if len(lengths) else 1))
        gain = idf[word] * counts * (K1 + 1) / (counts + norm[item])
        self.least = self.share * np.bincount(item, gain, minlength=len(texts))  # of what an item scores with itself
        self.least[lengths == 0] = np.inf
        order = np.lexsort((item, word))
        self.item, self.gain = item[order], gain[order]
        self.first = np.searchsorted(word[order], np.arange(len(self.words) + 1))
        self.blocks = -(-len(texts) // block)
        self.best = np.zeros((self.blocks, len(self.words)))
        np.maximum.at(self.best, (item // block, word), gain)
        self.block_least = np.array([self.least[i * block:(i + 1) * block].min() for i in range(self.blocks)])
        self.longest = [int(lengths[i * block:(i + 1) * block].max()) for i in range(self.blocks)]
        self.block = block

    @staticmethod
    def _halves(hashes: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
        """Runs of words in the first and the second half of an item (question and answer), and the runs' lengths."""
        middle = len(hashes) // 2 if len(hashes) >= 4 * RUN else 0
        parts = [hashes[:middle], hashes[middle:]] if middle else [hashes]
        sizes = [min(RUN, max(1, len(p))) for p in parts]
        return [np.unique(shingles(p, np.array([0, len(p)]), n)[0]) for p, n in zip(parts, sizes)], sizes

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) where a passage of the text scores at least the item's threshold."""
        if not len(self.words) or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        text_ends = np.repeat(first[1:], np.diff(first))
        seen: set[tuple[int, int]] = set()
        for k in range(self.blocks):
            bound = np.concatenate([[0], np.cumsum(np.where(known, self.best[k][at], 0.0))])
            # Passages begin every half item length, so one of them holds any whole item.
            step = max(1, self.longest[k] // 2)
            begins = np.flatnonzero((np.arange(len(hashes)) - first[text]) % step == 0)
            ends = np.minimum(begins + self.longest[k] + step, text_ends[begins])
            for p in np.flatnonzero(bound[ends] - bound[begins] >= self.block_least[k]):
                span = slice(begins[p], ends[p])
                query = np.unique(at[span][known[span]])
                if self.best[k][query].sum() < self.block_least[k]:  # repeated words count once
                    continue
                low, high = k * self.block, min((k + 1) * self.block, len(self.ids))
                score = np.zeros(high - low)
                for w in query:
                    posting = slice(self.first[w], self.first[w + 1])
                    item = self.item[posting]
                    mine = (item >= low) & (item < high)
                    score[item[mine] - low] += self.gain[posting][mine]
                for i in np.flatnonzero(score >= self.least[low:high]):
                    if (hit := (int(text[begins[p]]), int(low + i))) not in seen:
                        seen.add(hit)
                        yield hit

    def overlap(self, item: int, hashes: np.ndarray) -> tuple[float, float]:
        """Shares of the item's word runs that the text holds: of all, and of the half with fewer."""
        found = []
        for part, size in zip(self.parts[item], self.sizes[item]):
            found.append(np.isin(part, shingles(hashes, np.array([0, len(hashes)]), size)[0]))
        return float(np.concatenate(found).mean()), float(min(f.mean() for f in found))


def find_leaks(docs: DataFrame, items: DataFrame, overlap: float = 0.8, share: float = 0.7, block_rows: int = 20_000,
               id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, item_id, overlap): documents that hold a benchmark item, whole or nearly so.

    items has item_id and text. They are read in blocks of block_rows, so an
    index of bounded size goes to the executors at a time, and all documents
    query each block. An item is found where a passage reaches `share` of the
    score that the item has with itself, at least `overlap` of its word runs are
    in the document, and so is at least half of either half. Null and empty items and documents
    match nothing."""
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           T.StructField("item_id", items.schema["item_id"].dataType),
                           T.StructField("overlap", T.DoubleType())])
    items = items.where(F.col("text").rlike(r"\S") & F.col("item_id").isNotNull()).select("item_id", "text")
    blocks = max(1, -(-items.count() // block_rows))
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().orderBy("item_id").collect()
        part = map_arrow(docs.select(id_column, text), schema, _search([r[0] for r in rows], [r[1] for r in rows],
                                                                       share, overlap, schema))
        found = part if found is None else found.union(part)
    return found


def _search(ids: list, texts: list[str], share: float, overlap: float, schema: T.StructType):
    def start():
        index = Index(ids, texts, share)
        item_type = pa.array(ids).type if ids else pa.int64()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, items, shares = [], [], []
            for part in text_slices(pc.utf8_lower(batch.column(1))):
                words = words_of(part)
                hashes = word_hashes(part, words)
                for doc, item in index.candidates(hashes, words.first):
                    held, least = index.overlap(item, hashes[words.first[doc]:words.first[doc + 1]])
                    if held >= overlap and least >= 0.5:
                        rows.append(part.first_row + doc)
                        items.append(index.ids[item])
                        shares.append(held)
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                               pa.array(items, item_type), pa.array(shares, pa.float64())], schema.names)

        return work

    return start
