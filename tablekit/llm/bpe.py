"""Byte-level BPE encoding and decoding, split where no merge can reach.

A merge only ever joins bytes that lie side by side inside some token of the
vocabulary. Where a pair of bytes occurs inside no token, a token always ends
between them, so the text may be cut there and its fragments encoded on their
own. The cuts used are those before a space that begins white space. Fragments
repeat far more often than texts do, so each is encoded once and then looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablekit.llm.batches import add_columns

WHITE_SPACE = b" \n\t\r"
#: How byte-level vocabularies of this family part a text before merging: contractions, letters, digits, marks, space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes and special tokens of a tokenizer file's content, and the byte pairs that no token holds.

    The file must describe byte-level BPE whose ids follow the order of the merges."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        to_byte = str.maketrans({c: chr(b) for c, b in byte_alphabet().items()})
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        vocab = {t: i for t, i in content["model"]["vocab"].items() if t not in self.special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary don't follow the order of the merges")
        self.ranks = {t.translate(to_byte).encode("latin-1"): i for t, i in vocab.items()}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()], default=-1) + 1)
        for t, i in [*self.ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = t
        held = np.frombuffer(b"".join(self.ranks), np.uint8)
        within = np.ones(len(held), bool)
        within[np.cumsum([len(t) for t in self.ranks]) - 1] = False
        self.never_inside = np.ones((256, 256), bool)
        self.never_inside[held[:-1][within[:-1]], held[1:][within[:-1]]] = False

    def bridges(self) -> bytes:
        """Bytes that some token holds right before white space: no cut is certain after them."""
        space = list(WHITE_SPACE)
        return bytes(b for b in range(256) if b not in space and not self.never_inside[b, space].all())


class Fragments(dict):
    """The token ids of fragments, as bytes, by what follows their leading space.

    Each is merged when first asked for. Short ones are kept, `most` at once."""

    def __init__(self, merge, most: int):
        super().__init__()
        self.merge, self.most = merge, most

    def __missing__(self, rest: bytes) -> bytes:
        ids = array("i", self.merge(" " + rest.decode())).tobytes()
        if len(rest) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[rest] = ids
        return ids


class Encoder:
    """Encodes texts fragment by fragment; remembers at most cache_size fragments."""

    def __init__(self, definition: str, cache_size: int = 300_000):
        import tiktoken

        vocabulary = Vocabulary(definition)
        self.merge = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=vocabulary.ranks,
                                       special_tokens={}).encode_ordinary
        # A space right after one of these bytes may belong to the same token as they do.
        uncertain = WHITE_SPACE + vocabulary.bridges()
        self.uncertain = [bytes([b]) + b" " for b in uncertain]
        self.cut = re.compile(b"(?<![%b]) " % b"".join(b"\\x%02x" % b for b in uncertain)).split
        special = sorted((re.escape(t.encode()) for t in vocabulary.special), key=len, reverse=True)
        self.special = re.compile(b"(%b)" % b"|".join(special)).split if special else lambda text: [text]
        self.special_ids = {t.encode(): array("i", [i]).tobytes() for t, i in vocabulary.special.items()}
        self.known = Fragments(self.merge, cache_size)

    def encode(self, text: str) -> bytes:
        """The token ids of a text as 32-bit integers."""
        parts = self.special(text.encode())
        if len(parts) > 1:  # every other part is a special token
            return b"".join(self.special_ids[p] if i % 2 else self.encode(p.decode()) for i, p in enumerate(parts))
        text = parts[0]
        first, *others = self.cut(text) if any(pair in text for pair in self.uncertain) else text.split(b" ")
        return array("i", self.merge(first.decode())).tobytes() + b"".join(map(self.known.__getitem__, others))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer file's content; the tasks of one Python process share it and what it remembers."""
    return Encoder(definition)


def encode(df: DataFrame, definition: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids, as the tokenizer file's own library gives them.

    definition is the content of the tokenizer's JSON file (byte-level BPE).
    Special tokens are not added, but one spelled out in a text becomes its id.
    A null or empty text has an empty list."""

    def start():
        code = encoder(definition).encode

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            ids = [code(t.as_py() or "") for t in column]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            return [pa.ListArray.from_arrays(pa.array(ends), values)]

        return work

    return add_columns(df, [T.StructField(to, T.ArrayType(T.IntegerType(), True))], start)


def decode(df: DataFrame, definition: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD. A null list gives an empty text."""

    def start():
        tokens = pa.array(Vocabulary(definition).tokens, pa.binary())

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(ids))
            if column.null_count:
                column = column.fill_null([])
            texts = []
            for row in range(0, len(column), 100):  # few at once, as each token takes memory here
                part = column.slice(row, 100)
                pieces = pa.ListArray.from_arrays(pc.subtract(part.offsets, part.offsets[0]), tokens.take(part.flatten()))
                texts += [t.decode("utf-8", "replace") for t in pc.binary_join(pieces, b"").to_pylist()]
            return [pa.array(texts, pa.string())]

        return work

    return add_columns(df, [T.StructField(to, T.StringType())], start)
