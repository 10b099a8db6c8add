"""URL filtering by glob rules that one bit-parallel automaton tries at once.

Every rule is a glob over the canonical URL, which is the host in lower case
followed by the path (no scheme, query or fragment). All rules are packed
into the bits of a few 64-bit words. Reading one character moves every state
of every rule with a handful of AND, OR and shift operations, so the cost per
URL depends on its length, not on how many rules share a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import Texts, add_columns, text_slices

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: In a glob: any run of characters, any run without a slash, any one character.
ANY, IN_HOST, ONE = "*", "~", "?"


@dataclass(frozen=True)
class Rule:
    """name: what the result reports. globs: it fits where one of them fits the whole canonical URL."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as "example.net/en/": that host and its subdomains, where the path starts so."""
    return Rule(site, verdict, (f"{site}*", f"{IN_HOST}.{site}*"))


def glob_rule(glob: str, verdict: str) -> Rule:
    """A rule that fits where the glob fits the whole canonical URL."""
    return Rule(glob, verdict, (glob,))


class Automaton:
    """All globs of all rules as one non-deterministic automaton in machine words."""

    def __init__(self, rules: Sequence[Rule]):
        globs = [(i, g.encode()) for i, r in enumerate(rules) for g in r.globs]
        size = sum(sum(c not in b"*~" for c in g) + 1 for _, g in globs)
        self.words = max(1, -(-size // 64))
        bits = self.words * 64
        moves, stays = np.zeros((256, bits), bool), np.zeros((256, bits), bool)
        begin = np.zeros(bits, bool)
        self.accepts: list[tuple[int, int]] = []
        at = 0
        for rule, glob in globs:
            begin[at] = True
            for c in glob:
                if c == ord(ANY):
                    stays[:, at] = True
                elif c == ord(IN_HOST):
                    stays[np.arange(256) != ord("/"), at] = True
                else:
                    moves[slice(None) if c == ord(ONE) else c, at] = True
                    at += 1
            self.accepts.append((at, rule))
            at += 1
        pack = lambda x: np.packbits(x, axis=-1, bitorder="little").view(np.uint64)
        self.moves, self.stays, self.begin = pack(moves), pack(stays), pack(begin)

    def fits(self, texts: Texts, rules: int) -> np.ndarray:
        """For each text and rule, whether the rule fits."""
        lengths = np.diff(texts.offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = texts.offsets[:-1][order], lengths[order]
        state = np.repeat(self.begin[None, :], len(texts), axis=0)
        live = len(texts)
        for i in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths[:live], -i, "left"))
            c = texts.data[starts[:live] + i]
            moved = state[:live] & self.moves[c]
            carry = moved[:, :-1] >> np.uint64(63)
            moved <<= np.uint64(1)
            moved[:, 1:] |= carry
            state[:live] = moved | (state[:live] & self.stays[c])
        found = np.zeros((len(texts), rules), bool)
        for bit, rule in self.accepts:
            found[order, rule] |= (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1
        return found


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path; both are empty for a null URL or one without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return df.withColumns({"host": F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER),
                           "path": F.regexp_extract(text, parts, 2)})


def filter_urls(df: DataFrame, sites: Sequence[Rule], globs: Sequence[Rule] = (), default: str = "allow",
                url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    Of the site rules that fit, the one with the longest name decides and is
    reported in `rule`. Where none fits, `rule` is null and the first glob rule
    that fits gives the verdict, else `default`. Null and malformed URLs have an
    empty host and path; only a glob for the empty text can fit them. Columns
    of the input named like the four new ones are replaced."""
    ranked = sorted(sites, key=lambda r: (-len(r.name), r.name)) + list(globs)
    names = pa.array([r.name for r in ranked[:len(sites)]] + [None] * (len(globs) + 1), pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())

    def start():
        automaton = Automaton(ranked)

        def judge(batch: pa.RecordBatch) -> list[pa.Array]:
            canonical = batch.column(batch.schema.get_field_index("__canonical"))
            best = [np.zeros(0, np.int64)]
            for texts in text_slices(canonical):
                found = automaton.fits(texts, len(ranked))
                best.append(np.where(found.any(axis=1), found.argmax(axis=1), len(ranked)) if ranked
                            else np.zeros(len(texts), np.int64))
            best = pa.array(np.concatenate(best))
            return [names.take(best), verdicts.take(best)]

        return judge

    parts = split_url(df, url).withColumn("__canonical", F.concat("host", "path"))
    fields = [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    return add_columns(parts, fields, start).drop("__canonical")
