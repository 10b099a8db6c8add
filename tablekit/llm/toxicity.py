"""Toxicity scores from a weighted lexicon found with one Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs used as letters become plain letters, everything else a space.
Lexicon entries are beginnings of words (or whole words), weighted by how much
more often labelled toxic texts hold them than others. Exception phrases take
the entries inside them out. The sum of weights, also taken relative to the
text's length, gives the score by a logistic curve fitted on the same labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.batches import add_columns, map_arrow

#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("авеикмнорстухіјѕԁһԛԝαβεικνορτυχ", "abeukmhopctyxijsdhqwabeikvoptux")) | {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "ı": "i", "ℓ": "l"}
#: Entries used where no labels are given, each with the same weight.
SEED_WORDS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "trash", "clown")
#: Harmless phrases that hold an entry.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "stupid question")


class _Folded(dict):
    """Translation table that works out a character when it first comes up."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = value = LOOK_ALIKES.get(c, c if c.isalpha() else " ")
        return value


_FOLDED = _Folded()


def fold(text: str | None) -> str:
    """The text as the lexicon sees it, with a space at either end."""
    return f" {(text or '').lower().translate(_FOLDED)} "


@dataclass(frozen=True)
class Lexicon:
    """Entry to weight (an entry starts with a space; one that ends with a space is a whole word), and the curve.

    score = 1 / (1 + exp(-(curve[0] + curve[1] * log(1 + total) + curve[2] * log(1 + 100 * total / words))))"""

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 3.0, 1.0)
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)


def beginnings(text: str) -> set[str]:
    """Candidate entries of a folded text: whole words, and their first four to eight letters."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(4, min(len(w), 8) + 1)}


class Matcher:
    """Sums the weights of a text's entries; an entry inside an exception phrase doesn't count."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()
        self.empty = not len(self.automaton)

    def total(self, folded: str) -> float:
        if self.empty:
            return 0.0
        found = [(end - n + 1, end, weight) for end, (n, weight) in self.automaton.iter(folded)]
        spared = [(a, b) for a, b, weight in found if weight is None]
        best: dict[int, float] = {}  # of the entries that begin one word, the heaviest counts
        for a, b, weight in found:
            if weight is not None and not any(x <= a and b <= y for x, y in spared):
                best[a] = max(best.get(a, 0.0), weight)
        return sum(best.values())


def measures(matcher: Matcher, text: str | None) -> tuple[float, float]:
    """The two length-aware sums that the curve weighs."""
    folded = fold(text)
    total = matcher.total(folded)
    return (float(np.log1p(total)), float(np.log1p(100 * total / max(1, folded.count(" "))))) if total else (0.0, 0.0)


def _sample(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most per_class ids of each class, by a hash of the id, with the class's weight."""
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}  # two classes
    parts = []
    for value in (0, 1):
        picked = (labelled.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                  .withColumn("__share", F.lit(sizes.get(value, 0) / max(1, min(per_class, sizes.get(value, 0))))))
        parts.append(picked)
    return parts[0].unionByName(parts[1])


def _count_entries(texts: DataFrame, label: int, among: frozenset[str] | None) -> DataFrame:
    """In how many texts of a class each candidate entry occurs."""

    def start():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            found: Counter = Counter()
            for text in batch.column(0):
                new = beginnings(fold(text.as_py()))
                found.update(new if among is None else new & among)
            return pa.RecordBatch.from_arrays([pa.array(list(found.keys()), pa.string()),
                                               pa.array(list(found.values()), pa.int64())], ["entry", "n"])

        return count

    schema = T.StructType([T.StructField("entry", T.StringType()), T.StructField("n", T.LongType())])
    return (map_arrow(texts.where(F.col("__label") == label).select("text"), schema, start)
            .groupBy("entry").agg(F.sum("n").alias("n")))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Logistic regression of the label on the two sums, with a small penalty on the slopes."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        beta = beta + np.clip(np.linalg.solve(curvature, x.T @ (weight * (y - p)) - ridge @ beta), -4, 4)
    return float(beta[0]), float(beta[1]), float(beta[2])


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", store=lambda df: df,
                  per_class: int = 5000, entries: int = 3000, least_weight: float = 3.0) -> Lexicon:
    """Choose and weigh entries from labelled texts.

    docs has doc_id and text, labels has doc_id and a 0/1 label; rows with another label are left out. At most
    per_class texts of each class are read, so what reaches the driver is bounded: candidate entries that a
    fiftieth of the toxic texts share, and two numbers per text. store may write an intermediate result and
    read it back. Without examples of both classes the seed words are the lexicon."""
    seeds = Lexicon({f" {w}": 3.0 for w in SEED_WORDS})
    labelled = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("__label"))
    sample = store(docs.select("doc_id", "text").join(_sample(labelled, "__label", per_class), "doc_id"))
    sizes = {r["__label"]: r["count"] for r in sample.groupBy("__label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return seeds
    least = max(3, toxic // 50)
    hits = {r["entry"]: r["n"] for r in _count_entries(sample, 1, None).where(F.col("n") >= least).collect()}
    others = {r["entry"]: r["n"] for r in _count_entries(sample, 0, frozenset(hits)).collect()}
    weight = {e: float(np.log((n + 0.5) / (toxic + 1)) - np.log((others.get(e, 0) + 0.5) / (clean + 1)))
              for e, n in hits.items() if others.get(e, 0) * toxic * 20 <= n * clean}
    chosen: dict[str, float] = {}
    for e in sorted(weight, key=lambda e: (len(e), e)):
        shorter = max((chosen.get(e[:n], 0.0) for n in range(2, len(e))), default=0.0)
        if weight[e] >= least_weight and weight[e] > shorter:
            chosen[e] = weight[e]
    chosen = dict(sorted(chosen.items(), key=lambda x: (-x[1] * hits[x[0]], x[0]))[:entries])
    if not chosen:
        return seeds

    lexicon = Lexicon(chosen)
    measured = (score_parts(sample, lexicon).select("__measures", "__label", "__share").collect())
    x = np.array([r[0] for r in measured], float)
    y, share = np.array([r[1] for r in measured], float), np.array([r[2] for r in measured], float)
    return Lexicon(chosen, fit_curve(x, y, share / share.mean()))


def score_parts(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add the two sums of each whole text."""

    def start():
        matcher = Matcher(lexicon)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            return [pa.array([measures(matcher, t.as_py()) for t in column], pa.list_(pa.float64()))]

        return work

    return add_columns(df, [T.StructField("__measures", T.ArrayType(T.DoubleType()))], start)


def score(df: DataFrame, lexicon: Lexicon, text: str = "text", to: str = "score") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1. Null and empty texts score as texts without any entry."""
    a, b, c = lexicon.curve
    m: Column = F.col("__measures")
    return (score_parts(df, lexicon, text)
            .withColumn(to, 1 / (1 + F.exp(-(F.lit(a) + b * m[0] + c * m[1])))).drop("__measures"))
