"""Finding personal data: strict patterns, plus near misses that boosted trees accept.

Strict patterns with checks (part ranges, digit counts, the Luhn checksum)
find e-mail addresses, IP addresses, card and phone numbers. Looser patterns
propose further spans, which may overlap each other and the strict ones:
addresses spelled with "at" and "dot", numbers without a plus sign, numbers
with one digit mistyped. Boosted trees over format and context features
learn from the strict finds what personal data looks like in this corpus,
and a threshold per kind, set on candidates that the trees did not see,
selects which proposals to add. Strict finds always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Matches start where a run starts, or where the match before ended, so long runs are read once.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][0-9])(?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be tried.
_NEEDS = {"email": "@", "phone": "+"}

LOOSE = {
    "email": rf"(?i){_LABEL}{{2,40}}(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20){_LABEL}{{2,40}}"
             rf"(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20|\.)[a-z]{{2,10}}",
    "number": r"[0-9](?<![0-9][0-9])(?:[\x20().-]{0,2}+[0-9]){6,40}+",
}
_CUES = r"(?i)\b(?:tel|phone|call|fax|mobile|card|visa|account|ip|host|server|mail|contact|write)\b"
FEATURES = ("digits", "marks", "dots", "plus", "joined_before", "joined_after", "cue", "shape")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _locate(df: DataFrame, text: str, pattern: str, to: str, needs: str | None = None) -> DataFrame:
    """Add the pattern's matches, left to right, with their places in code points.

    A place follows from the lengths of what lies between the matches."""
    whole, found, rest = F.col(text), F.col(f"{to}_found"), F.col(f"{to}_rest")
    none = F.array().cast("array<string>")
    matches = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
    if needs:
        matches = F.when(whole.contains(needs), matches).otherwise(none)
    empty = "array<struct<start:int,end:int,found:string,before:string,after:string>>"

    def step(acc: Column, i: Column) -> Column:
        start = acc["at"] + F.length(F.get(rest, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("found"),
                        F.right(F.get(rest, i), F.lit(24)).alias("before"),
                        F.left(F.get(rest, i + 1), F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    spans = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1),
                        F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans")), step,
                        lambda acc: acc["spans"])
    return (df.withColumn(f"{to}_found", matches)
            .withColumn(f"{to}_rest", F.when(F.size(found) > 0, F.split(whole, pattern)).otherwise(none))
            .withColumn(to, F.when(F.size(found) > 0, spans).otherwise(F.array().cast(empty)))
            .drop(f"{to}_found", f"{to}_rest"))


def find_strict(df: DataFrame, text: str = "text") -> DataFrame:
    """Add `strict`: the spans (start, rank, end, kind) of all strict finds, by start and then kind.

    Within a kind, matches are the leftmost ones that don't overlap; a match
    that fails its check is dropped and its characters are not tried again.
    A null or empty text has no spans."""
    df = df.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        df = _locate(df, "__text", STRICT[kind], f"__{kind}", _NEEDS.get(kind))

    def valid_spans(rank: int, kind: str) -> Column:
        named = lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
                                   F.lit(kind).alias("kind"))
        return F.transform(F.filter(f"__{kind}", lambda x: _valid(kind, x["found"])), named)

    spans = [valid_spans(rank, kind) for rank, kind in enumerate(KINDS)]
    return df.withColumn("strict", F.array_sort(F.concat(*spans))).drop("__text", *(f"__{k}" for k in KINDS))


def propose(df: DataFrame, text: str = "text") -> DataFrame:
    """Add `proposed`: spans of the loose patterns with kind, features and whether a strict find covers them.

    Needs the column `strict`."""
    df = df.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    for name, pattern in LOOSE.items():
        df = _locate(df, "__text", pattern, f"__{name}")

    def described(x: Column, rank: Column) -> Column:
        found = x["found"]
        n = lambda value, top: F.least(value, F.lit(top)).cast("double")
        marks = F.regexp_replace(found, r"[^\x20().\[\]-]", "")
        return F.struct(
            x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"),
            F.element_at(F.array(*map(F.lit, KINDS)), rank + 1).alias("kind"),
            n(F.length(_digits(found)), 20).alias("digits"), n(F.length(marks), 8).alias("marks"),
            n(F.length(F.regexp_replace(found, r"[^.]", "")), 5).alias("dots"),
            x["before"].endswith("+").cast("double").alias("plus"),
            x["before"].rlike(r"[A-Za-z0-9_=/\"'#@]$").cast("double").alias("joined_before"),
            x["after"].rlike(r"[A-Za-z0-9_=/\"'@]").cast("double").alias("joined_after"),
            x["before"].rlike(_CUES).cast("double").alias("cue"), rank.cast("double").alias("shape"),
            F.exists("strict", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])
                     & (s["rank"] == rank)).alias("sure"))

    def kind_of(found: Column) -> Column:
        groups = found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
        return F.when(groups, F.lit(1)).when(F.length(_digits(found)) >= 12, F.lit(2)).otherwise(F.lit(3))

    return (df.withColumn("proposed", F.concat(
        F.transform("__email", lambda x: described(x, F.lit(0))),
        F.transform("__number", lambda x: described(x, kind_of(x["found"])))))
        .drop("__text", "__email", "__number"))


def _tree(node, value) -> Column:
    """A decision tree as a nested CASE; value gives the column of a feature's index."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(value(split.featureIndex()) <= float(split.threshold()), _tree(node.leftChild(), value))
            .otherwise(_tree(node.rightChild(), value)))


def fit_selector(found: DataFrame, trees: int = 8, depth: int = 3, precision: float = 0.9):
    """Train on the proposals of all texts; returns a function from a proposal to whether it is added.

    Features have few values each, so proposals are counted per combination of
    features and the trees see one weighted row for each. Combinations are
    dealt by hash into a part to train on and one to set the thresholds on:
    for each kind, the lowest score at which `precision` of the weight above
    it is covered by strict finds. Without examples of both sorts nothing is added."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    features = [F.col(f"p.{f}").alias(f) for f in FEATURES]
    counted = (found.select(F.explode("proposed").alias("p")).select(*features, F.col("p.sure").alias("sure"))
               .groupBy(*FEATURES, "sure").agg(F.count(F.lit(1)).cast("double").alias("weight")).coalesce(1)
               .withColumn("label", F.col("sure").cast("double")).cache())
    train = counted.where(F.pmod(F.xxhash64(*FEATURES), F.lit(4)) != 0)
    never = lambda p: F.lit(False)
    if train.select("label").distinct().count() < 2:
        return never
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, weightCol="weight", seed=7).fit(table)
    roots = [(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]

    def score(value) -> Column:
        total = F.lit(0.0)
        for root, weight in roots:
            total = total + F.lit(float(weight)) * _tree(root, value)
        return total

    held = (counted.where(F.pmod(F.xxhash64(*FEATURES), F.lit(4)) == 0)
            .select("shape", "sure", "weight", score(lambda i: F.col(FEATURES[i])).alias("score"))
            .groupBy("shape", "score").agg(F.sum("weight").alias("all"),
                                           F.sum(F.when(F.col("sure"), F.col("weight")).otherwise(0)).alias("good")))
    least: dict[float, float] = {}
    totals: dict[float, list[float]] = {}
    # At most one row per leaf combination and kind.
    for row in held.orderBy(F.desc("score")).collect():
        t = totals.setdefault(row["shape"], [0.0, 0.0])
        t[0] += row["good"]
        t[1] += row["all"]
        if t[0] >= precision * t[1]:
            least[row["shape"]] = row["score"]
    counted.unpersist()
    if not least:
        return never

    def accept(p: Column) -> Column:
        limit = F.lit(float("inf"))
        for shape, value in least.items():
            limit = F.when(p["shape"] == shape, F.lit(value)).otherwise(limit)
        return score(lambda i: p[FEATURES[i]]) >= limit

    return accept


def select_spans(found: DataFrame, accept) -> DataFrame:
    """Add `spans`: strict finds and the accepted proposals that no strict find of their kind covers."""
    added = F.transform(F.filter("proposed", lambda p: ~p["sure"] & accept(p)),
                        lambda p: F.struct(p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end"),
                                           p["kind"].alias("kind")))
    return found.withColumn("spans", F.array_sort(F.concat("strict", added)))


def redact(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span of the text by its kind in brackets; overlapping spans are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        label = F.when(s["start"] >= acc["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["text"], gap, label).alias("text"))

    return df.withColumn(text, F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(
        spans, start, step, lambda acc: F.concat(acc["text"], F.substring(F.col(text), acc["at"] + 1, F.length(text))))))
