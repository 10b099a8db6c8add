"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The folder holds documents (doc_id, text, lang, source, n_chars), pages
(page_id, url, html), benchmark (item_id, text) and labels (doc_id, quality,
toxic) as Parquet. Every function takes the session and the folder and
returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (bpe, centroids, decontamination, fill_middle, jaccard_join, near_duplicates, private_data, quality,
                          repeated_bytes, repeated_lines, toxicity, url_filter)
from tablekit.session import run_dir, shuffles_freed


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """df written to the shared folder and read back, so that later steps don't compute it again."""
    path = run_dir(spark, job)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are of usual quality for their language and source, with the measures behind it."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(spark, quality.measure(docs).drop("text"), "document-quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = quality.judge(measured, quality.thresholds(measured)).withColumn("base_failed", failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.col("usual")).alias("kept"))


#: Sites that crawls leave out or take whatever else holds, and globs that decide about other sites.
SITES = (url_filter.site_rule("net/", "block"), url_filter.site_rule("example.net/en/", "allow"),
         url_filter.site_rule("example.com/de/", "block"), url_filter.site_rule("org/fr/", "allow"))
SPAM = tuple(url_filter.glob_rule(g, "block") for g in ("*spam*", "*casino*", "*porn*", "*/ads/*", "*.exe"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their URL alone."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, SITES, SPAM).select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    definition = tokenizer_definition(tokenizer_dir)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, definition).drop("text"), definition)
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the strict finds, and all spans."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = stored(spark, private_data.propose(private_data.find_strict(docs)).drop("text"), "document-private-data")
    chosen = private_data.select_spans(found, private_data.fit_selector(found))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return chosen.select("doc_id", *map(count, private_data.KINDS), F.sha2(joined("strict"), 256).alias("base_sha256"),
                         joined("spans").alias("spans"))


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon from the labels of two thirds of the documents; the others stay for judging it."""
    learned = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return toxicity.learn_lexicon(docs, learned, store=lambda df: stored(spark, df, "toxicity-sample"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether that is likely enough to reject it."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity_lexicon(spark, docs, corpus_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs, lexicon)
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word runs; the smallest id of each is kept."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, lambda df: stored(spark, df, "near-copies"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat a passage of an earlier one."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs, lambda df: stored(spark, df, "repeated-lines"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item."""
    return decontamination.find_leaks(corpus_table(spark, data_dir, "documents"),
                                      corpus_table(spark, data_dir, "benchmark"))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that an earlier one holds."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_bytes.remove_repeats(docs, lambda df: stored(spark, df, "repeated-bytes")).drop("kept")


def document_fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, cut between characters, with digests of it and of the text rebuilt."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    made = fill_middle.fill_in_middle(docs).drop("text")
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, its squared distance, and how tight each cluster is."""
    vectors = corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = stored(spark, centroids.to_integers(vectors, "embedding", 64), "vector-clusters")
    found = centroids.fit(vectors, "vec_id", "embedding")
    assigned = centroids.assign(vectors, "vec_id", "embedding", found)
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    # One row a cluster. A sum beyond 64 bits becomes null.
    fits = lambda n: n if n < 1 << 63 else None
    rows = [(i, fits(inertia.get(i, 0)), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(found)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                  "inertia", "centroid_sha256")


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs, lambda df: stored(spark, df, "similar-groups"), size=4, percent=85)
