"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder with the other tables, and returns a DataFrame. `run` writes each
result to the shared folder before the next stage reads it, so a lost executor
costs at most the stage at hand.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import bpe, decontamination, near_duplicates, queries, repeated_lines, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose toxicity is 0.7 or more; labels teach the lexicon."""
    lexicon = queries.toxicity_lexicon(spark, docs, queries.corpus_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, lexicon, to="__toxicity").where("__toxicity < 0.7").drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat a passage of an earlier document; one left without any line goes."""
    cut = repeated_lines.remove_repeated_lines(docs, lambda df: queries.stored(spark, df, "pipeline-lines"))
    left = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")).drop("n_removed_lines")
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = near_duplicates.near_duplicates(docs, lambda df: queries.stored(spark, df, "pipeline-near-copies"))
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, queries.corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them in place of the original."""
    definition = queries.tokenizer_definition()
    coded = bpe.decode(bpe.encode(docs, definition).drop("text"), definition, to="text")
    return coded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [("toxicity", drop_toxic), ("repeated lines", drop_repeated_lines), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_benchmark_leaks), ("tokens", encode_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = queries.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = queries.stored(spark, stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
