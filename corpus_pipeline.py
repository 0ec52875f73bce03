"""Corpus preparation in stages: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is written as Parquet and read
back as the next stage's ``docs``. All stages but the last keep the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalyst.llm import benchmark_leaks, exact_copies, fragments, near_copies, toxicity
from zonalyst.llm.queries import tokenizer_file
from zonalyst.llm.rows import documents, drop_documents, keep_documents, written

TOXIC = 0.3  # score from which a document is rejected


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones scores below the threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.below(docs, model, TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_documents(docs, exact_copies.copy_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by sharing 80% of its five-word shingles."""
    groups = near_copies.near_copy_components(docs, words=5, percent=80)
    return drop_documents(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any benchmark item, up to a tenth of its characters edited."""
    return benchmark_leaks.without_matches(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) and their number for every document."""
    encoded = fragments.encode_documents(docs, tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
