"""Corpus operators applied to the tables of a folder; each function takes (spark, tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalyst.llm import benchmark_leaks as leaks
from zonalyst.llm import exact_copies, fill_in_middle, fragments, language, near_copies, packing, passages, periodic_runs
from zonalyst.llm import sharding, token_files, token_lengths, toxicity
from zonalyst.llm.rows import documents
from zonalyst.plans.storage import run_folder

SHARDS = 40


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    sha = F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256)
    return exact_copies.copy_groups(documents(spark, tables).select("doc_id", "text", sha.alias("text_sha256")), "text_sha256")


def compressed_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as compressed token files; list where each document's ids lie in them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), tokenizer_file(), path)
    return token_files.read_token_files(spark.read.parquet(path))


def size_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus in 40 shards of near-equal bytes; list each document's place."""
    path = run_folder(spark, "shards")
    sharding.write_shards(documents(spark, tables), SHARDS, path)
    return sharding.shard_rows(spark.read.parquet(path))


def token_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """What any context limit costs: exact counts, totals and truncated totals per document length."""
    return token_lengths.length_histogram(token_lengths.token_lengths(documents(spark, tables), tokenizer_file()))


def encoding_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and text."""
    return fragments.round_trip(documents(spark, tables), tokenizer_file())


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by sharing at least 90% of their three-word shingles."""
    return near_copies.near_copy_components(documents(spark, tables), words=3, percent=90)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What removing every repeated passage of 400 bytes takes from each document."""
    cut = passages.without_repeats(documents(spark, tables), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """A quarter of all documents, by checksum of doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted to the labelled documents."""
    docs, labels = documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.train(docs, labels.where(~_held_out()))
    found = toxicity.scores(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that stand in documents, with up to ten edits per hundred characters."""
    return leaks.benchmark_matches(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by a network trained on documents whose language is known."""
    docs = documents(spark, tables)
    found = language.predict(docs, language.train(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def corpus_language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens per predicted language and source, to plan how a training mix is drawn."""
    docs = documents(spark, tables)
    return language.language_mix(docs, language.train(docs), tokenizer_file())


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: form, cuts and digests of the output and of what it restores to."""
    made = fill_in_middle.fill_in_middle(documents(spark, tables))
    restored = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"), _sha256(restored).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as sequences of up to 1024 ids in buckets of equal length; list where each document's pieces lie."""
    path = run_folder(spark, "sequences")
    packing.write_buckets(packing.packed_sequences(documents(spark, tables), tokenizer_file(), longest=1024), path)
    return spark.read.schema(packing.SCHEMA).parquet(path).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),  # a sequence holds one piece
    )


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the one with the most periods, and digests of all runs and the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r["length"].alias("length")))
    found = found.withColumn("best", F.array_max(ranked))
    start, period, length = -F.col("best")["col2"], -F.col("best")["col3"], F.col("best")["length"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        _sha256(lines).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
