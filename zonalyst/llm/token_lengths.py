"""Exact length histogram: what any context limit costs, from one pass over the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.llm.fragments import encode_documents
from zonalyst.llm.rows import written

BLOCK = 1024  # lengths summed together before the sums over blocks


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with running sums that answer questions on any limit.

    For a limit equal to the row's ``n_tokens``:

    * ``documents``, ``tokens``: documents of exactly this length, and their tokens;
    * ``documents_up_to``, ``tokens_up_to``: those that fit whole;
    * ``documents_longer``: those that a limit of this length truncates;
    * ``truncated_total``: tokens left when every document is cut to this length;
    * ``quantile``: share of documents of at most this length.

    Between two rows, a limit L leaves ``tokens_up_to + L * documents_longer`` of
    the row below it. Lengths that are null are left out; no rows give no rows.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counts = written(counts, "length-counts")  # small, and read twice below
    counts = counts.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("d").over(everything).alias("d_all"),
    )
    up_to = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.join(blocks, "block").select(
        "n_tokens",
        "documents",
        "tokens",
        (F.col("d_before") + F.sum("documents").over(up_to)).alias("documents_up_to"),
        (F.col("t_before") + F.sum("tokens").over(up_to)).alias("tokens_up_to"),
        "d_all",
    )
    longer = F.col("d_all") - F.col("documents_up_to")
    return sums.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_up_to",
        "tokens_up_to",
        longer.alias("documents_longer"),
        (F.col("tokens_up_to") + F.col("n_tokens") * longer).alias("truncated_total"),
        (F.col("documents_up_to") / F.col("d_all")).alias("quantile"),
    )


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; null and empty texts have 0 tokens."""
    encoded = encode_documents(docs, tokenizer_file)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
