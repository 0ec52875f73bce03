"""Small helpers that every corpus operator shares: whole texts as bytes, written steps, kept rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalyst.plans.storage import run_folder


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def text_bytes(docs: DataFrame, *extra: str) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes in ``body``; a null text is empty."""
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"), *extra)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from the written table: a lost executor repeats
    one step, not the whole job, and several readers don't redo the work.
    """
    path = f"{run_folder(df.sparkSession, name)}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column (Spark doesn't tell capitals apart)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, each document once, columns unchanged.

    Rows that repeat both doc_id and text count as one document; which of
    them stays is open only where their other columns differ.
    """
    own = unused(docs, "own_id")
    one = F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias(own)  # a missing id is an id like others
    kept = docs.withColumn(own, one).join(ids.select(one), own, "left_semi")
    return kept.dropDuplicates([own, "text"]).select(*docs.columns)


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``, columns unchanged; rows without doc_id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
