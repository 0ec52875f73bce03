"""Reading and writing tables.

Inputs are read with a declared schema (no inference) so that a wrong column
type fails at planning time and Catalyst can prune columns and push filters
into the Parquet scan. Outputs go to paths that don't exist yet: nothing that
is already there is ever replaced, so a rerun names a new folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonalyst.plans.storage import path_exists
from zonalyst.schemas import TABLES, require_columns


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    ``fmt`` may be ``parquet`` (the default) or ``csv`` (a header CSV named
    ``<name>.csv``).
    """
    schema = schema or TABLES[name]
    if fmt == "csv":
        path = os.path.join(tables_dir, f"{name}.csv")
        df = spark.read.schema(schema).option("header", True).csv(path)
    else:
        df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return require_columns(df, schema.fieldNames(), name)


def read_first_existing(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, fmt: str = "csv"
) -> DataFrame:
    """Read the first of ``paths`` that exists (a header CSV by default)."""
    for path in paths:
        if path_exists(spark, path):
            reader = spark.read.schema(schema)
            if fmt == "csv":
                return reader.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
            return reader.format(fmt).load(path)
    raise FileNotFoundError(f"none of these inputs exists: {', '.join(paths)}")


def read_zone_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    suffix: str = "_raw",
    fmt: str = "parquet",
) -> DataFrame:
    """Read every ``<zone><suffix>.<fmt>`` file (or folder of part files) in ``folder``; zone comes from the name.

    Folders that a write partitioned by file name has made (``file=<zone><suffix>.<fmt>``) count too. All files are read by one scan; each row's zone is taken from its
    source path through the hidden ``_metadata.file_path`` column, so no
    per-file loop runs on the driver. Fails when the folder holds no such
    file.
    """
    pattern = os.path.join(folder, f"*{suffix}.{fmt}")
    body = T.StructType([f for f in schema.fields if f.name != "zone"])
    reader = spark.read.schema(body)
    if fmt == "csv":
        reader = reader.option("header", True)
    try:
        df = reader.format(fmt).load(pattern)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no *{suffix}.{fmt} files in {folder}") from exc

    def decoded(path: Column) -> Column:
        return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is a plus sign

    name = decoded(F.regexp_extract(F.col("_metadata.file_path"), rf"/([^/]+){suffix}\.{fmt}(/|$)", 1))
    zone = F.when(name.startswith("file="), decoded(F.substring(name, 6, 2**31 - 1))).otherwise(name)  # escaped by the writer
    return df.select(zone.alias("zone"), *[F.col(c) for c in body.fieldNames()])


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` to ``path``, which must not exist yet; Parquet by default, header CSV on request."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def written_by_zone(df: DataFrame, path: str) -> DataFrame:
    """Write one folder per zone and return the written rows with their types; zone ``007`` stays a string."""
    write_by_zone(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_zone(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one folder per zone (``zone=<name>``), so readers can prune by zone.

    No repartition by zone happens here: one zone may hold a third of all
    rows, and funnelling it through one task would serialise the write.
    Inputs that come out of station-keyed stages are already clustered by
    (zone, city), so each task writes into few zone folders.
    """
    write_table(df, path, fmt=fmt, partition_by=["zone"])


def write_report(report: DataFrame, path: str) -> None:
    """Write a (one-row, nested) report as a single JSON document to ``path``, which must not exist yet."""
    report.coalesce(1).write.json(path)


def write_sequences(samples: DataFrame, path: str) -> None:
    """Store training samples and their targets together in one Parquet table."""
    write_table(samples, path)
