"""Keyed tables on plain Parquet: arrivals are appended, and readers see one row per key.

Merging arrivals into a keyed table only adds files, so its cost follows the arrivals, not the history,
and nothing that is already in the table is ever overwritten. The reader picks the latest (or first) row
of each key with a partial-plus-final aggregate. Arrivals that are merged again after a stop, in any
batching, are resolved like any others and leave the table as it was.

:func:`compact_keyed` writes the resolved rows to a new place when a table has gathered many versions;
its readers and writers then move there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonalyst.operators.clean import first_per_key, latest_per_key


def merge_keyed(arrivals: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Merge ``arrivals`` into the keyed table at ``path``, which is made if it isn't there."""
    arrivals.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_keyed(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str], keep: str = "latest"
) -> DataFrame:
    """One row per key: the one with the largest ``order``, or with ``keep='first'`` the smallest.

    The declared schema also types the partition columns, so a zone named ``007`` stays a string.
    """
    pick = latest_per_key if keep == "latest" else first_per_key
    return pick(spark.read.schema(schema).parquet(path).select(*schema.fieldNames()), keys, order)


def compact_keyed(
    spark: SparkSession,
    path: str,
    new_path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    keep: str = "latest",
) -> None:
    """Write the table's current rows, without older versions, to ``new_path``; it must not exist yet."""
    read_keyed(spark, path, schema, keys, order, keep).write.partitionBy(*partition_by).parquet(new_path)
