"""Restartable Structured Streaming jobs over landed arrivals.

Each job reads a folder that files land in (any file source works; a message
bus source would plug in the same way), keeps its progress in a checkpoint
folder and merges each batch into a keyed Parquet table through ``foreachBatch``.
Replaying a batch after a stop leaves the table as its readers see it
unchanged, so the at-least-once replay of a restarted query yields
exactly-once results.

* :func:`run_first_delivery` - daily rows, first delivery per station-day
  wins; later deliveries and repeats are dropped, late rows are accepted.
* :func:`run_monthly_rollup` - station-month roll-up kept current as late
  rows and corrections arrive; the latest version of each day lives in the state store.
* :func:`run_payload_ingest` - landed weather payloads parsed to daily rows,
  a later fetch of a station-year replacing the earlier one; failed payloads
  go to a quarantine table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonalyst.operators.clean import nullify_sentinel
from zonalyst.schemas import WEATHER_DAILY, WEATHER_PAYLOADS
from zonalyst.sources import weather_payloads
from zonalyst.streaming.keyed import merge_keyed, read_keyed

DAILY_KEY = ("zone", "city", "date")


def read_arrivals(
    spark: SparkSession, folder: str, schema: T.StructType = WEATHER_DAILY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream_writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what has landed, then stop."""
    if available_now:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    else:
        query = stream_writer.start()
    return query


# First delivery per station-day ------------------------------------------------


def append_first_deliveries(batch: DataFrame, target: str) -> None:
    """Merge the batch into the table at ``target``, whose readers see the first delivery (smallest seq) of each station-day.

    Readers compare the deliveries of all batches anyway, so the batch is not dealt by station-day on its own first.
    """
    merge_keyed(batch.select(*WEATHER_DAILY.fieldNames()), target, ("zone",))


def run_first_delivery(
    spark: SparkSession,
    arrivals: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Stream daily arrivals into a keyed daily table where the first delivery of a station-day wins."""
    writer = (
        arrivals.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: append_first_deliveries(batch, target))
    )
    return _run(writer, available_now)


def read_first_deliveries(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed(spark, target, WEATHER_DAILY, DAILY_KEY, ("seq",), keep="first")


# Monthly roll-up kept current --------------------------------------------------

MONTH_KEY = ("zone", "city", "year", "month")

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ZONE_FILES = 8  # files that a batch of months adds to a zone, at most

MONTHLY_OUTPUT = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("days", T.LongType()),
        T.StructField("temperature_mean", T.DoubleType()),
        T.StructField("precipitation_sum", T.DoubleType()),
    ]
)


def monthly_updates(arrivals: DataFrame) -> DataFrame:
    """The stream of station-month roll-ups, one updated row per month touched by a batch.

    A streaming aggregate keeps the latest version (largest seq) of each day of the month, so its state
    holds at most 31 entries however many corrections arrive, and no late row is ever discarded. The row
    counts the days, averages the known temperatures and sums the known rain (0 when none).
    """
    version = F.struct("seq", "temperature", "precipitation")
    day_of_month = F.dayofmonth("date")
    latest = (
        nullify_sentinel(arrivals, ("temperature", "precipitation"))
        .groupBy("zone", "city", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*[F.max(F.when(day_of_month == d, version)).alias(f"day_{d}") for d in range(1, 32)])
    )
    days = F.array_compact(F.array(*[f"day_{d}" for d in range(1, 32)]))
    months = latest.select(*MONTH_KEY, days.alias("days"))

    def total(measure: str) -> Column:
        return F.aggregate(F.array_compact(F.col(f"days.{measure}")), F.lit(0.0), lambda a, b: a + b)

    known = F.size(F.array_compact(F.col("days.temperature")))
    return months.select(
        *MONTH_KEY,
        F.size("days").cast("long").alias("days"),
        F.try_divide(total("temperature"), known).alias("temperature_mean"),
        total("precipitation").alias("precipitation_sum"),
    )


def run_monthly_rollup(
    spark: SparkSession,
    arrivals: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep a station-month table current from daily arrivals, corrections and late rows included.

    The per-month state goes to the RocksDB state store unless the session
    names another provider, so state size is bounded by disk, not heap, and
    a batch checkpoints its changes, not whole files of the state. The
    months of a zone lie in every partition of the state, so they are gathered
    before they are written: a file for each zone and partition would cost
    far more than the months in it.
    """
    if not spark.conf.get(_STATE_PROVIDER, None):
        spark.conf.set(_STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set(_STATE_CHANGES, "true")

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        gathered = tagged.repartition("zone", F.pmod(F.hash("city"), F.lit(ZONE_FILES)))
        merge_keyed(gathered, target, ("zone",))

    writer = monthly_updates(arrivals).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(write), available_now)


def read_monthly(spark: SparkSession, target: str) -> DataFrame:
    stored = T.StructType([*MONTHLY_OUTPUT.fields, T.StructField("batch_id", T.LongType())])
    return read_keyed(spark, target, stored, MONTH_KEY, ("batch_id",)).drop("batch_id")


# Weather payloads ----------------------------------------------------------------

PAYLOAD_STORED = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in weather_payloads.PAYLOAD_DAILY_COLUMNS[3:]],
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)


def _latest_fetch_rows(df: DataFrame) -> DataFrame:
    return weather_payloads.latest_fetch(df).dropDuplicates(list(DAILY_KEY))


def ingest_payload_batch(batch: DataFrame, target: str, quarantine: str, batch_id: int) -> None:
    """Parse one batch of payloads: quarantine the failed ones, merge the daily rows by station-year fetch."""
    body = F.when(F.col("days").isNull(), F.col("body"))  # only failed payloads still need theirs
    parsed = weather_payloads.parse_payloads(batch).withColumn("body", body).persist()
    try:
        failed = parsed.filter(F.col("days").isNull()).select(*WEATHER_PAYLOADS.fieldNames())
        failed.write.mode("append").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        rows = weather_payloads.payload_daily_rows(parsed).select(*PAYLOAD_STORED.fieldNames())
        merge_keyed(rows, target, ("zone",))
    finally:
        parsed.unpersist()


def run_payload_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Stream landed weather payloads into daily rows; failed payloads go to ``quarantine``."""
    writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: ingest_payload_batch(batch, target, quarantine, batch_id)
    )
    return _run(writer, available_now)


def read_payload_rows(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.schema(PAYLOAD_STORED).parquet(target)
    return _latest_fetch_rows(rows).select(*weather_payloads.PAYLOAD_DAILY_COLUMNS)


def read_payload_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The payloads that were set aside, unchanged, with the ``batch`` that did so.

    A batch that is replayed after a stop appends its failed payloads again; equal rows of a batch count once.
    """
    stored = T.StructType([*WEATHER_PAYLOADS.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(stored).parquet(quarantine).select(*stored.fieldNames()).distinct()


def read_payload_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_arrivals(spark, folder, WEATHER_PAYLOADS, max_files_per_trigger)
