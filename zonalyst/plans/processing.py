"""The processing job: clean daily weather, roll it up monthly and annually, write tables and report.

``run_processing`` is the entry point with input and output locations;
every output is overwritten on rerun. Each stage reads the previous stage's
written table back, which cuts the lineage (a lost executor recomputes from
the last written table, not from the raw input) and lets the per-zone copy
be written from the table instead of recomputing it.

Outputs under ``output_dir``:

* ``daily_clean/zone=...``  cleaned daily rows
* ``monthly`` and ``monthly_by_zone/zone=...``  station-month statistics
* ``annual`` and ``annual_by_zone/zone=...``  station-year statistics with anomalies
* ``zone_statistics``, ``city_statistics``
* ``processing_report`` (JSON, one nested document)
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalyst.operators import clean, reports, rollup
from zonalyst.plans.storage import run_folder
from zonalyst.schemas import ANNUAL_STATS, CLEAN_DAILY, WEATHER_DAILY, require_columns
from zonalyst.sources.tables import write_by_zone, write_report, write_table

ZONE_STAT_COLUMNS = (
    "zone",
    "records",
    "cities",
    "years",
    "avg_temperature",
    "temperature_std",
    "avg_precipitation",
    "precipitation_std",
    "max_temperature",
    "min_temperature",
    "start_year",
    "end_year",
    "temp_trend_per_decade",
    "rain_trend_per_decade",
)


def _stamp(generated_at: dt.datetime | None):
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    return F.lit(when).cast("timestamp")


def run_processing(
    spark: SparkSession,
    daily_path: str,
    output_dir: str,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Run the processing job on the daily weather at ``daily_path``; return per-zone statistics.

    The input is read with the declared daily-weather schema and its
    required columns are checked before any row is read.
    """
    raw = require_columns(spark.read.schema(WEATHER_DAILY).parquet(daily_path), WEATHER_DAILY.fieldNames(), "daily weather")

    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    write_by_zone(clean.clean_daily(clean.spread_stations(raw, raw.count())), out("daily_clean"))
    daily = spark.read.schema(CLEAN_DAILY).parquet(out("daily_clean")).select(*CLEAN_DAILY.fieldNames())

    write_table(rollup.monthly_stats(daily), out("monthly"))
    monthly = spark.read.parquet(out("monthly"))
    write_by_zone(monthly, out("monthly_by_zone"))

    write_table(rollup.annual_stats(monthly), out("annual"))
    annual = spark.read.schema(ANNUAL_STATS).parquet(out("annual"))
    write_by_zone(annual, out("annual_by_zone"))

    write_table(rollup.zone_statistics(monthly, annual), out("zone_statistics"))
    write_table(rollup.city_statistics(monthly), out("city_statistics"))
    zone_stats = spark.read.parquet(out("zone_statistics")).select(*ZONE_STAT_COLUMNS)

    report_rows = reports.processing_report(zone_stats)
    write_report(reports.processing_report_document(report_rows, _stamp(generated_at)), out("processing_report"))
    return zone_stats


def process_zonal_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole processing job over ``tables_dir``; returns the per-zone statistics it wrote."""
    return run_processing(spark, os.path.join(tables_dir, "weather_daily.parquet"), run_folder(spark, "processing"))


def processing_report(spark: SparkSession, tables_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The processing summary flattened to one row per zone; the nested report is written as JSON.

    ``generated_at`` stamps the written report; by default it is the current time.
    """
    from zonalyst.plans import weather

    zone_stats = weather.zone_statistics(spark, tables_dir)
    rows = reports.processing_report(zone_stats)
    folder = run_folder(spark, "processing_report")
    write_report(reports.processing_report_document(rows, _stamp(generated_at)), os.path.join(folder, "processing_report"))
    return rows
