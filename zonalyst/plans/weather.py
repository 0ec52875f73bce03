"""Named weather queries over a folder of landed tables: cleaning, roll-ups and inventory.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds one Parquet table per input (``weather_daily.parquet``
and so on). Building blocks shared by several queries (raw, cleaned,
monthly, annual, zone-yearly rows) are plain functions, so one plan reuses
them and Catalyst sees the whole lineage.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonalyst.operators import audits, clean, hazards, rollup
from zonalyst.schemas import COORDINATES, MEASURES, WEATHER_DAILY
from zonalyst.sources import station_files
from zonalyst.sources.tables import read_table, write_table, written_by_zone
from zonalyst.plans.storage import run_folder, shared_root
from zonalyst.streaming.keyed import merge_keyed, read_keyed

CLIMATE = ("temperature", "precipitation")  # what trends, anomalies and scores are made of
EXTREMES = ("temperature_max", "temperature_min", "precipitation")

RAW_COLUMNS = (
    "zone",
    "city",
    "date",
    "latitude",
    "longitude",
    *MEASURES,
    "seq",
    "ingested_at",
)


def raw_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily weather with its declared schema."""
    return read_table(spark, tables_dir, "weather_daily")


def daily_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily weather, dealt by station over tasks of bounded size (counting it reads only file footers)."""
    raw = raw_daily(spark, tables_dir)
    return clean.spread_stations(raw, raw.count())


def cleaned_daily(
    spark: SparkSession, tables_dir: str, measures: Sequence[str] = MEASURES, coordinates: Sequence[str] = COORDINATES
) -> DataFrame:
    """Cleaned daily weather: one gap-filled row per station and day, with the named measures and coordinates."""
    return clean.clean_daily(daily_by_station(spark, tables_dir), measures, coordinates=coordinates)


def monthly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.monthly_stats(cleaned_daily(spark, tables_dir))


def annual_rows(spark: SparkSession, tables_dir: str, measures: Sequence[str] = CLIMATE) -> DataFrame:
    """Station-year statistics of the named measures, with anomalies against the all-station means.

    The station-year aggregate (one row per station and year) is
    checkpointed in the session's shared folder before the means are taken:
    the means and the rows they are subtracted from then both read it, so
    the daily lineage below (cleaning, monthly roll-up) runs once, and a lost
    executor recomputes from the checkpoint rather than from the raw rows.
    """
    shared_root(spark)
    monthly = rollup.monthly_stats(cleaned_daily(spark, tables_dir, measures, ()))
    annual = rollup.annual_stats(monthly, with_anomalies=False)
    return rollup.global_anomalies(annual.checkpoint(eager=True))


def yearly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.zone_yearly(annual_rows(spark, tables_dir))


def nullify_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row, with -999 and NaN in coordinates and measures turned into null."""
    return clean.nullify_sentinel(raw_daily(spark, tables_dir)).select(*RAW_COLUMNS)


def dedupe_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivered row (smallest seq) per station and day."""
    return clean.first_per_key(raw_daily(spark, tables_dir)).select(*RAW_COLUMNS)


def latest_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert view: arrivals merged into a keyed (zone, city, date) table, the largest seq winning.

    The arrivals are merged into a keyed table partitioned by zone; the
    result is the table as the merge leaves it.
    """
    target = os.path.join(run_folder(spark, "latest_station_days"), "daily_latest")
    merge_keyed(raw_daily(spark, tables_dir), target, ("zone",))
    return read_keyed(spark, target, WEATHER_DAILY, ("zone", "city", "date"), ("seq",)).select(*RAW_COLUMNS)


def clean_raw_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned daily weather from raw station files under any known column names; the table is written.

    Fails when no file counts as raw station data.
    """
    lines = read_table(spark, tables_dir, "raw_file_lines")
    folder = run_folder(spark, "clean_raw_station_files")
    layouts = station_files.file_layouts(lines, read_table(spark, tables_dir, "column_names"))
    write_table(layouts, os.path.join(folder, "layouts"))
    layouts = spark.read.schema(layouts.schema).parquet(os.path.join(folder, "layouts"))
    if layouts.isEmpty():
        raise FileNotFoundError(f"no raw station files in {tables_dir}")
    return written_by_zone(clean.clean_daily(station_files.station_rows(lines, layouts)), os.path.join(folder, "daily"))


def interpolate_station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row with sentinels as null and gaps linearly interpolated by row position per station."""
    base = clean.nullify_sentinel(daily_by_station(spark, tables_dir))
    return clean.interpolate_gaps(base).select("seq", "zone", "city", "date", *MEASURES)


def quarantine_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily rows that break a validation rule, with the first rule broken.

    The failing rows are written to a quarantine table (and the passing rows
    to the accepted table, unchanged); the quarantine table is returned.
    """
    folder = run_folder(spark, "quarantine_daily_rows")
    passing, failing = clean.split_quarantine(raw_daily(spark, tables_dir))
    write_table(failing, os.path.join(folder, "quarantine"))
    write_table(passing, os.path.join(folder, "accepted"))
    return spark.read.parquet(os.path.join(folder, "quarantine")).select("seq", "zone", "city", "date", "rule")


def clean_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned daily weather, written partitioned by zone and returned from the written table."""
    folder = os.path.join(run_folder(spark, "clean_daily_weather"), "daily_clean")
    return written_by_zone(cleaned_daily(spark, tables_dir), folder)


def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month statistics of cleaned daily rows."""
    return monthly_rows(spark, tables_dir)


def annual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year statistics of the monthly statistics, with anomalies against the all-station mean."""
    return annual_rows(spark, tables_dir, MEASURES)


def zone_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean over a zone's stations per year of annual temperature and rain."""
    return yearly_rows(spark, tables_dir)


def monthly_zone_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and calendar month climate, every month of the zone's span present."""
    return rollup.monthly_zone_climate(cleaned_daily(spark, tables_dir, ("temperature", *EXTREMES), ()))


def annual_zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and year features of the monthly zone climate."""
    return rollup.annual_zone_features(monthly_zone_climate(spark, tables_dir))


def annual_from_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and year statistics straight from cleaned days."""
    return rollup.annual_from_daily(cleaned_daily(spark, tables_dir, ("temperature", *EXTREMES), ()))


def pooled_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperature and total rain over all zones together."""
    return rollup.pooled_monthly(cleaned_daily(spark, tables_dir, CLIMATE, ()))


def city_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: coordinates, mean monthly temperature and rain, number of months."""
    return rollup.city_statistics(monthly_rows(spark, tables_dir))


def zone_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone counts, annual means and spreads, extreme months, year span and pooled slopes."""
    shared_root(spark)
    monthly = monthly_rows(spark, tables_dir).checkpoint(eager=True)  # both branches below start from it
    return rollup.zone_statistics(monthly, rollup.annual_stats(monthly))


def decadal_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone pooled least-squares decadal slopes of annual temperature and rain."""
    return rollup.decadal_slopes(annual_rows(spark, tables_dir))


def seasonal_zone_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, year and season: mean temperature and total rain of the cleaned days."""
    return rollup.seasonal_zone_climate(cleaned_daily(spark, tables_dir, CLIMATE, ()))


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of absent days per station before any gap filling."""
    return audits.absent_day_blocks(raw_daily(spark, tables_dir))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: corrected station-days and the largest changes to temperature and rain."""
    return audits.corrections(raw_daily(spark, tables_dir))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: distinct stations and station-days, all rows, first and last day."""
    return rollup.station_inventory(raw_daily(spark, tables_dir))


def data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: days and months present, calendar coverage and late arrivals."""
    return rollup.data_coverage(raw_daily(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature deciles (10th, 50th, 90th) per zone and calendar month."""
    return rollup.approx_temperature_quantiles(cleaned_daily(spark, tables_dir, ("temperature",), ()))


def approx_station_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct station-days per zone and year, with exact row counts."""
    return rollup.approx_station_day_counts(raw_daily(spark, tables_dir))



def rainy_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onset, end, length, rain and longest dry spell of each station's rainy season per year."""
    return hazards.rainy_seasons(cleaned_daily(spark, tables_dir, ("precipitation",), ()))


def drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized three-month rain index per station and month, with the months that belong to a drought."""
    return hazards.drought_index(cleaned_daily(spark, tables_dir, ("precipitation",), ()))


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every heat wave per station, judged against what is normal for the time of year."""
    return hazards.heat_waves(cleaned_daily(spark, tables_dir, ("temperature_max",), ()))
