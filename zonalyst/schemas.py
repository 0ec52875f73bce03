"""Declared schemas of the input tables and required-column checks.

Every job reads with one of these schemas instead of inferring one, and
checks the columns it needs before any rows are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The seven daily weather measures, in their canonical spelling.
MEASURES = (
    "temperature",
    "temperature_max",
    "temperature_min",
    "precipitation",
    "relative_humidity",
    "wind_speed",
    "solar_radiation",
)

COORDINATES = ("latitude", "longitude")

STATION_KEY = ("zone", "city")

WEATHER_DAILY = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_SITES = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("opened", T.DateType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

INDICATOR_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CROP_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("element", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ITEM_NAMES = T.StructType(
    [T.StructField("item", T.StringType()), T.StructField("crop", T.StringType())]
)

CROP_MULTIPLIERS = T.StructType(
    [
        T.StructField("crop", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("multiplier", T.DoubleType()),
    ]
)

ZONE_ADVICE = T.StructType(
    [T.StructField("zone", T.StringType()), T.StructField("advice", T.StringType())]
)

RAW_FILE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

COLUMN_NAMES = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("column", T.StringType())]
)

# Table name -> declared schema of the landed inputs.
TABLES: dict[str, T.StructType] = {
    "weather_daily": WEATHER_DAILY,
    "weather_payloads": WEATHER_PAYLOADS,
    "station_sites": STATION_SITES,
    "co2_lines": TEXT_LINES,
    "crop_export_lines": TEXT_LINES,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "crop_payloads": CROP_PAYLOADS,
    "item_names": ITEM_NAMES,
    "crop_multipliers": CROP_MULTIPLIERS,
    "zone_advice": ZONE_ADVICE,
    "raw_file_lines": RAW_FILE_LINES,
    "column_names": COLUMN_NAMES,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail fast, before any row is read, when ``df`` lacks ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def _doubles(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType()) for n in names]


# Cleaned daily weather, as the processing job writes it.
CLEAN_DAILY = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("season", T.StringType()),
        *_doubles(*COORDINATES, *MEASURES),
        T.StructField("seq", T.LongType()),
    ]
)

# Per station-year statistics with global anomalies, as the processing job writes them.
ANNUAL_STATS = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        *_doubles(
            "temperature_mean_mean",
            "temperature_mean_max",
            "temperature_mean_min",
            "temperature_mean_std",
            "temperature_max_mean",
            "temperature_min_mean",
            "precipitation_sum_total",
            "precipitation_sum_mean",
            "precipitation_sum_max",
            "precipitation_sum_std",
            "relative_humidity_mean",
            "wind_speed_mean",
            "solar_radiation_mean",
            "temperature_anomaly",
            "precipitation_anomaly",
        ),
    ]
)
