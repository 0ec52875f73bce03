"""Named ingest and dataset queries: payload parsing, CO2, indicators, crops, features and sequences.

Each public function takes ``(spark, tables_dir)``. ``build_datasets`` is
the job entry point that parses every source, writes the parsed tables,
the yearly feature table and the monthly training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalyst.operators import anomalies, clean, features, hazards, rollup
from zonalyst.plans import weather
from zonalyst.plans.storage import path_exists, run_folder
from zonalyst.schemas import MEASURES, STATION_SITES
from zonalyst.sources import co2, crops, indicators, weather_payloads
from zonalyst.sources.tables import read_table, table_path, write_sequences, write_table, written_by_zone
from zonalyst.streaming.keyed import merge_keyed, read_keyed

# Weather payloads -------------------------------------------------------------


def ingest_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical daily rows from landed point-weather payloads; failed ones go to quarantine.

    The parsed payloads are written first: the daily rows, partitioned by zone, and the quarantine
    table are both made from them, so each body is parsed once. Returns the daily rows as written.
    """
    folder = run_folder(spark, "ingest_weather_payloads")
    parsed = weather_payloads.parse_payloads(read_table(spark, tables_dir, "weather_payloads")).drop("body")
    write_table(parsed, os.path.join(folder, "parsed"))
    parsed = spark.read.schema(parsed.schema).parquet(os.path.join(folder, "parsed"))
    write_table(weather_payloads.quarantined_payloads(parsed), os.path.join(folder, "quarantine"))
    return written_by_zone(weather_payloads.daily_rows(parsed), os.path.join(folder, "daily"))


def combined_daily_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of landed daily rows (zone lower-cased) and rows parsed from payloads, by column name."""
    daily = weather.nullify_sentinels(spark, tables_dir).select(
        F.lit("daily").alias("source"),
        F.lower("zone").alias("zone"),
        "city",
        "date",
        "latitude",
        "longitude",
        *MEASURES,
        "seq",
    )
    payload_rows = weather_payloads.ingest_weather_json(read_table(spark, tables_dir, "weather_payloads"))
    payload_rows = payload_rows.select(F.lit("payload").alias("source"), *payload_rows.columns)
    return daily.unionByName(payload_rows, allowMissingColumns=True).select(*daily.columns)


def current_station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites lookup: the latest registration per (zone, city), upserted into a keyed sites table."""
    sites = read_table(spark, tables_dir, "station_sites")
    target = os.path.join(run_folder(spark, "current_station_sites"), "sites")
    merge_keyed(sites, target)
    return read_keyed(spark, target, STATION_SITES, ("zone", "city"), ("registered_at", "station_id")).select(
        "zone", "city", "station_id", "latitude", "longitude", "elevation_m", "opened"
    )


# CO2 ------------------------------------------------------------------------


def _co2_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "co2_lines")


def ingest_co2_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dated row per data line of the CO2 record (day 15); the parsed table is written."""
    folder = os.path.join(run_folder(spark, "ingest_co2_monthly"), "co2_monthly")
    parsed = co2.ingest_co2_text(_co2_lines(spark, tables_dir))
    write_table(parsed, folder)
    return spark.read.parquet(folder).select(*parsed.columns)


def ingest_co2_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed CO2 months from 1990 (day 1)."""
    return co2.ingest_co2_valid(_co2_lines(spark, tables_dir))


def annual_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year mean CO2 from the parsed monthly record."""
    return co2.annual_co2(co2.ingest_co2_text(_co2_lines(spark, tables_dir)))


def rolling_co2_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 12-month rolling mean of monthly CO2 (one row per month of the strict parse)."""
    months = co2.first_per_month(co2.ingest_co2_valid(_co2_lines(spark, tables_dir)), "co2")
    return anomalies.rolling_mean(months, "co2").select("date", "co2", "rolling_mean")


def co2_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly CO2 minus its 1981-2010 mean."""
    monthly = co2.ingest_co2_text(_co2_lines(spark, tables_dir)).filter(F.col("average") > 0)
    months = co2.first_per_month(monthly, "average")
    return anomalies.co2_anomaly(months)


def latest_co2_months(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """The ``n`` most recent months of the strict CO2 parse, rank 1 the latest (a top-n report)."""
    months = co2.first_per_month(co2.ingest_co2_valid(_co2_lines(spark, tables_dir)), "co2")
    top = months.orderBy(F.col("date").desc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("date").desc())).alias("rank"), "date", "co2")


# Indicators -----------------------------------------------------------------


def ingest_food_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food series pivoted to one row per year 2010-2023; the indicator table is written."""
    folder = os.path.join(run_folder(spark, "ingest_food_indicators"), "indicators")
    wide = indicators.ingest_food_indicators(read_table(spark, tables_dir, "indicator_payloads"))
    write_table(wide, folder)
    return spark.read.parquet(folder).select(*wide.columns)


def ingest_emission_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual national CO2 emissions in kt, one row per year."""
    return indicators.ingest_emission_series(read_table(spark, tables_dir, "indicator_payloads"))


# Crops ----------------------------------------------------------------------


def _crop_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crops.ingest_crop_json(
        read_table(spark, tables_dir, "crop_payloads"), read_table(spark, tables_dir, "item_names")
    )


def ingest_crop_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, year, crop and yield (kg/ha) from crop responses; the crop yields table is written."""
    folder = os.path.join(run_folder(spark, "ingest_crop_yields"), "crop_yields")
    parsed = _crop_yields(spark, tables_dir)
    write_table(parsed, folder)
    return spark.read.parquet(folder).select(*parsed.columns)


def filter_crop_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop records whose item contains maize, cassava or yam, ignoring case."""
    return crops.filter_items(crops.crop_records(read_table(spark, tables_dir, "crop_payloads")))


def _national(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crops.ingest_crop_csv(
        read_table(spark, tables_dir, "crop_export_lines"), read_table(spark, tables_dir, "item_names")
    )


def rebuild_national_crop_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National yield per year and crop from the statistics export; the table is written."""
    folder = os.path.join(run_folder(spark, "rebuild_national_crop_yields"), "national_crop_yields")
    national = _national(spark, tables_dir)
    write_table(national, folder)
    return spark.read.parquet(folder).select(*national.columns)


def national_crop_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National harvest, area and area-weighted yield per year and crop from the statistics export; the table is written."""
    folder = os.path.join(run_folder(spark, "national_crop_production"), "national_production")
    national = crops.national_production(read_table(spark, tables_dir, "crop_export_lines"), read_table(spark, tables_dir, "item_names"))
    write_table(national, folder)
    return spark.read.parquet(folder).select(*national.columns)


def allocate_to_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone crop yields as national yield times the crop and zone multiplier."""
    return crops.allocate_to_zones(_national(spark, tables_dir), read_table(spark, tables_dir, "crop_multipliers"))


def complete_crop_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone crop yields on the full 1990-2023 year grid."""
    return crops.complete_years(_crop_yields(spark, tables_dir))


# Features and sequences ------------------------------------------------------


def _require_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> None:
    missing = [n for n in names if not path_exists(spark, table_path(tables_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")


def build_datasets(spark: SparkSession, tables_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse every source, write the parsed tables, the feature table and the training sequences.

    Fails when a source is missing instead of inventing data. Returns the
    (feature table, sequences) as read back from what was written.
    """
    _require_tables(spark, tables_dir, ("weather_daily", "co2_lines", "crop_payloads", "item_names", "indicator_payloads"))

    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    write_table(co2.ingest_co2_text(_co2_lines(spark, tables_dir)), out("co2_monthly"))
    write_table(_crop_yields(spark, tables_dir), out("crop_yields"))
    write_table(indicators.ingest_food_indicators(read_table(spark, tables_dir, "indicator_payloads")), out("indicators"))

    daily = written_by_zone(weather.cleaned_daily(spark, tables_dir), out("daily_clean"))

    table = features.feature_table(
        rollup.annual_from_daily(daily),
        spark.read.parquet(out("crop_yields")),
        co2.annual_co2(spark.read.parquet(out("co2_monthly"))),
        spark.read.parquet(out("indicators")),
    )
    write_table(table, out("features"))
    write_sequences(features.training_sequences(rollup.monthly_zone_climate(daily)), out("sequences"))
    return (
        spark.read.parquet(out("features")).select(*features.FEATURE_COLUMNS),
        spark.read.parquet(out("sequences")).select(*features.SEQUENCE_COLUMNS),
    )


def build_feature_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly model-training table per zone, year and crop (built with the sequences in one job)."""
    table, _ = build_datasets(spark, tables_dir, run_folder(spark, "datasets"))
    return table


def climate_crop_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How zone crop yields move with climate, CO2 and food indicators, over every year with climate and yield.

    The joined yearly table is written; years without CO2 or indicators stay in it.
    """
    path = os.path.join(run_folder(spark, "climate_crop_impact"), "climate_crop_years")
    table = features.feature_table(
        weather.annual_from_daily(spark, tables_dir),
        _crop_yields(spark, tables_dir),
        co2.annual_co2(co2.ingest_co2_text(_co2_lines(spark, tables_dir))),
        indicators.ingest_food_indicators(read_table(spark, tables_dir, "indicator_payloads")),
        how="left",
    )
    write_table(table, path)
    return features.factor_impacts(spark.read.schema(table.schema).parquet(path))


def harvest_season_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each harvest fell from its trend, beside the growing season it had.

    The rainy season, drought and heat wave tables are written, and the review is made from them.
    """
    folder = run_folder(spark, "harvest_season_review")

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    daily = written(weather.cleaned_daily(spark, tables_dir, ("precipitation", "temperature_max"), ()), "daily")
    daily = clean.spread_stations(daily, daily.count())
    seasons = written(hazards.rainy_seasons(daily), "rainy_seasons")
    droughts = written(hazards.drought_index(daily), "drought_index")
    waves = written(hazards.heat_waves(daily), "heat_waves")
    yields = _crop_yields(spark, tables_dir).where("zone != 'national'")
    return written(hazards.harvest_review(yields, seasons, droughts, waves), "harvest_review")


def build_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 12-month samples per zone with next month's temperature as target, written together; only daily weather is read."""
    samples = features.training_sequences(weather.monthly_zone_climate(spark, tables_dir))
    path = os.path.join(run_folder(spark, "training_sequences"), "sequences")
    write_sequences(samples, path)
    return spark.read.schema(samples.schema).parquet(path).select(*features.SEQUENCE_COLUMNS)


def build_ready_climate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly zone climate and annual zone features from daily weather; both are written."""
    folder = run_folder(spark, "ready_climate_features")
    write_table(weather.monthly_zone_climate(spark, tables_dir), os.path.join(folder, "monthly_zone_climate"))
    monthly = spark.read.parquet(os.path.join(folder, "monthly_zone_climate"))
    annual = rollup.annual_zone_features(monthly)
    write_table(annual, os.path.join(folder, "annual_zone_features"))
    return spark.read.parquet(os.path.join(folder, "annual_zone_features")).select(*annual.columns)


# Ingest audit ------------------------------------------------------------------


def _audit_row(df: DataFrame, source: str, zone: str | None, first: Column, last: Column, value: str | None) -> DataFrame:
    """One status row for a parsed source: rows, distinct zones, date range and value range (nulls skipped)."""
    null_d = F.lit(None).cast("double")
    return df.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(zone) if zone else F.lit(0).cast("long")).alias("zones"),
        F.min(first).alias("first_date"),
        F.max(last).alias("last_date"),
        (F.min(value) if value else null_d).cast("double").alias("min_value"),
        (F.max(value) if value else null_d).cast("double").alias("max_value"),
    ).select(
        "source", (F.col("rows") > 0).alias("present"), "rows", "zones", "first_date", "last_date", "min_value", "max_value"
    )


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status table per source: present, row count, distinct zones, date range and value range.

    Each row is one global aggregate over the parsed source, so the audit
    costs one scan per source and returns five rows.
    """

    def jan1(c: str) -> Column:
        return F.make_date(F.col(c), F.lit(1), F.lit(1))

    daily = weather.nullify_sentinels(spark, tables_dir)
    payload_rows = weather_payloads.ingest_weather_json(read_table(spark, tables_dir, "weather_payloads"))
    valid_co2 = co2.ingest_co2_valid(_co2_lines(spark, tables_dir))
    food = indicators.ingest_food_indicators(read_table(spark, tables_dir, "indicator_payloads"))
    yields = _crop_yields(spark, tables_dir)
    parts = [
        _audit_row(daily, "daily", "zone", F.col("date"), F.col("date"), "temperature"),
        _audit_row(payload_rows, "payloads", "zone", F.col("date"), F.col("date"), "temperature"),
        _audit_row(valid_co2, "co2", None, F.col("date"), F.col("date"), "co2"),
        _audit_row(food, "indicators", None, jan1("year"), jan1("year"), None),
        _audit_row(yields, "crops", "zone", jan1("year"), jan1("year"), "yield_kg_per_ha"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Models ------------------------------------------------------------------------


def next_month_temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of next month's zone temperature from the 12 preceding months, with the split of each sample."""
    from zonalyst.operators.models import next_month_temperature_model as fit_predict

    return fit_predict(build_training_sequences(spark, tables_dir))  # written once, read by every pass of the fit


def crop_yield_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of zone crop yield from the yearly feature table, with the split of each row."""
    from zonalyst.operators.models import crop_yield_model as fit_predict

    table, _ = build_datasets(spark, tables_dir, run_folder(spark, "datasets"))
    return fit_predict(table)
