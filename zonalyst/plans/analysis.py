"""Named analysis queries and the analysis job: trends, anomalies, extremes, scores and reports.

The query functions take ``(spark, tables_dir)`` and build on the cleaned,
monthly and annual rows of :mod:`zonalyst.plans.weather`. ``run_analysis``
is the job entry point: it reads the processing job's written tables with
declared schemas, persists the annual table once for all its branches and
writes every result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalyst.operators import anomalies, clean, extremes, reports, rollup, scoring, trends
from zonalyst.plans import weather
from zonalyst.plans.processing import run_processing
from zonalyst.plans.storage import run_folder
from zonalyst.schemas import ANNUAL_STATS, CLEAN_DAILY, ZONE_ADVICE
from zonalyst.sources.tables import read_table, write_report, write_table, written_by_zone

# Query building blocks -------------------------------------------------------
#
# Every analysis branch starts from the station-year table. It holds one row
# per station and year and stands on a checkpoint (reliable, in the session's
# shared checkpoint folder): the branches share it instead of each
# re-deriving the cleaned daily lineage, and a lost executor recomputes from
# the checkpoint.


def _annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.annual_rows(spark, tables_dir)


def _trends(annual: DataFrame) -> DataFrame:
    return trends.linear_trends(annual, rollup.zone_yearly(annual))


def _summary(annual: DataFrame) -> DataFrame:
    return anomalies.anomaly_summary(anomalies.baseline_anomalies(annual))


def _scores(annual: DataFrame) -> DataFrame:
    return scoring.vulnerability_scores(_trends(annual), _summary(annual))


def _indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.extreme_indices(weather.cleaned_daily(spark, tables_dir, weather.EXTREMES, ()))


# Trends ----------------------------------------------------------------------


def linear_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone least-squares trends of yearly temperature and rain with p-values and classes."""
    return _trends(_annual(spark, tables_dir))


def recent_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone mean yearly temperature and rain over the last eleven years of its series."""
    return trends.recent_means(rollup.zone_yearly(_annual(spark, tables_dir)))


def mann_kendall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone Mann-Kendall trend test of yearly temperature and rain."""
    annual = _annual(spark, tables_dir)
    return trends.mann_kendall(annual, rollup.zone_yearly(annual))


def trend_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted temperature at each zone's first and last year."""
    return trends.trend_endpoints(_trends(_annual(spark, tables_dir)))


# Anomalies -------------------------------------------------------------------


def baseline_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-year against its zone's 1991-2020 baseline, with classes."""
    return anomalies.baseline_anomalies(_annual(spark, tables_dir)).drop("baseline_temp", "baseline_rain")


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone baselines, extreme-year counts and mean anomalies."""
    return _summary(_annual(spark, tables_dir))


# Scores and rankings -----------------------------------------------------------


def vulnerability_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone capped risk indicators, weighted score and class."""
    return _scores(_annual(spark, tables_dir))


def vulnerability_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone × measure long table of the score and three indicators."""
    return scoring.vulnerability_matrix(_scores(_annual(spark, tables_dir)))


def rank_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ordered by vulnerability score with their rank."""
    return scoring.rank_zones(_scores(_annual(spark, tables_dir)))


def extreme_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most and least vulnerable zone."""
    return scoring.extreme_zones(_scores(_annual(spark, tables_dir)))


def top_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top zone's indicators in percent, in long form."""
    return scoring.top_risk_profile(_scores(_annual(spark, tables_dir)))


# Reports ---------------------------------------------------------------------


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of warming and drying zones, mean trends and the extreme zones, in one row."""
    annual = _annual(spark, tables_dir)
    return reports.key_findings(_trends(annual), _scores(annual))


def zone_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trend zone with formatted trends, significance and its score and class."""
    annual = _annual(spark, tables_dir)
    return reports.zone_insights(_trends(annual), _scores(annual))


def zone_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard table of every scored zone, highest score first."""
    annual = _annual(spark, tables_dir)
    return reports.zone_scorecard(_scores(annual), _trends(annual))


def zone_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of zones with both trends and scores."""
    annual = _annual(spark, tables_dir)
    return reports.zone_comparison(_trends(annual), _scores(annual))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone insights with advice and key-finding totals; the nested report is written as JSON."""
    annual = _annual(spark, tables_dir)
    t, s = _trends(annual), _scores(annual)
    advice = read_table(spark, tables_dir, "zone_advice")
    rows = reports.analysis_report(t, s, advice)
    folder = run_folder(spark, "analysis_report")
    write_table(rows, os.path.join(folder, "analysis_report_rows"))
    rows = spark.read.parquet(os.path.join(folder, "analysis_report_rows")).select(*rows.columns)
    doc = reports.analysis_report_document(rows, reports.key_findings(t, s), _stamp(None))
    write_report(doc, os.path.join(folder, "analysis_report"))
    return rows


# Extreme-weather indices -------------------------------------------------------


def extreme_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven yearly extreme indices per station-year with enough data."""
    return _indices(spark, tables_dir).select(*extremes.INDEX_COLUMNS)


def warm_day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of days above the station-year's 90th Tmax percentile, with the threshold."""
    return extremes.warm_day_share(_indices(spark, tables_dir))


def warm_night_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of days above the station-year's 90th Tmin percentile, with the threshold."""
    return extremes.warm_night_share(_indices(spark, tables_dir))


def very_wet_day_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain on days above the station-year's 95th rain percentile, with the threshold."""
    return extremes.very_wet_day_rain(_indices(spark, tables_dir))


def dry_and_wet_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest dry and wet runs per station-year."""
    return _indices(spark, tables_dir).select("zone", "city", "year", "cdd", "cwd")


def max_rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wettest day and wettest five consecutive rows per station-year."""
    return _indices(spark, tables_dir).select("zone", "city", "year", "rx1day", "rx5day")


def extreme_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone decadal trend and mean of warm-day share, very-wet-day rain and longest dry spell."""
    return extremes.extreme_trends(_indices(spark, tables_dir))


def extreme_indices_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm-day and warm-night shares against per-station 1991-2020 thresholds."""
    return extremes.extreme_indices_baseline(weather.cleaned_daily(spark, tables_dir, weather.EXTREMES, ()))


# The analysis job ------------------------------------------------------------


def _stamp(generated_at: dt.datetime | None):
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    return F.lit(when).cast("timestamp")


def run_analysis(
    spark: SparkSession,
    processed_dir: str,
    output_dir: str,
    advice: DataFrame,
    baseline: tuple[int, int] = (1991, 2020),
    min_trend_rows: int = 5,
    min_test_rows: int = 10,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Run the analysis on the processing job's tables in ``processed_dir``; return the vulnerability scores.

    Writes ``trends``, ``anomalies`` (one folder per zone),
    ``anomaly_summary``, ``extreme_indices``, ``extreme_trends``,
    ``trend_tests``, ``vulnerability_scores`` and the JSON
    ``analysis_report`` under ``output_dir``, overwriting earlier runs.
    """

    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    annual = spark.read.schema(ANNUAL_STATS).parquet(os.path.join(processed_dir, "annual"))
    annual = annual.persist(StorageLevel.MEMORY_AND_DISK)
    daily = (
        spark.read.schema(CLEAN_DAILY)
        .parquet(os.path.join(processed_dir, "daily_clean"))
        .select(*CLEAN_DAILY.fieldNames())
    )
    daily = clean.spread_stations(daily, daily.count())
    try:
        yearly = rollup.zone_yearly(annual)
        write_table(trends.linear_trends(annual, yearly, min_rows=min_trend_rows), out("trends"))
        trend_rows = spark.read.parquet(out("trends"))

        anomaly_rows = anomalies.baseline_anomalies(annual, *baseline)
        anomaly_rows = written_by_zone(anomaly_rows, out("anomalies"))
        write_table(anomalies.anomaly_summary(anomaly_rows), out("anomaly_summary"))
        summary = spark.read.parquet(out("anomaly_summary"))

        write_table(extremes.extreme_indices(daily).select(*extremes.INDEX_COLUMNS), out("extreme_indices"))
        write_table(extremes.extreme_trends(spark.read.parquet(out("extreme_indices"))), out("extreme_trends"))

        write_table(trends.mann_kendall(annual, yearly, min_rows=min_test_rows), out("trend_tests"))

        write_table(scoring.vulnerability_scores(trend_rows, summary), out("vulnerability_scores"))
        scores = spark.read.parquet(out("vulnerability_scores")).select(*scoring.SCORE_COLUMNS)

        rows = reports.analysis_report(trend_rows, scores, advice)
        doc = reports.analysis_report_document(rows, reports.key_findings(trend_rows, scores), _stamp(generated_at))
        write_report(doc, out("analysis_report"))
    finally:
        annual.unpersist()
    return scores


def analyze_zonal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing then analysis over ``tables_dir``; returns the vulnerability scores the analysis wrote."""
    folder = run_folder(spark, "analysis")
    processed = os.path.join(folder, "processed")
    run_processing(spark, os.path.join(tables_dir, "weather_daily.parquet"), processed)
    advice = spark.read.schema(ZONE_ADVICE).parquet(os.path.join(tables_dir, "zone_advice.parquet"))
    return run_analysis(spark, processed, os.path.join(folder, "analysis"), advice)
