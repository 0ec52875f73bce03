"""Report tables: processing summary, key findings, zone insights, scorecard and comparison.

Each report is a join of per-zone tables (one row per zone) with, where a
report has totals, a one-row aggregate read as a scalar subquery on every zone row. Nested
JSON forms of the reports are built with ``struct`` and
``map_from_entries(collect_list(...))`` over the zone rows, whose number is
bounded by the zone count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalyst.functions.scalar import one_row
from zonalyst.functions.stats import round_half_away
from zonalyst.functions.text import display_name, fixed
from zonalyst.operators.scoring import extreme_zones, rank_zones


def processing_report(zone_stats: DataFrame) -> DataFrame:
    """Processing summary flattened to one row per zone, with report totals on every row.

    Totals: zones processed, sum of cities and records, and the period
    ``FIRST-LAST``. Per zone: cities, records, mean temperature and rain to 2
    places, temperature trend to 3 and rain trend to 1 (half away from zero).
    """
    totals = zone_stats.agg(
        F.count(F.lit(1)).alias("zones_processed"),
        F.sum("cities").alias("total_cities"),
        F.sum("records").alias("total_records"),
        F.concat_ws("-", F.min("start_year").cast("string"), F.max("end_year").cast("string")).alias("time_period"),
    )
    t = one_row(totals)
    return zone_stats.select(
        "zone",
        t["zones_processed"].alias("zones_processed"),
        t["total_cities"].alias("total_cities"),
        t["total_records"].alias("total_records"),
        t["time_period"].alias("time_period"),
        "cities",
        "records",
        round_half_away(F.col("avg_temperature"), 2).alias("avg_temperature"),
        round_half_away(F.col("avg_precipitation"), 2).alias("avg_precipitation"),
        round_half_away(F.col("temp_trend_per_decade"), 3).alias("temp_trend_per_decade"),
        round_half_away(F.col("rain_trend_per_decade"), 1).alias("rain_trend_per_decade"),
    )


def processing_report_document(report_rows: DataFrame, generated_at: Column) -> DataFrame:
    """The processing report as one nested row: totals plus a map from zone to its summary."""
    summary = F.struct("cities", "records", "avg_temperature", "avg_precipitation", "temp_trend_per_decade", "rain_trend_per_decade")
    return report_rows.agg(
        generated_at.alias("generated_at"),
        F.max("zones_processed").alias("zones_processed"),
        F.max("total_cities").alias("total_cities"),
        F.max("total_records").alias("total_records"),
        F.max("time_period").alias("time_period"),
        F.map_from_entries(F.collect_list(F.struct("zone", summary))).alias("zone_summaries"),
    )


def key_findings(trends: DataFrame, scores: DataFrame, warming_above: float = 0.2) -> DataFrame:
    """One row: zones analysed, warming and drying counts, mean trends and the extreme zones.

    Warming means a temperature trend above ``warming_above`` °C per decade,
    drying a negative rain trend (significance ignored; null counts as
    neither).
    """
    counts = trends.agg(
        F.count(F.lit(1)).alias("zones_analyzed"),
        F.count_if(F.col("temp_trend_per_decade") > warming_above).alias("zones_warming"),
        F.count_if(F.col("rain_trend_per_decade") < 0).alias("zones_drying"),
        round_half_away(F.avg("temp_trend_per_decade"), 3).alias("avg_temp_increase"),
        round_half_away(F.avg("rain_trend_per_decade"), 1).alias("avg_rain_change"),
    )
    extremes = one_row(extreme_zones(scores))
    return counts.select("*", *[extremes[c].alias(c) for c in ("most_vulnerable_zone", "least_vulnerable_zone")])


def zone_insights(trends: DataFrame, scores: DataFrame) -> DataFrame:
    """Every trend zone with formatted trends, significance flags and its score and class (or ``N/A``)."""
    joined = trends.join(scores.select("zone", "vulnerability_score", "vulnerability_class"), "zone", "left")
    return joined.select(
        "zone",
        F.concat(fixed(F.col("temp_trend_per_decade"), 3), F.lit("°C/decade")).alias("temperature_trend"),
        F.col("temp_significant").alias("temperature_significant"),
        F.concat(fixed(F.col("rain_trend_per_decade"), 1), F.lit(" mm/decade")).alias("precipitation_trend"),
        F.col("rain_significant").alias("precipitation_significant"),
        "vulnerability_score",
        F.coalesce(F.col("vulnerability_class"), F.lit("N/A")).alias("vulnerability_class"),
    )


def analysis_report(trends: DataFrame, scores: DataFrame, advice: DataFrame) -> DataFrame:
    """Zone insights plus each zone's advice text (exact zone match) and the key-finding totals on every row."""
    findings = key_findings(trends, scores).select(
        "zones_analyzed", "zones_warming", "zones_drying", "most_vulnerable_zone", "least_vulnerable_zone"
    )
    insights = zone_insights(trends, scores)
    with_advice = insights.join(advice.select("zone", "advice"), "zone", "left")
    f = one_row(findings)
    return with_advice.select("*", *[f[c].alias(c) for c in findings.columns])


def analysis_report_document(report_rows: DataFrame, findings: DataFrame, generated_at: Column) -> DataFrame:
    """The analysis report as one nested row: key findings, insights per zone and recommendations per zone."""
    insight = F.struct(
        "temperature_trend",
        "temperature_significant",
        "precipitation_trend",
        "precipitation_significant",
        "vulnerability_score",
        "vulnerability_class",
    )
    per_zone = report_rows.agg(
        F.map_from_entries(F.collect_list(F.struct("zone", insight))).alias("zone_insights"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("advice").isNotNull(), F.struct("zone", "advice")))
        ).alias("recommendations"),
    )
    zones = one_row(per_zone)
    return findings.select(
        generated_at.alias("generated_at"),
        F.struct(*findings.columns).alias("key_findings"),
        zones["zone_insights"].alias("zone_insights"),
        zones["recommendations"].alias("recommendations"),
    )


def zone_scorecard(scores: DataFrame, trends: DataFrame) -> DataFrame:
    """Every scored zone with both trends and both recent means (0 when missing), by rank."""
    cols = ("temp_trend_per_decade", "rain_trend_per_decade", "recent_temp", "recent_rain")
    ranked = rank_zones(scores).select("rank", "zone", "vulnerability_score")
    joined = ranked.join(trends.select("zone", *cols), "zone", "left")
    return joined.select(
        "rank",
        "zone",
        display_name(F.col("zone")).alias("display_name"),
        "vulnerability_score",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols],
    )


def zone_comparison(trends: DataFrame, scores: DataFrame) -> DataFrame:
    """Zones with both trends and scores: display name, formatted trends, score and class."""
    joined = trends.join(scores, "zone")
    return joined.select(
        "zone",
        display_name(F.col("zone")).alias("display_name"),
        fixed(F.col("temp_trend_per_decade"), 3).alias("temp_trend"),
        fixed(F.col("rain_trend_per_decade"), 1, signed=True).alias("rain_trend"),
        fixed(F.col("vulnerability_score"), 1).alias("score"),
        "vulnerability_class",
    )
