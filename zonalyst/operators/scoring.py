"""Vulnerability indicators and scores, and the rankings built on them.

Score tables hold one row per zone. Rankings use a global ordering of those
rows, which is bounded by the number of zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.functions.classify import vulnerability_class
from zonalyst.functions.stats import round_half_away

# Indicator name -> (input column, cap, weight); each indicator is min(|input| / cap, 1).
INDICATORS = {
    "temp_trend": ("temp_trend_per_decade", 1.0, 0.3),
    "rain_trend": ("rain_trend_per_decade", 100.0, 0.2),
    "heat_freq": ("extreme_heat_frequency", 10.0, 0.2),
    "dry_freq": ("extreme_dry_frequency", 10.0, 0.2),
    "temp_var": ("temp_std_error", 0.5, 0.1),
}

SCORE_COLUMNS = (
    "zone",
    "vulnerability_score",
    "vulnerability_class",
    "temp_trend",
    "rain_trend",
    "heat_freq",
    "dry_freq",
    "temp_var",
)


def _capped(value: Column, cap: float) -> Column:
    # least() skips nulls, so a missing input must stay null explicitly.
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.abs(value.cast("double")) / cap, F.lit(1.0))
    )


def vulnerability_indicators(trends: DataFrame, summary: DataFrame, indicators=INDICATORS) -> DataFrame:
    """Five capped risk indicators for zones present in both the trend and anomaly-summary tables."""
    joined = trends.join(summary, "zone")
    return joined.select(
        "zone", *[_capped(F.col(src), cap).alias(name) for name, (src, cap, _) in indicators.items()]
    )


def vulnerability_scores(trends: DataFrame, summary: DataFrame, indicators=INDICATORS) -> DataFrame:
    """Weighted vulnerability score from 0 to 100 and its class, per zone.

    Score = 100 × Σ(weight × indicator) / Σ weight over the non-null
    indicators, rounded to one place (half away from zero); the class comes
    from the unrounded score; both are null when no indicator is known.
    """
    ind = vulnerability_indicators(trends, summary, indicators)
    num = F.lit(0.0)
    den = F.lit(0.0)
    for name, (_, _, weight) in indicators.items():
        c = F.col(name)
        num = num + F.when(c.isNotNull(), c * weight).otherwise(F.lit(0.0))
        den = den + F.when(c.isNotNull(), F.lit(weight)).otherwise(F.lit(0.0))
    raw = F.when(den > 0, F.lit(100.0) * num / den)
    scored = ind.withColumn("__raw", raw)
    return scored.select(
        "zone",
        round_half_away(F.col("__raw"), 1).alias("vulnerability_score"),
        vulnerability_class(F.col("__raw")).alias("vulnerability_class"),
        *indicators.keys(),
    )


def rank_zones(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Zones by vulnerability score, highest first; ties by zone name; null scores last.

    Ranks are distinct and consecutive. ``k`` keeps only the top k (a top-k
    report), planned as a take-ordered.
    """
    w = Window.orderBy(F.col("vulnerability_score").desc_nulls_last(), F.col("zone").asc())
    ranked = scores.select(
        F.row_number().over(w).alias("rank"), "zone", "vulnerability_score", "vulnerability_class"
    )
    return ranked.filter(F.col("rank") <= k) if k is not None else ranked


def extreme_zones(scores: DataFrame) -> DataFrame:
    """The most and least vulnerable zone by rounded score; ties go to the alphabetically first zone."""
    s = round_half_away(F.col("vulnerability_score"), 1)
    scored = scores.filter(F.col("vulnerability_score").isNotNull())
    # A global aggregate yields exactly one row, with nulls when nothing is scored.
    return scored.agg(
        F.min_by("zone", F.struct((-s).alias("a"), F.col("zone").alias("b"))).alias("most_vulnerable_zone"),
        F.min_by("zone", F.struct(s.alias("a"), F.col("zone").alias("b"))).alias("least_vulnerable_zone"),
    )


def top_risk_profile(scores: DataFrame, indicators=("temp_trend", "rain_trend", "heat_freq", "dry_freq")) -> DataFrame:
    """The top-ranked zone's indicators × 100, in long form (without temperature variability)."""
    top = rank_zones(scores, 1).select("zone").join(scores, "zone")
    stack = ", ".join(f"'{i}', CAST({i} AS DOUBLE) * 100" for i in indicators)
    return top.select("zone", F.expr(f"stack({len(indicators)}, {stack}) AS (indicator, value)"))


def vulnerability_matrix(
    scores: DataFrame, measures=("vulnerability_score", "temp_trend", "rain_trend", "heat_freq")
) -> DataFrame:
    """Zone × measure long table of the score and three indicators: the data of a heat map."""
    return scores.unpivot("zone", list(measures), "measure", "value").select(
        "zone", "measure", F.col("value").cast("double").alias("value")
    )
