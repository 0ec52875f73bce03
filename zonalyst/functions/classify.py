"""Label ladders as ``CASE WHEN`` column expressions.

In every ladder the first matching test wins and a null input gives a null
label. Thresholds are parameters with the published defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by month: Dec-Feb dry, Mar-May early rains, Jun-Sep peak rains, Oct-Nov late rains.
SEASONS = (
    ((12, 1, 2), "Dry Season (Dec-Feb)"),
    ((3, 4, 5), "Early Rainy Season (Mar-May)"),
    ((6, 7, 8, 9), "Peak Rainy Season (Jun-Sep)"),
    ((10, 11), "Late Rainy Season (Oct-Nov)"),
)


def _null() -> Column:
    return F.lit(None).cast("string")


def season(month: Column, seasons=SEASONS) -> Column:
    """Season name of a month number."""
    expr = None
    for months, name in seasons:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(_null())


def temperature_trend_class(per_decade: Column, significant: Column) -> Column:
    """Direction and strength of a temperature trend in °C per decade."""
    return (
        F.when(per_decade.isNull() | significant.isNull(), _null())
        .when(~significant, F.lit("No significant trend"))
        .when(per_decade > 0.5, F.lit("Strong warming"))
        .when(per_decade > 0.2, F.lit("Moderate warming"))
        .when(per_decade > 0, F.lit("Slight warming"))
        .when(per_decade < -0.5, F.lit("Strong cooling"))
        .when(per_decade < -0.2, F.lit("Moderate cooling"))
        .otherwise(F.lit("Slight cooling"))
    )


def rain_trend_class(per_decade: Column, significant: Column) -> Column:
    """Direction and strength of a rain trend in mm per decade."""
    return (
        F.when(per_decade.isNull() | significant.isNull(), _null())
        .when(~significant, F.lit("No significant trend"))
        .when(per_decade > 50, F.lit("Strong wetting"))
        .when(per_decade > 20, F.lit("Moderate wetting"))
        .when(per_decade > 0, F.lit("Slight wetting"))
        .when(per_decade < -50, F.lit("Strong drying"))
        .when(per_decade < -20, F.lit("Moderate drying"))
        .otherwise(F.lit("Slight drying"))
    )


def temperature_anomaly_class(anomaly: Column) -> Column:
    """Heat class of a temperature anomaly in °C."""
    return (
        F.when(anomaly.isNull() | F.isnan(anomaly), _null())
        .when(anomaly > 1.5, F.lit("Extreme Heat"))
        .when(anomaly > 0.5, F.lit("Moderate Heat"))
        .when(anomaly > -0.5, F.lit("Normal"))
        .when(anomaly > -1.5, F.lit("Moderate Cool"))
        .otherwise(F.lit("Extreme Cool"))
    )


def rain_anomaly_class(percent: Column) -> Column:
    """Wetness class of a rain anomaly in percent of the baseline."""
    return (
        F.when(percent.isNull() | F.isnan(percent), _null())
        .when(percent > 30, F.lit("Extreme Wet"))
        .when(percent > 10, F.lit("Moderate Wet"))
        .when(percent > -10, F.lit("Normal"))
        .when(percent > -30, F.lit("Moderate Dry"))
        .otherwise(F.lit("Extreme Dry"))
    )


def vulnerability_class(score: Column) -> Column:
    """Risk class of an unrounded vulnerability score (0-100)."""
    return (
        F.when(score.isNull(), _null())
        .when(score >= 70, F.lit("Very High"))
        .when(score >= 50, F.lit("High"))
        .when(score >= 30, F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


def mann_kendall_direction(s: Column) -> Column:
    """Direction label from the sign of Mann-Kendall S, whatever its p-value."""
    return (
        F.when(s.isNull(), _null())
        .when(s > 0, F.lit("increasing"))
        .when(s < 0, F.lit("decreasing"))
        .otherwise(F.lit("no trend"))
    )
