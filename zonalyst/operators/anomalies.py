"""Anomalies against baseline periods, for station-years and for monthly CO2.

Baselines are per-zone (or global) aggregates with one row per zone; they
are joined back to the station-year rows, so the work scales with the number
of station-years and no window spans a whole zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.functions.classify import rain_anomaly_class, temperature_anomaly_class
from zonalyst.functions.scalar import one_row


def baseline_anomalies(annual: DataFrame, start: int = 1991, end: int = 2020) -> DataFrame:
    """Each station-year against its zone's baseline means of the years ``start``-``end``.

    Absolute and percent anomalies of temperature (``temperature_mean_mean``)
    and rain (``precipitation_sum_total``), with heat and wetness classes.
    Percent anomalies are null when the baseline is 0. Zones with no
    baseline row are left out.
    """
    base = (
        annual.filter(F.col("year").between(start, end))
        .groupBy("zone")
        .agg(
            F.avg("temperature_mean_mean").alias("baseline_temp"),
            F.avg("precipitation_sum_total").alias("baseline_rain"),
        )
    )
    rows = annual.join(base, "zone")
    temp_anom = F.col("temperature_mean_mean") - F.col("baseline_temp")
    rain_anom = F.col("precipitation_sum_total") - F.col("baseline_rain")
    rows = rows.withColumns(
        {
            "temp_anomaly": temp_anom,
            "temp_anomaly_percent": F.try_divide(temp_anom * 100, F.col("baseline_temp")),
            "rain_anomaly": rain_anom,
            "rain_anomaly_percent": F.try_divide(rain_anom * 100, F.col("baseline_rain")),
        }
    )
    return rows.withColumns(
        {
            "temp_anomaly_class": temperature_anomaly_class(F.col("temp_anomaly")),
            "rain_anomaly_class": rain_anomaly_class(F.col("rain_anomaly_percent")),
        }
    ).select(
        "zone",
        "city",
        "year",
        "temp_anomaly",
        "temp_anomaly_percent",
        "temp_anomaly_class",
        "rain_anomaly",
        "rain_anomaly_percent",
        "rain_anomaly_class",
        "baseline_temp",
        "baseline_rain",
    )


def anomaly_summary(anomalies: DataFrame, heat_above: float = 1.5, dry_below: float = -30.0) -> DataFrame:
    """Per zone: baselines, counts of extreme-heat and extreme-dry station-years, mean anomalies.

    A station-year counts as extreme heat when its temperature anomaly is
    above ``heat_above`` °C and as extreme dry when its rain anomaly is below
    ``dry_below`` percent (exactly the threshold does not count).
    """
    return anomalies.groupBy("zone").agg(
        F.max("baseline_temp").alias("baseline_temp"),
        F.max("baseline_rain").alias("baseline_rain"),
        F.count_if(F.col("temp_anomaly") > heat_above).alias("extreme_heat_frequency"),
        F.count_if(F.col("rain_anomaly_percent") < dry_below).alias("extreme_dry_frequency"),
        F.avg("temp_anomaly").alias("avg_temp_anomaly"),
        F.avg("rain_anomaly").alias("avg_rain_anomaly"),
    )


def co2_anomaly(monthly: DataFrame, start: int = 1981, end: int = 2010, value: str = "average") -> DataFrame:
    """Monthly CO2 minus its mean over the years ``start``-``end``.

    The baseline is a one-row aggregate read as a scalar subquery; every
    anomaly is null when no month falls in the baseline.
    """
    base = one_row(monthly.filter(F.col("year").between(start, end)).agg(F.avg(value).alias("baseline")))["baseline"]
    return monthly.select(
        "date", F.col(value).alias("average"), base.alias("baseline"), (F.col(value) - base).alias("co2_anomaly")
    )


def rolling_mean(df: DataFrame, value: str, order: str = "date", n: int = 12, out: str = "rolling_mean") -> DataFrame:
    """Trailing mean of ``value`` over the row and the ``n - 1`` rows before it; null until the window is full.

    This is a single global series (one row per month of a record), so the
    window has no partition key; its length is bounded by the calendar, not
    by the data volume.
    """
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(
        out, F.when(F.count(F.col(value)).over(w) == n, F.avg(value).over(w)).otherwise(F.lit(None).cast("double"))
    )
