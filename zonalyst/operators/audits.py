"""Audits of raw daily weather before cleaning: absent days and corrected days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.operators.clean import nullify_sentinel
from zonalyst.schemas import MEASURES, STATION_KEY


def absent_day_blocks(daily: DataFrame) -> DataFrame:
    """Every unbroken run of days without any row between a station's first and last date.

    Repeats and corrections are combined to one row per station-day before the window, which
    holds one station's distinct days.
    """
    day = Window.partitionBy(*STATION_KEY).orderBy("date")
    days = daily.select(*STATION_KEY, "date").distinct().withColumn("before", F.lag("date").over(day))
    whole = Window.partitionBy(*STATION_KEY)
    days = days.withColumn("series_days", (F.datediff(F.max("date").over(whole), F.min("date").over(whole)) + 1).cast("long"))
    return days.where(F.datediff("date", "before") > 1).select(
        *STATION_KEY,
        F.date_add("before", 1).alias("start_date"),
        F.date_sub("date", 1).alias("end_date"),
        (F.datediff("date", "before") - 1).cast("long").alias("days"),
        "series_days",
    )


def corrections(daily: DataFrame) -> DataFrame:
    """Per station and month with a correction: corrected days and the largest change to temperature and rain.

    A delivery of a station-day corrects the one before it (by seq) when any measure differs, with null,
    NaN and the sentinel as one missing value. Changes count where both values are known.
    """
    rows = nullify_sentinel(daily, MEASURES).select(*STATION_KEY, "date", "seq", F.struct(*MEASURES).alias("now"))
    rows = rows.dropDuplicates([*STATION_KEY, "date", "seq"])
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy(*STATION_KEY, "date").orderBy("seq")))
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"now.{m}").eqNullSafe(F.col(f"before.{m}"))

    def largest(measure: str) -> Column:
        return F.max(F.abs(F.col(f"now.{measure}") - F.col(f"before.{measure}")))

    return (
        rows.where(F.col("before").isNotNull() & differs)
        .groupBy(*STATION_KEY, F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count_distinct("date").alias("corrected_days"),
            largest("temperature").alias("max_temperature_change"),
            largest("precipitation").alias("max_precipitation_change"),
        )
    )
