"""Yearly extreme-weather indices per station (zone, city, year).

Rows are cleaned daily weather. Every index is computed with window
functions partitioned by (zone, city, year) and one final ``groupBy`` on the
same key. Cleaned rows are already hash-partitioned by (zone, city), which
satisfies that clustering, so the indices add no exchange; and a
station-year holds at most 366 rows, so the exact per-group percentiles
(which buffer their group) stay bounded whatever the table size.

* tx90p / tn90p: percent of rows with Tmax / Tmin strictly above the
  group's interpolated 90th percentile, over rows with a value.
* r95p: total rain on rows strictly above the group's 95th rain percentile
  (dry days included in the percentile), 0 when none.
* cdd / cwd: longest run of consecutive rows (in date order) with rain below
  / at least 1 mm; a null rain breaks both; 0 when none.
* rx1day: largest daily rain; rx5day: largest sum over 5 consecutive rows
  with all 5 values known, null when no such window.

Only groups whose rows cover at least ``min_months`` distinct months count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("zone", "city", "year")


def _group_window() -> Window:
    return Window.partitionBy(*GROUP)


def _ordered_window() -> Window:
    return Window.partitionBy(*GROUP).orderBy("date")


def _share_above(value: Column, threshold: Column) -> Column:
    """100 × rows above the threshold / rows with a value (null when none has a value)."""
    above = F.count_if(value > threshold)
    known = F.count(value)
    return F.when(known > 0, F.lit(100.0) * above / known)


def run_length(flag: Column, pos: Column, w: Window) -> Column:
    """Length of the run of ``flag`` rows ending at this row (0 when the row is not flagged).

    The run starts after the last row that was not flagged (null counts as
    not flagged); its position is a running max, an O(n) window.
    """
    breaker = F.max(F.when(~F.coalesce(flag, F.lit(False)), pos)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.when(F.coalesce(flag, F.lit(False)), pos - F.coalesce(breaker, F.lit(0))).otherwise(F.lit(0))


def _with_row_features(daily: DataFrame, wet_mm: float, rx_days: int) -> DataFrame:
    w = _ordered_window()
    g = _group_window()
    rain = F.col("precipitation")
    pos = F.row_number().over(w)
    frame = w.rowsBetween(-(rx_days - 1), 0)
    out = daily.select(
        *GROUP,
        "date",
        "month",
        "temperature_max",
        "temperature_min",
        "precipitation",
        F.percentile("temperature_max", 0.9).over(g).alias("__tx_thr"),
        F.percentile("temperature_min", 0.9).over(g).alias("__tn_thr"),
        F.percentile("precipitation", 0.95).over(g).alias("__r_thr"),
        pos.alias("__pos"),
        F.when(F.count(rain).over(frame) == rx_days, F.sum(rain).over(frame)).alias("__rx5"),
    )
    return out.withColumns(
        {
            "__dry_run": run_length(F.col("precipitation") < wet_mm, F.col("__pos"), w),
            "__wet_run": run_length(F.col("precipitation") >= wet_mm, F.col("__pos"), w),
        }
    )


def extreme_indices(daily: DataFrame, min_months: int = 10, wet_mm: float = 1.0, rx_days: int = 5) -> DataFrame:
    """All seven yearly indices per station-year with enough data (see module doc)."""
    rows = _with_row_features(daily, wet_mm, rx_days)
    rain = F.col("precipitation")
    return (
        rows.groupBy(*GROUP)
        .agg(
            F.count_distinct("month").alias("__months"),
            _share_above(F.col("temperature_max"), F.col("__tx_thr")).alias("tx90p"),
            _share_above(F.col("temperature_min"), F.col("__tn_thr")).alias("tn90p"),
            F.coalesce(F.sum(F.when(rain > F.col("__r_thr"), rain)), F.lit(0.0)).alias("r95p"),
            F.coalesce(F.max("__dry_run"), F.lit(0)).cast("long").alias("cdd"),
            F.coalesce(F.max("__wet_run"), F.lit(0)).cast("long").alias("cwd"),
            F.max(rain).alias("rx1day"),
            F.max("__rx5").alias("rx5day"),
            F.max("__tx_thr").alias("__tx_thr"),
            F.max("__tn_thr").alias("__tn_thr"),
            F.max("__r_thr").alias("__r_thr"),
        )
        .filter(F.col("__months") >= min_months)
    )


INDEX_COLUMNS = ("zone", "city", "year", "tx90p", "tn90p", "r95p", "cdd", "cwd", "rx1day", "rx5day")


def warm_day_share(indices: DataFrame) -> DataFrame:
    """tx90p with its threshold, per station-year."""
    return indices.select(*GROUP, F.col("__tx_thr").alias("threshold"), "tx90p")


def warm_night_share(indices: DataFrame) -> DataFrame:
    """tn90p with its threshold, per station-year."""
    return indices.select(*GROUP, F.col("__tn_thr").alias("threshold"), "tn90p")


def very_wet_day_rain(indices: DataFrame) -> DataFrame:
    """r95p with its threshold, per station-year."""
    return indices.select(*GROUP, F.col("__r_thr").alias("threshold"), "r95p")


def extreme_indices_baseline(
    daily: DataFrame, start: int = 1991, end: int = 2020, min_months: int = 10
) -> DataFrame:
    """Warm-day and warm-night shares per station-year against per-station baseline thresholds.

    Thresholds are the interpolated 90th percentiles of Tmax and Tmin over
    each station's rows dated ``start``-``end`` (not per year). Stations
    with no baseline row are left out. The threshold is a window aggregate
    over the station (bounded by its days in the baseline), sharing the
    (zone, city) partitioning of cleaned rows.
    """
    station = Window.partitionBy("zone", "city")
    in_base = F.col("year").between(start, end)
    rows = daily.select(
        *GROUP,
        "month",
        "temperature_max",
        "temperature_min",
        F.percentile(F.when(in_base, F.col("temperature_max")), 0.9).over(station).alias("__tx_thr"),
        F.percentile(F.when(in_base, F.col("temperature_min")), 0.9).over(station).alias("__tn_thr"),
        F.max(in_base).over(station).alias("__has_base"),
    ).filter(F.col("__has_base"))
    return (
        rows.groupBy(*GROUP)
        .agg(
            F.count_distinct("month").alias("__months"),
            _share_above(F.col("temperature_max"), F.col("__tx_thr")).alias("tx90p"),
            _share_above(F.col("temperature_min"), F.col("__tn_thr")).alias("tn90p"),
        )
        .filter(F.col("__months") >= min_months)
        .select(*GROUP, "tx90p", "tn90p")
    )


def extreme_trends(indices: DataFrame, names=("tx90p", "r95p", "cdd")) -> DataFrame:
    """Per zone and index: 10 × least-squares slope on year and the mean of the zone's yearly values.

    Stations are averaged per zone and year first; null yearly values are
    skipped; the slope is null with fewer than two years.
    """
    yearly = indices.groupBy("zone", "year").agg(*[F.avg(F.col(n).cast("double")).alias(n) for n in names])
    long = yearly.unpivot(["zone", "year"], list(names), "index", "value")
    y = F.col("year").cast("double")
    return long.groupBy("zone", "index").agg(
        (F.regr_slope("value", y) * 10).alias("trend_per_decade"),
        F.avg("value").alias("mean_value"),
    )
