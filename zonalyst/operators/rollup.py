"""Calendar roll-ups of daily and monthly weather, and inventory tables.

Every roll-up is a ``groupBy().agg()`` of decomposable aggregates (sum,
count, avg, sample deviation, min/max, ``min_by``), so Spark runs it as a
partial aggregate before the shuffle and a final one after: a zone holding a
third of all rows is combined map-side and never funnels its raw rows into
one task. Station-keyed roll-ups of cleaned data reuse the (zone, city)
partitioning left by cleaning and add no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalyst.functions.scalar import one_row
from zonalyst.schemas import COORDINATES

_D = "double"


def monthly_stats(daily: DataFrame) -> DataFrame:
    """Per station and calendar month: temperature, rain and other weather statistics.

    ``temperature_max`` and ``temperature_min`` are the highest and lowest
    daily *mean*; the means of daily Tmax and Tmin are
    ``temperature_max_mean`` and ``temperature_min_mean``. Coordinates, if
    ``daily`` has them, come from the month's earliest day; ``month_year`` is the month's first day.
    Means of measures that ``daily`` doesn't have are left out; only mean temperature and rain must be there.
    """
    t, r = F.col("temperature"), F.col("precipitation")

    def means(*measures: str) -> list[Column]:
        return [F.avg(c).alias(f"{c}_mean") for c in measures if c in daily.columns]

    return daily.groupBy("zone", "city", "year", "month").agg(
        F.avg(t).alias("temperature_mean"),
        F.max(t).alias("temperature_max"),
        F.min(t).alias("temperature_min"),
        F.stddev_samp(t).alias("temperature_std"),
        *means("temperature_max", "temperature_min"),
        F.sum(r).alias("precipitation_sum"),
        F.avg(r).alias("precipitation_mean"),
        F.max(r).alias("precipitation_max"),
        F.stddev_samp(r).alias("precipitation_std"),
        *means("relative_humidity", "wind_speed", "solar_radiation"),
        *[F.min_by(c, "date").alias(c) for c in COORDINATES if c in daily.columns],
    ).withColumn("month_year", F.make_date("year", "month", F.lit(1)))


def annual_stats(monthly: DataFrame, with_anomalies: bool = True) -> DataFrame:
    """Per station and year: statistics of the monthly statistics.

    With ``with_anomalies``, adds ``temperature_anomaly`` and
    ``precipitation_anomaly`` against the mean over all output rows; that
    mean is a one-row aggregate read as a scalar subquery. Means that ``monthly`` doesn't have are left out.
    """
    tm, ps = F.col("temperature_mean"), F.col("precipitation_sum")

    def means(*names: str) -> list[Column]:
        return [F.avg(c).alias(c) for c in names if c in monthly.columns]

    annual = monthly.groupBy("zone", "city", "year").agg(
        F.avg(tm).alias("temperature_mean_mean"),
        F.max(tm).alias("temperature_mean_max"),
        F.min(tm).alias("temperature_mean_min"),
        F.stddev_samp(tm).alias("temperature_mean_std"),
        *means("temperature_max_mean", "temperature_min_mean"),
        F.sum(ps).alias("precipitation_sum_total"),
        F.avg(ps).alias("precipitation_sum_mean"),
        F.max(ps).alias("precipitation_sum_max"),
        F.stddev_samp(ps).alias("precipitation_sum_std"),
        *means("relative_humidity_mean", "wind_speed_mean", "solar_radiation_mean"),
    )
    if not with_anomalies:
        return annual
    return global_anomalies(annual)


def global_anomalies(annual: DataFrame) -> DataFrame:
    """Annual temperature and rain minus their means over all rows of all zones.

    The means are a one-row aggregate read as a scalar subquery. Both the
    subquery and the rows read ``annual``, so callers pass a materialised
    table (a checkpoint or a written table) when ``annual`` stands on a long
    lineage.
    """
    means = one_row(annual.agg(F.avg("temperature_mean_mean").alias("t"), F.avg("precipitation_sum_total").alias("p")))
    return annual.withColumns(
        {
            "temperature_anomaly": F.col("temperature_mean_mean") - means["t"],
            "precipitation_anomaly": F.col("precipitation_sum_total") - means["p"],
        }
    )


def zone_yearly(annual: DataFrame) -> DataFrame:
    """Unweighted mean over a zone's stations per year: the series the trend tests use."""
    return annual.groupBy("zone", "year").agg(
        F.avg("temperature_mean_mean").alias("temperature"),
        F.avg("precipitation_sum_total").alias("precipitation"),
        F.count(F.lit(1)).alias("cities"),
    )


def _month_spine(bounds: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """One row per key and month from ``start`` to ``end`` (month starts), inclusive."""
    return bounds.select(
        key, F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def monthly_zone_climate(daily: DataFrame) -> DataFrame:
    """Per zone and calendar month, all stations pooled: mean temperature, highest max, lowest min, total rain.

    Every month inside a zone's span gets a row; empty months have null
    temperatures and rain 0. The month spine has one row per zone-month, so
    the outer join against the aggregate is small.
    """
    month = F.trunc("date", "month")
    agg = daily.groupBy("zone", month.alias("month")).agg(
        F.avg("temperature").alias("temperature_mean"),
        F.max("temperature_max").alias("temperature_max"),
        F.min("temperature_min").alias("temperature_min"),
        F.sum("precipitation").alias("precipitation_total"),
    )
    bounds = agg.groupBy("zone").agg(F.min("month").alias("__s"), F.max("month").alias("__e"))
    spine = _month_spine(bounds, "zone", "__s", "__e", "month")
    return spine.join(agg, ["zone", "month"], "left").select(
        "zone",
        "month",
        "temperature_mean",
        "temperature_max",
        "temperature_min",
        F.coalesce(F.col("precipitation_total"), F.lit(0.0)).alias("precipitation_total"),
    )


def annual_zone_features(monthly_zone: DataFrame) -> DataFrame:
    """Per zone and year from the monthly zone climate: rain total and spread, temperature mean, max and min.

    ``rainfall_std_mm`` is the sample deviation of monthly totals, 0 when
    undefined (a single month).
    """
    return monthly_zone.groupBy("zone", F.year("month").alias("year")).agg(
        F.coalesce(F.sum("precipitation_total"), F.lit(0.0)).alias("annual_rainfall_mm"),
        F.coalesce(F.stddev_samp("precipitation_total"), F.lit(0.0)).alias("rainfall_std_mm"),
        F.avg("temperature_mean").alias("mean_temp_c"),
        F.max("temperature_max").alias("max_temp_c"),
        F.min("temperature_min").alias("min_temp_c"),
    )


def annual_from_daily(daily: DataFrame) -> DataFrame:
    """Per zone and year straight from days (cities pooled); averages are over days, not months."""
    return daily.groupBy("zone", F.year("date").alias("year")).agg(
        F.avg("temperature").alias("temperature_mean"),
        F.stddev_samp("temperature").alias("temperature_std"),
        F.max("temperature_max").alias("temperature_max"),
        F.min("temperature_min").alias("temperature_min"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.avg("precipitation").alias("precipitation_mean"),
    )


def pooled_monthly(daily: DataFrame) -> DataFrame:
    """Monthly mean temperature and total rain over all zones together, stamped on the month's last day.

    Months between the first and the last with rows are all present; an
    empty month has a null temperature and rain 0. The aggregate is one row
    per month, so the spine and its join stay small.
    """
    agg = daily.groupBy(F.trunc("date", "month").alias("__m")).agg(
        F.avg("temperature").alias("temperature_mean"),
        F.sum("precipitation").alias("precipitation_total"),
    )
    bounds = agg.agg(F.min("__m").alias("__s"), F.max("__m").alias("__e")).withColumn("__k", F.lit(1))
    spine = _month_spine(bounds, "__k", "__s", "__e", "__m")
    return spine.join(agg, "__m", "left").select(
        F.last_day("__m").alias("month_end"),
        "temperature_mean",
        F.coalesce(F.col("precipitation_total"), F.lit(0.0)).alias("precipitation_total"),
    )


def city_statistics(monthly: DataFrame) -> DataFrame:
    """Per station: coordinates of its earliest month, mean monthly temperature and rain, month count."""
    return monthly.groupBy("zone", "city").agg(
        F.min_by("latitude", "month_year").alias("latitude"),
        F.min_by("longitude", "month_year").alias("longitude"),
        F.avg("temperature_mean").alias("avg_temperature"),
        F.avg("precipitation_sum").alias("avg_precipitation"),
        F.count(F.lit(1)).alias("records"),
    )


def decadal_slopes(annual: DataFrame) -> DataFrame:
    """Per zone, 10 × least-squares slope on year of annual temperature and rain over all pooled station-years.

    0 when the zone has fewer than two distinct years.
    """
    y = F.col("year").cast(_D)
    t = F.regr_slope("temperature_mean_mean", y)
    r = F.regr_slope("precipitation_sum_total", y)
    few = F.count_distinct("year") < 2
    return annual.groupBy("zone").agg(
        F.when(few, F.lit(0.0)).otherwise(F.coalesce(t * 10, F.lit(0.0))).alias("temp_trend_per_decade"),
        F.when(few, F.lit(0.0)).otherwise(F.coalesce(r * 10, F.lit(0.0))).alias("rain_trend_per_decade"),
    )


def zone_statistics(monthly: DataFrame, annual: DataFrame) -> DataFrame:
    """Per zone: counts, annual means and spreads, warmest and coolest month, year span and pooled slopes.

    ``records`` counts monthly rows; ``cities`` and ``years`` are distinct
    counts; the slopes are those of :func:`decadal_slopes`.
    """
    from_monthly = monthly.groupBy("zone").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("year").alias("years"),
        F.max("temperature_mean").alias("max_temperature"),
        F.min("temperature_mean").alias("min_temperature"),
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
    )
    y = F.col("year").cast(_D)
    few = F.count_distinct("year") < 2
    from_annual = annual.groupBy("zone").agg(
        F.avg("temperature_mean_mean").alias("avg_temperature"),
        F.stddev_samp("temperature_mean_mean").alias("temperature_std"),
        F.avg("precipitation_sum_total").alias("avg_precipitation"),
        F.stddev_samp("precipitation_sum_total").alias("precipitation_std"),
        F.when(few, F.lit(0.0))
        .otherwise(F.coalesce(F.regr_slope("temperature_mean_mean", y) * 10, F.lit(0.0)))
        .alias("temp_trend_per_decade"),
        F.when(few, F.lit(0.0))
        .otherwise(F.coalesce(F.regr_slope("precipitation_sum_total", y) * 10, F.lit(0.0)))
        .alias("rain_trend_per_decade"),
    )
    return from_monthly.join(from_annual, "zone").select(
        "zone",
        "records",
        "cities",
        "years",
        "avg_temperature",
        "temperature_std",
        "avg_precipitation",
        "precipitation_std",
        "max_temperature",
        "min_temperature",
        "start_year",
        "end_year",
        "temp_trend_per_decade",
        "rain_trend_per_decade",
    )


def seasonal_zone_climate(daily: DataFrame) -> DataFrame:
    """Per zone, year and season of the cleaning step: mean temperature and total rain over all its days."""
    return daily.groupBy("zone", "year", "season").agg(
        F.avg("temperature").alias("temperature_mean"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("precipitation_total"),
    )


def station_inventory(daily: DataFrame) -> DataFrame:
    """Per zone: distinct stations, distinct station-days, all rows, first and last day.

    The distinct counts are computed by first reducing to distinct
    (zone, city, date) keys, an aggregate that combines map-side, so a hot
    zone never carries its raw rows through one task.
    """
    per_day = daily.groupBy("zone", "city", "date").agg(F.count(F.lit(1)).alias("__n"))
    return per_day.groupBy("zone").agg(
        F.count_distinct("city").alias("stations"),
        F.count(F.lit(1)).alias("station_days"),
        F.sum("__n").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def data_coverage(daily: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per station and year: distinct days and months, share of the calendar year covered, late arrivals.

    A row is late when ``ingested_at`` is more than ``late_after_days``
    after the end (UTC midnight) of its date; the test compares epoch
    seconds, so it does not depend on the session time zone.
    """
    end_of_day_s = (F.unix_date("date").cast("long") + 1) * 86400
    late = F.unix_micros("ingested_at") > (end_of_day_s + late_after_days * 86400) * 1_000_000
    per_day = daily.groupBy("zone", "city", "date").agg(F.count_if(late).alias("__late"))
    year = F.year("date")
    days_in_year = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
    return (
        per_day.groupBy("zone", "city", year.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_distinct(F.month("date")).alias("months"),
            F.sum("__late").alias("late_rows"),
            F.first(days_in_year).alias("__diy"),
        )
        .select(
            "zone",
            "city",
            "year",
            "days",
            "months",
            (F.col("days") / F.col("__diy")).alias("coverage"),
            F.col("late_rows").cast("long").alias("late_rows"),
            (F.col("months") >= 10).alias("enough_for_extremes"),
        )
    )


def approx_temperature_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily temperature per zone and calendar month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    runs as a partial aggregate whatever the group size; with the default
    accuracy the rank error is at most n / 10000. Returned values are actual
    data values. ``n`` is the exact count of non-null temperatures.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (
        daily.groupBy("zone", F.month("date").alias("month"))
        .agg(F.count("temperature").alias("n"), q.alias("__q"))
        .select("zone", "month", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))
    )


def approx_station_day_counts(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct station-days per zone and year (HyperLogLog++), with exact row counts.

    The sketch is mergeable, so the aggregate combines map-side and a hot
    zone costs no more than its share of the scan. ``rsd`` 0.01 is the
    standard error, so even the worst of thousands of groups stays within 5%.
    """
    key = F.concat_ws("\u0001", F.col("city"), F.col("date").cast("string"))
    return daily.groupBy("zone", F.year("date").alias("year")).agg(
        F.approx_count_distinct(key, rsd).alias("station_days"),
        F.count(F.lit(1)).alias("rows"),
    )
