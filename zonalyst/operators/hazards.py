"""Seasons and extremes that decide a harvest: rainy seasons, droughts, heat waves, and yields beside them.

Rows are cleaned daily weather. All work on days runs in windows and aggregates keyed on the station
(zone, city), which the cleaning has already partitioned by, so it adds no exchange; a station holds
at most one row per day, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.functions.stats import gamma_share_below, normal_quantile
from zonalyst.operators.extremes import run_length

STATION = ("zone", "city")
BASELINE = (1991, 2020)


def rainy_seasons(daily: DataFrame, min_months: int = 10, wet_mm: float = 1.0) -> DataFrame:
    """The rainy season of each station-year: the run of rows whose rain exceeds the year's daily mean by most in total.

    Ties go to the shorter run, then to the earlier. Rows without rain count as average. Station-years whose
    rows cover fewer than ``min_months`` months, or whose known rain is all equal, have no season.
    ``dry_spell_days`` is the longest run of rows in the season below ``wet_mm``; unknown rain ends it.

    The surpluses are summed in whole units of 1e-8 mm times the number of known days: sums of
    whole numbers are exact, so equal totals are equal whatever the order of the days.
    """
    days = Window.partitionBy(*STATION, "year").orderBy("date")
    year = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # ordered too, so one window serves both
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rain = F.col("precipitation")
    units = F.round(rain * 1e8)
    month_bit = F.call_function("shiftleft", F.lit(1), F.col("month"))
    rows = daily.select(
        *STATION,
        "year",
        "date",
        "precipitation",
        F.row_number().over(days).alias("__at"),
        F.coalesce(units * F.count(rain).over(year) - F.sum(units).over(year), F.lit(0.0)).alias("__surplus"),
        F.bit_count(F.bit_or(month_bit).over(year)).alias("__months"),
        (F.max(rain).over(year) > F.min(rain).over(year)).alias("__varies"),
    ).where((F.col("__months") >= min_months) & F.col("__varies"))
    total = F.sum("__surplus").over(so_far)
    rows = rows.withColumn("__total", total).withColumn("__before", F.col("__total") - F.col("__surplus"))
    # The best run that ends on a row starts after the lowest total before it, the latest of equal ones.
    lowest = F.min(F.struct("__before", (-F.col("__at")).alias("at"))).over(so_far)
    rows = rows.withColumn("__low", lowest)
    start, end = -F.col("__low.at"), F.col("__at")
    run = F.struct((F.col("__total") - F.col("__low.__before")).alias("gain"), (start - end).alias("short"), (-end).alias("early"))
    rows = rows.withColumn("__best", F.max(run).over(year))
    last = -F.col("__best.early")
    first = last + F.col("__best.short")
    season = rows.where(F.col("__at").between(first, last)).withColumn("__at", F.col("__at") - first + 1)
    season = season.withColumn("__dry", run_length(rain < wet_mm, F.col("__at"), days))
    return (
        season.groupBy(*STATION, "year")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum(rain).alias("season_rain"),
            F.max("__dry").cast("long").alias("dry_spell_days"),
        )
        .select(
            *STATION,
            "year",
            "start_date",
            "end_date",
            F.dayofyear("start_date").alias("onset_day"),
            (F.date_diff("end_date", "start_date") + 1).cast("long").alias("season_days"),
            "season_rain",
            "dry_spell_days",
        )
    )


def drought_index(daily: DataFrame, baseline: tuple[int, int] = BASELINE, onset: float = -1.0) -> DataFrame:
    """Standardized precipitation index of each station and month over three months, and whether a drought holds.

    ``rain_3m`` is the mean known daily rain of the month and the two before; months without rows in all
    three are left out. It is ranked by a gamma distribution fitted, by Thom's estimate, to the station's
    values above 0 of the same calendar month in the ``baseline`` years, with the share of rainless values
    apart; ``spi`` is the normal quantile of that rank, from -3 to 3, and null without two different
    values above 0 to fit to. A drought is an unbroken run of months below 0 that reaches ``onset``.
    """
    month_no = F.col("year") * 12 + F.col("month")
    three = Window.partitionBy(*STATION).orderBy("__no").rangeBetween(-2, Window.currentRow)
    months = (
        daily.groupBy(*STATION, "year", "month")
        .agg(F.sum("precipitation").alias("__rain"), F.count("precipitation").alias("__days"))
        .withColumn("__no", month_no)
        .select(
            *STATION,
            "year",
            "month",
            "__no",
            F.count(F.lit(1)).over(three).alias("__present"),
            F.try_divide(F.sum("__rain").over(three), F.sum("__days").over(three)).alias("rain_3m"),
        )
        .where("__present = 3")
    )
    alike = Window.partitionBy(*STATION, "month")
    rain = F.col("rain_3m")
    known = F.when(F.col("year").between(*baseline), rain)
    wet = F.when(known > 0, known)
    mean = F.avg(wet).over(alike)
    spread = F.when(F.max(wet).over(alike) > F.min(wet).over(alike), F.ln(mean) - F.avg(F.ln(wet)).over(alike))
    rainless = 1 - F.try_divide(F.count(wet).over(alike), F.count(known).over(alike))
    # Values that differ only in their last digits have no measurable spread left.
    fitted = months.withColumns({"__mean": mean, "__spread": F.when(spread > 0, spread), "__dry": rainless})
    shape = (1 + F.sqrt(1 + 4 * F.col("__spread") / 3)) / (4 * F.col("__spread"))
    # Each step is a column of its own: the formulas name their arguments often, and would copy them every time.
    fitted = fitted.withColumn("__shape", shape).withColumn("__scaled", rain * F.col("__shape") / F.col("__mean"))
    fitted = fitted.withColumn("__share", gamma_share_below(F.col("__scaled"), F.col("__shape")))
    fitted = fitted.withColumn("__rank", F.col("__dry") + (1 - F.col("__dry")) * F.col("__share"))
    fitted = fitted.withColumn("spi", normal_quantile(F.col("__rank"), 3.0))

    below_zero = F.coalesce(F.col("spi") < 0, F.lit(False))
    order = Window.partitionBy(*STATION, "__below").orderBy("__no")
    runs = fitted.withColumn("__below", below_zero).withColumn("__run", F.col("__no") - F.row_number().over(order))
    lowest = F.min("spi").over(Window.partitionBy(*STATION, "__below", "__run"))
    drought = F.when(F.col("spi").isNotNull(), F.col("__below") & (lowest <= onset))
    return runs.select(*STATION, "year", "month", "rain_3m", "spi", drought.alias("drought"))


def calendar_day(date: Column) -> Column:
    """The day from 1 to 365 of ``date`` in a year without 29 February, which counts as the 28th."""
    leap_day = (F.month(date) == 2) & (F.day(date) == 29)
    return F.dayofyear(F.make_date(F.lit(2001), F.month(date), F.when(leap_day, 28).otherwise(F.day(date))))


def sorted_quantile(values: Column, share: float) -> Column:
    """The ``share`` quantile of an ascending array without nulls, as ``percentile`` interpolates it."""
    at = (F.size(values) - 1) * F.lit(share)
    below, above = F.get(values, F.floor(at).cast("int")), F.get(values, F.ceil(at).cast("int"))
    return F.when(below == above, below).otherwise((F.ceil(at) - at) * below + (at - F.floor(at)) * above)


def heat_thresholds(daily: DataFrame, baseline: tuple[int, int] = BASELINE, share: float = 0.9, reach: int = 2) -> DataFrame:
    """Per station a map from calendar day to the ``share`` quantile of the highest temperatures around that day.

    The values are those of the ``baseline`` years at most ``reach`` days away on the circle of the year.
    They are gathered per calendar day first, and each gathered day is then handed to its neighbours, so
    that the rows of the table are grouped once and not once for every day in reach.
    """
    known = daily.where(F.year("date").between(*baseline) & F.col("temperature_max").isNotNull())
    days = known.groupBy(*STATION, calendar_day(F.col("date")).alias("__day")).agg(F.collect_list("temperature_max").alias("__values"))
    near = days.select("*", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("__off"))
    near = near.withColumn("__day", F.pmod(F.col("__day") - 1 + F.col("__off"), F.lit(365)) + 1)
    limits = near.groupBy(*STATION, "__day").agg(F.sort_array(F.flatten(F.collect_list("__values"))).alias("__sorted"))
    limits = limits.withColumn("__limit", sorted_quantile(F.col("__sorted"), share))
    # Interpolation leaves noise in the last digits, which must not make a day hotter than itself.
    entry = F.struct("__day", F.round("__limit", 9).alias("__limit"))
    return limits.groupBy(*STATION).agg(F.map_from_entries(F.collect_list(entry)).alias("thresholds"))


def heat_waves(daily: DataFrame, min_days: int = 6) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates whose highest temperature exceeds the threshold of their calendar day.

    A run may cross New Year; an absent date or unknown temperature ends it. ``excess`` sums the degrees
    above the thresholds (:func:`heat_thresholds`).
    """
    rows = daily.select(*STATION, "date", "temperature_max").join(heat_thresholds(daily), [*STATION])
    rows = rows.withColumn("__limit", F.try_element_at("thresholds", calendar_day(F.col("date"))))
    hot = rows.where(F.col("temperature_max") > F.col("__limit")).drop("thresholds")
    nth = F.row_number().over(Window.partitionBy(*STATION).orderBy("date"))
    return (
        hot.withColumn("__run", F.date_sub("date", nth))
        .groupBy(*STATION, "__run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.max("temperature_max").alias("peak_temperature"),
            F.sum(F.col("temperature_max") - F.col("__limit")).alias("excess"),
        )
        .where(F.col("days") >= min_days)
        .drop("__run")
    )


def harvest_review(yields: DataFrame, seasons: DataFrame, droughts: DataFrame, waves: DataFrame, min_years: int = 5) -> DataFrame:
    """Each zone harvest's departure from its trend beside the mean growing season of the zone's stations.

    ``yields`` has zone (lower case), year, crop and yield_kg_per_ha; the others come from
    :func:`rainy_seasons`, :func:`drought_index` and :func:`heat_waves`. The trend is the least-squares line
    over all years of a zone and crop that has at least ``min_years``. The stations of a zone and year are
    those with a rainy season; one without droughts or heat waves counts as 0 there.
    """
    station_year = [*STATION, "year"]
    dry = droughts.where("drought").groupBy(*station_year).agg(F.count(F.lit(1)).alias("drought_months"))
    hot = waves.groupBy(*STATION, F.year("start_date").alias("year")).agg(F.sum("days").alias("heat_wave_days"))
    stations = seasons.join(dry, station_year, "left").join(hot, station_year, "left").na.fill(0, ["drought_months", "heat_wave_days"])
    means = ["onset_day", "season_days", "season_rain", "dry_spell_days", "drought_months", "heat_wave_days"]
    zones = stations.groupBy(F.lower("zone").alias("zone"), "year").agg(
        F.count(F.lit(1)).alias("stations"), *[F.avg(c).alias(c) for c in means]
    )
    year = F.col("year").cast("double")
    trends = (
        yields.groupBy("zone", "crop")
        .agg(
            F.count("yield_kg_per_ha").alias("__years"),
            F.regr_slope("yield_kg_per_ha", year).alias("__slope"),
            F.avg("yield_kg_per_ha").alias("__mean"),
            F.avg(year).alias("__middle"),
        )
        .where(F.col("__years") >= min_years)
    )
    rows = yields.join(trends, ["zone", "crop"]).join(zones, ["zone", "year"])
    rows = rows.withColumn("expected_yield", F.col("__mean") + F.col("__slope") * (year - F.col("__middle")))
    expected = F.col("expected_yield")
    departure = F.when(expected > 0, 100 * (F.col("yield_kg_per_ha") - expected) / expected)
    return rows.select(
        "zone", "crop", "year", "yield_kg_per_ha", "expected_yield", departure.alias("yield_departure"), "stations", *means
    )
