"""Trend statistics per zone: least squares, Mann-Kendall, recent means, fitted endpoints.

Inputs are yearly series (one row per zone and year), so every operator here
works on rows whose count is bounded by zones × years. Fits use Spark's
decomposable ``regr_*`` aggregates; p-values are column expressions from
:mod:`zonalyst.functions.stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalyst.functions.classify import mann_kendall_direction, rain_trend_class, temperature_trend_class
from zonalyst.functions.stats import mann_kendall_s, normal_two_sided_p, ols_fit, ols_statistics

TREND_COLUMNS = (
    "zone",
    "n_years",
    "start_year",
    "end_year",
    "temp_slope",
    "temp_intercept",
    "temp_r_squared",
    "temp_p_value",
    "temp_std_error",
    "temp_trend_per_decade",
    "temp_significant",
    "temp_direction",
    "rain_slope",
    "rain_intercept",
    "rain_r_squared",
    "rain_p_value",
    "rain_std_error",
    "rain_trend_per_decade",
    "rain_significant",
    "rain_direction",
    "recent_temp",
    "recent_rain",
)


def _rows_per_zone(annual: DataFrame) -> DataFrame:
    return annual.groupBy("zone").agg(F.count(F.lit(1)).alias("__rows"))


def recent_means(yearly: DataFrame, span: int = 10) -> DataFrame:
    """Per zone means of yearly temperature and rain over years >= last year - ``span`` (span + 1 years)."""
    last = yearly.groupBy("zone").agg(F.max("year").alias("last_year"))
    recent = yearly.join(last, "zone").filter(F.col("year") >= F.col("last_year") - span)
    return recent.groupBy("zone", "last_year").agg(
        F.avg("temperature").alias("recent_temp"), F.avg("precipitation").alias("recent_rain")
    ).select("zone", "last_year", "recent_temp", "recent_rain")


def linear_trends(
    annual: DataFrame,
    yearly: DataFrame,
    min_rows: int = 5,
    alpha: float = 0.05,
    span: int = 10,
) -> DataFrame:
    """Per zone least-squares trend of yearly temperature and rain.

    ``yearly`` is the zone-year series (:func:`zonalyst.operators.rollup.zone_yearly`);
    zones with fewer than ``min_rows`` station-year rows in ``annual`` are
    left out. Adds r², two-sided Student-t p-value, standard error, decadal
    rate, significance (p < ``alpha``), the class label and the recent means.
    """
    eligible = _rows_per_zone(annual).filter(F.col("__rows") >= min_rows).select("zone")
    series = yearly.join(eligible, "zone", "left_semi")
    fits = series.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        *ols_fit("temperature", "year", "__t"),
        *ols_fit("precipitation", "year", "__r"),
    )
    cols = {}
    for short, prefix in (("temp", "__t"), ("rain", "__r")):
        st = ols_statistics(prefix)
        for name, expr in st.items():
            cols[f"{short}_{name}"] = expr
    fits = fits.withColumns(cols)
    fits = fits.withColumns(
        {
            "temp_trend_per_decade": F.col("temp_slope") * 10,
            "rain_trend_per_decade": F.col("rain_slope") * 10,
            "temp_significant": F.col("temp_p_value") < alpha,
            "rain_significant": F.col("rain_p_value") < alpha,
        }
    )
    fits = fits.withColumns(
        {
            "temp_direction": temperature_trend_class(F.col("temp_trend_per_decade"), F.col("temp_significant")),
            "rain_direction": rain_trend_class(F.col("rain_trend_per_decade"), F.col("rain_significant")),
        }
    )
    recent = recent_means(series, span).drop("last_year")
    return fits.join(recent, "zone", "left").select(*TREND_COLUMNS)


def mann_kendall(annual: DataFrame, yearly: DataFrame, min_rows: int = 10, alpha: float = 0.05) -> DataFrame:
    """Per zone Mann-Kendall trend test of yearly temperature and rain.

    S sums sign(x_j - x_i) over year pairs i < j (ties give 0, no tie
    correction); ``var = n(n-1)(2n+5)/18``; ``z = (S - sign(S)) / sqrt(var)``;
    ``p = 2 (1 - Phi(|z|))``. The label follows the sign of S alone. Null
    values are left out of a series. Zones with fewer than ``min_rows``
    station-year rows in ``annual`` are left out.

    The yearly values of a zone are gathered into one array, sorted by year:
    its length is the number of years, bounded by the calendar rather than
    by the data volume.
    """
    eligible = _rows_per_zone(annual).filter(F.col("__rows") >= min_rows).select("zone")
    series = yearly.join(eligible, "zone", "left_semi")

    def ordered(col: str):
        pts = F.array_sort(F.collect_list(F.when(F.col(col).isNotNull(), F.struct("year", F.col(col).alias("v")))))
        return F.transform(pts, lambda p: p["v"])

    arrays = series.groupBy("zone").agg(ordered("temperature").alias("__tx"), ordered("precipitation").alias("__rx"))
    out = arrays
    for short, arr in (("temp", "__tx"), ("rain", "__rx")):
        s = mann_kendall_s(F.col(arr))
        n = F.size(F.col(arr)).cast("double")
        var = n * (n - 1) * (2 * n + 5) / 18.0
        z = F.when(var > 0, (F.col(f"__{short}_s") - F.signum(F.col(f"__{short}_s"))) / F.sqrt(var))
        out = out.withColumn(f"__{short}_s", s).withColumn(f"{short}_z_score", z)
        out = out.withColumns(
            {
                f"{short}_trend": mann_kendall_direction(F.col(f"__{short}_s")),
                f"{short}_p_value": normal_two_sided_p(F.col(f"{short}_z_score")),
            }
        ).withColumn(f"{short}_significant", F.col(f"{short}_p_value") < alpha)
    return out.select(
        "zone",
        "temp_trend",
        "temp_z_score",
        "temp_p_value",
        "temp_significant",
        "rain_trend",
        "rain_z_score",
        "rain_p_value",
        "rain_significant",
    )


def trend_endpoints(trends: DataFrame) -> DataFrame:
    """Fitted temperature at each zone's first and last year: the data of a trend chart."""

    def fit(year: str):
        return F.col("temp_intercept") + F.col("temp_slope") * F.col(year).cast("double")

    return trends.select(
        "zone", "start_year", "end_year", fit("start_year").alias("fitted_start"), fit("end_year").alias("fitted_end")
    )
