"""Model-training tables: the yearly feature table and monthly sliding-window sequences.

The feature table joins per zone-year climate to crop yields, then to
per-year CO2 and indicator rows. The per-year sides have one row per
calendar year, so the planner broadcasts them at any scale; the zone-year
join is between two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = (
    "zone",
    "year",
    "crop",
    "temperature_mean",
    "temperature_std",
    "temperature_max",
    "temperature_min",
    "precipitation_sum",
    "precipitation_mean",
    "yield_kg_per_ha",
    "co2_ppm",
    "food_price_index",
    "food_production_index",
    "undernourishment_pct",
    "cereal_yield_kg",
)

SEQUENCE_COLUMNS = ("zone", "target_month", "features", "target")


def feature_table(
    climate: DataFrame,
    crop_yields: DataFrame,
    annual_co2: DataFrame,
    indicators: DataFrame,
    national_zone: str = "national",
    how: str = "inner",
) -> DataFrame:
    """Yearly training rows per zone, year and crop.

    ``climate`` is the per zone-year roll-up of days; its zones are
    lower-cased to meet the normalised zones of ``crop_yields`` (country-wide
    rows are left out). Joins are inner by default, so a year without CO2 or
    indicators drops out; ``how='left'`` keeps such years with nulls.
    """
    clim = climate.withColumn("zone", F.lower("zone"))
    crops = crop_yields.filter(F.col("zone") != national_zone).select("zone", "year", "crop", "yield_kg_per_ha")
    joined = clim.join(crops, ["zone", "year"], "inner")
    joined = joined.join(annual_co2.select("year", "co2_ppm"), "year", how)
    joined = joined.join(indicators, "year", how)
    return joined.select(*FEATURE_COLUMNS)


def factor_impacts(table: DataFrame) -> DataFrame:
    """How crop yield moves with each factor of a feature table, per zone and crop.

    One row per zone, crop and factor. ``observations`` counts the years in which the factor is known, and
    only these are used: ``correlation`` is Pearson's, ``yield_change`` the least-squares slope in kg/ha
    per unit. Both are null with fewer than two observations, the slope also for a constant factor and
    the correlation if either side is constant.
    """
    factors = [c for c in FEATURE_COLUMNS if c not in ("zone", "year", "crop", "yield_kg_per_ha")]
    pairs = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("double").alias("x")) for c in factors])
    long = table.select("zone", "crop", F.col("yield_kg_per_ha").alias("y"), F.inline(pairs))
    known = long.withColumn("y", F.when(F.col("x").isNotNull(), F.col("y")))
    found = known.groupBy("zone", "crop", "factor").agg(
        F.count("x").alias("observations"),
        F.covar_pop("x", "y").alias("joint"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("spread"),
        F.regr_slope("y", "x").alias("slope"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    return found.select(
        "zone",
        "crop",
        "factor",
        "observations",
        F.when(F.col("x_varies") & F.col("y_varies"), F.try_divide("joint", "spread")).alias("correlation"),
        F.when(F.col("x_varies"), F.col("slope")).alias("yield_change"),
    )


def training_sequences(
    monthly_zone: DataFrame,
    length: int = 12,
    features=("temperature_mean", "precipitation_total"),
    target: str = "temperature_mean",
) -> DataFrame:
    """Sliding windows of ``length`` months per zone with the next month's value as target.

    For each month m with at least ``length`` earlier months in the zone's
    series, ``features`` holds the months m-length .. m-1 in order, each as
    an array of the feature values (nulls kept), and ``target`` the value at
    m. Windows never cross zones. The window is partitioned by zone over
    monthly rows, whose count per zone is bounded by the calendar.
    """
    w = Window.partitionBy("zone").orderBy("month").rowsBetween(-length, -1)
    point = F.array(*[F.col(f).cast("double") for f in features])
    with_hist = monthly_zone.select(
        "zone",
        F.col("month").alias("target_month"),
        F.collect_list(point).over(w).alias("features"),
        F.col(target).cast("double").alias("target"),
    )
    return with_hist.filter(F.size("features") == length).select(*SEQUENCE_COLUMNS)
