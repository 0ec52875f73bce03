"""Models trained on the training tables with Spark ML, evaluated on a held-out later period.

Both models are linear regressions in a Spark ML pipeline (mean imputation
of missing inputs, vector assembly, standardisation), so fitting is a
distributed pass over the training rows. The split is by time: rows before
``test_from`` train the model, later rows are held out, as a forecast would
be used. Each function returns every row with its prediction and split
label, so accuracy can be measured on the held-out rows. Inputs that no
training row knows are left out; without any training row or input the
prediction is null.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_FEATURES = ("temperature", "rain")


def _split(df: DataFrame, time_col: str, test_from) -> DataFrame:
    return df.withColumn("split", F.when(F.col(time_col) < F.lit(test_from), F.lit("train")).otherwise(F.lit("test")))


def _regression(inputs: list[str], label: str, extra_stages, extra_vectors) -> Pipeline:
    imputed = [f"__imp_{c}" for c in inputs]
    return Pipeline(
        stages=[
            *extra_stages,
            Imputer(inputCols=inputs, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=[*imputed, *extra_vectors], outputCol="__raw", handleInvalid="keep"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LinearRegression(featuresCol="__features", labelCol=label, predictionCol="prediction", regParam=0.01),
        ]
    )


def _predicted(rows: DataFrame, inputs: list[str], label: str, extra_stages, extra_vectors) -> DataFrame:
    """``rows`` with the ``prediction`` of a regression fitted to those of split ``train`` whose label is known."""
    train = rows.filter((F.col("split") == "train") & F.col(label).isNotNull())
    known = train.agg(*[F.count(c).alias(c) for c in inputs]).first()
    inputs = [c for c in inputs if known[c]]
    if not inputs:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    return _regression(inputs, label, extra_stages, extra_vectors).fit(train).transform(rows)


def next_month_temperature_model(sequences: DataFrame, test_from: str = "2016-01-01") -> DataFrame:
    """Predict next month's zone temperature from the preceding 12 months of temperature and rain.

    ``sequences`` holds (zone, target_month, features, target) samples. The
    12 × 2 window is flattened to 24 inputs plus the target's calendar month
    and the zone (one-hot: a seasonal signal and a per-zone level). Samples with a target before ``test_from``
    train the model; the rest are held out.
    """
    flat = sequences.select(
        "zone",
        "target_month",
        "target",
        F.month("target_month").cast("string").alias("__moy"),
        *[
            F.col("features")[lag][k].alias(f"{name}_lag{12 - lag}")
            for lag in range(12)
            for k, name in enumerate(SEQUENCE_FEATURES)
        ],
    )
    inputs = [c for c in flat.columns if "_lag" in c]
    flat = _split(flat, "target_month", F.to_date(F.lit(test_from)))
    found = _predicted(
        flat,
        inputs,
        "target",
        extra_stages=[
            StringIndexer(inputCols=["__moy", "zone"], outputCols=["__moy_i", "__zone_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["__moy_i", "__zone_i"], outputCols=["__moy_v", "__zone_v"], handleInvalid="keep"),
        ],
        extra_vectors=["__moy_v", "__zone_v"],
    )
    return found.select("zone", "target_month", "target", "prediction", "split")


def crop_yield_model(features: DataFrame, test_from: int = 2021) -> DataFrame:
    """Predict zone crop yield (kg/ha) from yearly climate, CO2 and food indicators.

    The crop enters as a one-hot input, so each crop has its own level.
    Years before ``test_from`` train the model; later years are held out.
    """
    inputs = [
        "temperature_mean",
        "temperature_std",
        "temperature_max",
        "temperature_min",
        "precipitation_sum",
        "precipitation_mean",
        "co2_ppm",
        "food_price_index",
        "food_production_index",
        "undernourishment_pct",
        "cereal_yield_kg",
    ]
    rows = features.select("zone", "year", "crop", "yield_kg_per_ha", *[F.col(c).cast("double").alias(c) for c in inputs])
    rows = _split(rows, "year", test_from)
    found = _predicted(
        rows,
        inputs,
        "yield_kg_per_ha",
        extra_stages=[
            StringIndexer(inputCol="crop", outputCol="__crop_i", handleInvalid="keep"),
            OneHotEncoder(inputCol="__crop_i", outputCol="__crop_v", handleInvalid="keep"),
        ],
        extra_vectors=["__crop_v"],
    )
    return found.select("zone", "year", "crop", "yield_kg_per_ha", "prediction", "split")


def holdout_rmse(predictions: DataFrame, label: str) -> DataFrame:
    """Root mean squared error of the held-out rows, with their count."""
    err = F.col("prediction") - F.col(label)
    return predictions.filter((F.col("split") == "test") & F.col(label).isNotNull()).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows")
    )
