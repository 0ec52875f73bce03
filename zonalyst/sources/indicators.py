"""Landed national-indicator responses to yearly series.

A well-formed body is a two-element JSON array: paging metadata, then the
records ``{indicator: {id, value}, date: "yyyy", value}``, newest year first.
Error bodies (a one-element array) are skipped. Records are flattened on
executors with ``from_json`` and ``posexplode`` (the position breaks ties
between records of one payload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<struct<indicator:struct<id:string,value:string>,date:string,value:double>>"

# Food-security series: indicator code -> output column.
FOOD_SERIES = {
    "FS.FOODPRICE.IX": "food_price_index",
    "FS.FOODPROD.IX": "food_production_index",
    "FS.UNDERNOUR.PC": "undernourishment_pct",
    "FS.CEREALYLD.KG": "cereal_yield_kg",
}

EMISSIONS_CODE = "EN.CARBON.KT"


def indicator_records(payloads: DataFrame) -> DataFrame:
    """One row per record of every well-formed body: request, fetch time, code, position, year, value."""
    well_formed = payloads.filter(F.json_array_length("body") == 2)
    recs = F.from_json(F.get_json_object("body", "$[1]"), RECORDS_SCHEMA)
    exploded = well_formed.select("request_id", "code", "fetched_at", F.posexplode(recs).alias("position", "r"))
    year = F.expr("try_cast(try_cast(r.date AS DOUBLE) AS INT)")
    return exploded.select(
        "request_id",
        "fetched_at",
        F.coalesce(F.col("r.indicator.id"), F.col("code")).alias("code"),
        "position",
        year.alias("year"),
        F.col("r.value").alias("value"),
    )


def ingest_food_indicators(payloads: DataFrame, start: int = 2010, end: int = 2023, series=FOOD_SERIES) -> DataFrame:
    """Food series pivoted to one row per year in ``start``-``end``; values of one year and series averaged.

    Null values are dropped before averaging; years with no value at all do
    not appear; absent cells are null. The pivot values are given
    explicitly, which spares Spark a job to discover them.
    """
    recs = indicator_records(payloads).filter(
        F.col("code").isin(*series.keys()) & F.col("value").isNotNull() & F.col("year").between(start, end)
    )
    named = recs.withColumn("indicator", F.col("code"))
    wide = named.groupBy("year").pivot("indicator", list(series.keys())).agg(F.avg("value"))
    return wide.select("year", *[F.col(f"`{code}`").alias(name) for code, name in series.items()])


def ingest_emission_series(payloads: DataFrame, code: str = EMISSIONS_CODE) -> DataFrame:
    """Annual national CO2 emissions (kt), one row per year, null values kept.

    When a year appears more than once, the record of the latest fetch wins,
    then the first record in its list.
    """
    recs = indicator_records(payloads).filter((F.col("code") == code) & F.col("year").isNotNull())
    pick = F.max_by("value", F.struct(F.col("fetched_at"), F.col("request_id"), -F.col("position")))
    return recs.groupBy("year").agg(pick.alias("co2_emissions_kt"))
