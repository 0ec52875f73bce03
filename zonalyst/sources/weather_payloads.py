"""Landed point-weather responses (one JSON body per station-year) to canonical daily rows.

A body is ``{"properties": {"parameter": {CODE: {yyyyMMdd: value}}}}`` with
-999 for missing. Each body is parsed once, into a variant, and every value
is converted on its own: an odd member or value gives null, and the other
days of its body stay. Only a body that isn't one JSON document with an
object at ``properties.parameter`` is unusable; with failed requests it goes
to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.functions.numbers import number
from zonalyst.functions.text import normalize_zone

# Canonical column <- parameter code of the daily point-weather service.
PARAMETER_CODES = {
    "temperature": "T2M",
    "temperature_max": "T2M_MAX",
    "temperature_min": "T2M_MIN",
    "precipitation": "PRECTOTCORR",
    "relative_humidity": "RH2M",
}

PAYLOAD_DAILY_COLUMNS = (
    "zone",
    "city",
    "date",
    "latitude",
    "longitude",
    *PARAMETER_CODES.keys(),
)

SENTINEL = -999.0


# Follows each body while it is parsed, so that text after the body's end shows as more than two elements or none.
_END = "end of body"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """The payloads with ``zone`` (normalised region) and ``days``: one record per ``T2M`` key, null for an unusable body.

    The parser of variants stops where a document ends, so the body is parsed as the first of two
    elements of an array: whatever follows it then breaks the array. Bodies that name one member
    twice don't parse.
    """
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    parsed = payloads.withColumn("__json", F.when(F.col("status") == 200, body))
    whole = F.try_variant_get("__json", "$[1]", "string").eqNullSafe(F.lit(_END))
    usable = whole & F.try_variant_get("__json", "$[0].properties.parameter", "map<string,variant>").isNotNull()
    # An array, as Spark would copy the fields of a struct into the expression that runs for every day.
    texts = [F.try_variant_get("__json", f"$[0].properties.parameter.{code}", "map<string,string>") for code in PARAMETER_CODES.values()]
    series = F.array(*[F.transform_values(t, lambda _, v: _known(number(v))) for t in texts])
    parsed = parsed.select(*payloads.columns, usable.alias("__usable"), series.alias("__series"))

    def day(key: Column) -> Column:
        values = [F.try_element_at(F.get("__series", F.lit(i)), key).alias(name) for i, name in enumerate(PARAMETER_CODES)]
        return F.struct(F.try_to_date(key, "yyyyMMdd").alias("date"), *values)

    days = F.transform(F.coalesce(F.map_keys(F.get("__series", F.lit(0))), F.array().cast("array<string>")), day)
    return parsed.select(*payloads.columns, normalize_zone(F.col("region")).alias("zone"), F.when(F.col("__usable"), days).alias("days"))


def _known(v: Column) -> Column:
    return F.when(v != F.lit(SENTINEL), v)


def payload_daily_rows(parsed: DataFrame) -> DataFrame:
    """One row per day of every usable payload, before the latest-fetch choice.

    The outer form of ``inline`` keeps Spark from testing ``days`` in a filter below the parsing, which
    would parse the body again for every day.
    """
    rows = parsed.select("request_id", "zone", "city", "latitude", "longitude", "fetched_at", F.inline_outer("days"))
    return rows.filter(F.col("date").isNotNull())


def latest_fetch(rows: DataFrame) -> DataFrame:
    """Keep, per (zone, city, year), only the rows of the latest fetch (ties: larger request_id).

    The window holds one station-year's rows of its repeated fetches, so its
    size is bounded by the repeats, not by the table.
    """
    w = Window.partitionBy("zone", "city", F.year("date"))
    stamp = F.struct("fetched_at", "request_id")
    return rows.withColumn("__best", F.max(stamp).over(w)).filter(stamp == F.col("__best")).drop("__best")


def daily_rows(parsed: DataFrame) -> DataFrame:
    """Canonical daily rows (zone, city, date, coordinates, five measures) of parsed payloads."""
    return latest_fetch(payload_daily_rows(parsed)).select(*PAYLOAD_DAILY_COLUMNS)


def ingest_weather_json(payloads: DataFrame) -> DataFrame:
    """Canonical daily rows from landed payloads."""
    return daily_rows(parse_payloads(payloads))


def quarantined_payloads(parsed: DataFrame) -> DataFrame:
    """Failed or unparsable ones among parsed payloads: request_id, status and the reason."""
    reason = F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("unparsable"))
    return parsed.filter(F.col("days").isNull()).select("request_id", "status", reason.alias("reason"))
