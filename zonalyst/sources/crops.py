"""Crop-yield inputs: landed JSON responses and a national statistics CSV export.

Both are flattened on executors (``from_json`` + ``posexplode``, ``from_csv``)
and mapped to crops through the item-name lookup with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalyst.functions.numbers import calendar_year, number
from zonalyst.functions.text import normalize_zone

RECORD_SCHEMA = (
    "struct<data:array<struct<item:string,crop:string,commodity:string,"
    "year:string,value:string,unit:string,area:string>>>"
)

# Header of the crop statistics export, in file order.
EXPORT_COLUMNS = (
    "Domain Code",
    "Domain",
    "Area Code (FAO)",
    "Area",
    "Element Code",
    "Element",
    "Item Code (FAO)",
    "Item",
    "Year Code",
    "Year",
    "Unit",
    "Value",
    "Flag",
    "Flag Description",
    "Note",
)

# Unit -> factor to kg/ha; records in other units are dropped.
UNIT_TO_KG_PER_HA = {"t/ha": 1000.0, "kg/ha": 1.0}


def _nonempty(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def crop_records(payloads: DataFrame) -> DataFrame:
    """Every record of every body with a data list, as raw strings with its position in the list."""
    parsed = payloads.select("request_id", F.from_json("body", RECORD_SCHEMA).alias("__j"))
    exploded = parsed.filter(F.col("__j.data").isNotNull()).select(
        "request_id", F.posexplode("__j.data").alias("position", "r")
    )
    item = F.coalesce(_nonempty(F.col("r.item")), _nonempty(F.col("r.crop")), _nonempty(F.col("r.commodity")))
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        item.alias("item"),
        F.col("r.year").alias("year"),
        F.col("r.value").alias("value"),
        F.col("r.unit").alias("unit"),
        F.col("r.area").alias("area"),
    )


def filter_items(records: DataFrame, terms: Sequence[str] = ("maize", "cassava", "yam")) -> DataFrame:
    """Records whose item, lower-cased, contains any of ``terms`` (lower-cased) as a substring."""
    lowered = F.lower(F.col("item"))
    cond = F.lit(False)
    for t in terms:
        cond = cond | lowered.contains(t.lower())
    return records.filter(F.coalesce(cond, F.lit(False)))


def ingest_crop_json(payloads: DataFrame, item_names: DataFrame) -> DataFrame:
    """Zone, year, crop and yield in kg/ha from crop responses; mean over records of one key.

    Items map to crops by exact name; years like ``'1995.0'`` are truncated
    to integers; empty or non-numeric values, years outside 1-9999 and unknown units drop the
    record; the zone is the normalised area (``national`` for the country).
    """
    recs = crop_records(payloads).join(item_names, "item")
    factor = F.when(F.col("unit") == "t/ha", F.lit(UNIT_TO_KG_PER_HA["t/ha"])).when(
        F.col("unit") == "kg/ha", F.lit(UNIT_TO_KG_PER_HA["kg/ha"])
    )
    rows = recs.select(
        normalize_zone(F.col("area")).alias("zone"),
        calendar_year(F.col("year")).alias("year"),
        "crop",
        (number(F.col("value")) * factor).alias("yield_kg_per_ha"),
    ).filter(F.col("yield_kg_per_ha").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("zone", "year", "crop").agg(F.avg("yield_kg_per_ha").alias("yield_kg_per_ha"))


def export_records(lines: DataFrame) -> DataFrame:
    """Records of the quoted 15-column export; blank lines and the header are skipped."""
    schema = ", ".join(f"`{c}` STRING" for c in EXPORT_COLUMNS)
    parsed = lines.filter(F.length(F.trim("line")) > 0).select(
        "line_no", F.from_csv(F.col("line"), schema, {"quote": '"', "escape": '"'}).alias("r")
    )
    return parsed.select("line_no", "r.*").filter(~F.col("`Domain Code`").eqNullSafe("Domain Code"))


def crop_values(lines: DataFrame, item_names: DataFrame) -> DataFrame:
    """Known values of the export's mapped items: year, crop, item, element and value."""
    recs = export_records(lines).select(
        calendar_year(F.col("Year")).alias("year"), F.col("Item").alias("item"), F.col("Element").alias("element"), number(F.col("Value")).alias("value")
    )
    known = recs.filter(F.col("value").isNotNull() & F.col("year").isNotNull())
    return known.join(item_names, "item").select("year", "crop", "item", "element", "value")


def ingest_crop_csv(lines: DataFrame, item_names: DataFrame, element: str = "Yield") -> DataFrame:
    """National yield per year and crop (kg/ha) from the export: mapped items only, mean over items of a crop."""
    rows = crop_values(lines, item_names).filter(F.col("element") == element)
    return rows.groupBy("year", "crop").agg(F.avg("value").alias("yield_kg_per_ha"))


def national_production(lines: DataFrame, item_names: DataFrame) -> DataFrame:
    """Production (t), harvested area (ha) and area-weighted yield (kg/ha) per year and crop from the export.

    Several values of one item, year and element count as their mean. Of an item's production, area and
    yield, one that is missing follows from the other two (production = area x yield / 1000) unless that
    divides by zero. Items whose production and area are known then are summed and counted in
    ``items_counted``; the crop's other items with any value that year only count in ``items_missing``.
    """

    def mean(element: str) -> Column:
        return F.avg(F.when(F.col("element") == element, F.col("value")))

    wanted = crop_values(lines, item_names).filter(F.col("element").isin("Production", "Area harvested", "Yield"))
    items = wanted.groupBy("year", "crop", "item").agg(
        mean("Production").alias("production"), mean("Area harvested").alias("area"), mean("Yield").alias("rate")
    )
    production, area, rate = F.col("production"), F.col("area"), F.col("rate")
    items = items.select(
        "year",
        "crop",
        F.coalesce(production, area * rate / 1000).alias("production"),
        F.coalesce(area, F.try_divide(1000 * production, rate)).alias("area"),
    )
    counted = F.col("production").isNotNull() & F.col("area").isNotNull()
    return (
        items.groupBy("year", "crop")
        .agg(
            F.sum(F.when(counted, F.col("production"))).alias("production_t"),
            F.sum(F.when(counted, F.col("area"))).alias("area_ha"),
            F.count_if(counted).alias("items_counted"),
            F.count_if(~counted).alias("items_missing"),
        )
        .withColumn("yield_kg_per_ha", F.try_divide(1000 * F.col("production_t"), F.col("area_ha")))
        .select("year", "crop", "production_t", "area_ha", "yield_kg_per_ha", "items_counted", "items_missing")
    )


def allocate_to_zones(national: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Zone yields as national yield × the (crop, zone) multiplier; no multiplier, no row; not normalised."""
    return national.join(multipliers, "crop").select(
        "year", "zone", "crop", (F.col("yield_kg_per_ha") * F.col("multiplier")).alias("yield_kg_per_ha")
    )


def complete_years(yields: DataFrame, start: int = 1990, end: int = 2023) -> DataFrame:
    """Every (zone, crop) present gets a row for every year ``start``-``end``; null where absent."""
    keys = yields.select("zone", "crop").distinct()
    grid = keys.select("zone", "crop", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("year"))
    in_range = yields.filter(F.col("year").between(start, end))
    return grid.join(in_range, ["zone", "crop", "year"], "left").select("zone", "crop", "year", "yield_kg_per_ha")
