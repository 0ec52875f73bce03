"""Raw station files as delivered: CSV text in several layouts, held as one row per line.

Each file has its own header and column order. A small table of layouts, one row per file, says at
which position each known column stands; every line is then split on its own and read by position, so
files of any size are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.schemas import COORDINATES, MEASURES

COMBINED_FILE = "all_zones_combined.csv"
ZONE_FILE = r"^(.+)_raw\.csv$"
FILE_COLUMNS = ("zone", "city", "date", "year", "month", "day", *COORDINATES, *MEASURES)

# A comma, then a quoted field (to the end of the line if its quote never closes) or a plain one.
FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)|[^,]*)'


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line; quotes are taken off and doubled quotes inside them become one."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))

    def bare(field: Column) -> Column:
        inner = F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).otherwise(field)

    return F.transform(found, bare)


def file_layouts(lines: DataFrame, column_names: DataFrame) -> DataFrame:
    """One row per file that counts: its header line, its width and the position of each known column.

    A folder's combined file counts alone; without one, every ``<zone>_raw.csv`` does, and
    ``file_zone`` holds the zone from its name. Of two header fields with one meaning the first counts.
    """
    filled = F.when(F.trim("line") != "", F.col("line_id"))
    files = lines.groupBy("folder", "file").agg(F.min(filled).alias("header_id"), F.min_by("line", filled).alias("header"))
    combined = F.max(F.col("file") == COMBINED_FILE).over(Window.partitionBy("folder"))
    files = files.withColumns({"combined": combined, "file_zone": F.regexp_extract("file", ZONE_FILE, 1)})
    files = files.where(F.when(F.col("combined"), F.col("file") == COMBINED_FILE).otherwise(F.col("file_zone") != ""))
    file_keys = ["folder", "file", "file_zone", "header_id"]
    fields = files.select(*file_keys, csv_fields(F.col("header")).alias("fields"))
    named = fields.select(*file_keys, F.size("fields").alias("width"), F.posexplode("fields").alias("at", "name"))
    return (
        named.join(column_names, "name")
        .groupBy(*file_keys, "width")
        .agg(*[F.min(F.when(F.col("column") == c, F.col("at"))).alias(f"at_{c}") for c in FILE_COLUMNS])
    )


def station_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Daily weather rows of the files in ``layouts``, with ``line_id`` as ``seq``.

    Records with another number of fields than their header, or without zone, city or a valid date, are
    left out. Days are written ``yyyy-MM-dd`` or ``yyyyMMdd``, or as year, month and day; without a day
    column it is the first of the month. Empty and unreadable numbers are null.
    """

    def value(column: str) -> Column:
        return F.get("fields", F.col(f"at_{column}"))

    records = lines.join(layouts, ["folder", "file"]).where((F.col("line_id") > F.col("header_id")) & (F.trim("line") != ""))
    records = records.withColumn("fields", csv_fields(F.col("line"))).where(F.size("fields") == F.col("width"))
    written = F.try_to_date(F.regexp_replace(value("date"), r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3"), "yyyy-MM-dd")
    day = F.when(F.col("at_day").isNull(), F.lit("1")).otherwise(value("day"))
    parts = F.try_to_date(F.concat(value("year"), F.lit("-"), value("month"), F.lit("-"), day), "y-M-d")
    rows = records.select(
        F.when(F.col("file_zone") != "", F.col("file_zone")).otherwise(value("zone")).alias("zone"),
        value("city").alias("city"),
        F.when(F.col("at_date").isNotNull(), written).otherwise(parts).alias("date"),
        *[value(c).try_cast("double").alias(c) for c in (*COORDINATES, *MEASURES)],
        F.col("line_id").alias("seq"),
    )
    return rows.where((F.col("zone") != "") & (F.col("city") != "") & F.col("date").isNotNull())
