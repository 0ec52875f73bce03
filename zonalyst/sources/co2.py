"""The monthly mean CO2 text record, one row per line, to dated monthly rows.

Data lines hold whitespace-separated ``year month decimal_date average
de_seasonalized ndays stdev uncertainty``; ``#`` lines and blank lines are
skipped. Parsing is a projection over the lines (``split`` on runs of white
space, :mod:`zonalyst.functions.numbers`), so malformed lines and overlong
numbers give nulls or are filtered, never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalyst.functions.numbers import calendar_year, number, whole_number

FIELDS = ("year", "month", "decimal_date", "average", "de_seasonalized", "ndays", "stdev", "uncertainty")


def _stripped(line: Column) -> Column:
    # Spark's trim() strips spaces only; lines may also start or end with tabs.
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _data_lines(lines: DataFrame) -> DataFrame:
    text = _stripped(F.col("line"))
    kept = lines.filter((F.length(text) > 0) & ~text.startswith("#"))
    return kept.select("line_no", F.split(_stripped(F.col("line")), r"\s+").alias("__f"))


def _field(i: int) -> Column:
    return F.try_element_at(F.col("__f"), F.lit(i + 1))


def _num(i: int) -> Column:
    return number(_field(i))


def _valid_month(year: Column, month: Column) -> Column:
    return year.between(1, 9999) & month.between(1, 12)


def ingest_co2_text(lines: DataFrame) -> DataFrame:
    """One row per data line whose year and month are integers; other fields as written, or null.

    Missing markers (-99.99, -1, -9.99, -0.99) are kept as written. Each row
    is dated on day 15 of its month.
    """
    rows = _data_lines(lines)
    rows = rows.select("line_no", whole_number(_field(0)).alias("year"), whole_number(_field(1)).alias("month"), "__f")
    rows = rows.filter(_valid_month(F.col("year"), F.col("month")))
    return rows.select(
        "line_no",
        F.make_date("year", "month", F.lit(15)).alias("date"),
        "year",
        "month",
        _num(2).alias("decimal_date"),
        _num(3).alias("average"),
        _num(4).alias("de_seasonalized"),
        whole_number(_field(5)).alias("ndays"),
        _num(6).alias("stdev"),
        _num(7).alias("uncertainty"),
    )


def ingest_co2_valid(lines: DataFrame, min_year: int = 1990) -> DataFrame:
    """Strict parse: lines with 4+ fields, numeric year, month and CO2, CO2 > 0 and year >= ``min_year``; dated on day 1."""
    rows = _data_lines(lines).filter(F.size("__f") >= 4)
    month = _num(1).try_cast("int")
    rows = rows.select("line_no", calendar_year(_field(0)).alias("year"), month.alias("month"), _num(3).alias("co2"))
    rows = rows.filter((F.col("co2") > 0) & (F.col("year") >= min_year))
    return rows.filter(_valid_month(F.col("year"), F.col("month"))).select(
        "line_no", "year", "month", "co2", F.make_date("year", "month", F.lit(1)).alias("date")
    )


def first_per_month(rows: DataFrame, value: str) -> DataFrame:
    """One row per (year, month): the one with the smallest line_no."""
    keep = F.min_by(F.struct("date", value), "line_no")
    return rows.groupBy("year", "month").agg(keep.alias("__r")).select(
        "year", "month", F.col("__r.date").alias("date"), F.col(f"__r.{value}").alias(value)
    )


def annual_co2(monthly: DataFrame) -> DataFrame:
    """Calendar-year mean of monthly CO2 over rows with ``average > 0`` (repeated lines count each time)."""
    return (
        monthly.filter(F.col("average") > 0)
        .groupBy("year")
        .agg(F.avg("average").alias("co2_ppm"), F.count(F.lit(1)).alias("months"))
    )
