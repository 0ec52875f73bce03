"""Numbers read from text that may hold anything: what can't be read is null and never stops a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number(text: Column) -> Column:
    """The finite number that ``text`` holds, or null."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(text: Column) -> Column:
    """The integer that ``text`` holds, or null if it is none or doesn't fit 32 bits."""
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def calendar_year(text: Column) -> Column:
    """The year from 1 to 9999 that ``text`` holds, fractions cut off (``1995.0`` is 1995), or null."""
    value = number(text)
    return F.when((value >= 1) & (value < 10_000), value.try_cast("int"))
