"""String expressions: name normalisation, display names and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonalyst.functions.stats import round_half_away


def normalize_zone(name: Column) -> Column:
    """Canonical zone key: trimmed, lower case, runs of spaces or underscores as one ``_``.

    ``' Coastal Delta '``, ``'COASTAL_DELTA'`` and ``'coastal  delta'`` all
    become ``'coastal_delta'``.
    """
    return F.regexp_replace(F.lower(F.trim(name)), r"[ _]+", "_")


def display_name(zone: Column) -> Column:
    """Zone name for display: every ``_`` becomes a space."""
    return F.translate(zone, "_", " ")


def fixed(value: Column, places: int, signed: bool = False) -> Column:
    """Format a number with ``places`` decimals, rounding half away from zero first.

    ``signed`` adds an explicit ``+`` to non-negative values. Null stays null.
    """
    rounded = round_half_away(value, places)
    fmt = f"%{'+' if signed else ''}.{places}f"
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(fmt, rounded))
