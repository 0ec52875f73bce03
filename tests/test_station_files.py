"""Raw station files and the impact of yearly factors on yields, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from zonalyst.operators.features import FEATURE_COLUMNS, factor_impacts
from zonalyst.schemas import COLUMN_NAMES, RAW_FILE_LINES
from zonalyst.sources.station_files import file_layouts, station_rows

NAMES = [("City", "city"), ("Date", "date"), ("YEAR", "year"), ("MO", "month"), ("DY", "day"), ("T2M", "temperature"), ("zone", "zone")]


def read(spark, files: dict[tuple[str, str], list[str]]):
    """Rows as (zone, city, date, temperature, seq), in seq order."""
    lines = [(folder, file, line) for (folder, file), text in files.items() for line in text]
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], RAW_FILE_LINES)
    rows = station_rows(lines, file_layouts(lines, spark.createDataFrame(NAMES, COLUMN_NAMES)))
    return [tuple(r) for r in rows.select("zone", "city", "date", "temperature", "seq").orderBy("seq").collect()]


def test_combined_file_counts_alone(spark):
    got = read(
        spark,
        {
            ("a", "all_zones_combined.csv"): ["", "zone,City,Date,T2M", "007,X,2001-02-03,1.5"],
            ("a", "North_raw.csv"): ["City,Date,T2M", "Y,2001-02-03,9"],
            ("b", "North_raw.csv"): ["zone,City,Date,T2M", "South,Y,20010203,9"],
            ("b", "notes.txt"): ["zone,City,Date,T2M", "South,Z,20010203,9"],
        },
    )
    assert got == [("007", "X", dt.date(2001, 2, 3), 1.5, 2), ("North", "Y", dt.date(2001, 2, 3), 9.0, 6)]


def test_quotes_dates_and_broken_records(spark):
    got = read(
        spark,
        {
            ("a", "A_raw.csv"): [
                '"note","City","YEAR","MO","DY","T2M"',
                '"moved, see ""log""","St. ""X"", East",2001,2,28,n/a',
                ",X,2001,2,30,1",  # no such day
                ",X,2001,2",  # cut off
                ",,2001,2,1,1",  # no city
                "   ",
                ",X,2001,12,01,",
            ],
            ("a", "B_raw.csv"): ["City,YEAR,MO,T2M", "X,2001,3,-2"],
        },
    )
    assert got == [
        ("A", 'St. "X", East', dt.date(2001, 2, 28), None, 1),
        ("A", "X", dt.date(2001, 12, 1), None, 6),
        ("B", "X", dt.date(2001, 3, 1), -2.0, 8),
    ]


def test_no_file_that_counts(spark):
    assert read(spark, {("a", "notes.txt"): ["City,Date", "X,2001-01-01"]}) == []


def test_factor_impacts(spark):
    def year(n, crop_yield, rain, co2):
        known = {"zone": "z", "year": n, "crop": "yam", "yield_kg_per_ha": crop_yield, "precipitation_sum": rain, "co2_ppm": co2}
        return tuple(known.get(c) if c in known else (7.0 if c == "temperature_mean" else None) for c in FEATURE_COLUMNS)

    kinds = {"zone": "string", "crop": "string", "year": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'double')}" for c in FEATURE_COLUMNS)
    rows = [year(2000, 10.0, 1.0, None), year(2001, 14.0, 3.0, None), year(2002, 18.0, 5.0, 370.0)]
    got = {r.factor: (r.observations, r.correlation, r.yield_change) for r in factor_impacts(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 11
    assert got["precipitation_sum"] == (3, pytest.approx(1.0), pytest.approx(2.0))
    assert got["temperature_mean"] == (3, None, None)  # constant
    assert got["co2_ppm"] == (1, None, None)
    assert got["cereal_yield_kg"] == (0, None, None)
