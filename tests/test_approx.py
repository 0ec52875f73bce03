"""Sketch-based queries against exact answers from the same tables."""

from __future__ import annotations

import bisect

import pytest

from compare import duckdb_result
from conftest import tables
from zonalyst.plans import weather
from zonalyst.plans.sql import reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_stay_within_rank_error(spark, scale):
    folder = tables(scale)
    got = weather.approx_temperature_quantiles(spark, folder).toPandas()
    exact = duckdb_result(
        folder,
        "SELECT zone, month, list_sort(list(temperature)) AS v FROM ("
        + reference_sql("clean_daily_weather")
        + ") WHERE temperature IS NOT NULL GROUP BY zone, month",
    )
    values = {(r.zone, int(r.month)): list(r.v) for r in exact.itertuples()}
    assert len(got) == len(values)
    for row in got.itertuples():
        v = values[(row.zone, int(row.month))]
        n = len(v)
        assert row.n == n
        for q, x in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(v, x), bisect.bisect_right(v, x)
            assert lo < hi, f"{x} is not a value of {row.zone}/{row.month}"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_station_days_within_five_percent(spark, scale):
    folder = tables(scale)
    got = weather.approx_station_day_counts(spark, folder).toPandas()
    exact = duckdb_result(
        folder,
        "SELECT zone, year(date) AS year, count(DISTINCT (city, date)) AS station_days, count(*) AS rows "
        "FROM weather_daily GROUP BY zone, year(date)",
    )
    want = {(r.zone, int(r.year)): (int(r.station_days), int(r.rows)) for r in exact.itertuples()}
    assert len(got) == len(want)
    for row in got.itertuples():
        days, rows = want[(row.zone, int(row.year))]
        assert row.rows == rows
        assert abs(row.station_days - days) <= 0.05 * days
