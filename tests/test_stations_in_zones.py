"""How several stations of one zone combine: as equals per year, or pooled over station-years."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonalyst.operators import audits, rollup, trends
from zonalyst.schemas import WEATHER_DAILY

# Station A has eight years, B only the last three and is warmer and wetter.
YEARS = [("A", y, 20.0 + 0.1 * i, 900.0 - 5 * i) for i, y in enumerate(range(2000, 2008))]
YEARS += [("B", y, 30.0 - 0.5 * i, 1500.0 + 40 * i) for i, y in enumerate(range(2005, 2008))]


@pytest.fixture(scope="module")
def annual(spark):
    rows = [("Z", c, y, t, r) for c, y, t, r in YEARS]
    return spark.createDataFrame(rows, "zone string, city string, year int, temperature_mean_mean double, precipitation_sum_total double")


def _by_year(column):
    years = sorted({y[1] for y in YEARS})
    return years, [np.mean([y[column] for y in YEARS if y[1] == year]) for year in years]


def test_yearly_series_averages_stations_equally(annual):
    got = rollup.zone_yearly(annual).orderBy("year").collect()
    assert [r.temperature for r in got] == pytest.approx(_by_year(2)[1])
    assert [r.precipitation for r in got] == pytest.approx(_by_year(3)[1])
    assert [r.cities for r in got] == [1] * 5 + [2] * 3


def test_linear_trend_follows_the_yearly_series(annual):
    got = trends.linear_trends(annual, rollup.zone_yearly(annual)).first()
    assert got.temp_trend_per_decade == pytest.approx(10 * np.polyfit(*_by_year(2), 1)[0])
    assert got.rain_trend_per_decade == pytest.approx(10 * np.polyfit(*_by_year(3), 1)[0])


def test_decadal_slopes_pool_station_years(annual):
    got = rollup.decadal_slopes(annual).first()
    years = [y[1] for y in YEARS]
    assert got.temp_trend_per_decade == pytest.approx(10 * np.polyfit(years, [y[2] for y in YEARS], 1)[0])
    assert got.rain_trend_per_decade == pytest.approx(10 * np.polyfit(years, [y[3] for y in YEARS], 1)[0])


def test_zone_statistics_pool_station_years(annual):
    monthly = annual.select("zone", "city", "year", F.col("temperature_mean_mean").alias("temperature_mean"))
    got = rollup.zone_statistics(monthly, annual).first()
    assert (got.records, got.cities, got.years) == (11, 2, 8)
    assert got.avg_temperature == pytest.approx(np.mean([y[2] for y in YEARS]))
    assert got.temperature_std == pytest.approx(np.std([y[2] for y in YEARS], ddof=1))


def _delivery(day, seq, temperature, rain=None, city="A"):
    return ("Z", city, day, None, None, temperature, None, None, rain, None, None, None, seq, dt.datetime(2024, 1, 1))


def test_absent_days_and_corrections(spark):
    first, later = dt.date(2000, 1, 30), dt.date(2000, 2, 3)
    rows = [
        _delivery(first, 1, 10.0, 5.0),
        _delivery(first, 1, 10.0, 5.0),
        _delivery(first, 4, -999.0, 5.0),
        _delivery(first, 6, 13.0, 3.5),
        _delivery(later, 2, None),
        _delivery(later, 3, float("nan")),
        _delivery(first, 9, 1.0, city="B"),
    ]
    daily = spark.createDataFrame(rows, WEATHER_DAILY)
    blocks = audits.absent_day_blocks(daily).collect()
    assert [tuple(b) for b in blocks] == [("Z", "A", dt.date(2000, 1, 31), dt.date(2000, 2, 2), 3, 5)]
    assert [tuple(c) for c in audits.corrections(daily).collect()] == [("Z", "A", 2000, 1, 1, None, 1.5)]
