"""Rainy seasons, droughts, heat waves and the harvest review against plain Python over the same cleaned days."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist, mean

import pytest
from pyspark.sql import functions as F

from conftest import tables
from zonalyst.functions.stats import gamma_share_below, ln_gamma, normal_quantile
from zonalyst.operators import hazards
from zonalyst.plans import datasets, weather

DAY = dt.timedelta(days=1)


def _stations(rows, value):
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["date"]):
        series[r["zone"], r["city"]].append((r["date"], r[value]))
    return series


def _daily(spark, days, city="A"):
    """Made-up cleaned days of one station from ``(date, rain, highest temperature)``."""
    rows = [("Z", city, d, d.year, d.month, r, t) for d, r, t in days]
    return spark.createDataFrame(
        rows, "zone string, city string, date date, year int, month int, precipitation double, temperature_max double"
    )


def _season(days):
    """The best run by trying all of them; exact sums of whole units."""
    known = [round(r * 10**8) for _, r in days if r is not None]
    if not known or len({d.month for d, _ in days}) < 10 or min(known) == max(known):
        return None
    surplus = [0 if r is None else round(r * 10**8) * len(known) - sum(known) for _, r in days]
    best = None
    for i in range(len(days)):
        total = 0
        for j in range(i, len(days)):
            total += surplus[j]
            if best is None or (total, i - j, -i) > best[0]:
                best = (total, i - j, -i), i, j
    _, i, j = best
    dry = longest = 0
    for _, r in days[i : j + 1]:
        dry = dry + 1 if r is not None and r < 1 else 0
        longest = max(longest, dry)
    return days[i][0], days[j][0], sum(r or 0 for _, r in days[i : j + 1]), longest


def _expected_seasons(rows):
    found = {}
    for station, days in _stations(rows, "precipitation").items():
        for year in {d.year for d, _ in days}:
            season = _season([x for x in days if x[0].year == year])
            if season:
                found[(*station, year)] = season
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rainy_seasons_match_all_runs(spark, scale):
    daily = weather.cleaned_daily(spark, tables(scale), ("precipitation",), ())
    few = daily.where(F.col("year") % 4 == 0)
    expected = _expected_seasons(few.collect())
    got = hazards.rainy_seasons(few).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        start, end, rain, dry = expected[r["zone"], r["city"], r["year"]]
        assert (r["start_date"], r["end_date"], r["dry_spell_days"]) == (start, end, dry)
        assert r["season_rain"] == pytest.approx(rain)
        assert r["onset_day"] == start.timetuple().tm_yday and r["season_days"] == (end - start).days + 1


def test_rainy_season_ties_unknown_rain_and_scale(spark):
    first = dt.date(2001, 1, 1)
    pairs = {20: 5.3, 21: None, 22: 5.3, 120: 5.3, 121: None, 122: 5.3}
    rain = pairs | dict.fromkeys((190, 235, 280, 325, 364), 5.0)  # too far apart to join
    days = [(first + i * DAY, rain.get(i, 0.0), 1.0) for i in range(365)]
    got = hazards.rainy_seasons(_daily(spark, days)).collect()
    assert [(r["start_date"], r["season_days"], r["dry_spell_days"]) for r in got] == [(first + 20 * DAY, 3, 0)]
    doubled = [(d, r and 2 * r, t) for d, r, t in days]
    assert hazards.rainy_seasons(_daily(spark, doubled)).collect()[0]["start_date"] == first + 20 * DAY
    same = [(d, 2.0, t) for d, _, t in days]
    assert hazards.rainy_seasons(_daily(spark, same)).count() == 0
    assert hazards.rainy_seasons(_daily(spark, days[:200])).count() == 0  # too few months


def _spi(value, baseline):
    wet = [v for v in baseline if v > 0]
    if value is None or len(set(wet)) < 2:
        return None
    m = mean(wet)
    a = math.log(m) - mean(map(math.log, wet))
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    x, share = value * shape / m, 0.0
    if x > 0:  # integrate the density by the series, far beyond the terms that count
        term = total = 1.0
        for k in range(1, 4000):
            term *= x / (shape + k)
            total += term
        share = min(1.0, math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) * total)
    q = 1 - len(wet) / len(baseline)
    h = q + (1 - q) * share
    return 3.0 if h >= 1 else -3.0 if h <= 0 else max(-3.0, min(3.0, NormalDist().inv_cdf(h)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drought_index_matches_plain_python(spark, scale):
    daily = weather.cleaned_daily(spark, tables(scale), ("precipitation",), ())
    got = {(r["zone"], r["city"], r["year"] * 12 + r["month"]): r for r in hazards.drought_index(daily).collect()}
    expected = {}
    for station, days in _stations(daily.collect(), "precipitation").items():
        months = defaultdict(list)
        for d, r in days:
            months[d.year * 12 + d.month].append(r)
        means = {}
        for m in months:
            if m - 1 in months and m - 2 in months:
                known = [r for k in (m - 2, m - 1, m) for r in months[k] if r is not None]
                means[m] = mean(known) if known else None
        spi = {}
        for m, v in means.items():
            years = [w for k, w in means.items() if k % 12 == m % 12 and 1991 <= (k - 1) // 12 <= 2020 and w is not None]
            spi[m] = _spi(v, years)
        for m in means:
            low, k = spi[m], m
            while spi.get(k - 1) is not None and spi[k - 1] < 0:
                k -= 1
            run = []
            while spi.get(k) is not None and spi[k] < 0:
                run.append(spi[k])
                k += 1
            drought = None if low is None else low < 0 and min(run) <= -1
            expected[(*station, m)] = means[m], low, drought
    assert got.keys() == expected.keys() and got
    for key, (rain, spi, drought) in expected.items():
        assert got[key]["rain_3m"] == pytest.approx(rain)
        assert got[key]["spi"] == (None if spi is None else pytest.approx(spi, abs=1e-7))
        assert got[key]["drought"] == drought


def _circle(d):
    return dt.date(2001, d.month, min(d.day, 28) if d.month == 2 else d.day).timetuple().tm_yday


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heat_waves_match_plain_python(spark, scale):
    daily = weather.cleaned_daily(spark, tables(scale), ("temperature_max",), ())
    expected = {}
    for station, days in _stations(daily.collect(), "temperature_max").items():
        near = defaultdict(list)
        for d, t in days:
            if t is not None and 1991 <= d.year <= 2020:
                for off in range(-2, 3):
                    near[(_circle(d) - 1 + off) % 365 + 1].append(t)
        limit = {}
        for c, values in near.items():
            values.sort()
            at = 0.9 * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            limit[c] = round(low + (high - low) * (at - math.floor(at)), 9)
        hot = {d: t - limit[_circle(d)] for d, t in days if t is not None and _circle(d) in limit and t > limit[_circle(d)]}
        for d in hot:
            if d - DAY not in hot:
                end = d
                while end + DAY in hot:
                    end += DAY
                length = (end - d).days + 1
                if length >= 6:
                    expected[(*station, d)] = end, length, sum(hot[d + i * DAY] for i in range(length))
    got = hazards.heat_waves(daily).collect()
    assert {(r["zone"], r["city"], r["start_date"]) for r in got} == expected.keys() and expected
    for r in got:
        end, days, excess = expected[r["zone"], r["city"], r["start_date"]]
        assert (r["end_date"], r["days"]) == (end, days) and r["excess"] == pytest.approx(excess)


def test_heat_wave_crosses_new_year_and_ends_at_absent_days(spark):
    hot = {dt.date(2022, 12, 29) + i * DAY for i in range(7)} | {dt.date(2022, 6, 1) + i * DAY for i in range(11)}
    first = dt.date(2020, 1, 1)
    days = [(first + i * DAY, 0.0, 40.5 if first + i * DAY in hot else 30.0) for i in range(1200)]
    days = [x for x in days if x[0] != dt.date(2022, 6, 6)]
    got = hazards.heat_waves(_daily(spark, days)).collect()
    assert [(r["start_date"], r["days"], r["peak_temperature"], r["excess"]) for r in got] == [(dt.date(2022, 12, 29), 7, 40.5, 73.5)]
    late = [x for x in days if x[0].year > 2020]
    assert hazards.heat_waves(_daily(spark, late)).count() == 0  # no baseline, no threshold


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_heat_thresholds_equal_percentiles_of_the_days_in_reach(spark):
    first = dt.date(2019, 12, 25)
    warm = [30.0, None, 31.5, 31.5, float("inf"), -0.5, 28.25]
    days = [(first + i * DAY, 0.0, warm[i * i % 7]) for i in range(0, 120, 3)]
    days += days[:5]  # made-up rows that come twice
    alone = _daily(spark, [(dt.date(2000, 2, 29), 0.0, 33.0)], city="B")
    unknown = _daily(spark, [(dt.date(2000, 7, 1), 0.0, None), (dt.date(2022, 7, 1), 0.0, 20.0)], city="C")
    daily = _daily(spark, days).union(alone).union(unknown)
    thresholds = hazards.heat_thresholds(daily)
    got = {(r["city"], d): t for r in thresholds.collect() for d, t in r["thresholds"].items()}
    near = [((c, (_circle(d) - 1 + off) % 365 + 1), t) for c, d, t in
            [("A", d, t) for d, _, t in days] + [("B", dt.date(2000, 2, 29), 33.0)] for off in range(-2, 3) if t is not None and d.year <= 2020]
    expected = spark.createDataFrame([(*k, t) for k, t in near], "city string, day int, t double").groupBy("city", "day")
    assert got == {(r[0], r[1]): r[2] for r in expected.agg(F.round(F.percentile("t", 0.9), 9)).collect()}
    plan = _plan(thresholds)
    spread = next(i for i, line in enumerate(plan) if "Generate" in line)
    assert any("Aggregate" in line for line in plan[spread:])  # days are gathered before they are handed on


def test_rainy_seasons_take_few_windows(spark):
    plan = _plan(hazards.rainy_seasons(_daily(spark, [(dt.date(2001, 1, 1), 0.0, 1.0)])))
    assert sum("Window [" in line for line in plan) == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_harvest_review_matches_its_parts(spark, scale):
    folder = tables(scale)
    got = datasets.harvest_season_review(spark, folder).collect()
    seasons = weather.rainy_seasons(spark, folder).collect()
    dry, hot = defaultdict(int), defaultdict(int)
    for r in weather.drought_index(spark, folder).where("drought").collect():
        dry[r["zone"], r["city"], r["year"]] += 1
    for r in weather.heat_waves(spark, folder).collect():
        hot[r["zone"], r["city"], r["start_date"].year] += r["days"]
    zones, harvests = defaultdict(list), defaultdict(dict)
    for r in seasons:
        zones[r["zone"].lower(), r["year"]].append(r)
    for r in datasets.ingest_crop_yields(spark, folder).where("zone != 'national'").collect():
        harvests[r["zone"], r["crop"]][r["year"]] = r["yield_kg_per_ha"]
    expected = {(z, c, y) for (z, c), h in harvests.items() if len(h) >= 5 for y in h if (z, y) in zones}
    assert {(r["zone"], r["crop"], r["year"]) for r in got} == expected and got
    for r in got:
        h, here = harvests[r["zone"], r["crop"]], zones[r["zone"], r["year"]]
        my, mh = mean(h), mean(h.values())
        slope = sum((y - my) * (v - mh) for y, v in h.items()) / sum((y - my) ** 2 for y in h)
        line = mh + slope * (r["year"] - my)
        assert r["expected_yield"] == pytest.approx(line) and r["stations"] == len(here)
        assert r["yield_departure"] == pytest.approx(100 * (h[r["year"]] - line) / line)
        assert r["onset_day"] == pytest.approx(mean(s["onset_day"] for s in here))
        assert r["drought_months"] == pytest.approx(mean(dry[s["zone"], s["city"], s["year"]] for s in here))
        assert r["heat_wave_days"] == pytest.approx(mean(hot[s["zone"], s["city"], s["year"]] for s in here))


def test_distribution_functions(spark):
    rows = [(p, a, a * x) for p in (0.0005, 0.02, 0.075, 0.4, 0.5, 0.93, 0.999) for a in (1.0, 4.0, 40.0, 900.0) for x in (0.2, 0.9, 1.0, 1.2, 4.0)]
    df = spark.createDataFrame([*rows, (None, None, None), (0.5, 3.0, -1.0)], "p double, a double, x double")
    out = df.select("*", normal_quantile(F.col("p")).alias("z"), ln_gamma(F.col("a")).alias("g"), gamma_share_below(F.col("x"), F.col("a")).alias("s"))
    for r in out.collect():
        if r["p"] is None:
            assert r["z"] is None and r["s"] is None
            continue
        assert r["z"] == pytest.approx(NormalDist().inv_cdf(r["p"]), abs=1e-12)
        assert r["g"] == pytest.approx(math.lgamma(r["a"]), abs=1e-9)
        # For whole shapes the share is that of at least `a` events in a Poisson count of mean x.
        fewer = sum(math.exp(k * math.log(r["x"]) - r["x"] - math.lgamma(k + 1)) for k in range(int(r["a"]))) if r["x"] > 0 else 1.0
        assert r["s"] == pytest.approx(1 - fewer, abs=1e-9)


def test_gamma_series_is_summed_once(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (1.0, None), (0.0, 2.0), (1e4, 2.0)], "x double, a double")
    out = df.select(gamma_share_below(F.col("x"), F.col("a")).alias("s"))
    assert [r["s"] for r in out.collect()] == [pytest.approx(1 - 2 * math.exp(-1)), None, None, 0.0, 1.0]
    assert "".join(_plan(out)).count("[1.0,1.0]") == 1  # what the sum of the series starts from
