"""Operators on small hand-built rows: boundaries, degenerate series and the documented edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonalyst.functions.stats import normal_two_sided_p, student_t_two_sided_p
from zonalyst.operators import anomalies, clean, extremes, features, reports, rollup, scoring, trends
from zonalyst.schemas import MEASURES, WEATHER_DAILY
from zonalyst.sources import co2, indicators


def daily_rows(spark, rows):
    """Daily weather rows from dicts; unspecified measures are null."""
    base = {f.name: None for f in WEATHER_DAILY.fields}
    full = []
    for i, r in enumerate(rows):
        row = dict(base, zone="Z", city="C", latitude=1.0, longitude=2.0, seq=i, ingested_at=dt.datetime(2024, 1, 1))
        row.update(r)
        full.append(tuple(row[f.name] for f in WEATHER_DAILY.fields))
    return spark.createDataFrame(full, WEATHER_DAILY)


def days(start: dt.date, n: int):
    return [start + dt.timedelta(days=i) for i in range(n)]


# Cleaning ---------------------------------------------------------------------


def test_interpolation_by_position(spark):
    values = [None, 10.0, None, None, 16.0, None]
    df = daily_rows(spark, [{"date": d, "temperature": v} for d, v in zip(days(dt.date(2000, 1, 1), 6), values)])
    out = clean.interpolate_gaps(df, ["temperature"]).orderBy("date").select("temperature").collect()
    assert [r[0] for r in out] == [None, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_interpolation_nearest_copy_wins(spark):
    # An exact repeat after a gap: the gap interpolates toward the nearer copy.
    d = days(dt.date(2000, 1, 1), 3)
    df = daily_rows(
        spark,
        [
            {"date": d[0], "temperature": 10.0, "seq": 1},
            {"date": d[1], "temperature": None, "seq": 2},
            {"date": d[2], "temperature": 20.0, "seq": 3},
            {"date": d[2], "temperature": 20.0, "seq": 3},
        ],
    )
    out = clean.interpolate_gaps(df, ["temperature"]).filter(F.col("date") == d[1]).collect()
    assert out[0]["temperature"] == 15.0


def test_interpolation_keeps_plain_numbers_of_known_rows(spark):
    df = daily_rows(spark, [{"date": dt.date(2000, 1, 1), "temperature": 1.0}])
    for out in (clean.interpolate_gaps(df), clean.means_after_interpolation(df)):
        assert "struct(" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_fill_with_mean_after_interpolation(spark):
    values = [None, 10.0, None, None, 16.0, None]
    df = daily_rows(spark, [{"date": d, "temperature": v} for d, v in zip(days(dt.date(2000, 1, 1), 6), values)])
    out = clean.clean_daily(df).orderBy("date").select("temperature").collect()
    assert out[0][0] == pytest.approx((10 + 12 + 14 + 16 + 16) / 5)


def test_sentinel_and_nan_become_null_other_negatives_stay(spark):
    df = daily_rows(
        spark,
        [
            {"date": dt.date(2000, 1, 1), "temperature": -999.0, "precipitation": float("nan"), "latitude": -999.0},
            {"date": dt.date(2000, 1, 2), "temperature": -5.0, "precipitation": -999.01},
        ],
    )
    out = clean.nullify_sentinel(df).orderBy("date").collect()
    assert out[0]["temperature"] is None and out[0]["precipitation"] is None and out[0]["latitude"] is None
    assert out[1]["temperature"] == -5.0 and out[1]["precipitation"] == -999.01


def test_dedupe_keeps_smallest_seq_and_latest_keeps_largest(spark):
    d = dt.date(2000, 1, 1)
    df = daily_rows(spark, [{"date": d, "temperature": 1.0, "seq": 2}, {"date": d, "temperature": 2.0, "seq": 1}])
    assert clean.first_per_key(df).collect()[0]["seq"] == 1
    assert clean.latest_per_key(df).collect()[0]["seq"] == 2


def test_clean_daily_requires_columns(spark):
    from zonalyst.schemas import MissingColumnsError

    df = spark.createDataFrame([("Z", 1)], "zone string, seq long")
    with pytest.raises(MissingColumnsError):
        clean.clean_daily(df)


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "month int")
    out = {r["month"]: r["season"] for r in clean.add_season(df).collect()}
    assert out[12] == out[1] == out[2] == "Dry Season (Dec-Feb)"
    assert out[3] == out[5] == "Early Rainy Season (Mar-May)"
    assert out[6] == out[9] == "Peak Rainy Season (Jun-Sep)"
    assert out[10] == out[11] == "Late Rainy Season (Oct-Nov)"


def test_quarantine_rules_in_order(spark):
    d = dt.date(2000, 1, 1)
    df = daily_rows(
        spark,
        [
            {"date": d, "temperature": float("nan"), "temperature_max": 1.0, "temperature_min": 5.0, "seq": 1},
            {"date": d, "temperature_max": 1.0, "temperature_min": 5.0, "precipitation": -1.0, "seq": 2},
            {"date": d, "precipitation": -1.0, "temperature": 70.0, "seq": 3},
            {"date": d, "temperature": 70.0, "seq": 4},
            {"date": d, "temperature": -999.0, "temperature_max": -999.0, "temperature_min": 5.0, "precipitation": -999.0, "seq": 5},
        ],
    )
    passing, failing = clean.split_quarantine(df)
    rules = {r["seq"]: r["rule"] for r in failing.collect()}
    assert rules == {1: "nan_value", 2: "temperature_order", 3: "negative_rain", 4: "out_of_range"}
    assert [r["seq"] for r in passing.collect()] == [5]


# Roll-ups ---------------------------------------------------------------------


def test_monthly_zone_climate_fills_empty_months(spark):
    df = daily_rows(
        spark,
        [
            {"date": dt.date(2000, 1, 10), "temperature": 20.0, "precipitation": 1.0},
            {"date": dt.date(2000, 3, 10), "temperature": 22.0, "precipitation": 2.0},
        ],
    )
    out = {r["month"]: r for r in rollup.monthly_zone_climate(df).collect()}
    assert len(out) == 3
    feb = out[dt.date(2000, 2, 1)]
    assert feb["temperature_mean"] is None and feb["precipitation_total"] == 0.0


def test_annual_zone_features_single_month_has_zero_spread(spark):
    monthly = spark.createDataFrame(
        [("Z", dt.date(2000, 1, 1), 20.0, 25.0, 15.0, 30.0)],
        "zone string, month date, temperature_mean double, temperature_max double, temperature_min double, precipitation_total double",
    )
    row = rollup.annual_zone_features(monthly).collect()[0]
    assert row["rainfall_std_mm"] == 0.0 and row["annual_rainfall_mm"] == 30.0


def test_monthly_rain_sums_to_annual(spark):
    rows = [{"date": d, "temperature": 20.0, "precipitation": float(i % 3)} for i, d in enumerate(days(dt.date(2000, 1, 1), 366))]
    df = clean.clean_daily(daily_rows(spark, rows))
    monthly = rollup.monthly_stats(df)
    annual = rollup.annual_stats(monthly).collect()[0]
    assert annual["precipitation_sum_total"] == pytest.approx(sum(i % 3 for i in range(366)))


# Trends -----------------------------------------------------------------------


def _series(spark, zone, values, start=2000):
    return spark.createDataFrame(
        [(zone, start + i, float(v) if v is not None else None, float(v) if v is not None else None, 1) for i, v in enumerate(values)],
        "zone string, year int, temperature double, precipitation double, cities long",
    )


def _annual_rows(spark, zone, n):
    return spark.createDataFrame([(zone, "C", 2000 + i) for i in range(n)], "zone string, city string, year int")


def test_linear_trend_known_values(spark):
    out = trends.linear_trends(_annual_rows(spark, "Z", 5), _series(spark, "Z", [1, 3, 2, 5, 4])).collect()[0]
    assert out["temp_slope"] == pytest.approx(0.8)
    assert out["temp_intercept"] == pytest.approx(-1598.6)
    assert out["temp_r_squared"] == pytest.approx(0.64)
    assert out["temp_std_error"] == pytest.approx(0.346410, abs=1e-6)
    assert out["temp_p_value"] == pytest.approx(0.104088, abs=1e-6)
    assert out["temp_significant"] is False and out["temp_direction"] == "No significant trend"
    assert out["n_years"] == 5 and out["start_year"] == 2000 and out["end_year"] == 2004


def test_linear_trend_constant_and_perfect_series(spark):
    const = trends.linear_trends(_annual_rows(spark, "Z", 5), _series(spark, "Z", [3, 3, 3, 3, 3])).collect()[0]
    assert (const["temp_slope"], const["temp_r_squared"], const["temp_p_value"]) == (0.0, 0.0, 1.0)
    assert const["temp_direction"] == "No significant trend"
    perfect = trends.linear_trends(_annual_rows(spark, "Z", 5), _series(spark, "Z", [1, 2, 3, 4, 5])).collect()[0]
    assert perfect["temp_std_error"] == 0.0 and perfect["temp_p_value"] == 0.0
    assert perfect["temp_direction"] == "Strong warming"


def test_linear_trend_guard_counts_station_years(spark):
    out = trends.linear_trends(_annual_rows(spark, "Z", 4), _series(spark, "Z", [1, 2, 3, 4]))
    assert out.count() == 0


def test_trend_class_boundaries(spark):
    from zonalyst.functions.classify import rain_trend_class, temperature_trend_class

    df = spark.createDataFrame([(0.5,), (0.2,), (0.0,), (-0.5,), (-0.2,)], "v double")
    got = [r[0] for r in df.select(temperature_trend_class(F.col("v"), F.lit(True))).collect()]
    assert got == ["Moderate warming", "Slight warming", "Slight cooling", "Moderate cooling", "Slight cooling"]
    rain = spark.createDataFrame([(50.0,), (20.0,), (-50.0,), (-20.0,)], "v double")
    got = [r[0] for r in rain.select(rain_trend_class(F.col("v"), F.lit(True))).collect()]
    assert got == ["Moderate wetting", "Slight wetting", "Moderate drying", "Slight drying"]


def test_recent_means_span_eleven_years(spark):
    yearly = _series(spark, "Z", list(range(21)))
    row = trends.recent_means(yearly).collect()[0]
    assert row["last_year"] == 2020 and row["recent_temp"] == pytest.approx(sum(range(10, 21)) / 11)


def test_mann_kendall_known_values_and_reversal(spark):
    out = trends.mann_kendall(_annual_rows(spark, "Z", 5), _series(spark, "Z", [1, 3, 2, 5, 4]), min_rows=5).collect()[0]
    assert out["temp_z_score"] == pytest.approx(1.224745, abs=1e-6)
    assert out["temp_p_value"] == pytest.approx(0.220671, abs=1e-6)
    assert out["temp_trend"] == "increasing" and out["temp_significant"] is False
    rev = trends.mann_kendall(_annual_rows(spark, "Z", 5), _series(spark, "Z", [4, 5, 2, 3, 1]), min_rows=5).collect()[0]
    assert rev["temp_z_score"] == pytest.approx(-1.224745, abs=1e-6) and rev["temp_trend"] == "decreasing"


def test_p_value_series_against_closed_forms(spark):
    ts = [0.0, 0.5, 1.0, 2.0, 3.5, 9.0]
    df = spark.createDataFrame([(t,) for t in ts], "t double")
    one = [r[0] for r in df.select(student_t_two_sided_p(F.col("t"), F.lit(1))).collect()]
    two = [r[0] for r in df.select(student_t_two_sided_p(F.col("t"), F.lit(2))).collect()]
    norm = [r[0] for r in df.select(normal_two_sided_p(F.col("t"))).collect()]
    for t, a, b, c in zip(ts, one, two, norm):
        assert a == pytest.approx(1 - 2 / math.pi * math.atan(t), abs=1e-12)
        assert b == pytest.approx(1 - t / math.sqrt(2 + t * t), abs=1e-12)
        assert c == pytest.approx(math.erfc(t / math.sqrt(2)), abs=1e-12)


# Anomalies and scores ------------------------------------------------------------


def test_anomaly_boundary_minus_thirty_percent(spark):
    annual = spark.createDataFrame(
        [("Z", "C", 1995, 20.0, 100.0), ("Z", "C", 1996, 20.0, 100.0), ("Z", "C", 2021, 20.0, 70.0)],
        "zone string, city string, year int, temperature_mean_mean double, precipitation_sum_total double",
    )
    rows = anomalies.baseline_anomalies(annual)
    late = rows.filter(F.col("year") == 2021).collect()[0]
    assert late["rain_anomaly_percent"] == pytest.approx(-30.0) and late["rain_anomaly_class"] == "Extreme Dry"
    summary = anomalies.anomaly_summary(rows).collect()[0]
    assert summary["extreme_dry_frequency"] == 0


def test_zone_without_baseline_is_left_out(spark):
    annual = spark.createDataFrame(
        [("Z", "C", 2021, 20.0, 100.0)],
        "zone string, city string, year int, temperature_mean_mean double, precipitation_sum_total double",
    )
    assert anomalies.baseline_anomalies(annual).count() == 0


def _scores(spark, rows):
    return spark.createDataFrame(
        rows,
        "zone string, temp_trend_per_decade double, rain_trend_per_decade double, temp_std_error double",
    )


def test_vulnerability_score_example(spark):
    t = _scores(spark, [("Z", 0.5, -50.0, 0.05)])
    s = spark.createDataFrame([("Z", 5, 20)], "zone string, extreme_heat_frequency long, extreme_dry_frequency long")
    row = scoring.vulnerability_scores(t, s).collect()[0]
    assert (row["temp_trend"], row["rain_trend"], row["heat_freq"], row["dry_freq"]) == (0.5, 0.5, 0.5, 1.0)
    assert row["temp_var"] == pytest.approx(0.1)
    assert row["vulnerability_score"] == 56.0 and row["vulnerability_class"] == "High"


def test_missing_indicator_counts_as_absent(spark):
    t = _scores(spark, [("Z", 2.0, None, None)])
    s = spark.createDataFrame([("Z", 0, 0)], "zone string, extreme_heat_frequency long, extreme_dry_frequency long")
    row = scoring.vulnerability_scores(t, s).collect()[0]
    assert row["rain_trend"] is None and row["vulnerability_score"] == pytest.approx(100 * 0.3 / 0.7, abs=0.05)


def test_rank_and_extreme_zones_break_ties_by_name(spark):
    scores = spark.createDataFrame(
        [("B", 50.0, "High"), ("A", 50.0, "High"), ("C", 10.0, "Low"), ("D", None, None)],
        "zone string, vulnerability_score double, vulnerability_class string",
    )
    ranks = [(r["rank"], r["zone"]) for r in scoring.rank_zones(scores).orderBy("rank").collect()]
    assert ranks == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]
    ext = scoring.extreme_zones(scores).collect()[0]
    assert (ext["most_vulnerable_zone"], ext["least_vulnerable_zone"]) == ("A", "C")


def test_extreme_zones_of_nothing_is_one_null_row(spark):
    empty = spark.createDataFrame([], "zone string, vulnerability_score double, vulnerability_class string")
    rows = scoring.extreme_zones(empty).collect()
    assert len(rows) == 1 and rows[0]["most_vulnerable_zone"] is None


def test_zone_comparison_formats(spark):
    t = spark.createDataFrame([("Upper_Basin", 0.1234, 12.34), ("Lower_Basin", -0.05, -4.0)], "zone string, temp_trend_per_decade double, rain_trend_per_decade double")
    s = spark.createDataFrame([("Upper_Basin", 56.04, "High"), ("Lower_Basin", 5.0, "Low")], "zone string, vulnerability_score double, vulnerability_class string")
    out = {r["zone"]: r for r in reports.zone_comparison(t, s).collect()}
    assert out["Upper_Basin"]["display_name"] == "Upper Basin"
    assert (out["Upper_Basin"]["temp_trend"], out["Upper_Basin"]["rain_trend"], out["Upper_Basin"]["score"]) == ("0.123", "+12.3", "56.0")
    assert (out["Lower_Basin"]["temp_trend"], out["Lower_Basin"]["rain_trend"]) == ("-0.050", "-4.0")


# Extreme indices ----------------------------------------------------------------


def _year_rows(spark, rain=None, tmax=None, n=None):
    n = n or len(rain or tmax)
    ds = [dt.date(2000, 1, 1) + dt.timedelta(days=int(i * 365 / max(n, 1))) for i in range(n)]
    rows = []
    for i, d in enumerate(ds):
        rows.append(
            ("Z", "C", d, 2000, d.month, None if tmax is None else tmax[i], 0.0, None if rain is None else rain[i])
        )
    return spark.createDataFrame(
        rows,
        "zone string, city string, date date, year int, month int, temperature_max double, temperature_min double, precipitation double",
    )


def test_warm_day_share_threshold(spark):
    df = _year_rows(spark, tmax=[float(v) for v in range(1, 11)], rain=[0.0] * 10)
    out = extremes.warm_day_share(extremes.extreme_indices(df)).collect()[0]
    assert out["threshold"] == pytest.approx(9.1) and out["tx90p"] == pytest.approx(10.0)


def test_dry_and_wet_runs(spark):
    rain = [0, 0.9, 1, 5, None, 2, 0, 0, 0, 0.5, 3, 0.2]
    out = extremes.extreme_indices(_year_rows(spark, rain=[None if r is None else float(r) for r in rain])).collect()[0]
    assert out["cdd"] == 4 and out["cwd"] == 2


def test_rx5day_needs_five_known_rows(spark):
    full = extremes.extreme_indices(_year_rows(spark, rain=[1.0, 2.0, 3.0, 4.0, 5.0, 6.0] + [0.0] * 6)).collect()[0]
    assert full["rx5day"] == 20.0 and full["rx1day"] == 6.0
    gaps = [1.0, 2.0, None, 4.0, 5.0, 6.0, None, 1.0, 1.0, 1.0, None, 1.0]
    short = extremes.extreme_indices(_year_rows(spark, rain=gaps)).collect()[0]
    assert short["rx5day"] is None


def test_few_months_leave_the_year_out(spark):
    df = _year_rows(spark, rain=[1.0] * 9, n=9)
    df = df.withColumn("month", F.lit(1))
    assert extremes.extreme_indices(df).count() == 0


# Training data -------------------------------------------------------------------


def _months(spark, n, zone="Z"):
    rows = [(zone, dt.date(2000 + i // 12, i % 12 + 1, 1), float(i), float(i) * 2) for i in range(n)]
    return spark.createDataFrame(rows, "zone string, month date, temperature_mean double, precipitation_total double")


def test_training_sequences_count_and_content(spark):
    samples = features.training_sequences(_months(spark, 14).unionByName(_months(spark, 12, "Y"))).orderBy("target_month").collect()
    assert len(samples) == 2 and all(s["zone"] == "Z" for s in samples)
    first = samples[0]
    assert first["target"] == 12.0 and first["features"][0] == [0.0, 0.0] and first["features"][11] == [11.0, 22.0]


def test_co2_strict_parse_keeps_only_valid_line(spark):
    lines = spark.createDataFrame(
        [(1, "# comment"), (2, "   "), (3, "1995 1 1995.04"), (4, "1995 2 1995.12 -3.0 1 1"), (5, "\t1995\t3  1995.2  360.5  361 20 0.3 0.1  ")],
        "line_no long, line string",
    )
    rows = co2.ingest_co2_valid(lines).collect()
    assert [(r["line_no"], r["year"], r["month"], r["co2"], r["date"]) for r in rows] == [(5, 1995, 3, 360.5, dt.date(1995, 3, 1))]


def test_indicator_values_are_averaged(spark):
    body = '[{"page":1},[{"indicator":{"id":"FS.FOODPRICE.IX"},"date":"2015","value":2},{"indicator":{"id":"FS.FOODPRICE.IX"},"date":"2015","value":4}]]'
    payloads = spark.createDataFrame(
        [(1, "FS.FOODPRICE.IX", dt.datetime(2024, 1, 1), 200, body), (2, "X", dt.datetime(2024, 1, 1), 200, '[{"message":"bad"}]')],
        "request_id long, code string, fetched_at timestamp, status int, body string",
    )
    row = indicators.ingest_food_indicators(payloads).collect()[0]
    assert row["year"] == 2015 and row["food_price_index"] == 3.0 and row["cereal_yield_kg"] is None


def test_results_do_not_depend_on_partitioning(spark):
    rows = [{"date": d, "temperature": 20.0 + (i % 7), "precipitation": float(i % 4)} for i, d in enumerate(days(dt.date(2000, 1, 1), 400))]
    df = daily_rows(spark, rows)
    a = rollup.monthly_stats(clean.clean_daily(df)).orderBy("year", "month").collect()
    b = rollup.monthly_stats(clean.clean_daily(df.repartition(7))).orderBy("year", "month").collect()
    assert a == b


def test_no_python_in_cleaning_plan(spark):
    df = daily_rows(spark, [{"date": dt.date(2000, 1, 1), "temperature": 1.0}])
    plan = rollup.monthly_stats(clean.clean_daily(df))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_measures_tuple_is_canonical():
    assert MEASURES[0] == "temperature" and len(MEASURES) == 7
    assert isinstance(WEATHER_DAILY, T.StructType)


def test_rows_of_stations_are_dealt_over_more_tasks_as_they_grow(spark):
    df = daily_rows(spark, [{"city": f"C{i}", "date": dt.date(2020, 1, 1), "temperature": 1.0} for i in range(50)])
    cores = spark.sparkContext.defaultParallelism
    assert clean.spread_stations(df, 50) is df
    for times in (4, 8):
        spread = clean.spread_stations(df, times * cores * clean.STATION_ROWS)
        assert spread.rdd.getNumPartitions() == times * cores
        plan = clean.interpolate_gaps(spread)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_roll_ups_need_only_temperature_and_rain(spark):
    rows = [{"date": d, "temperature": 20.0 + i % 7, "precipitation": float(i % 4), "wind_speed": 1.0} for i, d in enumerate(days(dt.date(2000, 1, 1), 400))]
    df = daily_rows(spark, rows)
    whole = rollup.annual_stats(rollup.monthly_stats(clean.clean_daily(df)))
    few = rollup.annual_stats(rollup.monthly_stats(clean.clean_daily(df, ("temperature", "precipitation"), coordinates=())))
    assert "wind_speed_mean" in whole.columns and "wind_speed_mean" not in few.columns
    assert few.orderBy("year").collect() == whole.select(*few.columns).orderBy("year").collect()
