"""Trend tests and scores against plain NumPy computations over the same yearly series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import duckdb_result
from conftest import tables
from zonalyst.plans import analysis
from zonalyst.plans.sql import reference_sql


def _t_two_sided(t: float, dof: int) -> float:
    """Two-sided Student-t tail by numeric integration of the density (x = |t| + tan θ)."""
    theta = np.linspace(0.0, math.pi / 2, 400_001)[:-1]
    x = abs(t) + np.tan(theta)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    density = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof)) / np.cos(theta) ** 2
    return float(2 * np.trapezoid(density, theta))


def _ols(years, values):
    pts = [(y, v) for y, v in zip(years, values) if v is not None and not math.isnan(v)]
    n = len(pts)
    x = np.array([p[0] for p in pts], float)
    y = np.array([p[1] for p in pts], float)
    sxx = ((x - x.mean()) ** 2).sum()
    syy = ((y - y.mean()) ** 2).sum()
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    slope = sxy / sxx
    intercept = y.mean() - slope * x.mean()
    r2 = 0.0 if syy == 0 else sxy * sxy / (sxx * syy)
    se = math.sqrt(max(syy - sxy * sxy / sxx, 0.0) / (n - 2) / sxx)
    if syy == 0:
        p = 1.0
    elif se == 0:
        p = 0.0
    else:
        p = _t_two_sided(slope / se, n - 2)
    return slope, intercept, r2, se, p


def _yearly(folder):
    rows = duckdb_result(folder, reference_sql("zone_yearly"))
    counts = duckdb_result(folder, "SELECT zone, count(*) AS n FROM (" + reference_sql("annual_stats") + ") GROUP BY zone")
    return rows.sort_values(["zone", "year"]), dict(zip(counts.zone, counts.n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linear_trends_match_numpy(spark, scale):
    folder = tables(scale)
    yearly, station_years = _yearly(folder)
    got = {r["zone"]: r for r in analysis.linear_trends(spark, folder).collect()}
    want_zones = {z for z, n in station_years.items() if n >= 5}
    assert set(got) == want_zones
    for zone in want_zones:
        series = yearly[yearly.zone == zone]
        row = got[zone]
        assert row["n_years"] == len(series)
        for short, col in (("temp", "temperature"), ("rain", "precipitation")):
            slope, intercept, r2, se, p = _ols(list(series.year), list(series[col]))
            assert row[f"{short}_slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
            assert row[f"{short}_intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
            assert row[f"{short}_r_squared"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
            assert row[f"{short}_std_error"] == pytest.approx(se, rel=1e-6, abs=1e-9)
            assert row[f"{short}_p_value"] == pytest.approx(p, rel=1e-5, abs=1e-7)
            assert row[f"{short}_significant"] == (p < 0.05)
        end = series.year.max()
        recent = series[series.year >= end - 10]
        assert row["recent_temp"] == pytest.approx(recent.temperature.mean(), rel=1e-9)
        assert row["recent_rain"] == pytest.approx(recent.precipitation.mean(), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mann_kendall_matches_pairwise_count(spark, scale):
    folder = tables(scale)
    yearly, station_years = _yearly(folder)
    got = {r["zone"]: r for r in analysis.mann_kendall(spark, folder).collect()}
    want_zones = {z for z, n in station_years.items() if n >= 10}
    assert set(got) == want_zones
    for zone in want_zones:
        series = yearly[yearly.zone == zone]
        for short, col in (("temp", "temperature"), ("rain", "precipitation")):
            x = [v for v in series[col] if v is not None and not math.isnan(v)]
            n = len(x)
            s = sum(np.sign(x[j] - x[i]) for i in range(n) for j in range(i + 1, n))
            var = n * (n - 1) * (2 * n + 5) / 18
            z = (s - np.sign(s)) / math.sqrt(var)
            p = math.erfc(abs(z) / math.sqrt(2))
            row = got[zone]
            assert row[f"{short}_z_score"] == pytest.approx(z, rel=1e-9, abs=1e-12)
            assert row[f"{short}_p_value"] == pytest.approx(p, rel=1e-7, abs=1e-12)
            assert row[f"{short}_trend"] == ("increasing" if s > 0 else "decreasing" if s < 0 else "no trend")
            assert row[f"{short}_significant"] == (p < 0.05)


def test_vulnerability_scores_follow_their_inputs(spark):
    folder = tables("sf0.01")
    trends = {r["zone"]: r for r in analysis.linear_trends(spark, folder).collect()}
    summary = {r["zone"]: r for r in analysis.anomaly_summary(spark, folder).collect()}
    scores = {r["zone"]: r for r in analysis.vulnerability_scores(spark, folder).collect()}
    assert set(scores) == set(trends) & set(summary)
    for zone, row in scores.items():
        t, a = trends[zone], summary[zone]
        parts = {
            "temp_trend": (None if t["temp_trend_per_decade"] is None else min(abs(t["temp_trend_per_decade"]) / 1.0, 1.0), 0.3),
            "rain_trend": (None if t["rain_trend_per_decade"] is None else min(abs(t["rain_trend_per_decade"]) / 100.0, 1.0), 0.2),
            "heat_freq": (None if a["extreme_heat_frequency"] is None else min(a["extreme_heat_frequency"] / 10.0, 1.0), 0.2),
            "dry_freq": (None if a["extreme_dry_frequency"] is None else min(a["extreme_dry_frequency"] / 10.0, 1.0), 0.2),
            "temp_var": (None if t["temp_std_error"] is None else min(t["temp_std_error"] / 0.5, 1.0), 0.1),
        }
        known = [(v, w) for v, w in parts.values() if v is not None]
        score = 100 * sum(v * w for v, w in known) / sum(w for _, w in known)
        for name, (v, _) in parts.items():
            assert row[name] == pytest.approx(v, rel=1e-9) if v is not None else row[name] is None
        assert row["vulnerability_score"] == pytest.approx(math.floor(score * 10 + 0.5) / 10, abs=1e-9)
        want_class = "Very High" if score >= 70 else "High" if score >= 50 else "Moderate" if score >= 30 else "Low"
        assert row["vulnerability_class"] == want_class
