"""Report texts and the written JSON documents, on hand-built trends and scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonalyst.operators import reports
from zonalyst.sources.tables import write_report

TRENDS = "zone string, temp_trend_per_decade double, temp_significant boolean, rain_trend_per_decade double, rain_significant boolean"


@pytest.fixture
def trends(spark):
    return spark.createDataFrame([("A", 0.25, True, -12.34, False), ("B", -0.0004, False, 3.05, True), ("C", -0.1, False, None, None)], TRENDS)


@pytest.fixture
def scores(spark):
    return spark.createDataFrame([("A", 61.5, "High"), ("B", 20.0, "Low")], "zone string, vulnerability_score double, vulnerability_class string")


@pytest.fixture
def advice(spark):
    return spark.createDataFrame([("A", "Plant trees\n– early"), ("a", "other case")], "zone string, advice string")


def test_insight_texts(trends, scores):
    got = {r.zone: r for r in reports.zone_insights(trends, scores).collect()}
    assert (got["A"].temperature_trend, got["A"].precipitation_trend) == ("0.250°C/decade", "-12.3 mm/decade")
    assert got["A"].temperature_significant and not got["A"].precipitation_significant
    assert got["B"].temperature_trend == "0.000°C/decade"  # what rounds to zero has no sign
    assert (got["C"].vulnerability_score, got["C"].vulnerability_class, got["C"].precipitation_trend) == (None, "N/A", None)


def test_analysis_report_and_its_document(trends, scores, advice, scratch_dir):
    rows = reports.analysis_report(trends, scores, advice)
    got = {r.zone: r for r in rows.collect()}
    assert got["A"].advice == "Plant trees\n– early" and got["B"].advice is None
    assert {(r.zones_analyzed, r.zones_warming, r.zones_drying, r.most_vulnerable_zone, r.least_vulnerable_zone) for r in got.values()} == {(3, 1, 1, "A", "B")}

    document = reports.analysis_report_document(rows, reports.key_findings(trends, scores), F.lit("2024-01-01"))
    write_report(document, f"{scratch_dir}/report")
    lines = [r.value for r in trends.sparkSession.read.text(f"{scratch_dir}/report").collect()]
    assert len(lines) == 1
    report = json.loads(lines[0])
    assert report["generated_at"] == "2024-01-01" and report["key_findings"]["zones_warming"] == 1
    assert report["recommendations"] == {"A": "Plant trees\n– early"}
    assert set(report["zone_insights"]) == {"A", "B", "C"} and report["zone_insights"]["C"]["vulnerability_class"] == "N/A"


def test_processing_report_document(spark, scratch_dir):
    columns = "zone string, cities long, records long, start_year int, end_year int, avg_temperature double, avg_precipitation double, temp_trend_per_decade double, rain_trend_per_decade double"
    stats = spark.createDataFrame([("A", 2, 24, 1990, 2001, 25.125, 100.0, 0.1235, -0.25), ("B", 1, 12, 1995, 2003, 20.0, 50.0, None, None)], columns)
    document = reports.processing_report_document(reports.processing_report(stats), F.lit("2024-01-01"))
    write_report(document, f"{scratch_dir}/report")
    report = json.loads(spark.read.text(f"{scratch_dir}/report").first().value)
    assert (report["zones_processed"], report["total_cities"], report["total_records"], report["time_period"]) == (2, 3, 36, "1990-2003")
    assert report["zone_summaries"]["A"] == {
        "cities": 2, "records": 24, "avg_temperature": 25.13, "avg_precipitation": 100.0, "temp_trend_per_decade": 0.124, "rain_trend_per_decade": -0.3
    }
