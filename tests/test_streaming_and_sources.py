"""Keyed merges, restartable streams, payload parsing and model accuracy.

Streams are checked against the batch result they must converge to, over
small arrival files the tests write themselves, including a stop and restart.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import tables
from zonalyst.operators import clean, models, rollup
from zonalyst.plans import datasets, weather
from zonalyst.schemas import WEATHER_DAILY, WEATHER_PAYLOADS
from zonalyst.sources import co2, crops, weather_payloads
from zonalyst.sources import tables as sources
from zonalyst.streaming import jobs
from zonalyst.streaming.keyed import compact_keyed, merge_keyed, read_keyed


def _same(a, b) -> bool:
    """Equal as multisets of rows (Spark compares NaN equal to NaN here)."""
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrival_slices(spark, folder, n=4, scale="sf0.001"):
    """Write the daily table as ``n`` files in arrival order; returns the file paths."""
    raw = spark.read.schema(WEATHER_DAILY).parquet(os.path.join(tables(scale), "weather_daily.parquet"))
    staged = os.path.join(folder, "staged")
    raw.repartitionByRange(n, "ingested_at").sortWithinPartitions("ingested_at").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.startswith("part-"))


def _land(files, landing, start):
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files, start=start):
        dst = os.path.join(landing, f"arrival-{i:04d}.parquet")
        shutil.copyfile(f, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))


def test_merge_in_any_batching_equals_latest(spark, scratch_dir):
    raw = weather.raw_daily(spark, tables("odd"))
    target = os.path.join(scratch_dir, "latest")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    for part in (halves[1], halves[0], halves[1]):
        merge_keyed(part, target, ("zone",))
    got = read_keyed(spark, target, WEATHER_DAILY, ("zone", "city", "date"), ("seq",)).select(*raw.columns)
    assert _same(got, clean.latest_per_key(raw))


def test_first_delivery_stream_restarts_without_loss_or_duplicates(spark, scratch_dir):
    files = _arrival_slices(spark, scratch_dir)
    landing, target, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "daily", "ckpt"))
    _land(files[:2], landing, 0)
    jobs.run_first_delivery(spark, jobs.read_arrivals(spark, landing, max_files_per_trigger=1), target, ckpt)
    _land(files[2:], landing, 2)
    jobs.run_first_delivery(spark, jobs.read_arrivals(spark, landing, max_files_per_trigger=1), target, ckpt)
    jobs.run_first_delivery(spark, jobs.read_arrivals(spark, landing, max_files_per_trigger=1), target, ckpt)
    got = jobs.read_first_deliveries(spark, target)
    assert _same(got, weather.dedupe_station_days(spark, tables("sf0.001")))


def test_monthly_stream_equals_batch_over_latest_rows(spark, scratch_dir):
    files = _arrival_slices(spark, scratch_dir)
    landing, target, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "monthly", "ckpt"))
    _land(files[:2], landing, 0)
    jobs.run_monthly_rollup(spark, jobs.read_arrivals(spark, landing, max_files_per_trigger=1), target, ckpt)
    _land(files[2:], landing, 2)
    jobs.run_monthly_rollup(spark, jobs.read_arrivals(spark, landing, max_files_per_trigger=1), target, ckpt)
    got = {(r[0], r[1], r[2], r[3]): r for r in jobs.read_monthly(spark, target).collect()}
    latest = clean.nullify_sentinel(clean.latest_per_key(weather.raw_daily(spark, tables("sf0.001"))))
    expected = latest.groupBy("zone", "city", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temperature").alias("temperature_mean"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("precipitation_sum"),
    )
    exp = {(r[0], r[1], r[2], r[3]): r for r in expected.collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g["days"] == e["days"]
        assert g["precipitation_sum"] == pytest.approx(e["precipitation_sum"])
        assert (g["temperature_mean"] is None) == (e["temperature_mean"] is None)
        if e["temperature_mean"] is not None:
            assert g["temperature_mean"] == pytest.approx(e["temperature_mean"])


def _one_station(spark, days, copies=1):
    """Made-up daily rows of one station, each day delivered ``copies`` times."""
    start = dt.date(2000, 1, 1)
    rows = [("Z", "A", start + dt.timedelta(days=i // copies), float(i), i) for i in range(days * copies)]
    df = spark.createDataFrame(rows, "zone string, city string, date date, temperature double, seq long")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WEATHER_DAILY])


def _files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_monthly_stream_writes_a_stations_months_into_one_file_per_batch(spark, scratch_dir):
    landing, target, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "monthly", "ckpt"))
    _one_station(spark, 900).write.parquet(landing)
    jobs.run_monthly_rollup(spark, jobs.read_arrivals(spark, landing), target, ckpt)
    assert jobs.read_monthly(spark, target).count() == 30
    assert len(_files(os.path.join(target, "zone=Z"))) == 1


def test_first_deliveries_are_appended_as_they_arrive_and_resolved_by_readers(spark, scratch_dir):
    target = os.path.join(scratch_dir, "daily")
    jobs.append_first_deliveries(_one_station(spark, 5, copies=3), target)
    assert spark.read.parquet(target).count() == 15
    assert sorted(r.seq for r in jobs.read_first_deliveries(spark, target).collect()) == [0, 3, 6, 9, 12]


def _payload(request_id, region, city, fetched, status, values, truncate=False):
    # Made-up point-weather responses for the test.
    body = json.dumps({"properties": {"parameter": {"T2M": values, "T2M_MAX": {k: v + 5 for k, v in values.items()}}}})
    if truncate:
        body = body[: len(body) // 2]
    return (request_id, region, city, 1.0, 2.0, fetched, status, body)


def test_payload_parsing_latest_fetch_and_quarantine(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        _payload(1, "Coastal Delta", "A", t0, 200, {"20000101": 20.0, "20000102": -999.0}),
        _payload(2, " coastal_delta ", "A", t0 + dt.timedelta(days=1), 200, {"20000101": 21.0}),
        _payload(3, "COASTAL_DELTA", "A", t0 + dt.timedelta(days=2), 200, {"20000101": 30.0}, truncate=True),
        (4, "Coastal_Delta", "A", 1.0, 2.0, t0, 429, '{"messages":["too many requests"]}'),
    ]
    payloads = spark.createDataFrame(rows, WEATHER_PAYLOADS)
    daily = weather_payloads.ingest_weather_json(payloads).collect()
    assert [(r["zone"], r["date"], r["temperature"], r["temperature_max"], r["precipitation"]) for r in daily] == [
        ("coastal_delta", dt.date(2000, 1, 1), 21.0, 26.0, None)
    ]
    parsed = weather_payloads.parse_payloads(payloads)
    bad = {r["request_id"]: r["reason"] for r in weather_payloads.quarantined_payloads(parsed).collect()}
    assert bad == {3: "unparsable", 4: "status"}


ODD_BODIES = {  # made-up responses: an odd member or value costs only itself, a broken body is set aside
    1: '{"properties":{"parameter":{"T2M":{"20000101":1.5,"20000102":2},"note":"text","T2M_MAX":"none"}}}',
    2: '{"properties":{"parameter":{"T2M":{"20000101":"abc","20000102":true,"20000103":1e999,"20000104":4,"x":5}}}}',
    3: '{"properties":{"parameter":{"T2M":{"20000101":1}}}} tail',
    4: '{"properties":{"parameter":{"T2M":{"20000101":1}}}},{}',
    5: '{"properties":{"parameter":"T2M"}}',
    6: '{"properties":{"parameter":{"T2M_MAX":{"20000101":1}}}}',
    7: None,
}


def _odd_payloads(spark):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "Z", f"C{i}", 1.0, 2.0, t0, 200, body) for i, body in ODD_BODIES.items()], WEATHER_PAYLOADS)


def test_odd_payload_values_cost_only_themselves(spark):
    rows = weather_payloads.ingest_weather_json(_odd_payloads(spark)).collect()
    got = {(r["city"], r["date"].day): r["temperature"] for r in rows}
    assert got == {("C1", 1): 1.5, ("C1", 2): 2.0, ("C2", 1): None, ("C2", 2): None, ("C2", 3): None, ("C2", 4): 4.0}
    assert all(r["temperature_max"] is None for r in rows)
    bad = weather_payloads.quarantined_payloads(weather_payloads.parse_payloads(_odd_payloads(spark))).collect()
    assert sorted(r["request_id"] for r in bad) == [3, 4, 5, 7]


def test_payload_batch_sets_the_same_bodies_aside_unchanged(spark, scratch_dir):
    daily, quarantine = f"{scratch_dir}/daily", f"{scratch_dir}/quarantine"
    jobs.ingest_payload_batch(_odd_payloads(spark), daily, quarantine, 0)
    bad = {r["request_id"]: r["body"] for r in jobs.read_payload_quarantine(spark, quarantine).collect()}
    assert bad == {i: ODD_BODIES[i] for i in (3, 4, 5, 7)}
    assert jobs.read_payload_rows(spark, daily).count() == 6


def test_replayed_payload_batch_sets_nothing_aside_twice(spark, scratch_dir):
    daily, quarantine = f"{scratch_dir}/daily", f"{scratch_dir}/quarantine"
    for batch in (0, 1, 1):  # stopped after writing batch 1, which then runs again
        jobs.ingest_payload_batch(_odd_payloads(spark).where(f"request_id % 2 = {batch}"), daily, quarantine, batch)
    bad = [(r["request_id"], r["batch"]) for r in jobs.read_payload_quarantine(spark, quarantine).collect()]
    assert sorted(bad) == [(3, 1), (4, 0), (5, 1), (7, 1)]
    assert jobs.read_payload_rows(spark, daily).count() == 6


def test_written_tables_and_reports_never_replace_what_is_there(spark, scratch_dir):
    for write in (sources.write_table, sources.write_by_zone, sources.write_report):
        path = f"{scratch_dir}/{write.__name__}"
        write(spark.createDataFrame([("a", 1)], "zone string, n int"), path)
        with pytest.raises(AnalysisException):
            write(spark.createDataFrame([("b", 2)], "zone string, n int"), path)
        fmt = "json" if write is sources.write_report else "parquet"
        assert [r["n"] for r in spark.read.format(fmt).load(path).collect()] == [1]


def test_overlong_numbers_never_stop_a_parser(spark):
    long = "99999999999"
    record = {"item": "Yam", "unit": "kg/ha", "area": "Z"}
    body = json.dumps({"data": [{**record, "year": long, "value": "1"}, {**record, "year": "1995", "value": long}, {**record, "year": "1996", "value": "1e999"}]})
    payloads = spark.createDataFrame([(1, "yield", dt.datetime(2024, 1, 1), body)], "request_id long, element string, fetched_at timestamp, body string")
    names = spark.createDataFrame([("Yam", "Yams")], "item string, crop string")
    assert [(r["year"], r["yield_kg_per_ha"]) for r in crops.ingest_crop_json(payloads, names).collect()] == [(1995, float(long))]
    fields = '"QCL","Crops","1","R","5412","Yield","100","Yam","1","{year}","kg/ha","7","A","x",""'
    lines = spark.createDataFrame([(1, fields.format(year=long)), (2, fields.format(year="1995"))], "line_no long, line string")
    assert [tuple(r) for r in crops.ingest_crop_csv(lines, names).collect()] == [(1995, "Yams", 7.0)]

    record = "{} {} 1995.1 360.5 360.1 {} 0.1 0.1"
    odd = [(long, 1, 5), ("2147483647", 1, 5), ("10000", 1, 5), (1995, long, 5), (1995, 2, long), (1995, 3, 5)]
    lines = spark.createDataFrame([(i, record.format(*f)) for i, f in enumerate(odd)], "line_no long, line string")
    assert [(r["month"], r["ndays"]) for r in co2.ingest_co2_text(lines).orderBy("month").collect()] == [(2, None), (3, 5)]
    assert [r["date"] for r in co2.ingest_co2_valid(lines).orderBy("date").collect()] == [dt.date(1995, 2, 1), dt.date(1995, 3, 1)]


def test_national_production_fills_in_one_missing_value(spark):
    fields = '"QCL","Crops","1","R","1","{}","100","{}","1","1995","t","{}","A","x",""'
    values = [  # A: all known, production delivered twice; B: area follows; C: production follows; D: area unknown; E: yield 0
        ("Production", "A", 10), ("Production", "A", 30), ("Area harvested", "A", 10), ("Yield", "A", 9999),
        ("Production", "B", 6), ("Yield", "B", 2000), ("Area harvested", "C", 5), ("Yield", "C", 1000),
        ("Production", "D", 7), ("Production", "E", 7), ("Yield", "E", 0), ("Seed", "F", 7), ("Production", "F", "n/a"),
    ]
    lines = spark.createDataFrame([(i, fields.format(*v)) for i, v in enumerate(values)], "line_no long, line string")
    names = spark.createDataFrame([(i, "Roots") for i in "ABCDEF"], "item string, crop string")
    got = [tuple(r) for r in crops.national_production(lines, names).collect()]
    assert got == [(1995, "Roots", 31.0, 18.0, pytest.approx(31000 / 18), 3, 2)]


def test_crop_records_units_items_and_years(spark):
    body = json.dumps(
        {
            "data": [
                {"item": "", "crop": None, "commodity": "Maize, grain", "year": "1995.0", "value": "1.5", "unit": "t/ha", "area": " Upper Basin "},
                {"item": "Maize, grain", "year": "1995", "value": "2500", "unit": "kg/ha", "area": "UPPER_BASIN"},
                {"item": "Maize, grain", "year": "1996", "value": "n/a", "unit": "t/ha", "area": "Upper_Basin"},
                {"item": "Maize, grain", "year": "1996", "value": "3", "unit": "bu/ac", "area": "Upper_Basin"},
                {"item": "Unknown thing", "year": "1996", "value": "3", "unit": "t/ha", "area": "Upper_Basin"},
            ]
        }
    )
    payloads = spark.createDataFrame(
        [(1, "yield", dt.datetime(2024, 1, 1), body), (2, "yield", dt.datetime(2024, 1, 1), '{"error":"x"}')],
        "request_id long, element string, fetched_at timestamp, body string",
    )
    names = spark.createDataFrame([("Maize, grain", "Maize")], "item string, crop string")
    rows = crops.ingest_crop_json(payloads, names).collect()
    assert [(r["zone"], r["year"], r["crop"], r["yield_kg_per_ha"]) for r in rows] == [("upper_basin", 1995, "Maize", 2000.0)]
    found = crops.filter_items(crops.crop_records(payloads)).collect()
    assert sorted(r["position"] for r in found) == [0, 1, 2, 3]


def test_export_csv_with_quoted_commas(spark):
    header = "Domain Code,Domain,Area Code (FAO),Area,Element Code,Element,Item Code (FAO),Item,Year Code,Year,Unit,Value,Flag,Flag Description,Note"
    rec = '"QCL","Crops","1","R","5412","Yield","100","Maize, grain","1990","1990","kg/ha","{v}","A","Official, figure",""'
    lines = spark.createDataFrame(
        [(1, ""), (2, header), (3, rec.format(v="1000")), (4, rec.format(v="")), (5, rec.replace("Yield", "Production").format(v="9"))],
        "line_no long, line string",
    )
    names = spark.createDataFrame([("Maize, grain", "Maize")], "item string, crop string")
    rows = crops.ingest_crop_csv(lines, names).collect()
    assert [(r["year"], r["crop"], r["yield_kg_per_ha"]) for r in rows] == [(1990, "Maize", 1000.0)]


def test_temperature_model_beats_persistence_on_holdout(spark):
    cleaned = weather.cleaned_daily(spark, tables("sf0.01"))
    from zonalyst.operators import features

    seqs = features.training_sequences(rollup.monthly_zone_climate(cleaned)).cache()
    preds = models.next_month_temperature_model(seqs).join(seqs.select("zone", "target_month", "features"), ["zone", "target_month"])
    held = preds.filter((F.col("split") == "test") & F.col("target").isNotNull())

    def rmse(forecast, rows):
        return rows.select(F.sqrt(F.avg((forecast - F.col("target")) ** 2))).collect()[0][0]

    # Persistence forecast: last month's value. And the spread of the held-out targets themselves.
    last = held.filter(F.col("features")[11][0].isNotNull())
    assert rmse(F.col("prediction"), last) < rmse(F.col("features")[11][0], last)
    spread = held.select(F.stddev_pop("target")).collect()[0][0]
    assert rmse(F.col("prediction"), held) < spread


def test_crop_model_beats_training_mean_on_holdout(spark):
    table, _ = datasets.build_datasets(spark, tables("sf0.01"), os.path.join(spark.conf.get("zonalyst.output.dir"), "ds"))
    preds = models.crop_yield_model(table)
    rmse = models.holdout_rmse(preds, "yield_kg_per_ha").collect()[0]["rmse"]
    mean = preds.filter(F.col("split") == "train").agg(F.avg("yield_kg_per_ha")).collect()[0][0]
    naive = preds.filter(F.col("split") == "test").agg(
        F.sqrt(F.avg((F.col("yield_kg_per_ha") - F.lit(mean)) ** 2))
    ).collect()[0][0]
    assert rmse < naive


def _numbered_zone(spark):
    """Made-up rows of a zone whose name looks like a number."""
    rows = [("007", "A", dt.date(2000, 1, d), 1.0, 2.0, *[float(d)] * 7, d, dt.datetime(2024, 1, 1)) for d in (1, 2)]
    return spark.createDataFrame(rows, WEATHER_DAILY)


def test_models_with_little_to_learn_from(spark):
    """Made-up yields: an input that is never known is left out; without training rows nothing is predicted."""
    inputs = "temperature_mean temperature_std temperature_max temperature_min precipitation_sum precipitation_mean"
    inputs += " co2_ppm food_price_index food_production_index undernourishment_pct cereal_yield_kg"
    schema = "zone string, year int, crop string, yield_kg_per_ha double, " + ", ".join(f"{c} double" for c in inputs.split())
    rows = [("z", 2000 + i, "yam", 100.0 + 10 * i, 20.0 + i, *[1.0] * 9, None) for i in range(24)]
    preds = models.crop_yield_model(spark.createDataFrame(rows, schema)).collect()
    assert len(preds) == 24 and all(abs(r["prediction"] - r["yield_kg_per_ha"]) < 5 for r in preds)
    late = models.crop_yield_model(spark.createDataFrame(rows[-3:], schema)).collect()
    assert [(r["split"], r["prediction"]) for r in late] == [("test", None)] * 3
    none = spark.createDataFrame([], "zone string, target_month date, features array<array<double>>, target double")
    assert models.next_month_temperature_model(none).count() == 0


def test_keyed_table_at_a_uri_keeps_earlier_rows_and_types(spark, scratch_dir):
    target, rows, key = f"file://{scratch_dir}/keyed", _numbered_zone(spark), ("zone", "city", "date")
    merge_keyed(rows.where("seq = 1"), target, ("zone",))
    merge_keyed(rows.where("seq = 2"), target, ("zone",))
    assert _same(read_keyed(spark, target, WEATHER_DAILY, key, ("seq",)), rows)
    # A merge that stopped and runs again, and a compacted copy, show the same table.
    merge_keyed(rows.where("seq = 2"), target, ("zone",))
    assert _same(read_keyed(spark, target, WEATHER_DAILY, key, ("seq",)), rows)
    compact_keyed(spark, target, target + "-compact", WEATHER_DAILY, key, ("seq",), ("zone",))
    assert _same(spark.read.schema(WEATHER_DAILY).parquet(target + "-compact"), rows)


def test_first_deliveries_replayed_at_a_uri(spark, scratch_dir):
    target, rows = f"file://{scratch_dir}/firsts", _numbered_zone(spark)
    for _ in range(2):
        jobs.append_first_deliveries(rows, target)
    assert _same(jobs.read_first_deliveries(spark, target), rows)


def test_zone_files_with_odd_names(spark, scratch_dir):
    body = _numbered_zone(spark).drop("zone")
    for zone in ("Coastal Delta", "a+b", "007"):
        body.write.parquet(os.path.join(scratch_dir, f"{zone}_raw.parquet"))
    got = sources.read_zone_files(spark, scratch_dir, WEATHER_DAILY)
    assert {r.zone for r in got.select("zone").distinct().collect()} == {"Coastal Delta", "a+b", "007"}


def test_first_existing_input_at_a_uri(spark, scratch_dir):
    _numbered_zone(spark).write.parquet(os.path.join(scratch_dir, "there"))
    paths = [f"file://{scratch_dir}/absent", f"file://{scratch_dir}/there"]
    assert sources.read_first_existing(spark, paths, WEATHER_DAILY, "parquet").count() == 2
    with pytest.raises(FileNotFoundError):
        sources.read_first_existing(spark, paths[:1], WEATHER_DAILY)


def test_export_csv_with_doubled_quotes_and_an_empty_first_field(spark):
    rec = '"{code}","Crops","1","R","5412","Yield","100","Maize ""sweet"", grain","1990","1990","kg/ha","1000","A","x",""'
    lines = spark.createDataFrame([(1, rec.format(code="QCL")), (2, rec.format(code=""))], "line_no long, line string")
    got = crops.export_records(lines).select("Item", "Value").collect()
    assert [tuple(r) for r in got] == [('Maize "sweet", grain', "1000")] * 2
