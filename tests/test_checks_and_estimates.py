"""Queries without reference SQL, tested against brute-force versions, round trips and planted faults."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from smogline.functions.pollutants import POLLUTANTS
from smogline.operators import quality as qa
from smogline.operators import rollups as ru
from smogline.plans import queries as q
from smogline.plans.inputs import Sources


def test_approximate_limits_stay_within_rank_error(spark, data_dir):
    s = Sources(spark, f"{data_dir}/sf0.01")
    approx = {tuple(r[k] for k in ru.LIMIT_KEYS): r for r in ru.approx_hourly_limits(s.merged).collect()}
    exact = {tuple(r[k] for k in ru.LIMIT_KEYS): r for r in s.limits.collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k].n == exact[k].n for k in exact)
    keyed = s.merged.withColumn("hour_of_day", F.hour("measured_at"))
    for p in POLLUTANTS:
        ranked = keyed.where(F.col(p).isNotNull()).select(
            *ru.LIMIT_KEYS, F.col(p).alias("v"),
            F.row_number().over(Window.partitionBy(*ru.LIMIT_KEYS).orderBy(p)).alias("rank"),
            F.count("*").over(Window.partitionBy(*ru.LIMIT_KEYS)).alias("k"),
        )
        allowed = {}
        for r in ranked.where(F.abs(F.col("rank") - 0.75 * F.col("k")) <= 0.01 * F.col("k") + 1).collect():
            allowed.setdefault(tuple(r[k] for k in ru.LIMIT_KEYS), set()).add(r.v)
        for key, row in approx.items():
            value = row[f"p75_{p}"]
            if value is None:
                assert key not in allowed
            else:
                assert any(abs(value - a) <= 0.0050001 for a in allowed[key]), (key, p, value)  # value is rounded to 2 places


def test_approximate_station_counts_within_five_percent(spark, data_dir):
    df = q.approx_daily_station_counts(spark, f"{data_dir}/sf0.01")
    live = Sources(spark, f"{data_dir}/sf0.01").live
    exact = {r.day: (r.readings, r.stations) for r in live.groupBy(F.to_date("measured_at").alias("day")).agg(
        F.count("*").alias("readings"), F.countDistinct("station_id").alias("stations")).collect()}
    got = {r.day: (r.readings, r.stations) for r in df.collect()}
    assert got.keys() == exact.keys()
    for day, (readings, stations) in exact.items():
        assert got[day][0] == readings
        if stations <= 100:
            assert got[day][1] == stations
        else:
            assert abs(got[day][1] - stations) <= 0.05 * stations


HEADER_RULES = [("date", ["fecha"], []), ("pm25", ["pm2.5", "pm2,5"], []), ("pm10", ["pm10"], []),
                ("so2", ["so2"], []), ("co", ["co"], ["veloc"]), ("no2", ["no2"], []), ("o3", ["ozono", "o3"], [])]


def _target(header: str):
    low = header.lower()
    for target, any_of, none_of in HEADER_RULES:
        if any(s in low for s in any_of) and not any(s in low for s in none_of):
            return target
    return None


def _brute_force_history(files, station_ids):
    """Parse the daily files line by line in plain Python."""
    rows = []
    for name, content in files:
        stem = name.rsplit(".", 1)[0]
        if not stem.isdigit() or int(stem) not in station_ids:
            continue
        lines = re.split(r"\r?\n", bytes(content).decode("latin-1"))
        mapped = [_target(h) for h in lines[0].split(";")]
        named = [m for m in mapped if m]
        if len(set(named)) < len(named):
            continue
        for no, line in enumerate(lines[1:], start=1):
            cells = line.split(";")
            def cell(t):
                if t not in mapped:
                    return None
                i = mapped.index(t)
                text = cells[i].strip() if i < len(cells) else ""
                return text or None
            day = cell("date")
            if day is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", day):
                continue
            d, m, y = (int(x) for x in day.split("/"))
            try:
                when = dt.datetime(y, m, d)
            except ValueError:
                continue
            values = []
            for p in POLLUTANTS:
                text = cell(p)
                try:
                    values.append(float(text.replace(",", ".")) if text is not None else None)
                except ValueError:
                    values.append(None)
            rows.append((name, no, when, *values))
    return rows


def test_daily_history_matches_line_by_line_parse(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = [(r.file_name, r.content) for r in spark.read.parquet(f"{folder}/daily_files.parquet").collect()]
    ids = {r.objectid for r in spark.read.parquet(f"{folder}/stations.parquet").collect()}
    want = sorted(_brute_force_history(files, ids), key=lambda r: (r[0], r[1]))
    got = sorted(
        (tuple(r) for r in q.load_daily_history(spark, folder)
         .select("file_name", "line_no", "fecha_medicion", *POLLUTANTS).collect()),
        key=lambda r: (r[0], r[1]),
    )
    assert len(got) == len(want)
    assert got == want


def test_daily_mart_prefers_history_and_is_unique(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    daily = q.daily_mart(spark, folder)
    assert daily.groupBy("station_id", "day").count().where("count > 1").count() == 0
    history_days = q.load_daily_history(spark, folder).select(
        F.col("objectid").alias("station_id"), F.to_date("fecha_medicion").alias("day")).distinct()
    joined = daily.join(history_days, ["station_id", "day"])
    assert joined.where(F.col("source") != "historical_real").count() == 0
    assert joined.count() == history_days.count()


def test_export_round_trips_the_newest_hourly_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exported = [json.loads(r.json) for r in q.export_recent_hourly(spark, folder, n=50).collect()]
    rows = q.most_recent_hourly(spark, folder, n=50).collect()
    assert len(exported) == len(rows) == 50
    assert {(e["station_id"], e["hour"]) for e in exported} == {
        (r.station_id, r.hour.strftime("%Y-%m-%dT%H:%M:%S.000Z")) for r in rows
    }
    assert all(set(e) == set(rows[0].asDict()) for e in exported)


def test_checks_find_planted_faults(spark):
    # Made-up rows with one fault of each kind.
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, "Valencia", "intermediate", 10.0, 3),
         (dt.date(2024, 1, 1), 1, "Valencia", "intermediate", 700.0, 0),
         (dt.date(2024, 1, 2), None, "Madrid", "other", None, 1),
         (dt.date(2024, 1, 3), 9, None, "historical_real", 5.0, 1)],
        "day date, station_id bigint, city string, source string, avg_pm10 double, n bigint",
    )
    parent = spark.createDataFrame([(1,)], "station_id bigint")
    assert [(r.column_name, r.row_key) for r in qa.check_not_null(df, ["station_id", "city"]).collect()] == [
        ("station_id", "2024-01-02"), ("city", "2024-01-03")]
    assert [(r.key, r.occurrences) for r in qa.check_unique(df, ["day", "station_id"]).collect()] == [("2024-01-01|1", 2)]
    assert [r.value for r in qa.check_accepted_values(df, "source", ["intermediate", "historical_real"]).collect()] == ["other"]
    assert sorted(r.value for r in qa.check_range(df, "avg_pm10", 0, 600).collect()) == [700.0]
    assert sorted(r.value for r in qa.check_range(df, "n", 1, 50).collect()) == [0.0]
    assert [(r.row_key, r.station_id) for r in qa.check_relationship(df, parent).collect()] == [("2024-01-03", 9)]


def test_layers_reconcile_and_report_lists_every_rule(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    layers = {r.layer: r for r in q.reconcile_layers(spark, folder).collect()}
    assert len(layers) == 15 and all(r.passed for r in layers.values())
    assert layers["staged_live"].rows == layers["raw_live"].rows
    report = q.quality_report(spark, folder).collect()
    assert {r.status for r in report} <= {"pass", "warn", "error"}
    assert all((r.failures == 0) == (r.status == "pass") for r in report)
