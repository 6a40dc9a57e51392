"""Hand-computed cases for the semantic traps: rounding, null ordering, three-valued flags, calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import live_df, live_row, simulated_df, ts
from smogline.functions.numeric import fixed_text, r2
from smogline.operators import alerts as al
from smogline.operators import readings as rd
from smogline.operators import reports as rp
from smogline.operators import rollups as ru
from smogline.sources import archive


def test_r2_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (1.0049999999999997,), (2.675,), (-2.675,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [1.01, 1.01, 2.68, -2.68, None, None]
    texts = [r[0] for r in df.select(fixed_text(F.col("x"), 2)).collect()]
    assert texts[:4] == ["1.01", "1.01", "2.68", "-2.68"]


def test_ranking_puts_nulls_first_and_skips_after_ties(spark):
    stats = spark.createDataFrame(
        [(i, f"s{i}", "c", v, 1.0, 1.0, 1.0, 1.0, 1.0) for i, v in enumerate([None, 20.0, 20.0, 5.0])],
        "station_id bigint, station_name string, city string, avg_pm25 double, avg_pm10 double, avg_no2 double, "
        "avg_so2 double, avg_o3 double, avg_co double",
    )
    ranked = ru.pollution_ranking(stats).orderBy("station_id").collect()
    assert [r.rank_pm25 for r in ranked] == [1, 2, 2, 4]
    assert ranked[0].rank_overall == round((1 + 1 + 1) / 3, 1)
    assert ranked[3].zone_class == "Zona Muy Contaminada"  # (4 + 1 + 1) / 3 = 2.0 → ≤ 3
    assert ranked[3].rank_overall == 2.0


def _alert_row(spark, flags):
    names = ("so2", "no2", "o3", "co", "pm10", "pm25")
    schema = "alert_at timestamp, station_id bigint, station_name string, limit_name string, " + ", ".join(
        f"alert_{p} boolean" for p in names
    )
    return spark.createDataFrame([(ts("2024-01-15T10:00:00"), 1, "A", "A", *flags)], schema)


def test_one_null_flag_drops_severity_to_level_one(spark):
    df = _alert_row(spark, [True, True, True, False, False, None])
    assert al.grade(df).first().level == 1
    assert al.grade(df).first().flags is None
    assert al.grade(df, null_flags="false").first().level == 3
    assert al.grade(df).first().main_pollutant == "no2"


def test_days_active_counts_whole_days(spark):
    merged = spark.createDataFrame(
        [(1, "A", ts("2024-01-01T23:00:00"), 1.0, 1.0, "c"), (1, "A", ts("2024-01-03T01:00:00"), 1.0, 1.0, "c")],
        "station_id bigint, station_name string, measured_at timestamp, lat double, lon double, city string",
    )
    assert ru.station_dimension(merged).first().days_active == 1


def _merged(spark, rows):
    base = []
    for sid, name, t, vals in rows:
        base.append((sid, name, ts(t), *[vals.get(p) for p in ("so2", "no2", "o3", "co", "pm10", "pm25")],
                     None, None, None, None, 39.0, -0.3, "real", "c"))
    return spark.createDataFrame(
        base,
        "station_id bigint, station_name string, measured_at timestamp, so2 double, no2 double, o3 double, "
        "co double, pm10 double, pm25 double, reported_quality string, address string, zone_type string, "
        "emission_type string, lat double, lon double, source string, city string",
    )


def test_week_spanning_new_year_gives_two_rows(spark):
    merged = _merged(spark, [(1, "A", "2024-12-30T10:00:00", {"pm25": 8.0}), (1, "A", "2025-01-02T10:00:00", {"pm25": 30.0})])
    weeks = ru.weekly_rollup(merged).orderBy("year").collect()
    assert [(w.week_start, w.year, w.iso_week) for w in weeks] == [
        (dt.date(2024, 12, 30), 2024, 1), (dt.date(2024, 12, 30), 2025, 1)
    ]
    assert [w.days_with_data for w in weeks] == [1, 1]
    assert [w.week_class for w in weeks] == ["Semana Buena", "Semana Muy Contaminada"]


def test_last_update_shifts_by_fixed_offset(spark):
    live = live_df(spark, [live_row(1, 1, "2024-01-15T10:00:00")])
    assert rp.last_update(live).first().shown == "15/01/2024 12:00"


def test_percentile_interpolates_and_strict_alerts(spark):
    rows = [live_row(i + 1, 7, f"2024-01-{i + 1:02d}T10:00:00", no2=v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0, None])]
    live_raw = live_df(spark, rows)
    empty_sim = simulated_df(spark, [])
    merged = rd.merge_hourly(live_raw, archive.load_simulated_archive(empty_sim))
    limits = ru.hourly_limits(merged).collect()
    assert len(limits) == 1 and limits[0].p75_no2 == 32.5 and limits[0].n == 5
    live = rd.stage(live_raw).withColumn("city", F.lit("c"))
    alerts = al.exceedances(live, ru.hourly_limits(merged)).collect()
    assert [a.value_no2 for a in alerts] == [40.0]


def test_first_arrival_wins_and_nulls_never_conflict(spark):
    rows = [
        live_row(2, 1, "2024-01-15T10:00:00", no2=99.0),
        live_row(1, 1, "2024-01-15T10:00:00", no2=10.0),
        live_row(3, None, "2024-01-15T10:00:00"),
        live_row(4, None, "2024-01-15T10:00:00"),
    ]
    kept = rd.first_arrivals(live_df(spark, rows)).orderBy("id").collect()
    assert [(r.id, r.no2) for r in kept] == [(1, 10.0), (3, None), (4, None)]
    corrections = rd.ignored_corrections(live_df(spark, rows)).collect()
    assert [(c.kept_id, c.ignored_id, c.pollutant, c.kept_value, c.ignored_value) for c in corrections] == [
        (1, 2, "no2", 10.0, 99.0)
    ]


def test_renamed_station_gets_two_limit_rows_and_alerts_twice(spark):
    rows = [
        live_row(1, 5, "2024-01-01T10:00:00", nombre="Old", no2=10.0),
        live_row(2, 5, "2024-01-02T10:00:00", nombre="New", no2=12.0),
        live_row(3, 5, "2024-01-03T10:00:00", nombre="New", no2=50.0),
    ]
    live_raw = live_df(spark, rows)
    merged = rd.merge_hourly(live_raw, archive.load_simulated_archive(simulated_df(spark, [])))
    limits = ru.hourly_limits(merged)
    assert limits.count() == 2
    live = rd.stage(live_raw).withColumn("city", F.lit("c"))
    alerts = al.exceedances(live, limits)
    # Limits at 10:00: "Old" 10 (one value), "New" 12 + 0.75 × (50 − 12) = 40.5.
    assert sorted((r.value_no2, r.limit_name) for r in alerts.collect()) == [(12.0, "Old"), (50.0, "New"), (50.0, "Old")]
    items = sorted((i.value, i.limit) for i in al.explode_alerts(alerts).collect())
    assert items == [(12.0, 10.0), (50.0, 40.5)]  # one item per reading: the smallest limit name wins


def test_pending_ignores_pollutant_unless_asked(spark):
    alerts = spark.createDataFrame(
        [(1, ts("2024-01-15T10:00:00"), "A", "A", 30.0, 25.0, 60.0, 45.0, True, True)],
        "station_id bigint, alert_at timestamp, station_name string, limit_name string, value_no2 double, "
        "limit_no2 double, value_pm10 double, limit_pm10 double, alert_no2 boolean, alert_pm10 boolean",
    )
    for p in ("so2", "o3", "co", "pm25"):
        alerts = alerts.withColumn(f"value_{p}", F.lit(None).cast("double")).withColumn(
            f"limit_{p}", F.lit(None).cast("double")).withColumn(f"alert_{p}", F.lit(None).cast("boolean"))
    ledger = spark.createDataFrame([(1, ts("2024-01-15T10:00:00"), "no2")], "station_id bigint, alert_at timestamp, pollutant string")
    assert al.pending_alerts(alerts, ledger).count() == 0
    pending = al.pending_items(al.explode_alerts(alerts), ledger).collect()
    assert [p.pollutant for p in pending] == ["pm10"]


def test_sunday_is_day_zero_and_classes(spark):
    rows = [live_row(i + 1, 1, f"2024-01-07T{10 + i:02d}:00:00", pm25=v) for i, v in enumerate([5.0, 5.01, 35.0, 35.01, None])]
    detail = rd.reading_detail(rd.stage(live_df(spark, rows))).orderBy("measured_at").collect()
    assert {d.dow for d in detail} == {0}
    assert [d.pm25_class for d in detail] == ["Excelente", "Buena", "Muy Pobre", "Peligrosa", "Sin Datos"]


def test_live_row_wins_whole_over_simulated(spark):
    live_raw = live_df(spark, [live_row(1, 3, "2024-01-15T10:00:00", pm10=5.0)])
    sim = simulated_df(spark, [(1, 3, "2024-01-15T10:00:00+00:00", "Station A", {"no2": 30.0})])
    merged = rd.merge_hourly(live_raw, archive.load_simulated_archive(sim)).collect()
    assert len(merged) == 1 and merged[0].no2 is None and merged[0].source == "real"


def test_one_pass_merge_keeps_readings_without_station(spark):
    rows = [live_row(2, 1, "2024-01-15T10:00:00", no2=99.0), live_row(1, 1, "2024-01-15T10:00:00", no2=10.0),
            *[live_row(3, None, "2024-01-15T10:00:00", no2=1.0)] * 2]
    sim = simulated_df(spark, [(i, 1, t, "A", {"no2": 30.0 + i}) for i, t in (
        (1, "2024-01-15T10:00:00Z"), (3, "2024-01-15T11:00:00Z"), (2, "2024-01-15T11:00:00Z"))])
    arrivals = live_df(spark, rows)
    merged = rd.merge_logs(arrivals, archive.parse_archive(sim))
    assert sorted((r.source, r.no2) for r in merged.collect()) == [("real", 1.0), ("real", 1.0), ("real", 10.0), ("simulated", 32.0)]
    separate = rd.merge_hourly(rd.first_arrivals(arrivals), archive.load_simulated_archive(sim))
    assert merged.exceptAll(separate).isEmpty() and separate.exceptAll(merged).isEmpty()


def test_archive_instants_parse_strictly(spark):
    texts = ["2025-01-01 00:00:00+00:00", "2025-01-01T00:00:00Z", "2025-02-30 10:00:00+00:00", "N/A",
             "31/12/2025 10:00", "", "2025-13-01 00:00:00"]
    sim = simulated_df(spark, [(i + 1, 1, t, "A", {}) for i, t in enumerate(texts)])
    parsed = archive.load_simulated_archive(sim).orderBy("line_no").collect()
    got = {r.line_no: r.fecha_carg for r in parsed}
    # Lines 1 and 2 are the same instant: only the first line stays; bad instants become null and stay.
    assert 2 not in got and got[1] is not None
    assert all(got[i] is None for i in (3, 4, 5, 6, 7))


def test_history_beats_rollup_and_stations_without_limits_get_defaults(spark):
    rollup = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "c", 1, "A", 20.0, 20.0, 20.0, 20.0, 20.0, 3)],
        "day date, city string, station_id bigint, station_name string, avg_no2 double, avg_pm10 double, "
        "avg_pm25 double, peak_no2 double, peak_pm10 double, n bigint",
    )
    history = spark.createDataFrame(
        [(1, "1.csv", 1, ts("2024-01-01T00:00:00"), None, 12.0, None, None, None, None, "A")],
        "objectid bigint, file_name string, line_no int, fecha_medicion timestamp, so2 double, no2 double, "
        "o3 double, co double, pm10 double, pm25 double, nombre string",
    )
    day = ru.merge_daily(rollup, history, "c").first()
    assert (day.avg_no2, day.peak_no2, day.n, day.source) == (12.0, 12.0, 1, "historical_real")
    limits = spark.createDataFrame(
        [(2, "B", "c", 0, 1.0, 2.0, 3.0, None, 5.0, 6.0, 1)],
        "station_id bigint, station_name string, city string, hour_of_day int, p75_so2 double, p75_no2 double, "
        "p75_o3 double, p75_co double, p75_pm10 double, p75_pm25 double, n bigint",
    )
    stations = spark.createDataFrame([(1,), (2,)], "objectid bigint")
    out = {r.station_id: r for r in ru.station_limits(limits, stations).collect()}
    assert (out[1].limit_no2, out[1].limit_co, out[1].has_limits) == (25.0, 10.0, False)
    assert (out[2].limit_no2, out[2].limit_co, out[2].has_limits) == (2.0, None, True)


def _hourly(spark, rows):
    return spark.createDataFrame(
        [(ts(h), "c", sid, name, so2, no2, o3, None, pm10, pm25, 1) for h, sid, name, so2, no2, o3, pm10, pm25 in rows],
        "hour timestamp, city string, station_id bigint, station_name string, avg_so2 double, avg_no2 double, "
        "avg_o3 double, avg_co double, avg_pm10 double, avg_pm25 double, n bigint",
    )


def test_cleanest_takes_latest_hour_first(spark):
    hourly = _hourly(spark, [
        ("2024-01-15T10:00:00", 1, "A", None, 26.0, None, None, None),
        ("2024-01-15T09:00:00", 1, "A", None, 5.0, None, None, None),
        ("2024-01-15T10:00:00", 2, "B", None, None, None, None, None),
        ("2024-01-15T10:00:00", 3, "C", 1.0, 2.0, 3.0, 4.0, 5.0),
    ])
    top = rp.cleanest_stations(rp.latest_per_station(hourly), 3).collect()
    assert [(t["position"], t["station_id"], t["index"]) for t in top] == [(1, 2, 0.0), (2, 3, 15.0)]


def test_latest_vs_limits_grades_on_fixed_limit(spark):
    hourly = _hourly(spark, [("2024-01-15T10:00:00", 1, "A", None, 25.0, None, None, None)])
    limits = spark.createDataFrame(
        [(1, 40.0, 40.0, 100.0, 10.0, 45.0, 15.0, True)],
        "station_id bigint, limit_so2 double, limit_no2 double, limit_o3 double, limit_co double, "
        "limit_pm10 double, limit_pm25 double, has_limits boolean",
    )
    row = rp.latest_vs_limits(rp.latest_per_station(hourly), limits).first()
    assert (row.pollutant, row.level, row.shown_limit, row.fixed_limit) == ("no2", "at_limit", 40.0, 25.0)


def test_ring_is_closed_and_first_vertex_north(spark):
    stations = spark.createDataFrame([(1, {"lon": -0.35, "lat": 39.47})], "objectid bigint, geo_point_2d struct<lon:double,lat:double>")
    ring = rp.coverage_rings(stations, 1000, 60).orderBy("vertex").collect()
    assert len(ring) == 61
    assert abs(ring[0].vertex_lat - 39.47 - 0.008983) < 1e-6 and abs(ring[0].vertex_lon + 0.35) < 1e-12
    assert abs(ring[60].vertex_lat - ring[0].vertex_lat) < 1e-9 and abs(ring[60].vertex_lon - ring[0].vertex_lon) < 1e-9


def test_freshness_grades(spark):
    from smogline.operators.quality import check_freshness

    as_of = ts("2024-01-15T12:00:00")
    for hours, status in ((1, "pass"), (3, "warn"), (7, "error")):
        live = live_df(spark, [live_row(1, 1, "2024-01-15T00:00:00")]).withColumn(
            "ingested_at", F.lit(as_of - dt.timedelta(hours=hours)))
        out = check_freshness(live, as_of).first()
        assert (out.status, out.age_seconds) == (status, hours * 3600)
    empty = live_df(spark, [])
    assert check_freshness(empty, as_of).first().status == "error"


def test_recent_window_reports_on_an_empty_table_return_no_rows(spark, scratch, data_dir):
    from smogline.plans import queries as q

    for name in ("live_readings", "simulated_hourly", "stations", "sent_alerts", "delivery_receipts",
                 "feed_responses", "daily_files"):
        src = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (src.limit(0) if name == "live_readings" else src).write.parquet(f"{scratch}/{name}.parquet")
    for query in (q.station_stats, q.worst_stations, q.recent_daily_report, q.alerts_on_day, q.hourly_series):
        assert query(spark, scratch).count() == 0, query.__name__
    assert q.source_freshness(spark, scratch).first().status == "error"
