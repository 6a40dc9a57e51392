"""Summaries of series and limits against values worked out by hand."""

from __future__ import annotations

from datetime import date

from smogline.operators import reports


def test_exceedance_hours_of_a_renamed_station(spark):
    rows = [(1, "A", "2024-01-05 10:10:00", 20.0, None), (1, "B", "2024-01-05 10:40:00", 32.0, None),
            (1, "A", "2024-01-05 11:00:00", 25.0, None), (1, "A", "2024-02-01 00:00:00", None, 15.01), (None, "A", "2024-01-05 10:00:00", 99.0, 99.0)]
    merged = spark.createDataFrame(rows, "station_id long, station_name string, t string, no2 double, pm25 double").selectExpr(
        "*", "CAST(t AS timestamp) AS measured_at", *[f"CAST(NULL AS double) AS {p}" for p in ("pm10", "o3", "so2")])
    got = {r.month: (r.hours, r.over_no2, r.over_pm25, r.over_o3) for r in reports.exceedance_hours(merged).collect()}
    assert got == {date(2024, 1, 1): (2, 1, None, None), date(2024, 2, 1): (1, None, 1, None)}


def test_daily_series_summary(spark):
    rows = [(1, date(2024, 1, 9), 10.0, None), (1, date(2024, 1, 8), 20.0, None), (1, date(2024, 1, 1), 90.0, 9.0), (None, date(2024, 1, 9), 1.0, 1.0)]
    daily = spark.createDataFrame(rows, "station_id long, day date, avg_no2 double, avg_pm10 double").selectExpr("*", "avg_pm10 AS avg_pm25")
    got = {r.pollutant: (r.mean, r.max, r.points) for r in reports.daily_series_summary(daily, "2024-01-10T00:00:00Z").collect()}
    assert got == {"no2": (15.0, 20.0, 2), "pm10": (None, None, 2), "pm25": (None, None, 2)}


def test_recent_raw_readings_breaks_ties_by_larger_id(spark):
    raw = spark.createDataFrame([(1, 5), (2, 5), (3, 4), (4, 6)], "id long, fecha_carg long")
    assert [r.id for r in reports.recent_raw_readings(raw, 2).collect()] == [4, 2]
