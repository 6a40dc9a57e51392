"""Trends, episodes and coverage against values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from smogline.operators import trends


def test_monthly_trends_compare_with_the_year_before_only(spark):
    rows = [(1, date(2023, 1, 5), 10.0), (1, date(2023, 1, 6), 20.0), (1, date(2024, 1, 1), 18.0), (1, date(2024, 2, 1), 7.0),
            (1, date(2024, 3, 1), None), (None, date(2024, 1, 1), 99.0)]
    daily = spark.createDataFrame(rows, "station_id long, day date, avg_no2 double").selectExpr(
        "*", "CAST(NULL AS double) AS avg_pm10", "CAST(NULL AS double) AS avg_pm25")
    got = {(r.month.isoformat(), r.days, r.mean, r.previous, r.change) for r in trends.monthly_trends(daily).collect()}
    assert got == {("2023-01-01", 2, 15.0, None, None), ("2024-01-01", 1, 18.0, 15.0, 3.0), ("2024-02-01", 1, 7.0, None, None)}


def test_episodes_cross_midnight_and_end_at_a_missing_hour(spark):
    rows = [("2024-01-01 22:10:00", 30.0), ("2024-01-01 22:50:00", 40.0), ("2024-01-01 23:00:00", 26.0), ("2024-01-02 00:00:00", 50.0),
            ("2024-01-02 01:00:00", None), ("2024-01-02 02:00:00", 26.0), ("2024-01-02 03:00:00", 25.0)]
    merged = spark.createDataFrame(rows, "t string, no2 double").selectExpr(
        "1L AS station_id", "CAST(t AS timestamp) AS measured_at", "no2", *[f"CAST(NULL AS double) AS {p}" for p in ("pm25", "pm10", "o3", "so2")])
    got = {(str(r.first_hour), str(r.last_hour), r.hours, r.peak) for r in trends.pollution_episodes(
        merged).selectExpr("string(first_hour) first_hour", "string(last_hour) last_hour", "hours", "peak").collect()}
    assert got == {("2024-01-01 22:00:00", "2024-01-02 00:00:00", 3, 50.0), ("2024-01-02 02:00:00", "2024-01-02 02:00:00", 1, 26.0)}


def test_a_silent_station_keeps_getting_rows(spark):
    rows = [(1, "2024-01-01 20:30:00"), (1, "2024-01-01 20:40:00"), (1, "2024-01-01 23:00:00"), (1, "2024-01-03 00:00:00"), (2, "2024-01-04 05:15:00")]
    live = spark.createDataFrame(rows, "objectid long, t string").selectExpr("objectid", "CAST(t AS timestamp) AS fecha_carg")
    got = {(r.station_id, r.day.day): (r.expected, r.filled, r.coverage, r.quiet)
           for r in trends.reading_coverage(live, datetime(2024, 1, 4, 5, 15)).collect()}
    assert got == {(1, 1): (4, 2, 0.5, False), (1, 2): (24, 0, 0.0, True), (1, 3): (24, 1, 1 / 24, False), (1, 4): (6, 0, 0.0, True),
                   (2, 4): (1, 1, 1.0, False)}


def test_eight_hour_means_use_the_hours_that_exist(spark):
    # 00:00 to 03:00 at 200, then nothing until 10:00: its eight hours hold only itself and 03:00.
    rows = [(f"2024-12-31 0{h}:00:00", 200.0) for h in range(4)] + [("2024-12-31 10:00:00", 30.0), ("2024-12-31 23:00:00", 130.0),
                                                                    ("2025-01-01 00:00:00", 112.0)]
    merged = spark.createDataFrame(rows, "t string, o3 double").selectExpr(
        "1L AS station_id", "CAST(t AS timestamp) AS measured_at", "o3", *[f"CAST(NULL AS double) AS {p}" for p in ("so2", "no2", "co", "pm10", "pm25")])
    got = {(r.year, r.rule): (r.value, r.allowed, r.exceeded) for r in trends.annual_compliance(merged).collect()}
    # On 1 January the mean of 130 and 112 is 121, above 120, though that day's only hour isn't.
    assert got == {(2024, "o3_8h"): (1.0, 25.0, False), (2025, "o3_8h"): (1.0, 25.0, False)}


def test_limits_are_exceeded_only_above_what_is_allowed(spark):
    rows = [(f"2024-05-{d:02d} 12:00:00", 126.0 if d <= 4 else 125.0, 11.0 if d == 9 else 10.0) for d in range(1, 11)]
    merged = spark.createDataFrame(rows, "t string, so2 double, co double").selectExpr(
        "1L AS station_id", "CAST(t AS timestamp) AS measured_at", "so2", "co", *[f"CAST(NULL AS double) AS {p}" for p in ("o3", "no2", "pm10", "pm25")])
    got = {r.rule: (r.value, r.exceeded) for r in trends.annual_compliance(merged).collect()}
    assert got == {"so2_day": (4.0, True), "so2_hour": (0.0, False), "co_8h": (1.0, True)}
