"""Marts are published only if they pass the rules counted while they are written."""

from __future__ import annotations

from pyspark.sql import functions as F

from smogline.operators import quality as qa
from smogline.plans import publish
from smogline.plans import queries as q
from smogline.plans.inputs import Sources
from smogline.sources.sinks import VersionedTables

MART = "hour timestamp_ntz, station_id int, station_name string, city string, n bigint, avg_no2 double"


def publish_rows(spark, rows, folder):
    """Publish made-up ``(hour, station_id, station_name, city, n, avg_no2)`` and return failures by rule, and the verdict."""
    df = spark.createDataFrame([], MART) if not rows else spark.createDataFrame(
        rows, MART.replace("timestamp_ntz", "string")).withColumn("hour", F.col("hour").cast("timestamp_ntz"))
    stations = spark.createDataFrame([(1,), (2,), (2,), (None,)], "station_id int")
    rules = publish.mart_rules("hourly_mart", "hour", "Valencia", (("avg_no2", 0, 500), ("n", 0, 20)), strict=["n"])
    out = publish.publish_checked(df, "hourly_mart", rules, ["hour", "station_id", "city"], stations, folder)
    assert len({published for *_, published in out}) == 1 and len(out) == 10
    return {rule: n for _, rule, _, n, _ in out if n}, out[0][-1]


def test_a_table_with_errors_does_not_replace_the_published_one(spark, scratch):
    store = VersionedTables(spark, f"{scratch}/hourly_mart")
    good = [("2025-01-01 00:00:00", 1, "a", "Valencia", 3, 10.0), ("2025-01-01 00:00:00", 2, "b", "Valencia", 20, 500.0)]
    bad = good + [good[0], good[0], (None, None, None, None, None, None), (None, None, "c", None, 21, None),
                  ("2025-01-01 01:00:00", 9, "d", "Elsewhere", 1, -1.0)]
    assert publish_rows(spark, bad, scratch) == ({
        "not_null:hour": 2, "not_null:station_id": 2, "not_null:station_name": 1, "not_null:city": 2, "not_null:n": 1,
        "accepted:city": 1, "relationship": 1, "range:avg_no2": 1, "range:n": 1, "unique": 2}, False)
    assert store.current_run() is None
    assert publish_rows(spark, good, scratch) == ({}, True)
    assert publish_rows(spark, bad, scratch)[1] is False
    assert store.read("hourly_mart").count() == 2
    warned = [("2025-01-01 00:00:00", 1, "a", "Valencia", 3, 501.0)]
    assert publish_rows(spark, warned, scratch) == ({"range:avg_no2": 1}, True)
    assert store.read("hourly_mart").count() == 1
    assert publish_rows(spark, [], scratch) == ({}, True)


def test_counts_equal_those_of_the_single_checks(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = publish.publish_checked_marts(spark, root, scratch).collect()
    s = Sources(spark, root)
    for table, df, time, ranges in (("hourly_mart", s.hourly, "hour", q.HOURLY_RANGES), ("daily_mart", s.daily, "day", q.DAILY_RANGES)):
        got = {r.rule: r.failures for r in rows if r.table_name == table}
        want = {f"range:{c}": qa.check_range(df, c, lo, hi).count() for c, lo, hi in ranges}
        want |= {f"not_null:{c}": df.where(f"{c} IS NULL").count() for c in (time, "city", "station_id", "station_name", "n")}
        want |= {"accepted:city": 0, "relationship": qa.check_relationship(df, s.dimension).count(),
                 "unique": qa.check_unique(df, [time, "station_id", "city"]).count()}
        assert got == want
        if all(r.published for r in rows if r.table_name == table):
            assert VersionedTables(spark, f"{scratch}/{table}").read(table).count() == df.count()
