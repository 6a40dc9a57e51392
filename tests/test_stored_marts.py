"""Jobs that keep tables: reports from stored marts, limits refreshed in steps, retention, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import spark_rows
from rows import live_df, live_row, simulated_df, ts
from smogline.operators import limit_history, rollups
from smogline.plans import inputs, jobs, rebuild
from smogline.plans import queries as q
from smogline.plans.inputs import Sources
from smogline.sources import archive
from smogline.sources.sinks import VersionedTables

REPORTS = ("hourly_mart", "daily_mart", "weekly_mart", "station_dimension", "current_alerts", "latest_per_station", "station_list",
           "alert_severity", "alert_digest", "station_severity_history", "exceedance_hours", "station_stats", "pollution_episodes")


@pytest.fixture()
def warehouse(spark, data_dir, scratch):
    rebuild.rebuild_marts(spark, f"{data_dir}/sf0.001", scratch)
    yield scratch
    spark.conf.unset(inputs.WAREHOUSE)


def test_reports_read_stored_marts_and_no_raw_log(spark, data_dir, warehouse):
    root = f"{data_dir}/sf0.001"
    plain = {name: getattr(q, name)(spark, root) for name in REPORTS}
    plain = {name: spark_rows(df, df.columns) for name, df in plain.items()}
    spark.conf.set(inputs.WAREHOUSE, warehouse)
    for name in REPORTS:
        report = getattr(q, name)(spark, root)
        assert all(f"{warehouse}/runs/" in f for f in report.inputFiles()) and report.inputFiles(), name
        assert spark_rows(report, report.columns) == plain[name], name


def test_a_process_deletes_its_older_runs(spark, scratch):
    store, runs = VersionedTables(spark, scratch), []
    for i in range(4):
        runs.append(store.new_run_id())
        store.write(runs[-1], "t", spark.range(i))
        store.commit(runs[-1])
    assert store.read("t").count() == 3
    assert spark.read.parquet(store.path(runs[2], "t")).count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(store.path(runs[1], "t"))


def test_limits_refreshed_in_steps_equal_those_of_all_readings(spark, data_dir, scratch):
    s = Sources(spark, f"{data_dir}/sf0.001")
    for month in (3, 9, 9, 12):
        jobs.refresh_limits(spark, scratch, s.live_raw, s.simulated_raw, until=dt.datetime(2025, month, 5, tzinfo=dt.timezone.utc))
    assert jobs.refresh_limits(spark, scratch, s.live_raw, s.simulated_raw).count() > 0
    assert jobs.refresh_limits(spark, scratch, s.live_raw, s.simulated_raw).count() == 0
    stored, whole = VersionedTables(spark, scratch).read("hourly_limits"), rollups.hourly_limits(s.merged)
    assert spark_rows(stored, whole.columns) == spark_rows(whole, whole.columns)


def test_a_live_reading_takes_its_simulated_twin_out_of_the_limits(spark, scratch):
    simulated = archive.load_simulated_archive(simulated_df(spark, [
        (1, 7, "2025-01-01T10:00:00Z", "A", {"no2": 10.0}), (2, 7, "2025-01-02T10:00:00Z", "A", {"no2": 30.0})]))
    jobs.refresh_limits(spark, scratch, live_df(spark, []), simulated)
    moved = jobs.refresh_limits(spark, scratch, live_df(spark, [live_row(1, 7, "2025-01-02T10:00:00", "A", no2=50.0)]), simulated)
    assert [(r.station_id, r.hour_of_day, r.pollutant, r.old_limit, r.new_limit) for r in moved.collect()] == [(7, 10, "no2", 25.0, 40.0)]


def raw_table(spark, folder, rows):
    store = VersionedTables(spark, folder)
    run = store.new_run_id()
    store.write(run, "live", live_df(spark, rows))
    store.commit(run)
    return store


def test_retention_keeps_every_reading_once_through_a_stop_at_any_step(spark, scratch, monkeypatch):
    rows = [live_row(1, 1, "2025-01-31T23:59:59"), live_row(2, 1, "2025-02-01T00:00:00"), live_row(3, 1, "2025-04-01T00:00:00"),
            live_row(4, 2, "2025-05-02T00:00:00"), live_row(5, 2, "2025-01-05T00:00:00")]
    store = raw_table(spark, scratch, rows)

    def everywhere():
        try:
            archived = [r.id for r in jobs.archived_readings(spark, scratch).collect()]
        except Exception as err:
            assert "PATH_NOT_FOUND" in str(err)
            archived = []
        return sorted(archived), sorted(r.id for r in store.read("live").collect())

    for step in ("write", "commit"):
        with monkeypatch.context() as stopped:
            def stop(*args, **kwargs):
                raise RuntimeError("stopped for the test")

            stopped.setattr(VersionedTables, step, stop)
            with pytest.raises(RuntimeError):
                jobs.archive_old_readings(spark, scratch)
        assert everywhere() == ([], [1, 2, 3, 4, 5])
    # 90 days before 2 May begin on 1 February; a reading on the boundary stays.
    got = {(r.month.month, r.archived, r.kept) for r in jobs.archive_old_readings(spark, scratch).collect()}
    assert got == {(1, 2, 0), (2, 0, 1), (4, 0, 1), (5, 0, 1)}
    assert everywhere() == ([1, 5], [2, 3, 4])
    assert sum(r.archived for r in jobs.archive_old_readings(spark, scratch, as_of=ts("2025-05-02T00:00:00")).collect()) == 0
    assert everywhere() == ([1, 5], [2, 3, 4])


def test_limits_of_each_month_need_no_row_per_month_and_value(spark):
    simulated = archive.load_simulated_archive(simulated_df(spark, [
        (1, 7, "2025-01-01T10:00:00Z", "A", {"no2": 10.0}), (2, 7, "2025-01-02T10:00:00Z", "A", {"no2": 30.0})]))
    late = [live_row(1, 7, "2025-01-02T10:00:00", "A", no2=50.0), live_row(2, 7, "2025-03-01T10:00:00", "A")]
    limits = limit_history.monthly_limits(live_df(spark, late), simulated)
    assert {(r.limits_from.month, r.p75_no2, r.n) for r in limits.collect()} == {(1, 25.0, 2), (2, 40.0, 2), (3, 40.0, 2)}
    assert "Generate" not in limits._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["reconcile_layers", "quality_report"])
def test_checks_count_stored_layers_without_their_long_texts(spark, data_dir, name):
    plan = getattr(q, name)(spark, f"{data_dir}/sf0.001")
    read = [f for f in plan.inputFiles() if "/steps/" in f]
    assert read and not any("live_readings" in f for f in plan.inputFiles())
    assert not any("geo_shape" in spark.read.parquet(f).columns and "ingested_at" in spark.read.parquet(f).columns for f in read)


def test_limits_are_refreshed_from_the_columns_they_are_learned_from(spark, scratch):
    live = live_df(spark, [live_row(1, 7, "2025-01-02T10:00:00", "A", no2=50.0)]).select("ingested_at", *limit_history.LEARNED_FROM)
    moved = jobs.refresh_limits(spark, scratch, live, live.drop("ingested_at").where("false"))
    assert [(r.pollutant, r.old_limit, r.new_limit) for r in moved.collect()] == [("no2", None, 50.0)]
