"""Named queries over a folder of raw tables.

Every function takes ``(spark, root)``, reads the raw tables under ``root``
and returns a DataFrame. Parameters that the query documents (reference
time, city, top-k sizes, time windows) are keyword arguments with the
product's defaults; the reference time defaults to the latest live
measurement, so a replayed history answers as of its own end.

Queries whose job is to write (ingestion, loads, the outbox, the ledger,
exports, the mart rebuild) run that job into a fresh folder under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.pollutants import DEFAULT_CITY, DEFAULT_ZONE
from smogline.functions.timeparts import as_timestamp
from smogline.operators import alerts as al
from smogline.operators import limit_history as lh
from smogline.operators import quality as qa
from smogline.operators import readings as rd
from smogline.operators import reports as rp
from smogline.operators import rollups as ru
from smogline.operators import trends
from smogline.plans import jobs
from smogline.plans.inputs import Sources
from smogline.plans.session import job_folder, materialize
from smogline.sources import daily_files, feed
from smogline.sources.sinks import VersionedTables

# Readings and raw tables ---------------------------------------------------------------------


def dedup_live_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw live table built insert-once from the arrival log (first arrival per key wins)."""
    s = Sources(spark, root)
    return jobs.ingest_live(spark, s.live_arrivals, f"{job_folder(spark, 'raw_live')}/live")


def load_simulated_archive(spark: SparkSession, root: str) -> DataFrame:
    """Raw simulated table, loaded once from the archive lines."""
    s = Sources(spark, root)
    return jobs.load_once(spark, s.simulated_raw, f"{job_folder(spark, 'raw_simulated')}/simulated")


def load_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily table loaded once from the per-station history files, with a report of skipped files."""
    s = Sources(spark, root)
    folder = job_folder(spark, "raw_daily")
    return jobs.load_daily_history(spark, s.table("daily_files"), s.stations, f"{folder}/daily", f"{folder}/report")


def daily_header_audit(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return daily_files.header_audit(s.table("daily_files"), s.stations)


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    return rd.ignored_corrections(Sources(spark, root).live_arrivals)


def station_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return rd.station_name_conflicts(Sources(spark, root).live_raw)


def merged_hourly_readings(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).merged


def ingestion_stats(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingestion_stats(Sources(spark, root).live_raw)


# Feed ------------------------------------------------------------------------------------------


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_records(Sources(spark, root).feed).select("response_id", "position", "record")


def ingest_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Validated feed readings inserted once into a raw live table; rejected batches quarantined."""
    s = Sources(spark, root)
    folder = job_folder(spark, "feed_ingest")
    inserted, _ = jobs.ingest_feed(spark, s.feed, f"{folder}/live", f"{folder}/quarantine")
    return inserted


def quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return jobs.write_quarantine(spark, s.feed, f"{job_folder(spark, 'feed_quarantine')}/quarantine")


def feed_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    valid, _ = feed.validate_records(s.feed, reject="batch")
    return feed.batch_summary(s.feed, feed.ingest_records(valid))


# Marts -----------------------------------------------------------------------------------------


def hourly_mart(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("hourly").hourly


def daily_rollup(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).daily_rollup


def daily_mart(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("daily").daily


def weekly_mart(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("weekly").weekly


def station_dimension(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("dimension").dimension


def hourly_limits(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("limits").limits


def approx_hourly_limits(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return ru.approx_hourly_limits(Sources(spark, root, city).merged)


def reading_detail(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("detail").detail


def current_alerts(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    return Sources(spark, root, city).written("alerts").alerts


def replay_alerts(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Alert items of all stored readings, each judged by the limits known at the start of the month it arrived in.

    Every month's limits are written to a table first.
    """
    s = Sources(spark, root, city)
    live, limits = materialize(s.live_raw.select("ingested_at", *lh.LEARNED_FROM)), f"{job_folder(spark, 'monthly_limits')}/limits"
    lh.monthly_limits(live, s.simulated_raw, city).repartition("limits_from").write.partitionBy("limits_from").parquet(limits)
    return lh.replayed_items(live, spark.read.parquet(limits), s.ledger, city)


def refresh_limits(spark: SparkSession, root: str, since=None, city: str = DEFAULT_CITY) -> DataFrame:
    """Every limit that moved with the readings that arrived from ``since`` on; the default is the last 30 days of arrivals."""
    s = Sources(spark, root, city)
    if since is None:
        latest = rp.reference_time(s.live_arrivals, "ingested_at")
        since = latest - dt.timedelta(days=30) if latest else dt.datetime.now(dt.timezone.utc)
    live, simulated = materialize(s.live_raw.select("ingested_at", *lh.LEARNED_FROM)), materialize(s.simulated_raw.select(*lh.LEARNED_FROM))
    state = job_folder(spark, "limits")
    jobs.refresh_limits(spark, state, live, simulated, city, until=as_timestamp(since))
    return jobs.refresh_limits(spark, state, live, simulated, city)


def station_severity_history(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The map's history of every station, from the stored marts alone."""
    s = Sources(spark, root, city).written("detail", "alerts", "dimension")
    return al.severity_history(s.detail, s.alerts, s.dimension)


def annual_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Every station and year against the European limit values."""
    return trends.annual_compliance(Sources(spark, root).merged)


def archive_old_readings(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Readings moved to the archive and kept, by month, for a new raw live table built from the arrival log."""
    raw = job_folder(spark, "retention")
    store = VersionedTables(spark, raw)
    run = store.new_run_id()
    store.write(run, "live", Sources(spark, root).live_raw)
    store.commit(run)
    return jobs.archive_old_readings(spark, raw, as_of, days)


def station_stats(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return ru.station_stats(s.live, s.as_of, days)


def station_ranking(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return ru.pollution_ranking(ru.station_stats(s.live, s.as_of, days))


def station_limits(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).station_limits


# Alerts ----------------------------------------------------------------------------------------


def alert_items(spark: SparkSession, root: str) -> DataFrame:
    return al.with_display(Sources(spark, root).items)


def pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    newest_first = [F.col("alert_at").desc(), "station_id", "limit_name"]
    return al.pending_alerts(s.alerts, s.ledger).drop("city").orderBy(*newest_first)


def pending_alert_items(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return al.pending_items(s.items, s.ledger)


def dispatch_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return jobs.dispatch_alerts(spark, s.alerts, s.ledger, f"{job_folder(spark, 'outbox')}/outbox")


def record_deliveries(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    s = Sources(spark, root, city)
    ledger = f"{job_folder(spark, 'ledger')}/ledger"
    return jobs.record_deliveries(spark, s.receipts, s.items, ledger, base_ledger=s.ledger, city=city)


def alert_severity(spark: SparkSession, root: str, latest: bool = True, null_flags: str = "propagate") -> DataFrame:
    return al.alert_severity(Sources(spark, root).alerts, latest, null_flags)


def alert_digest(spark: SparkSession, root: str, n: int = 50, zone: str = DEFAULT_ZONE) -> DataFrame:
    return al.alert_digest(Sources(spark, root).alerts, n, zone)


def alerts_on_day(spark: SparkSession, root: str, as_of=None, null_flags: str = "propagate") -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    day = as_timestamp(s.as_of).date() if s.as_of is not None else None
    return al.alerts_on_day(s.alerts, day, null_flags)


def station_alert_map(spark: SparkSession, root: str, since=None) -> DataFrame:
    s = Sources(spark, root)
    return rp.station_alert_map(s.dimension, s.alerts, since)


def station_status(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return rp.station_status(s.stations, al.alert_severity(s.alerts, latest=True))


def latest_vs_limits(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return rp.latest_vs_limits(s.latest, s.station_limits)


def network_summary(spark: SparkSession, root: str, since=None) -> DataFrame:
    s = Sources(spark, root)
    return rp.network_summary(s.dimension, s.alerts, since)


# Reports ---------------------------------------------------------------------------------------


def hourly_series(spark: SparkSession, root: str, as_of=None, period: str = "30 days", station_id=None,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    # Readings before the period can't be in its hours; this filter reaches the scan, one on the hour doesn't.
    recent = s.merged.where(F.col("measured_at") >= rp.period_start(s.as_of, period))
    return rp.hourly_series(ru.hourly_rollup(recent), s.as_of, period, station_id, zone)


def daily_series(spark: SparkSession, root: str, as_of=None, days: int = 7, metric: str = "avg_no2",
                 station_id=None, zone: str = DEFAULT_ZONE) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return rp.daily_series(s.daily, s.as_of, days, metric, station_id, zone)


def series_summary(spark: SparkSession, root: str, as_of=None, period: str = "30 days", station_id=None) -> DataFrame:
    return rp.series_summary(hourly_series(spark, root, as_of, period, station_id))


def daily_series_summary(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return rp.daily_series_summary(s.daily, s.as_of, days)


def exceedance_hours(spark: SparkSession, root: str) -> DataFrame:
    return rp.exceedance_hours(Sources(spark, root).merged)


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_trends(Sources(spark, root).daily)


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    return trends.pollution_episodes(Sources(spark, root).merged)


def reading_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of reporting hours with a reading, up to the latest reading of any station."""
    s = Sources(spark, root)
    return trends.reading_coverage(s.live_arrivals, s.as_of or dt.datetime.now(dt.timezone.utc))


def missing_pollutants(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return rp.missing_pollutants(Sources(spark, root).live_raw, n)


def coverage_rings(spark: SparkSession, root: str, window: str | None = None, n_points: int = 60) -> DataFrame:
    return rp.coverage_rings(Sources(spark, root).stations, rp.ring_radius(window), n_points)


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return rp.station_coordinates(Sources(spark, root).live_raw)


def last_update(spark: SparkSession, root: str, offset_hours: int = 2) -> DataFrame:
    return rp.last_update(Sources(spark, root).live_arrivals, offset_hours)


def recent_daily_report(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return rp.recent_daily_report(s.live_raw, s.as_of, days)


def latest_per_station(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).latest


def cleanest_stations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return rp.cleanest_stations(Sources(spark, root).latest, k)


def most_recent_hourly(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return rp.most_recent(Sources(spark, root).hourly, n)


def export_recent_hourly(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    recent = rp.most_recent(Sources(spark, root).hourly, n)
    return jobs.export_json(spark, recent, f"{job_folder(spark, 'export')}/hourly_json")


def worst_stations(spark: SparkSession, root: str, as_of=None, hours: int = 24, k: int = 5) -> DataFrame:
    s = Sources(spark, root, as_of=as_of)
    return rp.worst_stations(s.live_raw, s.as_of, hours, k)


def latest_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return rp.latest_raw_readings(Sources(spark, root).live_raw)


def recent_raw_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    shown = ["id", "objectid", "nombre", "direccion", "no2", "pm10", "pm25", "o3", "co", "so2", "calidad_am", "fecha_carg", "ingested_at"]
    return rp.recent_raw_readings(Sources(spark, root).live_raw.select(*shown), n)


def station_list(spark: SparkSession, root: str) -> DataFrame:
    return rp.station_list(Sources(spark, root).hourly)


def approx_daily_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_daily_station_counts(Sources(spark, root).live)


# Quality ---------------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null rules on the raw tables and the hourly and daily marts."""
    s = Sources(spark, root)
    return (
        qa.check_not_null(s.live_arrivals, ["objectid", "fecha_carg", "nombre"])
        .unionByName(qa.check_not_null(s.simulated_raw, ["objectid", "fecha_carg", "nombre"]))
        .unionByName(qa.check_not_null(s.hourly, ["hour", "station_id", "city"]))
        .unionByName(qa.check_not_null(s.daily, ["day", "station_id", "city"]))
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    keyed = "objectid IS NOT NULL AND fecha_carg IS NOT NULL"
    return (
        qa.check_unique(s.live_raw, ["objectid", "fecha_carg"], keyed)
        .unionByName(qa.check_unique(s.simulated_raw, ["objectid", "fecha_carg"], keyed))
        .unionByName(qa.check_unique(s.hourly, ["hour", "station_id"]))
        .unionByName(qa.check_unique(s.daily, ["day", "station_id"]))
    )


def check_accepted_values(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    s = Sources(spark, root, city)
    return (
        qa.check_accepted_values(s.daily, "source", ["historical_real", "intermediate"])
        .unionByName(qa.check_accepted_values(s.merged, "source", ["real", "simulated"]))
        .unionByName(qa.check_accepted_values(s.hourly, "city", [city]))
        .unionByName(qa.check_accepted_values(s.daily, "city", [city]))
    )


DAILY_RANGES = (("avg_no2", 0, 500), ("avg_pm25", 0, 500), ("avg_pm10", 0, 600), ("peak_no2", 0, 1000),
                ("peak_pm10", 0, 1000), ("n", 1, 50))
HOURLY_RANGES = (("avg_no2", 0, 500), ("n", 0, 20))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    out = None
    for df, ranges in ((s.daily, DAILY_RANGES), (s.hourly, HOURLY_RANGES)):
        for col, lo, hi in ranges:
            one = qa.check_range(df, col, lo, hi)
            out = one if out is None else out.unionByName(one)
    return out


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.check_relationship(s.hourly, s.dimension).unionByName(qa.check_relationship(s.daily, s.dimension))


def duplicate_limit_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_limit_keys(Sources(spark, root).limits)


def source_freshness(spark: SparkSession, root: str, as_of=None, warn_hours: float = 2, error_hours: float = 6):
    """How stale the raw live table is at ``as_of``, by default now."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    live = Sources(spark, root).live_arrivals
    return qa.check_freshness(live, as_of, dt.timedelta(hours=warn_hours), dt.timedelta(hours=error_hours))


def reconcile_layers(spark: SparkSession, root: str, city: str = DEFAULT_CITY, as_of=None) -> DataFrame:
    from smogline.operators.readings import stage

    s = Sources(spark, root, city, as_of)
    # No layer shows these texts, which are most of a raw reading's size.
    s.live_raw, s.simulated_raw = (df.drop("parametros", "mediciones", "fiwareid", "geo_shape") for df in (s.live_raw, s.simulated_raw))
    s.pin("live_raw", "simulated_raw", "history", "merged")

    layers = {
        "raw_live": s.live_raw,
        "raw_simulated": s.simulated_raw,
        "raw_daily": s.history,
        "staged_live": stage(s.live_raw),
        "staged_simulated": stage(s.simulated_raw),
        "staged_daily": stage(s.history, "fecha_medicion", with_text=False),
        "merged": s.merged,
        **mart_frames(s),
    }
    null_time = {
        "raw_live": s.live_raw.where(F.col("fecha_carg").isNull()),
        "raw_simulated": s.simulated_raw.where(F.col("fecha_carg").isNull()),
        "raw_daily": s.history.where(F.col("fecha_medicion").isNull()),
    }
    return qa.reconcile_layers(layers, null_time, list(mart_frames(s)))


def mart_frames(s: Sources) -> dict[str, DataFrame]:
    """The eight marts, by table name."""
    return {
        "hourly_mart": s.hourly,
        "daily_mart": s.daily,
        "weekly_mart": ru.weekly_rollup(s.merged),
        "station_dimension": s.dimension,
        "hourly_limits": s.limits,
        "reading_detail": rd.reading_detail(s.live, s.city),
        "current_alerts": s.alerts,
        "station_ranking": ru.pollution_ranking(ru.station_stats(s.live, s.as_of)),
    }


def quality_report(spark: SparkSession, root: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Every declared data test over raw tables and marts, one row per rule."""
    s = Sources(spark, root, city)
    # Only what the rules read is sorted and stored; the texts of a reading are most of its size.
    s.live_raw, s.simulated_raw = (df.select("objectid", "fecha_carg", "nombre") for df in (s.live_raw, s.simulated_raw))
    s.merged = s.merged.drop("reported_quality", "address", "zone_type", "emission_type")
    s.pin("live_raw", "simulated_raw", "history", "merged", "hourly", "daily")
    keyed = "objectid IS NOT NULL AND fecha_carg IS NOT NULL"
    rules = []
    for table, df in (("raw_live", s.live_raw), ("raw_simulated", s.simulated_raw)):
        for c in ("objectid", "fecha_carg", "nombre"):
            rules.append(qa.Rule(f"not_null_{c}", table, frame=df, condition=qa.null_violation(c)))
        rules.append(qa.Rule("unique_objectid_fecha_carg", table, qa.check_unique(df, ["objectid", "fecha_carg"], keyed),
                             kind="unique"))
    for c in ("objectid", "fecha_medicion", "nombre"):
        rules.append(qa.Rule(f"not_null_{c}", "raw_daily", frame=s.history, condition=qa.null_violation(c)))
    for table, df, time_col in (("daily_mart", s.daily, "day"), ("hourly_mart", s.hourly, "hour")):
        for c in (time_col, "station_id", "city", "station_name"):
            rules.append(qa.Rule(f"not_null_{c}", table, frame=df, condition=qa.null_violation(c)))
        rules.append(qa.Rule(f"unique_{time_col}_station_id", table, qa.check_unique(df, [time_col, "station_id"]),
                             kind="unique"))
        rules.append(qa.Rule("accepted_city", table, frame=df, condition=qa.value_violation("city", [city])))
        rules.append(qa.Rule("relationship_station_id", table, qa.check_relationship(df, s.dimension),
                             kind="relationship"))
    rules.append(qa.Rule("accepted_source", "daily_mart", frame=s.daily,
                         condition=qa.value_violation("source", ["historical_real", "intermediate"])))
    for col, lo, hi in DAILY_RANGES:
        severity = "error" if col == "n" else "warn"
        rules.append(qa.Rule(f"range_{col}", "daily_mart", severity=severity, frame=s.daily,
                             condition=qa.range_violation(col, lo, hi)))
    for col, lo, hi in HOURLY_RANGES:
        severity = "error" if col == "n" else "warn"
        rules.append(qa.Rule(f"range_{col}", "hourly_mart", severity=severity, frame=s.hourly,
                             condition=qa.range_violation(col, lo, hi)))
    rules.append(qa.Rule("unique_station_hour_of_day", "hourly_limits", qa.duplicate_limit_keys(s.limits),
                         severity="warn", kind="unique"))
    rules.sort(key=lambda r: (r.table, r.name))
    return qa.quality_report(rules)

