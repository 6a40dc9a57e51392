"""Jobs that write: insert-once ingestion, one-time loads, the outbox, the ledger, exports.

Each job takes its inputs as DataFrames and its targets as paths, so the same
job runs over landed files, a streaming micro-batch or a test's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions.pollutants import DEFAULT_CITY
from smogline.functions.timeparts import as_timestamp, ts_lit
from smogline.operators import alerts as al
from smogline.operators import limit_history as lh
from smogline.operators import readings as rd
from smogline.operators.reports import reference_time
from smogline.operators.rollups import limits_of_counts, value_counts
from smogline.sources import daily_files, feed, sinks
from smogline.sources.tables import LEDGER_SCHEMA

LIVE_KEY = ("objectid", "fecha_carg")
ITEM_KEY = ("station_id", "alert_at", "pollutant")


def reading_day() -> Column:
    """UTC day of a raw reading. Raw readings are stored by it, so insert-once
    checks and day recomputations read only the days a batch touches."""
    return F.to_date("fecha_carg")


def alert_day() -> Column:
    """UTC day of an alerted reading; the outbox and the ledger are stored by it."""
    return F.to_date("alert_at")


def ingest_live(spark: SparkSession, arrivals: DataFrame, target: str, batch_id=None) -> DataFrame:
    """Append unseen readings of an arrival batch to the raw live table, the lowest id winning.

    Returns the inserted rows; running the same batch again inserts nothing new.
    """
    return sinks.append_new(spark, arrivals, target, LIVE_KEY, [F.col("id")], batch_id, day_of=reading_day())


def load_once(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to ``target`` only when the target is empty; return the target's rows."""
    sinks.backfill_once(spark, df, target)
    return spark.read.parquet(target)


def load_daily_history(spark: SparkSession, files: DataFrame, stations: DataFrame, target: str,
                       report: str) -> DataFrame:
    """Load the daily history files once and report every file that was skipped or loaded nothing.

    The report (file, mapped header, data lines, rows loaded, status) is
    written next to the table on every run, so skipped stems, unknown
    stations and conflicting headers are visible. Returns the table's rows.
    """
    table = load_once(spark, daily_files.load_daily_history(files, stations), target)
    audit = daily_files.header_audit(files, stations, loaded=table)
    audit.where(F.col("status") != F.lit("loaded")).write.mode("overwrite").parquet(report)
    return table


def ingest_feed(spark: SparkSession, responses: DataFrame, target: str, quarantine: str, batch_id=None):
    """Validate feed responses, quarantine rejected batches and insert unseen readings once.

    Returns ``(inserted, rejected)``. Rejections are written under the
    batch's own partition, so a retried batch replaces them.
    """
    valid, rejected = feed.validate_records(responses, reject="batch")
    readings = feed.ingest_records(valid)
    batch = str(batch_id) if batch_id is not None else sinks.VersionedTables.new_run_id()
    (
        rejected.withColumn("batch_id", F.lit(batch)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine)
    )
    order = [F.col("response_id"), F.col("ingested_at")]
    inserted = sinks.append_new(spark, readings, target, LIVE_KEY, order, batch, day_of=reading_day())
    stored = sinks.read_or_empty(spark, quarantine, _with_batch(rejected.schema))
    return inserted, stored.where(F.col("batch_id") == batch).drop("batch_id")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.StringType())])


def write_quarantine(spark: SparkSession, responses: DataFrame, quarantine: str) -> DataFrame:
    """Write every record that breaks the contract (row-level rejection) to a quarantine table."""
    _, rejected = feed.validate_records(responses, reject="row")
    rejected.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def dispatch_alerts(spark: SparkSession, alerts: DataFrame, ledger: DataFrame, outbox: str) -> DataFrame:
    """Notifier pass: one outbox message per item of every pending alert.

    The outbox is keyed by (station, instant, pollutant); a message already
    in the outbox is not written again, so re-running before deliveries
    are recorded adds nothing. Returns the whole outbox.
    """
    pending = al.pending_alerts(alerts, ledger)
    messages = al.alert_outbox(al.explode_alerts(pending))
    sinks.append_new(spark, messages, outbox, ITEM_KEY, [F.col("message")], day_of=alert_day())
    return sinks.read_appended(spark, outbox, messages.schema)


def record_deliveries(spark: SparkSession, receipts: DataFrame, items: DataFrame, ledger_path: str,
                      base_ledger: DataFrame | None = None, city: str | None = None) -> DataFrame:
    """Append successfully delivered items to the ledger once each; replaying receipts adds nothing.

    ``base_ledger`` holds rows recorded before this ledger folder existed.
    Returns the rows appended by this run.
    """
    stored = sinks.read_appended(spark, ledger_path, LEDGER_SCHEMA).select(*LEDGER_SCHEMA.fieldNames())
    known = stored if base_ledger is None else stored.unionByName(base_ledger.select(*stored.columns))
    kwargs = {} if city is None else {"city": city}
    new = al.record_deliveries(receipts, known, items, **kwargs)
    return sinks.append_new(spark, new, ledger_path, ITEM_KEY, [F.col("sent_at")], day_of=alert_day())


def refresh_limits(spark: SparkSession, state: str, live_raw: DataFrame, simulated_raw: DataFrame, city: str = DEFAULT_CITY,
                   until=None) -> DataFrame:
    """Bring the limits stored under ``state`` up to date with newly arrived readings; return every limit that moved.

    ``state`` keeps the limits, the value counts that they follow from, and the
    arrival time up to which readings are counted. Only live readings that arrived
    since are read, so a refresh costs as much as there is new, and running it
    again without new readings changes nothing. The three commit together.
    ``until`` leaves later arrivals to the next refresh. The first refresh starts
    from the simulated archive.
    """
    store = sinks.VersionedTables(spark, state)
    if store.current_run() is None:
        counts = value_counts(lh.counted(simulated_raw, city))
        limits, since = limits_of_counts(counts), None
    else:
        counts, limits = store.read("value_counts"), store.read("hourly_limits")
        since = store.read("counted_until").first()[0]
    new = live_raw if since is None else live_raw.where(F.col("ingested_at") >= F.lit(since))
    if until is None:
        latest = new.agg(F.max("ingested_at")).first()[0]
        until = since if latest is None else latest + dt.timedelta(microseconds=1)
    new = new.where(F.col("ingested_at") < F.lit(until))
    run = store.new_run_id()
    store.write(run, "value_counts", lh.added_counts(counts, value_counts(lh.changes(new, simulated_raw, city), F.col("w"))))
    store.write(run, "hourly_limits", limits_of_counts(spark.read.parquet(store.path(run, "value_counts"))))
    store.write(run, "counted_until", spark.createDataFrame([(until,)], "until timestamp"))
    store.commit(run)
    return lh.moved_limits(limits, store.read("hourly_limits"))


def archive_old_readings(spark: SparkSession, raw: str, as_of=None, days: int = 90) -> DataFrame:
    """Move readings measured more than ``days`` before ``as_of`` from the table ``live`` under ``raw`` to its monthly archive.

    ``as_of`` defaults to the latest measurement. The moved readings are written to the
    archive first, then the rest as the table's new version; both count from the
    commit on. A run that stops before it leaves all readings in the table, and what it
    wrote to the archive is never read. Readings without a time stay. Returns for
    each month the readings ``archived`` by this run and those ``kept``.
    """
    store = sinks.VersionedTables(spark, raw)
    live = store.read("live")
    as_of = as_timestamp(as_of) if as_of is not None else reference_time(live)
    old = F.coalesce(F.col("fecha_carg") < ts_lit(as_of - dt.timedelta(days=days)), F.lit(False)) if as_of else F.lit(False)
    month = F.trunc("fecha_carg", "month")
    moved = live.where(old).withColumn("month", month)
    if not moved.isEmpty():
        run = store.new_run_id()
        moved.write.partitionBy("month").parquet(f"{store.root}/archive/run_id={run}")
        store.write(run, "live", live.where(~old))
        store.commit(run)
        moved = archived_readings(spark, raw).where(F.col("run_id") == run)
    counts = moved.select("month", F.lit(1).alias("a"), F.lit(0).alias("k")).unionByName(
        store.read("live").select(month.alias("month"), F.lit(0).alias("a"), F.lit(1).alias("k")).where("month IS NOT NULL"))
    return counts.groupBy("month").agg(F.sum("a").alias("archived"), F.sum("k").alias("kept"))


def archived_readings(spark: SparkSession, raw: str) -> DataFrame:
    """The readings in the archive under ``raw``, with their ``month`` and the ``run_id`` that moved them."""
    done = spark.read.parquet(f"{raw}/_commits").select("run_id")
    return spark.read.parquet(f"{raw}/archive").withColumn("month", F.col("month").cast("date")).join(done, "run_id", "left_semi")


def export_json(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines (NaN and infinities as null) to ``path``; return what was written."""
    records = sinks.json_records(df)
    sinks.write_json_lines(records, path)
    return spark.read.text(path).withColumnRenamed("value", "json")
