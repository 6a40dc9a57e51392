"""The standard derivations from a folder of raw tables.

``Sources`` reads the raw tables under one root and builds, lazily and at
most once, the layers that many jobs share: the insert-once raw live table,
the raw simulated table, the merged readings, the marts and the alerts.
The learned limits, which are small and read by every alert job, are cut
from their lineage with ``checkpoint()`` into the session's shared
checkpoint folder, so they are computed once per run, their size is known
before they are broadcast, and they survive the loss of an executor.

Where the session setting ``smogline.warehouse`` names the output folder of
``rebuild_marts``, the layers that are marts are read from its last committed
refresh instead, so that reports, alerts and checks scan no raw log for them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.pollutants import DEFAULT_CITY
from smogline.operators import alerts as al
from smogline.operators import readings as rd
from smogline.operators import reports as rp
from smogline.operators import rollups as ru
from smogline.plans.session import job_folder, materialize, prepare
from smogline.sources import archive, daily_files, tables
from smogline.sources.sinks import VersionedTables

#: Session setting: the folder of stored marts to answer from.
WAREHOUSE = "smogline.warehouse"
#: The mart that holds each layer.
MARTS = {
    "merged": "merged_hourly_readings", "hourly": "hourly_mart", "daily": "daily_mart", "weekly": "weekly_mart",
    "dimension": "station_dimension", "limits": "hourly_limits", "detail": "reading_detail", "alerts": "current_alerts",
}


class Sources:
    """Raw tables under ``root`` and the layers derived from them."""

    def __init__(self, spark: SparkSession, root: str, city: str = DEFAULT_CITY, as_of=None, stored: bool = True):
        """``stored=False`` derives every layer from the raw tables, whatever the session's warehouse."""
        self.spark = prepare(spark)
        self._read_marts(spark.conf.get(WAREHOUSE, None) if stored else None, *MARTS)
        self.root = root
        self.city = city
        self._as_of = as_of

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def _read_marts(self, warehouse: str | None, *layers: str) -> None:
        self.marts = {layer: warehouse for layer in layers if warehouse}

    def written(self, *layers: str) -> "Sources":
        """Write the marts of the named layers in full into a fresh warehouse and read them from there.

        With a warehouse in the session's settings nothing is written.
        """
        if not self.marts:
            store = VersionedTables(self.spark, job_folder(self.spark, "warehouse"))
            run = store.new_run_id()
            for layer in layers:
                store.write(run, MARTS[layer], getattr(self, layer))
            store.commit(run)
            self._read_marts(store.root, *layers)
            for layer in layers:
                self.__dict__.pop(layer)
        return self

    def _mart(self, layer: str, build) -> DataFrame:
        if layer not in self.marts:
            return build()
        table = VersionedTables(self.spark, self.marts[layer]).read(MARTS[layer])
        return table.withColumn("city", F.lit(self.city))

    def pin(self, *layers: str) -> "Sources":
        """Compute the named layers once and checkpoint them, for jobs that read each many times."""
        for name in layers:
            self.__dict__[name] = materialize(getattr(self, name))
        return self

    # Raw layers -----------------------------------------------------------------------------

    @cached_property
    def live_arrivals(self) -> DataFrame:
        return self.table(tables.LIVE)

    @cached_property
    def live_raw(self) -> DataFrame:
        """Raw live table: first arrival per (station, instant)."""
        return rd.first_arrivals(self.live_arrivals)

    @cached_property
    def simulated_raw(self) -> DataFrame:
        return archive.load_simulated_archive(self.table(tables.SIMULATED))

    @cached_property
    def stations(self) -> DataFrame:
        return self.table(tables.STATIONS)

    @cached_property
    def history(self) -> DataFrame:
        return daily_files.load_daily_history(self.table(tables.DAILY_FILES), self.stations)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(tables.LEDGER)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table(tables.RECEIPTS)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table(tables.FEED)

    # Shared layers --------------------------------------------------------------------------

    @cached_property
    def live(self) -> DataFrame:
        """Staged live readings with the city column."""
        if "merged" in self.marts:
            return self.merged.where("source = 'real'").drop("source")
        return rd.stage(self.live_raw).withColumn("city", F.lit(self.city))

    @cached_property
    def merged(self) -> DataFrame:
        return self._mart("merged", lambda: rd.merge_logs(
            self.live_arrivals, archive.parse_archive(self.table(tables.SIMULATED)), self.city))

    @cached_property
    def hourly(self) -> DataFrame:
        return self._mart("hourly", lambda: ru.hourly_rollup(self.merged))

    @cached_property
    def daily_rollup(self) -> DataFrame:
        return ru.daily_rollup(self.merged)

    @cached_property
    def daily(self) -> DataFrame:
        return self._mart("daily", lambda: ru.merge_daily(self.daily_rollup, self.history, self.city))

    @cached_property
    def weekly(self) -> DataFrame:
        return self._mart("weekly", lambda: ru.weekly_rollup(self.merged))

    @cached_property
    def dimension(self) -> DataFrame:
        return self._mart("dimension", lambda: ru.station_dimension(self.merged))

    @cached_property
    def detail(self) -> DataFrame:
        return self._mart("detail", lambda: rd.reading_detail(self.live, self.city))

    @cached_property
    def limits(self) -> DataFrame:
        return self._mart("limits", lambda: materialize(ru.hourly_limits(self.merged)))

    @cached_property
    def alerts(self) -> DataFrame:
        return self._mart("alerts", lambda: al.exceedances(self.live, self.limits))

    @cached_property
    def items(self) -> DataFrame:
        return al.explode_alerts(self.alerts)

    @cached_property
    def station_limits(self) -> DataFrame:
        return ru.station_limits(self.limits, self.stations)

    @cached_property
    def latest(self) -> DataFrame:
        return rp.latest_per_station(self.hourly)

    @property
    def as_of(self):
        """Reference time of recent-window reports: given, or the latest live measurement."""
        if self._as_of is None:
            stored = "merged" in self.marts
            self._as_of = rp.reference_time(self.live, "measured_at") if stored else rp.reference_time(self.live_arrivals)
        return self._as_of
