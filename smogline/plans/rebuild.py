"""The refresh job: rebuild the merged table and the eight marts from the raw tables.

The merged readings are written first and every mart reads them back from
the files, so the merge runs once per refresh. The learned limits are
written before the alerts are computed and the alerts read the written
limits. All nine tables of a refresh go under one run id and become visible
together when the run commits; a run that fails part-way leaves the
previous refresh readable. Staging is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.functions.pollutants import DEFAULT_CITY
from smogline.operators import alerts as al
from smogline.operators import readings as rd
from smogline.operators import rollups as ru
from smogline.plans.inputs import Sources
from smogline.plans.session import job_folder, prepare
from smogline.sources.sinks import VersionedTables

TABLES = (
    "merged_hourly_readings", "hourly_mart", "daily_mart", "weekly_mart", "station_dimension",
    "hourly_limits", "reading_detail", "current_alerts", "station_ranking",
)


def rebuild_marts(spark: SparkSession, raw_root: str, out_root: str, city: str = DEFAULT_CITY, as_of=None) -> DataFrame:
    """Rebuild all nine tables under ``out_root``; return each table's name and row count."""
    prepare(spark)
    s = Sources(spark, raw_root, city, as_of, stored=False)
    store = VersionedTables(spark, out_root)
    run = store.new_run_id()
    counts: dict[str, int] = {}

    counts["merged_hourly_readings"] = store.write(run, "merged_hourly_readings", s.merged)
    merged = spark.read.parquet(store.path(run, "merged_hourly_readings"))
    live = merged.where("source = 'real'")

    counts["hourly_mart"] = store.write(run, "hourly_mart", ru.hourly_rollup(merged))
    counts["daily_mart"] = store.write(run, "daily_mart", ru.merge_daily(ru.daily_rollup(merged), s.history, city))
    counts["weekly_mart"] = store.write(run, "weekly_mart", ru.weekly_rollup(merged))
    counts["station_dimension"] = store.write(run, "station_dimension", ru.station_dimension(merged))
    counts["hourly_limits"] = store.write(run, "hourly_limits", ru.hourly_limits(merged))
    limits = spark.read.parquet(store.path(run, "hourly_limits"))
    counts["reading_detail"] = store.write(run, "reading_detail", rd.reading_detail(live, city))
    counts["current_alerts"] = store.write(run, "current_alerts", al.exceedances(live, limits))
    counts["station_ranking"] = store.write(run, "station_ranking", ru.pollution_ranking(ru.station_stats(live, s.as_of)))
    store.commit(run)
    rows = [(name, counts[name]) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def rebuild_marts_query(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the marts from the raw tables under ``root`` into a fresh warehouse folder."""
    return rebuild_marts(spark, root, job_folder(spark, "warehouse"))
