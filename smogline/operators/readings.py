"""Readings: insert-once raw tables, the canonical staged reading, and the merge.

The live feed is polled twice per update, so the arrival log repeats keys;
the raw live table keeps the first arrival per (station, instant) and ignores
later corrections. Staging renames the raw columns to the canonical reading
and drops rows without an instant. The merged table takes, per station and
exact instant, the live row whole over the simulated one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.classes import no2_class, pm25_class
from smogline.functions.pollutants import DEFAULT_CITY, POLLUTANTS
from smogline.sources.sinks import first_per_key

READING_KEY = ("station_id", "measured_at")

MERGED_COLUMNS = (
    "station_id", "station_name", "measured_at", *POLLUTANTS, "reported_quality",
    "address", "zone_type", "emission_type", "lat", "lon", "source", "city",
)


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Raw live table from the arrival log: per (objectid, fecha_carg) the lowest id, whole.

    Rows with a null station or instant never conflict and all stay.
    """
    return first_per_key(arrivals, ["objectid", "fecha_carg"], [F.col("id")])


def stage(raw: DataFrame, time_col: str = "fecha_carg", with_text: bool = True, *extra: Column) -> DataFrame:
    """Canonical reading from a raw table; rows without an instant are dropped.

    ``with_text`` keeps the reported quality label, which daily history lacks.
    ``extra`` columns follow the reading's own.
    """
    cols = [
        F.col("objectid").alias("station_id"),
        F.col("nombre").alias("station_name"),
        F.col(time_col).alias("measured_at"),
        *[F.col(p).cast("double").alias(p) for p in POLLUTANTS],
        (F.col("calidad_am") if with_text else F.lit(None).cast("string")).alias("reported_quality"),
        F.col("direccion").alias("address"),
        F.col("tipozona").alias("zone_type"),
        F.col("tipoemisio").alias("emission_type"),
        F.col("geo_point_2d.lat").alias("lat"),
        F.col("geo_point_2d.lon").alias("lon"),
    ]
    return raw.where(F.col(time_col).isNotNull()).select(*cols, *extra)


def merge_logs(arrivals: DataFrame, archive: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """The merged readings straight from the arrival log and the archive's parsed lines.

    The same rows as ``merge_hourly`` gives for the two deduplicated tables,
    in one pass: per station and instant a live row comes before a simulated
    one, and the first arrival before later ones. Readings without a station
    never conflict; they all stay, and are spread over tasks by their number.
    """
    def numbered(raw: DataFrame, source: str, number: str) -> DataFrame:
        return stage(raw, "fecha_carg", True, F.lit(source).alias("source"), F.col(number).cast("bigint").alias("_number"))

    both = numbered(arrivals, "real", "id").unionByName(numbered(archive, "simulated", "line_no"))
    lone = F.when(F.col("station_id").isNull(), F.col("_number"))
    first = F.row_number().over(Window.partitionBy(*READING_KEY, lone).orderBy(F.col("source") != "real", "_number"))
    kept = both.withColumn("_rn", first).where("_rn = 1 OR station_id IS NULL")
    return kept.withColumn("city", F.lit(city)).select(*MERGED_COLUMNS)


def merge_hourly(live_raw: DataFrame, simulated_raw: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Union of staged live and simulated readings; the live row wins whole per key.

    Both inputs are already unique per key, so the simulated side only needs
    an anti-join against the live keys. ``merge_logs`` merges tables that
    aren't.
    """
    live = stage(live_raw).withColumn("source", F.lit("real"))
    simulated = stage(simulated_raw).withColumn("source", F.lit("simulated"))
    live_keys = live.select(*READING_KEY).where(F.col("station_id").isNotNull())
    sim_only = simulated.join(live_keys, list(READING_KEY), "left_anti")
    return live.unionByName(sim_only).withColumn("city", F.lit(city)).select(*MERGED_COLUMNS)


def reading_detail(live: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Every staged live reading with its time parts and PM2.5 and NO2 classes."""
    t =F.col("measured_at")
    return live.select(
        t.alias("measured_at"),
        F.date_trunc("hour", t).alias("hour"),
        F.to_date(t).alias("day"),
        F.hour(t).alias("hour_of_day"),
        (F.dayofweek(t) - 1).alias("dow"),
        "station_id",
        "station_name",
        F.lit(city).alias("city"),
        *POLLUTANTS,
        "reported_quality",
        pm25_class(F.col("pm25")).alias("pm25_class"),
        no2_class(F.col("no2")).alias("no2_class"),
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def ignored_corrections(arrivals: DataFrame) -> DataFrame:
    """Later arrivals of a stored reading whose pollutant values differ from the first arrival.

    One row per (ignored arrival, differing pollutant); null against a value
    differs, two nulls are equal.
    """
    keyed = arrivals.where(F.col("objectid").isNotNull() & F.col("fecha_carg").isNotNull())
    first = F.first(F.struct("id", *POLLUTANTS)).over(
        Window.partitionBy("objectid", "fecha_carg").orderBy("id")
    )
    pairs = (
        keyed.select("objectid", "fecha_carg", "id", *POLLUTANTS, first.alias("k"))
        .where(F.col("id") != F.col("k.id"))
        .select(
            "objectid", "fecha_carg", F.col("k.id").alias("kept_id"), F.col("id").alias("ignored_id"),
            *POLLUTANTS, *[F.col(f"k.{p}").alias(f"k_{p}") for p in POLLUTANTS],
        )
    )
    items = F.array(
        *[
            F.struct(
                F.lit(p).alias("pollutant"),
                F.col(f"k_{p}").alias("kept_value"),
                F.col(p).alias("ignored_value"),
                _differs(F.col(f"k_{p}"), F.col(p)).alias("differs"),
            )
            for p in POLLUTANTS
        ]
    )
    return (
        pairs.select("objectid", "fecha_carg", "kept_id", "ignored_id", F.inline(items))
        .where("differs")
        .drop("differs")
    )


def station_name_conflicts(live_raw: DataFrame) -> DataFrame:
    """Stations whose readings carry two or more distinct names (exact text)."""
    named = live_raw.where(F.col("nombre").isNotNull())
    per_name = named.groupBy("objectid", "nombre").agg(F.count("*").alias("n"))
    return (
        per_name.groupBy("objectid")
        .agg(F.array_sort(F.collect_list("nombre")).alias("names"), F.sum("n").alias("readings"))
        .where(F.size("names") >= 2)
    )
