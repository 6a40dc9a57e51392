"""Reports over marts and raw tables: series, latest rows, rankings, maps and counters.

These are the queries behind the dashboards, the HTTP endpoints and the
manual's operational SQL, answered for all stations at once. Top-k reports
use ``orderBy().limit()``, which Spark runs as a per-partition top-k followed
by a merge, never a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.classes import level_against
from smogline.functions.numeric import r2
from smogline.functions.pollutants import DEFAULT_ZONE, DISPLAY, FIXED_LIMITS, LATEST_ORDER, POLLUTANTS
from smogline.functions.timeparts import as_timestamp, local_wall_clock, midnight_days_before, ts_lit, utc_midnight

# Periods offered by the hourly chart.
PERIODS = {"1 hour": "1 HOUR", "24 hours": "24 HOURS", "7 days": "7 DAYS", "30 days": "30 DAYS", "1 year": "1 YEAR"}

# Coverage ring radius in metres by dashboard time window.
RING_RADIUS_M = {"now": 700, "8h": 1000, "24h": 1300, "7d": 1700}
RING_DEFAULT_RADIUS_M = 1000
EARTH_RADIUS_M = 6378137.0


def period_start(as_of, period: str) -> Column:
    """The instant at which one of the chart's ``PERIODS`` begins."""
    return ts_lit(as_of) - F.expr(f"INTERVAL {PERIODS[period]}")


def hourly_series(hourly: DataFrame, as_of, period: str = "24 hours", station_id=None, zone: str = DEFAULT_ZONE):
    """Hourly means since ``as_of − period``, with the hour in local wall-clock time."""
    kept = hourly.where(F.col("hour") >= period_start(as_of, period))
    if station_id is not None:
        kept = kept.where(F.col("station_id") == F.lit(station_id))
    return kept.select(
        local_wall_clock(F.col("hour"), zone).alias("local_hour"), "hour", "station_id", "station_name",
        *[f"avg_{p}" for p in POLLUTANTS],
    )


def daily_series(daily: DataFrame, as_of, days: int = 7, metric: str = "avg_no2", station_id=None,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """One daily mean for recent days; the day is compared as its UTC midnight."""
    if metric not in ("avg_no2", "avg_pm10", "avg_pm25"):
        raise ValueError(f"unknown daily metric {metric!r}")
    midnight = utc_midnight(F.col("day"))
    kept = daily.where(midnight >= ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))
    if station_id is not None:
        kept = kept.where(F.col("station_id") == F.lit(station_id))
    return kept.select("day", local_wall_clock(midnight, zone).alias("local_time"), "station_id", "station_name",
                       F.col(metric).alias("value"))


def series_summary(series: DataFrame) -> DataFrame:
    """Mean and maximum of each pollutant's series per station, as shown in chart legends."""
    longform = series.select(
        "station_id", "station_name",
        F.inline(F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(f"avg_{p}").alias("v")) for p in POLLUTANTS])),
    )
    return longform.groupBy("station_id", "station_name", "pollutant").agg(
        F.avg("v").alias("mean"), F.max("v").alias("max"), F.count("*").alias("points")
    )


def daily_series_summary(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean and maximum of each daily series per station; a renamed station is one series."""
    recent = daily.where(F.col("station_id").isNotNull() & (
        utc_midnight(F.col("day")) >= ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")))
    longform = recent.select("station_id", F.inline(F.array(
        *[F.struct(F.lit(p).alias("pollutant"), F.col(f"avg_{p}").alias("v")) for p in ("no2", "pm10", "pm25")])))
    return longform.groupBy("station_id", "pollutant").agg(
        F.avg("v").alias("mean"), F.max("v").alias("max"), F.count("*").alias("points"))


def exceedance_hours(merged: DataFrame) -> DataFrame:
    """Per station and UTC month, the hours with readings and those whose mean is above each fixed limit.

    A count is null if no hour of the month has a mean of that pollutant.
    """
    hourly = merged.where(F.col("station_id").isNotNull()).groupBy(
        "station_id", F.date_trunc("hour", "measured_at").alias("hour")).agg(*[r2(F.avg(p)).alias(p) for p in FIXED_LIMITS])
    return hourly.groupBy("station_id", F.trunc("hour", "month").alias("month")).agg(
        F.count("*").alias("hours"),
        *[F.sum((F.col(p) > limit).cast("bigint")).alias(f"over_{p}") for p, limit in FIXED_LIMITS.items()])


def missing_pollutants(live_raw: DataFrame, n: int = 20) -> DataFrame:
    """Newest raw readings lacking NO2, PM10 or PM2.5, listing which (each label ends in a space)."""
    lacking = live_raw.where(F.col("no2").isNull() | F.col("pm10").isNull() | F.col("pm25").isNull())
    missing = F.concat(
        F.when(F.col("no2").isNull(), F.lit("NO2 ")).otherwise(F.lit("")),
        F.when(F.col("pm10").isNull(), F.lit("PM10 ")).otherwise(F.lit("")),
        F.when(F.col("pm25").isNull(), F.lit("PM2.5 ")).otherwise(F.lit("")),
    )
    return (
        lacking.orderBy(F.col("fecha_carg").desc(), F.col("id").desc())
        .limit(n)
        .select("id", "objectid", "nombre", "fecha_carg", "no2", "pm10", "pm25", missing.alias("missing"))
    )


def ring_radius(window: str | None) -> int:
    return RING_RADIUS_M.get(window, RING_DEFAULT_RADIUS_M) if window else RING_DEFAULT_RADIUS_M


def coverage_rings(stations: DataFrame, radius_m: float = RING_DEFAULT_RADIUS_M, n_points: int = 60) -> DataFrame:
    """A closed ring of ``n_points + 1`` vertices around each station (the last repeats the first)."""
    located = stations.select(
        F.col("objectid").alias("station_id"), F.col("geo_point_2d.lat").alias("lat"),
        F.col("geo_point_2d.lon").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    theta = F.lit(2 * math.pi) * F.col("vertex") / F.lit(n_points)
    r = F.lit(float(radius_m))
    big_r = F.lit(EARTH_RADIUS_M)
    return (
        located.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_points))).alias("vertex"))
        .select(
            "station_id",
            F.col("vertex").cast("int").alias("vertex"),
            (F.col("lat") + F.degrees(r / big_r * F.cos(theta))).alias("vertex_lat"),
            (F.col("lon") + F.degrees(r * F.sin(theta) / (big_r * F.cos(F.radians("lat"))))).alias("vertex_lon"),
        )
    )


def station_list(hourly: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs with a name, by name."""
    named = hourly.where(F.col("station_name").isNotNull()).select("station_id", "station_name").distinct()
    return named.orderBy("station_name", "station_id")


def station_coordinates(live_raw: DataFrame) -> DataFrame:
    """Distinct name, address and point of raw live readings that have a point, by name."""
    return (
        live_raw.where(F.col("geo_point_2d").isNotNull())
        .select("nombre", "direccion", F.col("geo_point_2d.lon").alias("lon"), F.col("geo_point_2d.lat").alias("lat"))
        .distinct().orderBy("nombre", "direccion", "lon", "lat")
    )


def alerting_stations(alerts: DataFrame, since=None) -> DataFrame:
    """Distinct station ids with any alert (at or after ``since`` when given)."""
    if since is not None:
        alerts = alerts.where(F.col("alert_at") >= ts_lit(since))
    return alerts.select("station_id").distinct()


def network_summary(dimension: DataFrame, alerts: DataFrame, since=None) -> DataFrame:
    """Stations in the station table, distinct stations with an alert, and their difference."""
    both = dimension.select(F.lit(1).alias("_row"), F.lit(None).cast("bigint").alias("_alerting")).unionByName(
        alerting_stations(alerts, since).select(F.lit(None).cast("int").alias("_row"),
                                                F.col("station_id").alias("_alerting"))
    )
    counts = both.agg(F.count("_row").alias("total_stations"), F.count("_alerting").alias("alerting"))
    return counts.select("total_stations", "alerting", (F.col("total_stations") - F.col("alerting")).alias("ok"))


def last_update(live_raw: DataFrame, offset_hours: int = 2) -> DataFrame:
    """Latest measurement instant, shown shifted by a fixed offset as ``dd/MM/yyyy HH:mm``."""
    last = live_raw.agg(F.max("fecha_carg").alias("last_at"))
    shown = F.date_format(
        (F.col("last_at") + F.expr(f"INTERVAL {int(offset_hours)} HOURS")).cast("timestamp_ntz"), "dd/MM/yyyy HH:mm"
    )
    return last.select("last_at", shown.alias("shown"))


def recent_daily_report(live_raw: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per UTC day and name as written, since midnight ``days`` back: three means, PM10 peak, count."""
    since = midnight_days_before(as_of, days)
    recent = live_raw.where(F.col("fecha_carg") >= ts_lit(since))
    return recent.groupBy(F.to_date("fecha_carg").alias("day"), F.col("nombre").alias("station_name")).agg(
        r2(F.avg("no2")).alias("avg_no2"), r2(F.avg("pm10")).alias("avg_pm10"), r2(F.avg("pm25")).alias("avg_pm25"),
        r2(F.max("pm10")).alias("peak_pm10"), F.count("*").alias("n"),
    )


def ingestion_stats(live_raw: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows stored, distinct names, first and last ingestion time."""
    return live_raw.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("rows"), F.countDistinct("nombre").alias("stations"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
    )


def station_alert_map(dimension: DataFrame, alerts: DataFrame, since=None) -> DataFrame:
    """Every station with coordinates, whether it has an alert, and a label for the map."""
    flagged = alerting_stations(alerts, since).withColumn("_a", F.lit(1))
    located = dimension.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    has = F.coalesce(F.col("_a"), F.lit(0)).cast("int")
    return located.join(flagged, "station_id", "left").select(
        "station_id", "station_name", "lat", "lon", has.alias("has_alert"),
        F.when(has == 1, F.lit("Active alert")).otherwise(F.lit("No alert")).alias("label"),
    )


def latest_per_station(hourly: DataFrame) -> DataFrame:
    """Each station's newest hourly row; between two names in one hour the smallest name."""
    rn = F.row_number().over(
        Window.partitionBy("station_id").orderBy(F.col("hour").desc(), F.col("station_name").asc_nulls_last())
    )
    return hourly.withColumn("_rn", rn).where("_rn = 1").drop("_rn")


def latest_vs_limits(latest: DataFrame, limits: DataFrame) -> DataFrame:
    """The latest hour in long form: the station's own limit shown, graded on the fixed limit."""
    longform = latest.select(
        "station_id", "hour",
        F.inline(F.array(*[
            F.struct(F.lit(p).alias("pollutant"), F.lit(i + 1).alias("position"), F.col(f"avg_{p}").alias("value"),
                     F.lit(FIXED_LIMITS[p]).alias("fixed_limit"))
            for i, p in enumerate(LATEST_ORDER)
        ])),
    ).where(F.col("value").isNotNull())
    shown = limits.select(
        "station_id",
        F.inline(F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(f"limit_{p}").alias("shown_limit"))
                           for p in LATEST_ORDER])),
    )
    joined = longform.join(shown, ["station_id", "pollutant"], "left")
    return joined.select(
        "station_id", "hour", "pollutant", F.col("position").cast("int").alias("position"), "value", "shown_limit",
        "fixed_limit", level_against(F.col("value"), F.col("fixed_limit")).alias("level"),
    )


def station_status(stations: DataFrame, severity: DataFrame) -> DataFrame:
    """Per catalogue station: coordinates and its latest graded alert, or no alert."""
    display = F.create_map(*[F.lit(x) for kv in DISPLAY.items() for x in kv])
    sev = severity.select("station_id", "alert_at", "level", "main_pollutant", F.lit(True).alias("_in"))
    joined = stations.select(
        F.col("objectid").alias("station_id"), "nombre", F.col("geo_point_2d.lon").alias("lon"),
        F.col("geo_point_2d.lat").alias("lat"),
    ).join(sev, "station_id", "left")
    in_alert = F.coalesce(F.col("_in"), F.lit(False))
    explanation = F.when(
        in_alert,
        F.concat(F.lit("Bad air: "), F.coalesce(display[F.col("main_pollutant")], F.lit("a pollutant")),
                 F.lit(" is above this station's usual level")),
    )
    return joined.select(
        "station_id", "nombre", "lon", "lat", "alert_at", "level", "main_pollutant", in_alert.alias("in_alert"),
        explanation.alias("explanation"),
    )


def cleanest_stations(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cleanest named stations by their latest hour, among those within the fixed limits."""
    if not 1 <= k <= 10:
        raise ValueError("k must be between 1 and 10")
    within = F.col("station_name").isNotNull()
    index = F.lit(0.0)
    for p in ("no2", "pm25", "pm10", "o3", "so2"):
        c = F.col(f"avg_{p}")
        within = within & (c.isNull() | (c <= F.lit(FIXED_LIMITS[p])))
        index = index + F.coalesce(c, F.lit(0.0))
    top = latest.where(within).withColumn("index", index).orderBy("index", "station_id").limit(k)
    pos = F.row_number().over(Window.orderBy("index", "station_id"))
    return top.select(
        pos.cast("int").alias("position"), "station_id", "station_name", "hour", "index",
        "avg_no2", "avg_pm25", "avg_pm10", "avg_o3", "avg_so2",
    )


def most_recent(hourly: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest hourly rows, ties by station id then name."""
    if not 1 <= n <= 5000:
        raise ValueError("n must be between 1 and 5000")
    return hourly.orderBy(F.col("hour").desc(), "station_id", F.col("station_name").asc_nulls_last()).limit(n)


def worst_stations(live_raw: DataFrame, as_of, hours: int = 24, k: int = 5) -> DataFrame:
    """Top ``k`` (name, reported quality) groups by rounded PM2.5 mean over the last hours, nulls first."""
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    grouped = live_raw.where(F.col("fecha_carg") >= since).groupBy(
        F.col("nombre").alias("station_name"), F.col("calidad_am").alias("reported_quality")
    ).agg(r2(F.avg("pm25")).alias("avg_pm25"), r2(F.avg("pm10")).alias("avg_pm10"), r2(F.avg("no2")).alias("avg_no2"))
    return grouped.orderBy(
        F.col("avg_pm25").desc_nulls_first(), F.col("station_name").asc_nulls_last(),
        F.col("reported_quality").asc_nulls_last(),
    ).limit(k)


def latest_raw_readings(live_raw: DataFrame) -> DataFrame:
    """The newest raw reading of every distinct name, ties by smaller id."""
    rn = F.row_number().over(Window.partitionBy("nombre").orderBy(F.col("fecha_carg").desc(), "id"))
    return (
        live_raw.where(F.col("nombre").isNotNull()).withColumn("_rn", rn).where("_rn = 1")
        .select("id", "objectid", "nombre", "fecha_carg", *POLLUTANTS, "calidad_am")
    )


def recent_raw_readings(live_raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest raw readings of all stations, ties by larger id."""
    return live_raw.orderBy(F.col("fecha_carg").desc(), F.col("id").desc()).limit(n)


def approx_daily_station_counts(live: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day, the exact reading count and a mergeable-sketch estimate of distinct stations.

    The HLL sketch counts small sets exactly (it keeps raw hashed coupons
    until it fills) and stays within about 1 % relative error beyond, with
    a fixed-size state per day whatever the number of readings.
    """
    return live.groupBy(F.to_date("measured_at").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("stations"),
    )


def reference_time(live_raw: DataFrame, time_col: str = "fecha_carg"):
    """Latest measurement instant of the raw live table, the default ``as_of`` of recent-window reports.

    One scalar aggregate; a caller that knows the time passes ``as_of`` instead.
    """
    value = live_raw.agg(F.max(time_col)).first()[0]
    return as_timestamp(value) if value is not None else None
