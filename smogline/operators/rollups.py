"""Rollups of merged readings: hourly, daily, weekly, per station, and learned limits.

Groups include the station name as well as its id, so a renamed station gets
one row per name. ``n`` is ``count(*)`` and so counts readings whose measures
are null. The rollups are single-pass hash aggregates with map-side partial
aggregation; the learned limits go through a per-value histogram so that no
group's values are ever held in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.classes import week_class, zone_class
from smogline.functions.numeric import r2, round_half_up
from smogline.functions.pollutants import DEFAULT_CITY, DEFAULT_LIMITS, POLLUTANTS
from smogline.functions.timeparts import midnight_days_before, ts_lit

HOURLY_COLUMNS = ("hour", "city", "station_id", "station_name", *[f"avg_{p}" for p in POLLUTANTS], "n")
DAILY_COLUMNS = (
    "day", "city", "station_id", "station_name", "avg_no2", "avg_pm10", "avg_pm25",
    "peak_no2", "peak_pm10", "n",
)


def hourly_rollup(merged: DataFrame) -> DataFrame:
    """Rounded hourly mean of each pollutant and reading count per station and UTC hour."""
    return (
        merged.groupBy(
            F.date_trunc("hour", "measured_at").alias("hour"), "station_id", "station_name", "city"
        )
        .agg(*[r2(F.avg(p)).alias(f"avg_{p}") for p in POLLUTANTS], F.count("*").alias("n"))
        .select(*HOURLY_COLUMNS)
    )


def daily_rollup(merged: DataFrame) -> DataFrame:
    """Daily means and peaks of NO2, PM10 and PM2.5 per station, from readings (not hourly means)."""
    return (
        merged.groupBy(F.to_date("measured_at").alias("day"), "station_id", "station_name", "city")
        .agg(
            r2(F.avg("no2")).alias("avg_no2"),
            r2(F.avg("pm10")).alias("avg_pm10"),
            r2(F.avg("pm25")).alias("avg_pm25"),
            r2(F.max("no2")).alias("peak_no2"),
            r2(F.max("pm10")).alias("peak_pm10"),
            F.count("*").alias("n"),
        )
        .select(*DAILY_COLUMNS)
    )


def history_days(history: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Daily-mart rows from loaded daily history: mean = peak = the rounded value, ``n`` = 1."""
    return history.select(
        F.to_date("fecha_medicion").alias("day"),
        F.lit(city).alias("city"),
        F.col("objectid").alias("station_id"),
        F.col("nombre").alias("station_name"),
        r2("no2").alias("avg_no2"),
        r2("pm10").alias("avg_pm10"),
        r2("pm25").alias("avg_pm25"),
        r2("no2").alias("peak_no2"),
        r2("pm10").alias("peak_pm10"),
        F.lit(1).cast("bigint").alias("n"),
        "file_name",
        "line_no",
    )


def merge_daily(rollup: DataFrame, history: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Daily mart: per (station, day) a history row beats the rollup of merged readings.

    Among history rows the lowest (file_name, line_no) wins; among rollup rows
    (one per name) the smallest station name.
    """
    hist = history_days(history, city).withColumn("source", F.lit("historical_real")).withColumn("_p", F.lit(0))
    roll = (
        rollup.withColumn("source", F.lit("intermediate")).withColumn("_p", F.lit(1))
        .withColumn("file_name", F.lit(None).cast("string")).withColumn("line_no", F.lit(None).cast("int"))
    )
    both = hist.unionByName(roll)
    rn = F.row_number().over(
        Window.partitionBy("station_id", "day").orderBy(
            "_p", F.col("file_name").asc_nulls_last(), F.col("line_no").asc_nulls_last(),
            F.col("station_name").asc_nulls_last(),
        )
    )
    return both.withColumn("_rn", rn).where("_rn = 1").select(*DAILY_COLUMNS, "source")


def weekly_rollup(merged: DataFrame) -> DataFrame:
    """Monday weeks per station and calendar year: means, extremes, coverage and a class.

    A week spanning New Year gives two rows, one per calendar year. Days with
    data are counted with a 7-bit mask instead of a distinct count, so the
    aggregate stays a single fixed-width hash aggregation.
    """
    week_start = F.to_date(F.date_trunc("week", "measured_at"))
    day_bit = F.pow(F.lit(2), F.datediff(F.to_date("measured_at"), week_start)).cast("int")
    agg = (
        merged.select("*", week_start.alias("week_start"), F.year("measured_at").alias("year"), day_bit.alias("_bit"))
        .groupBy("week_start", "year", "station_id", "station_name", "city")
        .agg(
            *[F.avg(p).alias(f"_avg_{p}") for p in POLLUTANTS],
            *[F.max(p).alias(f"_max_{p}") for p in ("pm25", "pm10", "no2")],
            *[F.min(p).alias(f"_min_{p}") for p in ("pm25", "pm10", "no2")],
            F.count("*").alias("n"),
            F.bit_or("_bit").alias("_days"),
        )
    )
    return agg.select(
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        F.weekofyear("week_start").alias("iso_week"),
        "year",
        "station_id",
        "station_name",
        "city",
        *[r2(f"_avg_{p}").alias(f"avg_{p}") for p in POLLUTANTS],
        *[r2(f"_max_{p}").alias(f"max_{p}") for p in ("pm25", "pm10", "no2")],
        *[r2(f"_min_{p}").alias(f"min_{p}") for p in ("pm25", "pm10", "no2")],
        "n",
        F.bit_count("_days").cast("bigint").alias("days_with_data"),
        week_class(F.col("_avg_pm25")).alias("week_class"),
    )


def station_dimension(merged: DataFrame) -> DataFrame:
    """One row per station and name: coordinates, first and last reading, count, whole days active."""
    agg = merged.groupBy("station_id", "station_name", "city").agg(
        F.max("lat").alias("lat"),
        F.max("lon").alias("lon"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
        F.count("*").alias("n"),
    )
    return agg.withColumn("days_active", F.timestamp_diff("DAY", "first_at", "last_at").cast("int"))


LIMIT_KEYS = ("station_id", "station_name", "city", "hour_of_day")
#: What groups of ``LIMIT_KEYS`` are dealt to tasks by: the city is often one constant, which Spark takes out of grouping keys.
SPREAD_BY = ("station_id", "station_name", "hour_of_day")


def value_counts(readings: DataFrame, weight: Column | None = None) -> DataFrame:
    """How often each group of ``LIMIT_KEYS`` has each value ``v`` of each pollutant, as ``c``; nulls are counted too.

    Counts can be added up and taken away again, so limits can be kept current
    without their readings. ``weight`` counts a reading other than once. A group's readings
    are brought together before they are split into values, so that only they are shuffled,
    and whatever works on the same groups afterwards needs no further shuffle.
    """
    grouped = readings.select(*LIMIT_KEYS[:-1], F.hour("measured_at").alias("hour_of_day"), *POLLUTANTS,
                              (F.lit(1) if weight is None else weight).alias("w")).repartition(*SPREAD_BY)
    values = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("v")) for p in POLLUTANTS])
    return grouped.select(*LIMIT_KEYS, "w", F.inline(values)).groupBy(*LIMIT_KEYS, "pollutant", "v").agg(F.sum("w").cast("bigint").alias("c"))


def limits_of_counts(counts: DataFrame, q: float = 0.75) -> DataFrame:
    """The exact interpolated percentile of each group and pollutant from its ``value_counts``, and its readings ``n``.

    Sorted non-null values v1..vk give position 1 + q(k − 1) and the value
    interpolated between its neighbours. A window over each group's distinct
    values (a sort that can spill) finds the two; nothing holds a whole group in memory.
    """
    group = Window.partitionBy(*LIMIT_KEYS, "pollutant")
    known = F.when(F.col("v").isNotNull(), F.col("c")).otherwise(0)
    ranked = counts.withColumn("known", known).select(
        "*", F.sum("known").over(group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("known").over(group).alias("k"), F.sum("c").over(group).alias("n"))
    position = (F.col("k") - 1) * F.lit(q)

    def value_at(rank: Column) -> Column:
        return F.min(F.when((F.col("upto") - F.col("known") < rank) & (rank <= F.col("upto")), F.col("v")))

    found = ranked.groupBy(*LIMIT_KEYS, "pollutant").agg(
        value_at(F.floor(position) + 1).alias("lo"), value_at(F.ceil(position) + 1).alias("hi"),
        F.first(position - F.floor(position)).alias("part"), F.first("n").alias("n"))
    value = F.col("lo") + F.col("part") * (F.col("hi") - F.col("lo"))
    return found.groupBy(*LIMIT_KEYS).agg(
        *[r2(F.max(F.when(F.col("pollutant") == F.lit(p), value))).alias(f"p75_{p}") for p in POLLUTANTS], F.first("n").alias("n"))


def hourly_limits(merged: DataFrame, q: float = 0.75, method: str = "histogram") -> DataFrame:
    """Learned limit per station, name and UTC hour of day: the exact interpolated percentile; ``n`` counts every reading.

    ``method='histogram'`` (the default) goes through ``value_counts``, so a
    station holding a large share of all readings is split by hour and no group
    has to fit into memory. ``method='aggregate'`` uses Spark's exact
    ``percentile`` aggregate, one in-memory value map per group, which is
    simpler and faster while groups have few distinct values.
    """
    if method == "aggregate":
        return merged.withColumn("hour_of_day", F.hour("measured_at")).groupBy(*LIMIT_KEYS).agg(
            *[r2(F.percentile(p, q)).alias(f"p75_{p}") for p in POLLUTANTS], F.count("*").alias("n")
        )
    if method != "histogram":
        raise ValueError("method must be 'histogram' or 'aggregate'")
    return limits_of_counts(value_counts(merged), q)


def approx_hourly_limits(merged: DataFrame, q: float = 0.75, accuracy: int = 10000) -> DataFrame:
    """As ``hourly_limits`` but with a bounded-rank-error sketch (rank error about 1/accuracy).

    For histories where even one count per distinct value per group is too much state.
    """
    return (
        merged.groupBy("station_id", "station_name", "city", F.hour("measured_at").alias("hour_of_day"))
        .agg(
            *[r2(F.percentile_approx(p, q, accuracy)).alias(f"p75_{p}") for p in POLLUTANTS],
            F.count("*").alias("n"),
        )
    )


def station_limits(limits: DataFrame, stations: DataFrame) -> DataFrame:
    """Alert limit per catalogue station and pollutant: the mean of its hourly limits.

    A station without limit rows gets the default limits; a station with rows
    keeps null for a pollutant that has no learned value.
    """
    per_station = limits.groupBy("station_id").agg(
        *[F.avg(f"p75_{p}").alias(f"_m_{p}") for p in POLLUTANTS], F.max(F.lit(True)).alias("has_limits")
    )
    joined = stations.select(F.col("objectid").alias("station_id")).join(per_station, "station_id", "left")
    has = F.col("has_limits").isNotNull()
    return joined.select(
        "station_id",
        *[
            F.when(has, r2(f"_m_{p}")).otherwise(F.lit(DEFAULT_LIMITS[p])).alias(f"limit_{p}")
            for p in POLLUTANTS
        ],
        has.alias("has_limits"),
    )


def station_stats(live: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per-station means and peaks of staged live readings since midnight ``days`` before ``as_of``."""
    since = midnight_days_before(as_of, days)
    recent = live.where(F.col("measured_at") >= ts_lit(since))
    return recent.groupBy("station_id", "station_name", "city").agg(
        *[r2(F.avg(p)).alias(f"avg_{p}") for p in POLLUTANTS],
        *[r2(F.max(p)).alias(f"max_{p}") for p in ("pm25", "pm10", "no2")],
        F.count("*").alias("n"),
    )


RANKED = ("pm25", "pm10", "no2", "so2", "o3")


def pollution_ranking(stats: DataFrame, nulls: str = "first") -> DataFrame:
    """Competition rank of each rounded mean, worst first; a missing mean ranks as worst.

    The ranking window has no partition key, so it runs after the input is
    reduced to one row per station and name.
    """
    def order(p: str) -> Column:
        c = F.col(f"avg_{p}")
        return c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last()

    ranked = stats
    for p in RANKED:
        ranked = ranked.withColumn(f"rank_{p}", F.rank().over(Window.orderBy(order(p))).cast("int"))
    overall = round_half_up(
        (F.col("rank_pm25") + F.col("rank_pm10") + F.col("rank_no2")) / F.lit(3.0), 1
    ).cast("double")
    return ranked.withColumn("rank_overall", overall).withColumn("zone_class", zone_class(F.col("rank_overall")))
