"""Long-run views of the network: monthly trends, pollution episodes, stations that go quiet, and yearly limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.numeric import r2
from smogline.functions.pollutants import FIXED_LIMITS
from smogline.functions.timeparts import ts_lit


def monthly_trends(daily: DataFrame) -> DataFrame:
    """Monthly mean of each station's daily means, and its change from the same month a year earlier.

    ``previous`` and ``change`` are null if that month has no data.
    """
    values = daily.where("station_id IS NOT NULL").select("station_id", F.trunc("day", "month").alias("month"), F.inline(F.array(
        *[F.struct(F.lit(p).alias("pollutant"), F.col(f"avg_{p}").alias("v")) for p in ("no2", "pm10", "pm25")])))
    months = values.where("v IS NOT NULL").groupBy("station_id", "month", "pollutant").agg(
        F.count("*").alias("days"), r2(F.avg("v")).alias("mean"))
    year_before = Window.partitionBy("station_id", "pollutant").orderBy(
        F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return months.withColumn("previous", F.max("mean").over(year_before)).withColumn(
        "change", r2(F.col("mean") - F.col("previous")))


def pollution_episodes(merged: DataFrame) -> DataFrame:
    """Runs of consecutive UTC hours whose mean is above a fixed limit, one row per station, pollutant and run."""
    hourly = merged.where("station_id IS NOT NULL").groupBy(
        "station_id", F.date_trunc("hour", "measured_at").alias("hour")).agg(*[r2(F.avg(p)).alias(p) for p in FIXED_LIMITS])
    high = hourly.select("station_id", "hour", F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("v"), F.lit(limit).alias("limit"))
        for p, limit in FIXED_LIMITS.items()]))).where("v > limit")
    # Within a run the hour and its place among the high hours grow alike.
    place = F.row_number().over(Window.partitionBy("station_id", "pollutant").orderBy("hour"))
    runs = high.withColumn("run", F.unix_timestamp("hour") / 3600 - place)
    return runs.groupBy("station_id", "pollutant", "run").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count("*").alias("hours"),
        F.max("v").alias("peak")).drop("run")


def reading_coverage(live: DataFrame, until) -> DataFrame:
    """Per station and UTC day, the clock hours in which a reading was due and those that have one.

    A station's hours begin with its first reading and end with the hour of
    ``until``, so one that stops reporting keeps getting rows.
    """
    last = ts_lit(until)
    seen = live.where("objectid IS NOT NULL AND fecha_carg IS NOT NULL").groupBy(
        F.col("objectid").alias("station_id"), F.to_date("fecha_carg").alias("seen")).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(fecha_carg))"))).alias("n"), F.min("fecha_carg").alias("first"))
    station = Window.partitionBy("station_id")
    following = F.date_sub(F.lead("seen").over(station.orderBy("seen")), 1)
    # Each day with readings also stands for the silent days up to the next one.
    days = seen.withColumns({"first": F.min("first").over(station), "upto": F.coalesce(following, F.to_date(last))}).select(
        "*", F.explode(F.sequence("seen", "upto")).alias("day"))
    before = F.when(F.col("day") == F.to_date("first"), F.hour("first")).otherwise(0)
    after = F.when(F.col("day") == F.to_date(last), 23 - F.hour(last)).otherwise(0)
    filled = F.when(F.col("day") == F.col("seen"), F.col("n")).otherwise(0)
    return days.select("station_id", "day", (24 - before - after).alias("expected"), filled.alias("filled")).withColumns(
        {"coverage": F.col("filled") / F.col("expected"), "quiet": F.col("filled") == 0})


#: European limit values: rule, pollutant, the span that a mean covers, the level it must not exceed, and
#: how many hours or days above it a year may have. For whole years the mean itself is the value, and the limit is allowed.
EUROPEAN_LIMITS = (
    ("no2_year", "no2", "year", None, 40.0), ("pm10_year", "pm10", "year", None, 40.0), ("pm25_year", "pm25", "year", None, 25.0),
    ("no2_hour", "no2", "hour", 200.0, 18.0), ("so2_hour", "so2", "hour", 350.0, 24.0),
    ("pm10_day", "pm10", "day", 50.0, 35.0), ("so2_day", "so2", "day", 125.0, 3.0),
    ("o3_8h", "o3", "8h", 120.0, 25.0), ("co_8h", "co", "8h", 10.0, 0.0),
)


def annual_compliance(merged: DataFrame) -> DataFrame:
    """Each station's calendar years against ``EUROPEAN_LIMITS``: the value, what is allowed, and whether it is exceeded.

    The mean of an hour, day or year is that of its readings. An hour with a mean
    also has an eight-hour mean: that of the hourly means in it and the seven clock
    hours before, as far as there are any. A day counts once however many of its
    eight-hour means are too high. A pollutant without a mean in a year has no rows.
    """
    known = merged.where("station_id IS NOT NULL")
    hour = F.date_trunc("hour", "measured_at").alias("start")
    pollutants = sorted({p for _, p, *_ in EUROPEAN_LIMITS})

    def means(start: Column) -> DataFrame:
        return known.groupBy("station_id", start).agg(*[r2(F.avg(p)).alias(p) for p in pollutants])

    eight = Window.partitionBy("station_id").orderBy(F.unix_timestamp("start")).rangeBetween(-7 * 3600, 0)
    hours = means(hour)
    spans = {
        "hour": hours, "day": means(F.date_trunc("day", "measured_at").alias("start")),
        "year": means(F.date_trunc("year", "measured_at").alias("start")),
        "8h": hours.select("station_id", F.date_trunc("day", "start").alias("start"), *[
            F.when(F.col(p).isNotNull(), r2(F.avg(p).over(eight))).alias(p) for p in pollutants]
        ).groupBy("station_id", "start").agg(*[F.max(p).alias(p) for p in pollutants]),
    }
    found = []
    for span, table in spans.items():
        rules = [(rule, p, level, allowed) for rule, p, s, level, allowed in EUROPEAN_LIMITS if s == span]
        values = [F.max(p) if level is None else F.when(F.count(p) > 0, F.count(F.when(F.col(p) > level, 1))) for _, p, level, _ in rules]
        rows = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("double").alias("value"), F.lit(allowed).alias("allowed"))
                                  for rule, _, _, allowed in rules]))
        found.append(table.groupBy("station_id", F.year("start").alias("year")).agg(
            *[v.alias(rule) for v, (rule, *_) in zip(values, rules)]).select("station_id", "year", rows))
    return reduce(DataFrame.unionByName, found).where("value IS NOT NULL").withColumn("exceeded", F.col("value") > F.col("allowed"))
