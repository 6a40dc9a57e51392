"""Learned limits over time: what they were in each month, and what new readings change.

A stored reading counts from its arrival on. A simulated reading counts from the
beginning, until a live one of the same station and instant arrives in its place. So
every change of the limits is a number of values added or taken away, and limits
of any moment follow from ``value_counts`` without going back to older readings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions.numeric import r2
from smogline.functions.pollutants import DEFAULT_CITY, POLLUTANTS
from smogline.operators import alerts as al
from smogline.operators.readings import READING_KEY
from smogline.operators.rollups import LIMIT_KEYS
from smogline.plans.session import ship_package


def month_of(time: Column) -> Column:
    """First day of a moment's UTC month."""
    return F.trunc(time, "month")


#: Columns of a raw table that limits are learned from.
LEARNED_FROM = ("objectid", "nombre", "fecha_carg", *POLLUTANTS)


def counted(raw: DataFrame, city: str = DEFAULT_CITY, *extra: Column) -> DataFrame:
    """Canonical readings with an instant, of a raw table that has at least the columns of ``LEARNED_FROM``."""
    return raw.where("fecha_carg IS NOT NULL").select(
        F.col("objectid").alias("station_id"), F.col("nombre").alias("station_name"), F.col("fecha_carg").alias("measured_at"),
        *[F.col(p).cast("double").alias(p) for p in POLLUTANTS], F.lit(city).alias("city"), *extra)


def changes(live_raw: DataFrame, simulated_raw: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """The readings that newly stored live ones add (``w`` = 1) and replace (``w`` = -1), each with ``ingested_at``."""
    added = counted(live_raw, city, F.col("ingested_at")).withColumn("w", F.lit(1))
    arrivals = added.where("station_id IS NOT NULL").select(*READING_KEY, "ingested_at")
    replaced = counted(simulated_raw, city).join(arrivals, list(READING_KEY)).withColumn("w", F.lit(-1))
    return added.unionByName(replaced)


def months_since_0(time: Column) -> Column:
    """Number of a moment's UTC month."""
    return F.year(time) * 12 + F.month(time) - 1


def monthly_limits(live_raw: DataFrame, simulated_raw: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """The limits at the start of each month in which readings arrived, as ``hourly_limits`` with ``limits_from``.

    A reading counts from the month after its arrival on, a simulated one until that of
    the live one in its place. The readings of one station, name and hour of day are sorted
    once, and each month picks its own from them, so a further month adds no rows.
    """
    arrived = months_since_0(F.col("ingested_at"))
    first, last = live_raw.where("fecha_carg IS NOT NULL").agg(F.min(arrived), F.max(arrived)).first()
    if first is None:
        first, last = 0, -1
    live = counted(live_raw, city, (arrived + 1).alias("since"), F.lit(last + 1).alias("until"))
    replaced = live.where("station_id IS NOT NULL").select(*READING_KEY, F.col("since").alias("until"))
    simulated = counted(simulated_raw, city, F.lit(first).alias("since")).join(replaced, list(READING_KEY), "left")
    known = live.unionByName(simulated.withColumn("until", F.coalesce("until", F.lit(last + 1)))).where("since < until")

    def learned(readings: pa.Table) -> pa.Table:
        since, until = (readings[c].to_numpy() for c in ("since", "until"))
        held = {month: (since <= month) & (month < until) for month in range(first, last + 1)}
        held = {month: rows for month, rows in held.items() if rows.any()}
        found = {"month": list(held), "n": [int(rows.sum()) for rows in held.values()]}
        for p in POLLUTANTS:
            filled = np.flatnonzero(readings[p].is_valid().to_numpy())
            values = readings[p].to_numpy()[filled]
            order = np.argsort(values)
            values, filled = values[order], filled[order]
            found[f"p75_{p}"] = [percentile(values[rows[filled]], 0.75) for rows in held.values()]
        keys = {c: pa.array([readings[c][0].as_py()] * len(held), readings.schema.field(c).type) for c in LIMIT_KEYS}
        return pa.table(keys | {c: pa.array(x, pa.float64() if c.startswith("p75_") else pa.int64()) for c, x in found.items()})

    ship_package(live_raw.sparkSession)
    schema = "station_id bigint, station_name string, city string, hour_of_day int, month bigint, n bigint, " + ", ".join(
        f"p75_{p} double" for p in POLLUTANTS)
    limits = known.withColumn("hour_of_day", F.hour("measured_at")).drop("measured_at").groupBy(*LIMIT_KEYS).applyInArrow(learned, schema)
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return limits.select(*LIMIT_KEYS, *[r2(f"p75_{p}").alias(f"p75_{p}") for p in POLLUTANTS], "n", month.alias("limits_from"))


def percentile(ordered: np.ndarray, q: float) -> float | None:
    """The interpolated percentile of sorted values; None without any."""
    if not len(ordered):
        return None
    position = (len(ordered) - 1) * q
    low = int(position)
    lo, hi = float(ordered[low]), float(ordered[int(np.ceil(position))])
    return lo + (position - low) * (hi - lo)


def replayed_items(live_raw: DataFrame, limits: DataFrame, ledger: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Alert items of every stored reading against the limits of the month it arrived in, and whether each was sent."""
    live = counted(live_raw, city, month_of(F.col("ingested_at")).alias("limits_from"))
    items = al.explode_alerts(al.exceedances(live, limits, "limits_from"), "limits_from")
    key = ["station_id", "alert_at", "pollutant"]
    sent = ledger.select(*key).distinct().withColumn("sent", F.lit(True))
    return items.join(sent, key, "left").select(*key, "value", "limit", "limits_from", F.coalesce("sent", F.lit(False)).alias("sent"))


def added_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    """Two ``value_counts`` as one; values that no reading has any more are gone."""
    keys = [*LIMIT_KEYS, "pollutant", "v"]
    return counts.unionByName(more).groupBy(*keys).agg(F.sum("c").alias("c")).where("c > 0")


def moved_limits(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per station, name, hour of day and pollutant whose limit differs between two ``hourly_limits``."""
    def long(limits: DataFrame, name: str) -> DataFrame:
        return limits.select("station_id", "station_name", "hour_of_day", F.inline(F.array(*[
            F.struct(F.lit(p).alias("pollutant"), F.col(f"p75_{p}").alias(name)) for p in POLLUTANTS])))

    keys = ["station_id", "station_name", "hour_of_day", "pollutant"]
    nothing = F.lit(None).cast("double")
    both = long(old, "old_limit").withColumn("new_limit", nothing).unionByName(long(new, "new_limit").withColumn("old_limit", nothing))
    return both.groupBy(*keys).agg(F.max("old_limit").alias("old_limit"), F.max("new_limit").alias("new_limit")).where(
        "NOT old_limit <=> new_limit")
