"""Exceedance alerts: detection, items, ledger checks, outbox, deliveries and grading.

A live reading alerts when a pollutant is strictly above its station's
learned limit for that hour of day. Flags use three-valued logic: a null on
either side gives a null flag. "Current" alerts cover all history; a caller
wanting recent ones filters on ``alert_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.numeric import fixed_text
from smogline.functions.pollutants import (
    DEFAULT_CITY, DEFAULT_ZONE, DISPLAY, ITEM_ORDER, MAIN_POLLUTANT_ORDER, POLLUTANTS, UNIT,
)
from smogline.functions.timeparts import local_wall_clock

ALERT_COLUMNS = (
    "alert_at", "station_id", "station_name", "limit_name", "city", "hour_of_day",
    *[f"value_{p}" for p in POLLUTANTS], *[f"limit_{p}" for p in POLLUTANTS], *[f"alert_{p}" for p in POLLUTANTS],
)
ITEM_COLUMNS = ("station_id", "alert_at", "pollutant", "station_name", "value", "limit", "item_order")

# What each severity level says about the station, and what a reader can do about it.
LEVEL_TEXT = {
    1: ("Air is worse than this station usually measures at this hour", "Check the next reading before a long run or ride."),
    2: ("Two pollutants are above their usual range at once", "Put off hard exercise outside until one of them drops."),
    3: ("Most pollutants rise together, well beyond the usual range", "Postpone outdoor events and follow official notices."),
}


def exceedances(live: DataFrame, limits: DataFrame, *also: str) -> DataFrame:
    """Live readings above their learned limit for that station and hour of day.

    ``live`` is staged live readings; ``limits`` the learned-limit table, with
    at most 24 rows per station name. A renamed station matches several limit rows, so such a
    reading alerts once per limit row (told apart by ``limit_name``). Where both
    tables have further columns in common that must agree, ``also`` names them.
    """
    readings = live.select(
        F.col("measured_at").alias("alert_at"), "station_id", "station_name", "city",
        F.hour("measured_at").alias("hour_of_day"), *also,
        *[F.col(p).alias(f"value_{p}") for p in POLLUTANTS],
    )
    lim = limits.select(
        "station_id", "hour_of_day", F.col("station_name").alias("limit_name"), *also,
        *[F.col(f"p75_{p}").alias(f"limit_{p}") for p in POLLUTANTS],
    )
    joined = readings.join(lim, ["station_id", "hour_of_day", *also])
    flags = [(F.col(f"value_{p}") > F.col(f"limit_{p}")).alias(f"alert_{p}") for p in POLLUTANTS]
    any_true = F.lit(False)
    for p in POLLUTANTS:
        any_true = any_true | F.coalesce(F.col(f"value_{p}") > F.col(f"limit_{p}"), F.lit(False))
    flag_names = {f"alert_{p}" for p in POLLUTANTS}
    return joined.where(any_true).select(*[c for c in ALERT_COLUMNS if c not in flag_names], *also, *flags).select(
        *ALERT_COLUMNS, *also
    )


def explode_alerts(alerts: DataFrame, *also: str) -> DataFrame:
    """One item per true flag with a value and a limit, in the notifier's pollutant order.

    When several limit rows flag the same station, instant and pollutant,
    only the smallest ``limit_name`` gives an item. ``also`` are further columns to keep.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(p).alias("pollutant"),
                F.col(f"value_{p}").alias("value"),
                F.col(f"limit_{p}").alias("limit"),
                F.lit(i + 1).alias("item_order"),
                F.col(f"alert_{p}").alias("flag"),
            )
            for i, p in enumerate(ITEM_ORDER)
        ]
    )
    exploded = (
        alerts.select("station_id", "alert_at", "station_name", "limit_name", *also, F.inline(items))
        .where(F.col("flag") & F.col("value").isNotNull() & F.col("limit").isNotNull())
    )
    rn = F.row_number().over(
        Window.partitionBy("station_id", "alert_at", "pollutant").orderBy(F.col("limit_name").asc_nulls_last())
    )
    return exploded.withColumn("_rn", rn).where("_rn = 1").select(*ITEM_COLUMNS, *also)


def with_display(items: DataFrame) -> DataFrame:
    """Add the pollutant's display name and unit."""
    display = F.create_map(*[F.lit(x) for kv in DISPLAY.items() for x in kv])
    unit = F.create_map(*[F.lit(x) for kv in UNIT.items() for x in kv])
    return items.withColumn("display", display[F.col("pollutant")]).withColumn("unit", unit[F.col("pollutant")])


def pending_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Alerts with no ledger row for the same station and instant, whatever its pollutant."""
    sent = ledger.select("station_id", "alert_at")
    return alerts.join(sent, ["station_id", "alert_at"], "left_anti")


def pending_items(items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Items whose own pollutant has no ledger row, so a failed sibling is retried."""
    sent = ledger.select("station_id", "alert_at", "pollutant")
    return items.join(sent, ["station_id", "alert_at", "pollutant"], "left_anti")


# Characters that Markdown treats as markup in a message.
MARKDOWN_SPECIALS = r"([_*\[\]()~`>#+\-=|{}.!\\])"


def escape_markdown(c: Column) -> Column:
    return F.regexp_replace(c, MARKDOWN_SPECIALS, r"\\$1")


def alert_outbox(items: DataFrame) -> DataFrame:
    """One message per item, value and limit printed with two decimals from the rounded value."""
    items = with_display(items)
    value_text = fixed_text(F.col("value"), 2)
    limit_text = fixed_text(F.col("limit"), 2)
    message = F.concat_ws(
        "",
        F.lit("*Air quality alert*\nStation: "), escape_markdown(F.coalesce(F.col("station_name"), F.lit("?"))),
        F.lit("\nPollutant: "), F.col("display"),
        F.lit("\nValue: "), value_text, F.lit(" "), F.col("unit"),
        F.lit("\nLimit: "), limit_text, F.lit(" "), F.col("unit"),
    )
    return items.select(
        "station_id", "alert_at", "pollutant",
        value_text.alias("value_text"), limit_text.alias("limit_text"), "unit", message.alias("message"),
    )


def record_deliveries(
    receipts: DataFrame, ledger: DataFrame, items: DataFrame, city: str = DEFAULT_CITY
) -> DataFrame:
    """New ledger rows for items delivered successfully and not yet in the ledger.

    ``sent_at`` is the earliest successful attempt. Failed attempts never make rows.
    """
    key = ["station_id", "alert_at", "pollutant"]
    delivered = (
        receipts.where(F.col("delivered"))
        .groupBy(*key)
        .agg(F.min("attempted_at").alias("sent_at"))
        .join(ledger.select(*key), key, "left_anti")
    )
    details = items.select(*key, "station_name", "value", F.col("limit").alias("limit_value"))
    return delivered.join(details, key, "left").select(
        *key, "sent_at", "station_name", F.lit(city).alias("city"), "value", "limit_value"
    )


def _flag_count(null_flags: str) -> Column:
    total = F.lit(0)
    for p in POLLUTANTS:
        flag = F.col(f"alert_{p}")
        if null_flags == "false":
            flag = F.coalesce(flag, F.lit(False))
        total = total + flag.cast("int")
    return total


def grade(alerts: DataFrame, null_flags: str = "propagate") -> DataFrame:
    """Main pollutant, flag count and severity level of each alert row.

    With ``null_flags='propagate'`` one null flag makes the count null, and a
    null count grades as level 1.
    """
    main = F.lit(None).cast("string")
    for p in reversed(MAIN_POLLUTANT_ORDER):
        main = F.when(F.col(f"alert_{p}"), F.lit(p)).otherwise(main)
    flags = _flag_count(null_flags)
    level = F.when(flags >= 3, 3).when(flags == 2, 2).otherwise(1)
    return alerts.withColumn("main_pollutant", main).withColumn("flags", flags.cast("int")).withColumn(
        "level", level.cast("int")
    )


def alert_severity(alerts: DataFrame, latest: bool = True, null_flags: str = "propagate") -> DataFrame:
    """Grade alerts and, by default, keep each station's latest one (ties by smallest limit name)."""
    graded = grade(alerts, null_flags)
    if latest:
        rn = F.row_number().over(
            Window.partitionBy("station_id").orderBy(F.col("alert_at").desc(), F.col("limit_name").asc_nulls_last())
        )
        graded = graded.withColumn("_rn", rn).where("_rn = 1").drop("_rn")
    desc = F.create_map(*[F.lit(x) for lv, (d, _) in LEVEL_TEXT.items() for x in (lv, d)])
    advice = F.create_map(*[F.lit(x) for lv, (_, a) in LEVEL_TEXT.items() for x in (lv, a)])
    return graded.select(
        "station_id", "station_name", "alert_at", "limit_name", "main_pollutant", "flags", "level",
        desc[F.col("level")].alias("description"), advice[F.col("level")].alias("advice"),
    )


def alerts_on_day(alerts: DataFrame, day, null_flags: str = "propagate") -> DataFrame:
    """That UTC day's alerts graded by severity, highest first."""
    graded = grade(alerts.where(F.to_date("alert_at") == F.lit(day)), null_flags)
    return graded.select("station_id", "station_name", "limit_name", "alert_at", "main_pollutant", "level").orderBy(
        F.col("level").desc(), F.col("alert_at").desc(), "station_id", "limit_name"
    )


def alert_digest(alerts: DataFrame, n: int = 50, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The ``n`` newest alerts in local time with one text cell per flagged pollutant."""
    top = alerts.orderBy(F.col("alert_at").desc(), "station_id", F.col("limit_name").asc_nulls_last()).limit(n)

    def cell(p: str) -> Column:
        text = F.concat(
            F.lit(f"{DISPLAY[p]}: "), fixed_text(F.col(f"value_{p}"), 1),
            F.lit(" (lim: "), fixed_text(F.col(f"limit_{p}"), 1), F.lit(")"),
        )
        return F.when(F.col(f"alert_{p}"), text).alias(f"text_{p}")

    return top.select(
        local_wall_clock(F.col("alert_at"), zone).alias("alert_local"),
        "alert_at", "station_id", "station_name", "limit_name", *[cell(p) for p in POLLUTANTS],
    )


def severity_history(detail: DataFrame, alerts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each station's highest alert level in every UTC hour with a live reading, 0 without alerts, and its coordinates.

    A renamed station is one station, at the largest coordinates that any of its names has.
    """
    hours = detail.groupBy("station_id", "hour").agg(F.count("*").alias("readings"))
    levels = grade(alerts).groupBy("station_id", F.date_trunc("hour", "alert_at").alias("hour")).agg(F.max("level").alias("level"))
    places = dimension.groupBy(F.col("station_id").alias("place")).agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    graded = hours.join(levels, ["station_id", "hour"], "left")
    return graded.join(places, F.col("station_id").eqNullSafe(F.col("place")), "left").select(
        "station_id", "hour", F.coalesce("level", F.lit(0)).alias("level"), "readings", "lat", "lon")
