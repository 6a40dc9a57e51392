"""Marts that are checked while they are written, and published only if they pass.

The rules on single rows are counted by the job that writes the table, so no
rule reads it again; only repeated keys are looked for in the stored key columns.
Each table has versions of its own: one that breaks a rule of severity ``error``
is not committed, and readers keep the version before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogline.functions.pollutants import DEFAULT_CITY
from smogline.operators.quality import Rule, check_unique, null_violation, range_violation, value_violation
from smogline.plans.inputs import Sources
from smogline.plans.queries import DAILY_RANGES, HOURLY_RANGES
from smogline.plans.session import job_folder
from smogline.sources.sinks import VersionedTables

RESULT = "table_name string, rule string, severity string, failures bigint, published boolean"


def mart_rules(table: str, time: str, city: str, ranges: Sequence[tuple], strict: Sequence[str] = ()) -> list[Rule]:
    """The rules on single rows of a mart. Ranges only warn, but for the columns in ``strict``."""
    rules = [Rule(f"not_null:{c}", table, condition=null_violation(c)) for c in (time, "city", "station_id", "station_name", "n")]
    rules.append(Rule("accepted:city", table, condition=value_violation("city", [city])))
    return rules + [Rule(f"range:{c}", table, severity="error" if c in strict else "warn", condition=range_violation(c, lo, hi))
                    for c, lo, hi in ranges]


def publish_checked(df: DataFrame, name: str, rules: Sequence[Rule], key: Sequence[str], stations: DataFrame,
                    warehouse: str) -> list[tuple]:
    """Write ``df`` as the next version of table ``name``; commit it if no error rule fails.

    Besides ``rules``, ``key`` must be unique (nulls are equal) and every
    ``station_id`` must occur in ``stations``. Returns a row of ``RESULT`` for each rule. A
    version that isn't committed stays under its run for a look at what is wrong.
    An empty table breaks no rule.
    """
    store = VersionedTables(df.sparkSession, f"{warehouse.rstrip('/')}/{name}")
    run = store.new_run_id()
    known = stations.select("station_id").distinct().withColumn("_known", F.lit(True))
    rules = [*rules, Rule("relationship", name, condition=F.col("station_id").isNotNull() & F.col("_known").isNull())]
    seen = Observation()
    counts = [F.count(F.when(rule.condition, 1)).alias(rule.name) for rule in rules]
    store.write(run, name, df.join(known, "station_id", "left").observe(seen, *counts).select(*df.columns))
    failures = [(rule.name, rule.severity, seen.get.get(rule.name, 0)) for rule in rules]
    written = df.sparkSession.read.schema(df.schema).parquet(store.path(run, name))
    failures.append(("unique", "error", check_unique(written, key).count()))
    passed = not any(n for _, severity, n in failures if severity == "error")
    if passed:
        store.commit(run)
    return [(name, rule, severity, n, passed) for rule, severity, n in failures]


def publish_checked_marts(spark: SparkSession, root: str, warehouse: str | None = None, city: str = DEFAULT_CITY) -> DataFrame:
    """Build the hourly and daily marts from the raw tables and publish those that pass their rules.

    One row per table and rule, with the number of rows that break it. The tables
    go to ``warehouse``, by default a fresh folder.
    """
    s = Sources(spark, root, city, stored=False).pin("merged", "dimension")
    warehouse = warehouse or job_folder(spark, "warehouse")
    rows = publish_checked(s.hourly, "hourly_mart", mart_rules("hourly_mart", "hour", city, HOURLY_RANGES, strict=["n"]),
                           ["hour", "station_id", "city"], s.dimension, warehouse)
    rows += publish_checked(s.daily, "daily_mart", mart_rules("daily_mart", "day", city, DAILY_RANGES),
                            ["day", "station_id", "city"], s.dimension, warehouse)
    return spark.createDataFrame(rows, RESULT)
