"""Data-quality checks over raw tables and marts.

Each check returns the violating rows (empty means it passes); NULLs pass
every check except not-null. ``quality_report`` runs a list of declared
rules and turns failure counts into a status per rule, in one job: row
rules on one table share a single aggregation, and the counts are unioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions.timeparts import ts_lit


def _first_col_text(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string").alias("row_key")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, listed column) where the value is null."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null")) for c in columns])
    return (
        df.select(_first_col_text(df), F.inline(cells))
        .where("is_null")
        .select("column_name", "row_key")
    )


def check_unique(df: DataFrame, key: Sequence[str], where: Column | str | None = None) -> DataFrame:
    """Key values occurring more than once; nulls compare equal. Key text joins parts with ``|``."""
    if where is not None:
        df = df.where(where)
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return (
        df.groupBy(*key).agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
        .select(text.alias("key"), "occurrences")
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-null value is outside the accepted set (exact comparison)."""
    return df.where(value_violation(column, values)).select(
        _first_col_text(df), F.col(column).cast("string").alias("value")
    )


def check_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-null value is outside ``[lo, hi]``."""
    return df.where(range_violation(column, lo, hi)).select(
        _first_col_text(df), F.col(column).cast("double").alias("value")
    )


def check_relationship(child: DataFrame, parent: DataFrame, column: str = "station_id",
                       parent_key: str = "station_id") -> DataFrame:
    """Child rows whose non-null key does not occur in the parent."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .select(_first_col_text(child), column)
        .join(keys, column, "left_anti")
        .select("row_key", column)
    )


def duplicate_limit_keys(limits: DataFrame) -> DataFrame:
    """(station, hour of day) pairs with more than one learned limit row.

    ``names`` lists the distinct names in ascending order; a missing name is a
    name of its own and comes last.
    """
    grouped = limits.groupBy("station_id", "hour_of_day").agg(
        F.array_sort(F.collect_set("station_name")).alias("_named"),
        F.max(F.col("station_name").isNull()).alias("_has_null"),
        F.count("*").alias("rows"),
    )
    names = F.when(F.col("_has_null"), F.concat("_named", F.array(F.lit(None).cast("string")))).otherwise(
        F.col("_named")
    )
    return grouped.where("rows > 1").select("station_id", "hour_of_day", names.alias("names"), "rows")


def check_freshness(live_raw: DataFrame, as_of, warn: dt.timedelta = dt.timedelta(hours=2),
                    error: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Grade the age of the newest ingestion as pass, warn or error; an empty table is an error."""
    newest = live_raw.agg(F.max("ingested_at").alias("newest"))
    age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("newest"))) / F.lit(1_000_000)
    age_s = F.floor(age).cast("bigint")
    status = (
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(F.col("_age") <= F.lit(warn.total_seconds()), F.lit("pass"))
        .when(F.col("_age") <= F.lit(error.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return newest.withColumn("_age", age).select("newest", age_s.alias("age_seconds"), status.alias("status"))


def reconcile_layers(counts: dict[str, DataFrame], null_time: dict[str, DataFrame], marts: Sequence[str]) -> DataFrame:
    """Row count per layer and whether the counts are consistent from raw to marts.

    ``counts`` maps layer names to frames; ``null_time`` maps each raw layer to
    its rows without a timestamp. Raw layers must be non-empty, each staged
    layer equals its raw layer minus null timestamps, merged is at least
    staged live, and every mart is non-empty.
    """
    named = {**counts, **{f"_null_{layer}": df for layer, df in null_time.items()}}
    rows = None
    for layer, df in named.items():
        one = df.agg(F.count("*").alias("rows")).select(F.lit(layer).alias("layer"), "rows")
        rows = one if rows is None else rows.unionByName(one)
    both = rows.groupBy().pivot("layer", list(named)).agg(F.first("rows"))

    def check(layer: str) -> Column:
        c = F.col(f"`{layer}`")
        if layer.startswith("raw_"):
            return c > 0
        if layer.startswith("staged_"):
            raw = layer.replace("staged_", "raw_")
            return c == F.col(f"`{raw}`") - F.col(f"`_null_{raw}`")
        if layer == "merged":
            return c >= F.col("staged_live")
        return c > 0

    checks = F.array(*[F.struct(F.lit(layer).alias("layer"), check(layer).alias("passed")) for layer in counts])
    verdict = both.select(F.inline(checks))
    return rows.where(~F.col("layer").startswith("_null_")).join(verdict, "layer").select("layer", "rows", "passed")


@dataclass
class Rule:
    """One declared data test: a name, the table it runs on, a severity, and what it checks.

    A row rule gives ``frame`` and ``condition`` (true on a violating row);
    every row rule on the same frame is counted in one pass. Other rules
    (uniqueness, relationships) give their ``violations`` frame.
    """

    name: str
    table: str
    violations: DataFrame | None = None
    severity: str = "error"
    kind: str = "row"
    frame: DataFrame | None = None
    condition: Column | None = None


def null_violation(column: str) -> Column:
    return F.col(column).isNull()


def value_violation(column: str, values: Sequence) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def range_violation(column: str, lo: float, hi: float) -> Column:
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def _report_row(rule: Rule, failures: Column) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.table).alias("table_name"), F.lit(rule.kind).alias("kind"),
        failures.cast("bigint").alias("failures"), F.lit(rule.severity).alias("severity"),
    )


def quality_report(rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: failure count, severity and status (pass, warn or error).

    Row rules are counted with one ``count_if`` per rule in a single
    aggregation per table, so each table is scanned once for all of them.
    """
    parts = []
    frames: dict[int, tuple[DataFrame, list[Rule]]] = {}
    for rule in rules:
        if rule.condition is not None:
            frames.setdefault(id(rule.frame), (rule.frame, []))[1].append(rule)
    for frame, row_rules in frames.values():
        counts = frame.agg(*[F.count_if(r.condition).alias(f"_c{i}") for i, r in enumerate(row_rules)])
        parts.append(counts.select(F.inline(F.array(*[_report_row(r, F.col(f"_c{i}")) for i, r in enumerate(row_rules)]))))
    for rule in rules:
        if rule.condition is None:
            counted = rule.violations.agg(F.count("*").alias("_n"))
            parts.append(counted.select(F.inline(F.array(_report_row(rule, F.col("_n"))))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("status", status)
