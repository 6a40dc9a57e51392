"""Table sinks: insert-once appends, one-time backfills, versioned marts, JSON export.

Plain Parquet has no ``MERGE`` and no unique keys, so insert-once is an
anti-join against what the target already holds, followed by an append.
Micro-batch writers put each batch under its own ``batch_id`` partition and
overwrite only that partition, so a retried batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions.numeric import finite


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; rows with a null key part all stay.

    Null keys never conflict, and sending them through the window would put
    them all in one task, so they bypass it.
    """
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    rn = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    kept = keyed.withColumn("_rn", rn).where("_rn = 1").drop("_rn")
    return kept.unionByName(df.where(~has_key))


def unseen(batch: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing``. Null keys are always unseen."""
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = batch.where(has_key).join(existing.select(*key).where(has_key), list(key), "left_anti")
    return keyed.unionByName(batch.where(~has_key))


BOOKKEEPING = ("batch_id", "part_day")


def append_new(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    key: Sequence[str],
    order: Sequence[Column],
    batch_id: int | str | None = None,
    day_of: Column | None = None,
) -> DataFrame:
    """Insert-once append: the first row per key wins, within the batch and across batches.

    Returns the rows that were inserted. The rows go to the batch's own
    ``batch_id`` partition (a fresh id when none is given), which a retry of
    the same batch overwrites; that partition is left out of the anti-join
    so a retry sees the same target as the first attempt.

    With ``day_of`` (a date computed from the key, e.g. the reading's day)
    the target is also partitioned by that day, and the anti-join reads only
    the days the batch touches instead of the whole stored history. The
    distinct days of one batch are the only values brought to the driver.
    """
    batch_id = str(batch_id) if batch_id is not None else VersionedTables.new_run_id()
    partitions = ["batch_id"]
    if day_of is not None:
        # Repeated keys share their day, so the days are those of the batch before it is deduplicated.
        batch = batch.withColumn("part_day", day_of)
        days = [r[0] for r in batch.select("part_day").where("part_day IS NOT NULL").distinct().collect()]
        partitions = ["part_day", "batch_id"]
    batch = first_per_key(batch, key, order)
    store_schema = T.StructType(batch.schema.fields + [T.StructField("batch_id", T.StringType())])
    existing = read_or_empty(spark, target, store_schema).where(F.col("batch_id") != F.lit(batch_id))
    if day_of is not None:
        existing = existing.where(F.col("part_day").isin(days))
    new = unseen(batch, existing.drop("batch_id"), key).withColumn("batch_id", F.lit(batch_id))
    if day_of is not None:
        # Range-partition by day and key so each task writes a few day folders
        # instead of every task writing a file into every day; the key columns
        # let one busy day spread over several tasks.
        new = new.repartitionByRange("part_day", *key)
    (
        new.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(target)
    )
    stored = spark.read.schema(store_schema).parquet(target).where(F.col("batch_id") == F.lit(batch_id))
    return stored.drop(*BOOKKEEPING)


def read_appended(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows stored by ``append_new`` without its partition columns; empty of ``schema`` if none yet."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(target)
    return stored.drop(*[c for c in BOOKKEEPING if c in stored.columns])


def backfill_once(spark: SparkSession, df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> bool:
    """Bulk-load ``df`` into ``target`` only when the target has no rows. Returns whether it loaded."""
    if table_exists(spark, target) and not spark.read.parquet(target).isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return True


#: Runs that this process committed, oldest first, by folder.
_committed: dict[str, list[str]] = {}


class VersionedTables:
    """A set of tables replaced together, readable at the last committed version.

    Each refresh writes every table under ``runs/<run_id>/<table>`` and only
    then appends ``run_id`` to the ``_commits`` log. Readers use the newest
    committed run, so a refresh that fails part-way leaves the previous
    tables in place and readable. A process that refreshes again and again
    deletes its own older runs, but for the one before the last, which may still be read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_run_id() -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write one table of a run and return its row count, read back from the files."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(run_id, name))
        return self.spark.read.parquet(self.path(run_id, name)).count()

    def commit(self, run_id: str) -> None:
        schema = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("committed_at", T.TimestampType())])
        row = [(run_id, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        runs = _committed.setdefault(self.root, [])
        runs.append(run_id)
        while len(runs) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs/{runs.pop(0)}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def current_run(self) -> str | None:
        commits = f"{self.root}/_commits"
        if not table_exists(self.spark, commits):
            return None
        return self.spark.read.parquet(commits).agg(F.max("run_id")).first()[0]

    def read(self, name: str) -> DataFrame:
        run_id = self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(run_id, name))


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, every column a key; nulls, NaN and ±Infinity written as null."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = finite(c)
        cols.append(c.alias(field.name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``json_records`` output as JSON-lines text files to ``path``."""
    df.write.mode("overwrite").text(path)
