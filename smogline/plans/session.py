"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

#: Applications whose workers have this package's source.
_shipped: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC (all buckets are UTC) and make sure a checkpoint folder exists."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    On a cluster it must be set, to a folder that all machines share. Only a
    session that runs on this machine alone may leave it out; it then gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="smogline-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_root(spark)}/smogline/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a temporary table in the shared folder and read it back.

    Later jobs read the table instead of running the plan again, and lose
    nothing when an executor goes. The table is deleted when the application
    ends.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage."""
    return stored(df, "steps")


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the Python workers, which may run on machines without it."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='smogline-source-')}/{package.name}", "zip",
                                      package.parent, package.name)
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
