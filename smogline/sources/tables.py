"""Raw table names, schemas and readers.

Every raw table is a Parquet dataset named ``<name>.parquet`` under one root
folder. Readers select columns lazily so that Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIVE = "live_readings"
SIMULATED = "simulated_hourly"
DAILY_FILES = "daily_files"
FEED = "feed_responses"
STATIONS = "stations"
LEDGER = "sent_alerts"
RECEIPTS = "delivery_receipts"

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

_MEASURES = [T.StructField(p, T.DoubleType()) for p in ("so2", "no2", "o3", "co", "pm10", "pm25")]

# Raw live table: one row per stored reading, in arrival order (id).
LIVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("objectid", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("direccion", T.StringType()),
        T.StructField("tipozona", T.StringType()),
        T.StructField("parametros", T.StringType()),
        T.StructField("mediciones", T.StringType()),
        *_MEASURES,
        T.StructField("tipoemisio", T.StringType()),
        T.StructField("fecha_carg", T.TimestampType()),
        T.StructField("calidad_am", T.StringType()),
        T.StructField("fiwareid", T.StringType()),
        T.StructField("geo_shape", T.StringType()),
        T.StructField("geo_point_2d", POINT),
    ]
)

# Feed landing table: one row per poll of the live feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Alert ledger: one row per delivered alert item.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("alert_at", T.TimestampType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("limit_value", T.DoubleType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A glob naming exactly one table, usable as a file-stream source.

    A file-stream source needs a directory or a glob; the glob matches the
    table whether it is stored as one file or as a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
