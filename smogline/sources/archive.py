"""The simulated hourly archive, as read from its CSV export.

Timestamps arrive as text in a few ISO-8601 spellings; anything else
(blanks, ``N/A``, day-first dates, impossible dates) becomes null and the row
stays. The point column is JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparts import parse_iso_instant
from smogline.sources.sinks import first_per_key
from smogline.sources.tables import POINT

ARCHIVE_COLUMNS = (
    "line_no", "objectid", "nombre", "direccion", "tipozona", "parametros", "mediciones",
    "so2", "no2", "o3", "co", "pm10", "pm25", "tipoemisio", "fecha_carg", "calidad_am",
    "fiwareid", "geo_shape", "geo_point_2d",
)


def parse_point(text) -> F.Column:
    """``{"lon": …, "lat": …}`` text as a struct; null when the text is not JSON."""
    return F.when(F.try_parse_json(text).isNotNull(), F.from_json(text, POINT))


def parse_archive(lines: DataFrame) -> DataFrame:
    """Type the archive's text columns: instant and point parsed, the rest unchanged."""
    return lines.select(
        *[
            parse_iso_instant(F.col(c)).alias(c) if c == "fecha_carg"
            else parse_point(F.col(c)).alias(c) if c == "geo_point_2d"
            else F.col(c)
            for c in ARCHIVE_COLUMNS
        ]
    )


def load_simulated_archive(lines: DataFrame) -> DataFrame:
    """Raw simulated table: parsed lines, the first line per (objectid, instant) kept.

    Lines whose station or instant is null never conflict and all stay.
    """
    return first_per_key(parse_archive(lines), ["objectid", "fecha_carg"], [F.col("line_no")])


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read archive CSV files (UTF-8, comma, header of feed names, quoted JSON cells).

    Every cell is read as text and typed with ``try_cast``. A ``line_no``
    column in the export gives file order; without one, the read order of
    each split stands in for it.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False).csv(path)
    )
    line_no = (
        F.col("line_no").try_cast("bigint") if "line_no" in raw.columns
        else F.monotonically_increasing_id()
    )
    return raw.select(
        line_no.alias("line_no"),
        F.col("objectid").try_cast("bigint").alias("objectid"),
        *[F.col(c) for c in ("nombre", "direccion", "tipozona", "parametros", "mediciones")],
        *[F.col(c).try_cast("double").alias(c) for c in ("so2", "no2", "o3", "co", "pm10", "pm25")],
        *[F.col(c) for c in ("tipoemisio", "fecha_carg", "calidad_am", "fiwareid", "geo_shape", "geo_point_2d")],
    )
