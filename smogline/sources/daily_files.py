"""Per-station daily history files: Latin-1, ``;``-separated, decimal commas, day-first dates.

Files come as rows of ``(file_name, content)`` (for example from Spark's
``binaryFile`` source). Headers differ between files in order, spelling and
extra columns, so columns are located by name, never by position: each
header cell is mapped to a target by ordered substring rules, and each data
line picks its cells through that file's own mapping. All of it is column
expressions over the exploded lines; no per-file Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparts import utc_midnight

# Header rules, tested in order on the lower-cased header; the first match wins.
# Each entry is (target, substrings any of which must occur, substrings that must not occur).
HEADER_RULES = (
    ("date", ("fecha",), ()),
    ("pm25", ("pm2.5", "pm2,5"), ()),
    ("pm10", ("pm10",), ()),
    ("so2", ("so2",), ()),
    ("co", ("co",), ("veloc",)),
    ("no2", ("no2",), ()),
    ("o3", ("ozono", "o3"), ()),
)
TARGETS = ("date", "so2", "no2", "o3", "co", "pm10", "pm25")
MEASURES = ("so2", "no2", "o3", "co", "pm10", "pm25")
STATION_FIELDS = ("nombre", "direccion", "tipozona", "tipoemisio", "fiwareid", "geo_shape", "geo_point_2d")

HISTORY_COLUMNS = (
    "objectid", "file_name", "line_no", "fecha_medicion", *MEASURES, *STATION_FIELDS,
)


def map_header(h: Column) -> Column:
    """Target of one header cell, or null when no rule matches."""
    low = F.lower(h)
    expr = None
    for target, any_of, none_of in HEADER_RULES:
        cond = None
        for s in any_of:
            c = low.contains(s)
            cond = c if cond is None else cond | c
        for s in none_of:
            cond = cond & ~low.contains(s)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def _file_layout(files: DataFrame) -> DataFrame:
    """Per file: its lines, the mapped header and the stem's station id.

    Files are spread over tasks by name first: a listing packs many small
    files into few row groups, and each file explodes into thousands of
    lines, so without it one task would parse every line.
    """
    text = F.decode(F.col("content"), "ISO-8859-1")
    stem = F.regexp_extract("file_name", r"^(.*?)(\.[^.]*)?$", 1)
    split = files.repartition("file_name").select("file_name", F.split(text, r"\r?\n", -1).alias("lines"))
    return split.select(
        "file_name",
        "lines",
        F.transform(F.split(F.element_at("lines", 1), ";", -1), map_header).alias("header_map"),
        F.when(stem.rlike(r"^\d+$"), stem.try_cast("bigint")).alias("objectid"),
        stem.rlike(r"^\d+$").alias("numeric_stem"),
    ).withColumn("mapped", F.filter("header_map", lambda x: x.isNotNull())).withColumn(
        "conflict", F.size(F.array_distinct("mapped")) < F.size("mapped")
    )


def _cell(cells: Column, idx: Column) -> Column:
    """Trimmed text of the 1-based cell ``idx`` (0 = the file has no such column); blank is null."""
    raw = F.when((idx > 0) & (idx <= F.size(cells)), F.trim(F.element_at(cells, idx)))
    return F.when(raw != F.lit(""), raw)


def _parse_decimal(cell: Column) -> Column:
    return F.regexp_replace(cell, ",", ".").try_cast("double")


def _parse_day(cell: Column) -> Column:
    return F.when(cell.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(cell, "d/M/yyyy"))


def parse_daily_files(files: DataFrame) -> DataFrame:
    """Every data line of every file with a parsable date, before station checks.

    ``line_no`` counts lines after the header from 1, dropped lines included.
    """
    layout = _file_layout(files)
    lines = layout.select(
        "file_name", "objectid", "conflict",
        *[F.array_position("header_map", F.lit(t)).cast("int").alias(f"_idx_{t}") for t in TARGETS],
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "line"),
    ).withColumn("_cells", F.split(F.col("line"), ";", -1))
    cells = lines.select(
        "objectid", "file_name", "conflict", (F.col("pos") + 1).cast("int").alias("line_no"),
        *[_cell(F.col("_cells"), F.col(f"_idx_{t}")).alias(f"_{t}") for t in TARGETS],
    )
    dated = cells.withColumn("_day", _parse_day(F.col("_date"))).where(F.col("_day").isNotNull())
    return dated.select(
        "objectid", "file_name", "conflict", "line_no", utc_midnight(F.col("_day")).alias("fecha_medicion"),
        *[_parse_decimal(F.col(f"_{m}")).alias(m) for m in MEASURES],
    )


def load_daily_history(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw daily table: lines of files that name a known station and map each target once.

    The station catalogue adds its seven descriptive fields.
    """
    lines = parse_daily_files(files).where(~F.col("conflict")).drop("conflict")
    catalogue = stations.select("objectid", *STATION_FIELDS)
    return lines.join(catalogue, "objectid").select(*HISTORY_COLUMNS)


def header_audit(files: DataFrame, stations: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Per file: mapped targets in header order, data lines, rows loaded and a status.

    ``loaded`` is the raw daily table when it is already written; without
    it the files are parsed again to count what would load.
    """
    layout = _file_layout(files)
    data_lines = F.size(F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
                                 lambda l: F.trim(l) != F.lit("")))
    history = load_daily_history(files, stations) if loaded is None else loaded
    loaded = history.groupBy("file_name").agg(F.count("*").alias("loaded"))
    known = stations.select("objectid", F.lit(True).alias("_known"))
    base = layout.join(known, "objectid", "left")
    joined = base.join(loaded, "file_name", "left")
    loaded_n = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    status = (
        F.when(~F.col("numeric_stem") | F.col("objectid").isNull(), F.lit("not_station"))
        .when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(F.col("conflict"), F.lit("conflict"))
        .when(loaded_n == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "file_name", "mapped", data_lines.cast("bigint").alias("data_lines"), loaded_n.alias("loaded"),
        status.alias("status"),
    )


def read_daily_dir(spark: SparkSession, path: str) -> DataFrame:
    """Daily history files from a folder as ``(file_name, content)`` rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"
    )
