"""Landed responses of the live feed: unpack, validate and type the records.

A response body is JSON ``{"total_count": n, "results": [record, …]}``. Each
record must follow a closed contract: ten required fields, eight optional
ones, nothing else. Types are checked on the parsed JSON value (a VARIANT),
so a digit string is told apart from a number and a fraction from an
integer, and every failure gets its own reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.timeparts import parse_iso_instant
from smogline.sources.tables import POINT

REQUIRED = (
    "objectid", "fiwareid", "nombre", "direccion", "tipozona", "tipoemisio", "calidad_am",
    "fecha_carg", "geo_shape", "geo_point_2d",
)
OPTIONAL_TEXT = ("parametros", "mediciones")
MEASURES = ("so2", "no2", "o3", "co", "pm10", "pm25")
FIELDS = REQUIRED + OPTIONAL_TEXT + MEASURES

# Longest text accepted per field (the raw table's column widths).
MAX_LENGTH = {"nombre": 255, "fiwareid": 255, "tipozona": 100, "tipoemisio": 100, "calidad_am": 100}
# Text that counts as a number: decimal digits, with a fraction or an exponent, and blanks around them.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
TEXT_FIELDS = ("fiwareid", "nombre", "direccion", "tipozona", "tipoemisio", "calidad_am", *OPTIONAL_TEXT)

INGESTED_COLUMNS = (
    "objectid", "nombre", "direccion", "tipozona", "parametros", "mediciones", *MEASURES,
    "tipoemisio", "fecha_carg", "calidad_am", "fiwareid", "geo_shape", "geo_point_2d",
    "response_id", "ingested_at",
)


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Feed responses landed as files, one JSON body per file, as ``(response_id, fetched_at, body)``.

    The landing order is the number in the file name (``<response_id>.json``);
    ``fetched_at`` is the file's modification time. Each file is read whole,
    so a truncated body stays one (unparseable) response.
    """
    return landed_responses(spark.read.option("wholetext", True).text(path))


def landed_responses(texts: DataFrame) -> DataFrame:
    """``read_landed_responses`` of files that were read whole, at once or as a stream."""
    files = texts.select(
        F.col("value").alias("body"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return files.select(
        F.regexp_extract("_name", r"(\d+)", 1).try_cast("bigint").alias("response_id"), "fetched_at", "body"
    )


def feed_records(responses: DataFrame) -> DataFrame:
    """One row per element of each body's ``results`` array, with its 0-based position.

    A body that is not JSON, has no ``results`` array or an empty one gives no rows.
    """
    parsed = responses.where(body_has_results(F.col("body"))).select(
        "response_id", "fetched_at", F.from_json("body", "results array<string>").alias("_j")
    )
    return parsed.select(
        "response_id", "fetched_at", F.posexplode(F.col("_j.results")).alias("position", "record")
    ).withColumn("position", F.col("position").cast("int"))


def body_has_results(body: Column) -> Column:
    """Whether the whole body is one JSON object with a ``results`` array and no repeated keys.

    A parser stops after the first value and ignores what follows it. So the
    body is put into an array and into an object: text after the value could
    close one of them and still parse, but not both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return in_object.isNotNull() & F.try_variant_get(in_array, "$[0].results", "array<variant>").isNotNull()


def _kind(v: Column, name: str) -> Column:
    """Type name of a field of a parsed record; null when absent, ``VOID`` when JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_object(v: Column, path: str) -> Column:
    """Whether the value at ``path`` is a JSON object (a cast to an empty struct succeeds only then).

    Cheaper than naming the value's type, which spells out every nested field.
    """
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != F.lit("VOID"))


def _is_number(kind: Column) -> Column:
    return (kind == F.lit("BIGINT")) | kind.startswith("DECIMAL") | (kind == F.lit("DOUBLE"))


#: Fields whose type the contract fixes by name.
TYPED_FIELDS = tuple(dict.fromkeys((*REQUIRED[:-2], *TEXT_FIELDS, *MEASURES)))


def with_problems(records: DataFrame) -> DataFrame:
    """Feed records with their ``problems``; each is parsed once, and each field's type is found once for all checks."""
    kinds = {f"_kind_{name}": _kind(F.col("_v"), name) for name in TYPED_FIELDS}
    typed = records.withColumn("_v", F.try_parse_json("record")).withColumns(kinds)
    problems = record_problems(F.col("record"), F.col("_v"), {name: F.col(f"_kind_{name}") for name in TYPED_FIELDS})
    return typed.withColumn("problems", problems).drop("_v", *kinds)


def record_problems(record: Column, v: Column | None = None, kinds: dict[str, Column] | None = None) -> Column:
    """Array of reasons why one record breaks the input contract; empty when it is valid.

    ``v`` is the record parsed as a VARIANT and ``kinds`` the type name of each of ``TYPED_FIELDS``;
    pass columns holding them so that they are computed once instead of once per check.
    """
    v = F.try_parse_json(record) if v is None else v
    kinds = {name: _kind(v, name) for name in TYPED_FIELDS} if kinds is None else kinds
    is_object = _is_object(v, "$")
    checks: list[tuple[Column, str]] = []
    keys = F.json_object_keys(record)
    extra = F.array_except(keys, F.array(*[F.lit(f) for f in FIELDS]))
    checks.append((F.size(extra) > 0, "unknown field"))
    for name in REQUIRED:
        if name in ("geo_shape", "geo_point_2d"):
            missing = F.get_json_object(record, f"$.{name}").isNull()
        else:
            missing = ~_present(kinds[name])
        checks.append((missing, f"missing {name}"))
    oid_kind = kinds["objectid"]
    oid_text = F.try_variant_get(v, "$.objectid", "string")
    oid_ok = (
        (oid_kind == F.lit("BIGINT"))
        | (oid_kind.rlike(r"^DECIMAL\(\d+,0\)$"))
        | ((oid_kind == F.lit("STRING")) & oid_text.rlike(r"^\d+$"))
    ) & oid_text.try_cast("bigint").isNotNull()
    checks.append((_present(oid_kind) & ~oid_ok, "objectid not an integer"))
    for name in TEXT_FIELDS:
        kind = kinds[name]
        checks.append((_present(kind) & (kind != F.lit("STRING")), f"{name} not text"))
        if name in MAX_LENGTH:
            text = F.try_variant_get(v, f"$.{name}", "string")
            too_long = (kind == F.lit("STRING")) & (F.char_length(text) > F.lit(MAX_LENGTH[name]))
            checks.append((too_long, f"{name} longer than {MAX_LENGTH[name]}"))
    fecha_kind = kinds["fecha_carg"]
    fecha = parse_iso_instant(F.try_variant_get(v, "$.fecha_carg", "string"))
    checks.append((_present(fecha_kind) & ((fecha_kind != F.lit("STRING")) | fecha.isNull()),
                   "fecha_carg not an ISO-8601 instant"))
    for name in ("geo_shape", "geo_point_2d"):
        present = F.get_json_object(record, f"$.{name}").isNotNull()
        checks.append((present & ~_is_object(v, f"$.{name}"), f"{name} not an object"))
    for name in MEASURES:
        kind = kinds[name]
        text = F.try_variant_get(v, f"$.{name}", "string")
        numeric_text = (kind == F.lit("STRING")) & text.rlike(NUMBER)
        checks.append((_present(kind) & ~(_is_number(kind) | numeric_text), f"{name} not a number"))
    found = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]))
    return F.when(~is_object, F.array(F.lit("record not an object"))).otherwise(found)


def typed_record(record: Column, v: Column | None = None) -> list[Column]:
    """The record's fields typed as the raw live table stores them (``v``: the parsed record)."""
    v = F.try_parse_json(record) if v is None else v
    oid = F.coalesce(
        F.try_variant_get(v, "$.objectid", "bigint"),
        F.try_variant_get(v, "$.objectid", "string").try_cast("bigint"),
    )
    cols = {"objectid": oid.alias("objectid")}
    for name in TEXT_FIELDS:
        cols[name] = F.try_variant_get(v, f"$.{name}", "string").alias(name)
    for name in MEASURES:
        cols[name] = F.try_variant_get(v, f"$.{name}", "double").alias(name)
    cols["fecha_carg"] = parse_iso_instant(F.try_variant_get(v, "$.fecha_carg", "string")).alias("fecha_carg")
    cols["geo_shape"] = F.get_json_object(record, "$.geo_shape").alias("geo_shape")
    cols["geo_point_2d"] = F.struct(
        F.try_variant_get(v, "$.geo_point_2d.lon", "double").alias("lon"),
        F.try_variant_get(v, "$.geo_point_2d.lat", "double").alias("lat"),
    ).cast(POINT).alias("geo_point_2d")
    return [cols[c] for c in INGESTED_COLUMNS if c in cols]


def checked_records(responses: DataFrame) -> DataFrame:
    """Feed records with their list of contract problems, computed once and checkpointed.

    Filters on the problems would otherwise be pushed below the projection
    and repeat the JSON parsing once per check; the checkpoint (into the
    session's checkpoint folder) fixes the result so every later filter and
    join reads it.
    """
    records = with_problems(feed_records(responses))
    records.persist()
    checked = records.checkpoint(eager=True)
    records.unpersist()
    return checked


def validate_records(responses: DataFrame, reject: str = "batch") -> tuple[DataFrame, DataFrame]:
    """Split feed records into valid ones and rejections.

    With ``reject='batch'`` one bad record rejects every record of its
    response; with ``reject='row'`` only the bad record is rejected. The
    rejection frame has one row per bad record, plus one with a null
    position per body that is not JSON with a ``results`` array.
    """
    records = checked_records(responses)
    bad_bodies = responses.where(~body_has_results(F.col("body"))).select(
        "response_id", F.lit(None).cast("int").alias("position"), F.lit("body is not JSON with a results array").alias("reason")
    )
    bad_records = records.where(F.size("problems") > 0).select(
        "response_id", "position", F.array_join("problems", "; ").alias("reason")
    )
    rejected = bad_records.unionByName(bad_bodies)
    valid = records.where(F.size("problems") == 0)
    if reject == "batch":
        batch_ok = F.min(F.size("problems") == 0).over(Window.partitionBy("response_id"))
        valid = records.withColumn("_ok", batch_ok).where("_ok").drop("_ok")
    elif reject != "row":
        raise ValueError("reject must be 'batch' or 'row'")
    return valid.drop("problems"), rejected


def ingest_records(valid: DataFrame) -> DataFrame:
    """Typed readings from valid records, first arrival per (station, instant) by response then position."""
    valid = valid.withColumn("_v", F.try_parse_json("record"))
    typed = valid.select(*typed_record(F.col("record"), F.col("_v")), "response_id", F.col("fetched_at").alias("ingested_at"),
                         "position")
    rn = F.row_number().over(Window.partitionBy("objectid", "fecha_carg").orderBy("response_id", "position"))
    return typed.withColumn("_rn", rn).where("_rn = 1").select(*INGESTED_COLUMNS)


def batch_summary(responses: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per response: records, invalid records, outcome and readings it inserted."""
    parsed = with_problems(feed_records(responses)).withColumn("_bad", (F.size("problems") > 0).cast("int"))
    per = parsed.groupBy("response_id").agg(F.count("*").alias("_n"), F.sum("_bad").alias("_invalid"))
    ins = inserted.groupBy("response_id").agg(F.count("*").alias("inserted"))
    base = responses.select("response_id", "fetched_at", body_has_results(F.col("body")).alias("_ok"))
    joined = base.join(per, "response_id", "left").join(ins, "response_id", "left")
    records = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    invalid = F.coalesce(F.col("_invalid"), F.lit(0)).cast("int")
    outcome = (
        F.when(~F.col("_ok"), F.lit("unparseable"))
        .when(records == 0, F.lit("empty"))
        .when(invalid > 0, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        "response_id", "fetched_at", records.alias("records"), invalid.alias("invalid"), outcome.alias("outcome"),
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    )
