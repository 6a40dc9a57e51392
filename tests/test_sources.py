"""Feed validation, daily history files, archive CSV round trip and insert-once sinks."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rows import live_df, live_row, ts
from smogline.functions.timeparts import parse_iso_instant
from smogline.plans import jobs
from smogline.sources import archive, daily_files, feed, sinks
from smogline.sources.tables import FEED_SCHEMA

# A made-up feed record that follows the input contract.
GOOD = {
    "objectid": 12, "fiwareid": "ST_12", "nombre": "Station 12", "direccion": "1 Test St", "tipozona": "Urbana",
    "tipoemisio": "Fondo", "calidad_am": "Buena", "fecha_carg": "2024-01-15T10:00:00+00:00", "no2": 21.5,
    "pm10": 30.0, "pm25": None,
    "geo_shape": {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-0.35, 39.47]}},
    "geo_point_2d": {"lon": -0.35, "lat": 39.47},
}


def _responses(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, ts("2024-01-15T10:05:00") + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)], FEED_SCHEMA
    )


def _body(*records):
    return json.dumps({"total_count": len(records), "results": list(records)})


def test_one_extra_field_rejects_the_batch_but_not_siblings_row_wise(spark):
    r2 = dict(GOOD, objectid=13)
    r3 = dict(GOOD, objectid=14, nox=3.0)
    responses = _responses(spark, [_body(GOOD, r2, r3)])
    valid, rejected = feed.validate_records(responses, reject="batch")
    assert valid.count() == 0
    assert [(r.position, r.reason) for r in rejected.collect()] == [(2, "unknown field")]
    valid_rows, _ = feed.validate_records(responses, reject="row")
    assert valid_rows.count() == 2


def test_field_types_are_checked_on_the_json_value(spark):
    cases = {
        "digit string id": (dict(GOOD, objectid="12"), True),
        "fractional id": (dict(GOOD, objectid=12.5), False),
        "numeric name": (dict(GOOD, nombre=700), False),
        "measure as text": (dict(GOOD, no2="51.6"), True),
        "measure as word": (dict(GOOD, no2="high"), False),
        "bad instant": (dict(GOOD, fecha_carg="ayer"), False),
        "day-first instant": (dict(GOOD, fecha_carg="15/01/2024 10:00"), False),
        "zulu instant": (dict(GOOD, fecha_carg="2024-01-15T10:00:00Z"), True),
        "no seconds": (dict(GOOD, fecha_carg="2024-01-15T10:00Z"), True),
        "offset without colon": (dict(GOOD, fecha_carg="2024-01-15T10:00:00+0000"), True),
        "fine fraction": (dict(GOOD, fecha_carg="2024-01-15T10:00:00.1234567Z"), True),
        "impossible date": (dict(GOOD, fecha_carg="2025-02-30T10:00:00Z"), False),
        "19-digit id": (dict(GOOD, objectid="1234567890123456789"), True),
        "id beyond 64 bits": (dict(GOOD, objectid="12345678901234567890"), False),
        "measure with a type suffix": (dict(GOOD, no2="1d"), False),
        "measure not a number": (dict(GOOD, no2="NaN"), False),
        "null zone": (dict(GOOD, tipozona=None), False),
        "missing point": ({k: v for k, v in GOOD.items() if k != "geo_point_2d"}, False),
        "long name": (dict(GOOD, nombre="x" * 256), False),
        "point as text": (dict(GOOD, geo_point_2d="-0.35,39.47"), False),
    }
    bodies = [_body(rec) for rec, _ in cases.values()]
    responses = _responses(spark, bodies)
    _, rejected = feed.validate_records(responses, reject="row")
    bad = {r.response_id for r in rejected.collect()}
    for i, (name, (_, ok)) in enumerate(cases.items()):
        assert ((i + 1) not in bad) == ok, name


def test_bodies_without_results_give_no_records_and_one_rejection(spark):
    bodies = ['{"error_code": "ServerError"}', '{"total_count": 0, "results": []}', _body(GOOD)[:-30], _body(GOOD)]
    responses = _responses(spark, bodies)
    records = feed.feed_records(responses)
    assert [r.response_id for r in records.collect()] == [4]
    _, rejected = feed.validate_records(responses, reject="row")
    assert sorted((r.response_id, r.position) for r in rejected.collect()) == [(1, None), (3, None)]
    summary = {r.response_id: r.outcome for r in feed.batch_summary(responses, feed.ingest_records(records)).collect()}
    assert summary == {1: "unparseable", 2: "empty", 3: "unparseable", 4: "accepted"}


def test_no_body_is_both_rejected_and_inserted(spark):
    # Made-up corrupted bodies: text after the JSON value, brackets after it, and a repeated key.
    good = _body(GOOD)
    bodies = [good + " <html>", good + "]", good + "}", good + good, good[:-1] + ', "results": []}', good + " \n"]
    responses = _responses(spark, bodies)
    valid, rejected = feed.validate_records(responses, reject="batch")
    assert [r.response_id for r in valid.collect()] == [6]
    assert sorted(r.response_id for r in rejected.collect()) == [1, 2, 3, 4, 5]


def test_instants_in_all_spellings(spark):
    texts = ["2024-01-15T10:00Z", "2024-01-15 11:00:00+01", "2024-01-15T15:30:00+0530", "2024-01-15T10:00:00.1234567Z", "2024-01-15T10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_instant(F.col("t")).cast("double").alias("s"))
    assert [r.s for r in rows.collect()] == [1705312800.0, 1705312800.0, 1705312800.0, 1705312800.123456, None]


def test_feed_ingest_first_arrival_wins_and_replay_inserts_nothing(spark, scratch):
    corrected = dict(GOOD, no2=99.0)
    responses = _responses(spark, [_body(GOOD), _body(corrected, dict(GOOD, objectid="13"))])
    inserted, _ = jobs.ingest_feed(spark, responses, f"{scratch}/live", f"{scratch}/q")
    rows = {(r.objectid, r.no2, r.response_id) for r in inserted.collect()}
    assert rows == {(12, 21.5, 1), (13, 21.5, 2)}
    again, _ = jobs.ingest_feed(spark, responses, f"{scratch}/live", f"{scratch}/q")
    assert again.count() == 0
    point = inserted.where("objectid = 12").first().geo_point_2d
    assert (point.lon, point.lat) == (-0.35, 39.47)


def test_insert_once_append_is_idempotent_per_batch(spark, scratch):
    target = f"{scratch}/live"
    first = live_df(spark, [live_row(1, 1, "2024-01-15T10:00:00", no2=10.0)])
    second = live_df(spark, [live_row(2, 1, "2024-01-15T10:00:00", no2=99.0), live_row(3, 2, "2024-01-15T10:00:00")])
    assert jobs.ingest_live(spark, first, target, batch_id=0).count() == 1
    assert jobs.ingest_live(spark, second, target, batch_id=1).count() == 1
    # A retried batch replaces its own partition instead of adding to it.
    assert jobs.ingest_live(spark, second, target, batch_id=1).count() == 1
    stored = spark.read.parquet(target).orderBy("id").collect()
    assert [(r.id, r.no2) for r in stored] == [(1, 10.0), (3, None)]


def _daily_file(name, text, crlf=False):
    if crlf:
        text = text.replace("\n", "\r\n")
    return (name, bytearray(text.encode("latin-1")))


def test_daily_files_map_headers_by_name_and_drop_bad_dates(spark):
    # Made-up history files with the layouts the loader must handle.
    f13 = ("FECHA;PM2.5 (µg/m³);NO2 (µg/m³);NOx (µg/m³);Ozono (µg/m³);Veloc. (m/s)\n"
           "01/01/2024;8,5;22;40;51;1,2\n02/01/2024; ;19,25;33;;0,8\n31/02/2024;7;20;35;48;1,0\n")
    f14 = "Fecha;Ozono (µg/m³);NO2 (µg/m³);PM2,5 (µg/m³)\n1/1/2024;51;22;8,5\n"
    f15 = "FECHA;CO (mg/m³);Coef. calidad;NO2 (µg/m³)\n01/01/2024;0,3;0,8;20\n"
    files = spark.createDataFrame(
        [_daily_file("13.csv", f13), _daily_file("14.csv", f14, crlf=True), _daily_file("15.csv", f15),
         _daily_file("99.csv", "FECHA;NO2\n01/01/2024;12\n"), _daily_file("notes.csv", "nothing;\nhere\n")],
        "file_name string, content binary",
    )
    stations = spark.createDataFrame(
        [(13, "A", "x", "Urbana", "Fondo", "f13", "{}", {"lon": 1.0, "lat": 2.0}),
         (14, "B", "y", "Urbana", "Fondo", "f14", "{}", {"lon": 1.0, "lat": 2.0}),
         (15, "C", "z", "Urbana", "Fondo", "f15", "{}", {"lon": 1.0, "lat": 2.0})],
        "objectid bigint, nombre string, direccion string, tipozona string, tipoemisio string, fiwareid string, "
        "geo_shape string, geo_point_2d struct<lon:double,lat:double>",
    )
    hist = daily_files.load_daily_history(files, stations).orderBy("file_name", "line_no").collect()
    assert [(h.file_name, h.line_no, h.pm25, h.no2, h.o3, h.pm10) for h in hist] == [
        ("13.csv", 1, 8.5, 22.0, 51.0, None), ("13.csv", 2, None, 19.25, None, None), ("14.csv", 1, 8.5, 22.0, 51.0, None),
    ]
    assert hist[0].fecha_medicion == ts("2024-01-01T00:00:00").replace(tzinfo=None) and hist[0].nombre == "A"
    audit = {a.file_name: a for a in daily_files.header_audit(files, stations).collect()}
    assert audit["13.csv"].mapped == ["date", "pm25", "no2", "o3"]
    assert (audit["13.csv"].data_lines, audit["13.csv"].loaded, audit["13.csv"].status) == (3, 2, "loaded")
    assert audit["15.csv"].status == "conflict"
    assert audit["99.csv"].status == "unknown_station"
    assert audit["notes.csv"].status == "not_station"


def test_archive_csv_round_trip(spark, scratch, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/simulated_hourly.parquet")
    (lines.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/archive"))
    back = archive.read_archive_csv(spark, f"{scratch}/archive")
    want = archive.load_simulated_archive(lines)
    got = archive.load_simulated_archive(back)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_json_export_writes_nulls_and_nan_as_null(spark):
    df = spark.createDataFrame([(1, float("nan"), None, ts("2024-01-15T10:00:00"))], "a bigint, b double, c double, t timestamp")
    out = json.loads(sinks.json_records(df).first().json)
    assert out == {"a": 1, "b": None, "c": None, "t": "2024-01-15T10:00:00.000Z"}


def test_backfill_loads_only_into_an_empty_target(spark, scratch):
    df = live_df(spark, [live_row(1, 1, "2024-01-15T10:00:00")])
    assert sinks.backfill_once(spark, df, f"{scratch}/t") is True
    assert sinks.backfill_once(spark, df.union(df), f"{scratch}/t") is False
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_first_per_key_bypasses_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3), (1, 4)], "k bigint, o bigint")
    kept = sorted(r.o for r in sinks.first_per_key(df, ["k"], [F.col("o")]).collect())
    assert kept == [1, 2, 3]


def test_landed_response_files_ingest_like_the_table(spark, data_dir, scratch):
    from pathlib import Path

    responses = spark.read.parquet(f"{data_dir}/sf0.001/feed_responses.parquet")
    folder = Path(scratch) / "landing"
    folder.mkdir()
    for r in responses.collect():
        (folder / f"{r.response_id}.json").write_text(r.body, encoding="utf-8")
    landed = feed.read_landed_responses(spark, str(folder))
    assert sorted(r.response_id for r in landed.collect()) == sorted(r.response_id for r in responses.collect())
    cols = ["objectid", "fecha_carg", "no2", "response_id"]
    from_files = feed.ingest_records(feed.validate_records(landed)[0]).select(*cols)
    from_table = feed.ingest_records(feed.validate_records(responses)[0]).select(*cols)
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
