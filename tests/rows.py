"""Builders of small raw tables for hand-computed cases. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from smogline.sources.tables import LIVE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def live_row(id, objectid, fecha, nombre="Station A", **measures):
    """One raw live row; unspecified measures are null."""
    values = {p: measures.get(p) for p in ("so2", "no2", "o3", "co", "pm10", "pm25")}
    point = measures.get("point", {"lon": -0.35, "lat": 39.47})
    return (
        id, ts(fecha) if fecha else None, objectid, nombre, "1 Test St", "Urbana", None, None,
        values["so2"], values["no2"], values["o3"], values["co"], values["pm10"], values["pm25"],
        "Fondo", ts(fecha) if fecha else None, measures.get("quality", "Buena"), f"ST_{objectid}",
        '{"type": "Feature"}', point,
    )


def live_df(spark, rows):
    return spark.createDataFrame(rows, LIVE_SCHEMA)


def simulated_df(spark, rows):
    """Archive lines: like live rows but with text instants and points, and a line number."""
    out = []
    for r in rows:
        (line_no, objectid, fecha, nombre, measures) = r
        vals = [measures.get(p) for p in ("so2", "no2", "o3", "co", "pm10", "pm25")]
        out.append((line_no, objectid, nombre, "1 Test St", "Urbana", None, None, *vals, "Fondo", fecha, "Buena",
                    f"ST_{objectid}", '{"type": "Feature"}', '{"lon": -0.35, "lat": 39.47}'))
    schema = (
        "line_no bigint, objectid bigint, nombre string, direccion string, tipozona string, parametros string, "
        "mediciones string, so2 double, no2 double, o3 double, co double, pm10 double, pm25 double, "
        "tipoemisio string, fecha_carg string, calidad_am string, fiwareid string, geo_shape string, "
        "geo_point_2d string"
    )
    return spark.createDataFrame(out, schema)
