"""Each query that has reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

from __future__ import annotations

import pytest

from compare import duck_connection, duck_rows, spark_rows
from smogline.plans import oracle
from smogline.plans import queries as q

RAW = ("live_readings", "simulated_hourly", "stations", "sent_alerts", "delivery_receipts", "feed_responses")

SQL = oracle.all_sql()


# The regular tables and a small copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_connection(folder, RAW)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, duck, name):
    result = getattr(q, name)(spark, folder)
    expected_cols = duck.sql(SQL[name]).columns
    columns = [c for c in expected_cols if c in result.columns]
    assert columns == expected_cols, f"missing columns: {set(expected_cols) - set(result.columns)}"
    got = spark_rows(result, columns)
    want = duck_rows(duck, SQL[name], columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
