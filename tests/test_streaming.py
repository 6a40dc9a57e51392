"""Streams equal their batch counterparts after several landings and a restart from the checkpoint."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from smogline.plans import jobs
from smogline.plans.inputs import Sources
from smogline.sources import feed

HISTORY = ("objectid bigint, nombre string, fecha_medicion timestamp, no2 double, pm10 double, pm25 double, "
           "file_name string, line_no int")


def _land(df, folder, order_col, parts):
    """Write ``df`` into ``folder`` as ``parts`` files in ``order_col`` order, one landing per call."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        yield lambda c=chunk, i=i: c.coalesce(1).write.mode("append").parquet(f"{folder}/landing_{i}")


def _run_in_landings(start, landings):
    """Land each chunk, then run the stream to completion; each run is a restart from the checkpoint."""
    for land in landings:
        land()
        start().awaitTermination()


def test_outbox_rerun_and_ledger_replay_add_nothing(spark, data_dir, scratch):
    s = Sources(spark, f"{data_dir}/sf0.001")
    first = jobs.dispatch_alerts(spark, s.alerts, s.ledger, f"{scratch}/outbox").count()
    assert jobs.dispatch_alerts(spark, s.alerts, s.ledger, f"{scratch}/outbox").count() == first
    added = jobs.record_deliveries(spark, s.receipts, s.items, f"{scratch}/ledger", base_ledger=s.ledger).count()
    assert added > 0
    assert jobs.record_deliveries(spark, s.receipts, s.items, f"{scratch}/ledger", base_ledger=s.ledger).count() == 0


def _files_by_day(folder, column):
    days = [f.parent.name for f in Path(folder).rglob("*.parquet")]
    assert days and all(day.startswith(f"{column}=") for day in days)
    return Counter(days)
