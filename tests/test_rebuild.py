"""The refresh job writes nine tables whose counts match the queries, and a failed refresh changes nothing."""

from __future__ import annotations

import pytest

from smogline.operators import rollups
from smogline.plans import queries as q
from smogline.plans import rebuild
from smogline.sources.sinks import VersionedTables


def test_rebuild_counts_match_queries_and_failed_run_keeps_previous(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.rows for r in rebuild.rebuild_marts(spark, root, scratch).collect()}
    assert list(counts) == list(rebuild.TABLES)
    for name in rebuild.TABLES:
        assert counts[name] == getattr(q, name)(spark, root).count(), name
    store = VersionedTables(spark, scratch)
    first = store.current_run()
    assert store.read("hourly_mart").count() == counts["hourly_mart"]

    def broken(*args, **kwargs):
        raise RuntimeError("simulated failure in the middle of a refresh")

    monkeypatch.setattr(rollups, "station_dimension", broken)
    with pytest.raises(RuntimeError):
        rebuild.rebuild_marts(spark, root, scratch)
    assert store.current_run() == first
    assert store.read("hourly_mart").count() == counts["hourly_mart"]
