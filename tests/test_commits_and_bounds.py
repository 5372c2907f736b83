"""What a stopped or a later run leaves, reads and holds at once. All rows are
made up for the tests."""

from __future__ import annotations

import json

import pytest
import rows as build
from conftest import H, HOUR

from perpflow import schemas
from perpflow.plans import batch
from perpflow.sources.tables import Bounds, Warehouse

DAY = 24 * HOUR


def test_an_upsert_comes_into_force_at_once_or_not_at_all(spark, scratch, monkeypatch):
    out = Warehouse(spark, scratch)
    events, table = "futures_exchanges_events_1h", "futures_aggregates_1h"
    times = [H + day * DAY for day in range(3)]
    current = lambda: sorted((r.agg_timestamp, r.price_close, r.updated_timestamp) for r in out.read(table).collect())
    rows = [build.event_row("price", t, u=1, price_close=1.0) for t in times]
    out.append(events, spark.createDataFrame(rows, schemas.EVENT_TABLE))
    for run in (5, 6):  # two refreshes leave two versions of each row
        batch.hourly_refresh(out, out, run, Bounds(H, H + 3 * DAY))
    before = current()
    assert len(before) == 6
    upsert = lambda run: batch.hourly_merge_upsert(out, out.read(events), out, run, Bounds(H, H + DAY))
    commit = Warehouse._commit_versions

    def stop(self, name, versions):
        if versions["valid"]:
            raise ConnectionError("stopped")
        commit(self, name, versions)

    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_commit_versions", stop)
        with pytest.raises(ConnectionError):
            upsert(7)
    assert current() == before
    upsert(8)
    merged = [(times[0], 1.0, 8), (times[1], 1.0, 8), (times[2], 1.0, 6)]
    assert current() == merged
    batch.hourly_refresh(out, out, 9, Bounds(H, H))
    assert current() == sorted([*merged, (H, 1.0, 9)])
    upsert(10)
    assert current() == [(times[0], 1.0, 10), (times[1], 1.0, 10), (times[2], 1.0, 6)]
