"""Jobs that replace bad candles, replay dead letters and compact events, and
the correlation of markets. All records are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
import rows as build
from conftest import H, HOUR

from perpflow import schemas
from perpflow.operators import aggregate
from perpflow.plans import batch, repair
from perpflow.sources.tables import Warehouse

RUN = H + 1000 * HOUR
EVENTS = "futures_exchanges_events_1h"


def _candle(ms, close="1.5"):
    return json.dumps([str(ms), "1", "2", "0.5", close, "10", "15"])


def _message(**changed):
    event = {"event_timestamp": H, "exchange": "bybit", "market": "a-usd", "base": "a", "quot": "usd", "price": {"price_close": 2.5},
             "processed_timestamp": 7, "source_timestamp": H, "source_symbol": "1"}
    return json.dumps({**event, **changed})


def test_dead_letters_with_quoted_numbers_or_arrays_are_replayed_once(spark, scratch):
    quoted = _message(event_timestamp=str(H), price={"price_close": "-1.5e0"}, processed_timestamp=None)
    values = {
        "quoted": quoted,
        "array": f"[{_message()}, {_message(event_timestamp=str(H + HOUR))}]",
        "half": f"[{_message()}, {_message(event_timestamp='x')}]",
        "texts": json.dumps([_message()]), "nulls": "[null]", "none": "[]", "cut": quoted[:-1], "more": f"[{_message()}] 1",
        "zeros": _message(event_timestamp=f"0{H}"), "spaced": _message(event_timestamp=f" {H}"), "void": None, "empty": "",
    }
    letters = spark.createDataFrame([(k, datetime(1970, 1, 1, 0, 0, 1, 999), v) for k, v in values.items()], schemas.EVENT_MESSAGES)
    store = Warehouse(spark, scratch)
    store.append(EVENTS, spark.createDataFrame(
        [build.event_row("price", H + HOUR, "bybit", "a-usd", 8, price_close=4.0, price_open=None)], schemas.EVENT_TABLE))
    for _ in range(2):  # the same run, started again
        found = repair.dead_letter_replay(store, letters, RUN)
        assert sorted((r.message_id, r.position, r.event_timestamp, r.price_close, r.updated_timestamp, r.source_symbol) for r in found.collect()) == [
            ("array", 0, H, 2.5, 7, "1"), ("array", 1, H + HOUR, 2.5, 7, "1"), ("quoted", 0, H, -1.5, 1000, "1")]
    assert store.read(EVENTS).count() == 4
    hourly = store.read("futures_aggregates_1h").collect()
    assert sorted((r.agg_timestamp, r.price_close, r.updated_timestamp) for r in hourly) == [(H, -1.5, RUN), (H + HOUR, 4.0, RUN)]
    assert repair.dead_letter_replay(store, letters, RUN + 1).count() == 0
    assert store.read(EVENTS).count() == 4


def test_compaction_drops_only_what_newer_versions_fully_replace(spark, scratch):
    kept = [
        build.event_row(u=1, price_open=1.0, price_close=2.0), build.event_row(u=2, price_open=3.0),
        build.event_row(ts=HOUR, u=2, price_open=3.0, price_close=4.0),
        build.event_row(ts=2 * HOUR, u=2, source_symbol="a", price_open=3.0), build.event_row(ts=2 * HOUR, u=2, source_symbol="a", price_open=5.0),
        build.event_row(ts=3 * HOUR, u=1), build.event_row("volume", u=1, volume_base=1.0),
    ]
    gone = [
        build.event_row(u=1, source_ts=None), build.event_row(ts=HOUR, u=1, price_open=1.0, price_close=2.0),
        build.event_row(ts=2 * HOUR, u=2, price_open=9.0),  # without a source symbol, so an older version
    ]
    out = Warehouse(spark, scratch)
    out.append(EVENTS, spark.createDataFrame([*kept, *gone, *kept[:3]], schemas.EVENT_TABLE))
    readers = (aggregate.latest_event_values, aggregate.hourly_market_aggregates)
    before = [set(map(tuple, reader(out.read(EVENTS)).collect())) for reader in readers]
    for _ in range(2):
        compacted = batch.event_table_compaction(out.read(EVENTS), out)
        assert sorted(map(str, map(tuple, compacted.collect()))) == sorted(map(str, kept))
    assert [set(map(tuple, reader(out.read(EVENTS)).collect())) for reader in readers] == before


def test_correlation_needs_returns_of_consecutive_hours(spark):
    closes = {"a": [1, 2, 1, 3, None, 2, 4], "b": [10, 20, 10, 30, 5, 2, 4], "c": [5, 4, 6, 3, 3, 3, 3], "d": [1, 2, 4, 8, 16, 32, 64], "e": [1, 2, 0, 3, 0, 3, 3]}
    rows = [(H + i * HOUR, "binance", market, None if close is None else float(close))
            for market, prices in closes.items() for i, close in enumerate(prices)]
    hourly = spark.createDataFrame(rows, "agg_timestamp long, exchange string, market string, price_close double")
    found = {(r.market_a, r.market_b): (r.hours, r.correlation) for r in aggregate.return_correlations(hourly).collect()}
    assert found["a", "b"] == (4, pytest.approx(1.0))
    assert found["a", "d"] == (4, None)  # d always doubles
    assert found["a", "c"][0] == 4 and -1 <= found["a", "c"][1] < 0
    assert found["c", "e"][0] == 2 and ("b", "a") not in found
