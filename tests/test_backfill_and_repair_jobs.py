"""Jobs that fetch history and repair tables: nothing lost or doubled, also
when a run is stopped and started again. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
import rows as build
from conftest import H, HOUR

from perpflow import feeds, schemas
from perpflow.plans import repair
from perpflow.sources.tables import Warehouse

RUN = H + 1000 * HOUR


def _candle(ms, close="1.5"):
    return json.dumps([str(ms), "1", "2", "0.5", close, "10", "15"])


def _history(spark, records):
    """records: (symbol, record_ms, item) of Bybit candles."""
    rows = [(i, "bybit", "kline", symbol, ms, item) for i, (symbol, ms, item) in enumerate(records)]
    return spark.createDataFrame(rows, schemas.EXCHANGE_HISTORY)


def _plan(spark, *requests):
    """requests: (fetch_id, symbol, start_ms, end_ms)."""
    return spark.createDataFrame([(i, "bybit", "kline", *r) for i, *r in requests],
                                 "fetch_id long, exchange string, feed string, symbol string, start_ms long, end_ms long")


def test_late_revisions_reach_their_hours_and_only_those(spark, scratch):
    out = Warehouse(spark, scratch)
    candles = [build.binance_kline("AUSDT", H, u=5, close="7"), build.binance_kline("AUSDT", H + HOUR, u=1),
               build.binance_kline("BUSDT", H, u=1, close="bad", volume="bad")]
    out.append(feeds.BINANCE_KLINE.table, spark.createDataFrame(candles, schemas.BINANCE_KLINES))
    stored = [build.event_row("liquidations", H, market="a-usd", u=2, liquidations_longs_count=3),
              build.event_row("price", H, market="a-usd", u=2, price_close=6.0)]
    out.append("futures_exchanges_events_1h", spark.createDataFrame(stored, schemas.EVENT_TABLE))
    hourly = [(H + i * HOUR, "binance", "a-usd", "a", "usd", *[None] * len(schemas.METRICS), 3) for i in (0, 1)]
    out.append("futures_aggregates_1h", spark.createDataFrame(hourly, schemas.HOURLY))
    fresh = repair.late_revision_refresh(out, RUN).collect()
    assert [(r.agg_timestamp, r.market, r.price_close, r.liquidations_longs_count) for r in sorted(fresh)] == [
        (H, "a-usd", 7.0, 3), (H, "b-usd", None, None)]
    assert out.read("event_rejects").count() == 2
    assert repair.late_revision_refresh(out, RUN + 1).count() == 0
