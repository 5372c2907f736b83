"""Topic route and streaming jobs. Messages below are made up for the tests."""

import json
import os
from datetime import datetime

import pytest
import rows as R
from conftest import H
from pyspark.errors import AnalysisException

from perpflow import schemas
from perpflow.operators import aggregate
from perpflow.plans import replay as replay_jobs
from perpflow.sources.tables import TableFolder, Warehouse

GOOD_1 = json.dumps({"event_timestamp": H, "exchange": "binance", "market": "btc-usd", "base": "btc", "quot": "usd",
                     "price": {"price_open": 1.5, "price_close": 2.0}, "processed_timestamp": H + 5,
                     "source_timestamp": H, "source_symbol": "btcusdt", "unknown": 3})
GOOD_2 = json.dumps({"event_timestamp": H, "exchange": "bybit", "market": "eth-usd", "base": "eth", "quot": "usd",
                     "volume": {"volume_base": 3.0, "volume_quot": None}, "oi": None})
NO_PAYLOAD = json.dumps({"event_timestamp": H, "exchange": "bybit", "market": "eth-usd", "base": "eth", "quot": "usd"})
BAD = ['{"event_timestamp": 1', "", "null", "[1, 2]",
       json.dumps({"event_timestamp": str(H), "exchange": "bybit"}),
       json.dumps({"event_timestamp": H, "price": {"price_open": 1.0}, "oi": {"oi_open": 2.0}})]
# Not one JSON object as the standard defines it, or a field of another type.
MALFORMED = [GOOD_2 + " tail", GOOD_2 * 2, "{'event_timestamp': 1}", '{"price": {"price_open": NaN}}',
             '{"price": {"price_open": "NaN"}}', '{"exchange": 5}', '{"market": {"a": 1}}']


def _messages(spark, values, ids=None):
    ids = ids or [f"m{i}" for i in range(len(values))]
    rows = [(i, datetime(2024, 1, 1, 0, 0, n), v) for n, (i, v) in enumerate(zip(ids, values, strict=True))]
    return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)


def test_missing_input_fails_and_an_unwritten_table_is_empty(spark, scratch):
    assert Warehouse(spark, scratch).read("futures_aggregates_1h").count() == 0
    with pytest.raises(AnalysisException):
        TableFolder(spark, f"{scratch}/none").read("futures_aggregates_1h")


def _topic(spark, folder, values, start=0):
    msgs = _messages(spark, values, ids=[f"id{start + i}" for i in range(len(values))])
    msgs.coalesce(1).write.mode("append").parquet(folder)


def test_stream_route_equals_the_batch_route_on_stored_messages(spark, data_root):
    for sample in ("odd", "sf0.001"):
        folder = str(data_root / sample)
        streamed = replay_jobs.event_stream_ingest(spark, folder).drop("updated_timestamp")
        batched = replay_jobs.flatten_events(spark, folder).drop("updated_timestamp")
        assert streamed.count() == batched.count()
        assert streamed.exceptAll(batched).count() == 0 and batched.exceptAll(streamed).count() == 0
