"""Ingest of recorded response pages. All bodies below are made up for the
tests, in the shapes the exchanges send."""

import json

from conftest import H
import pytest
from pyspark.sql import functions as F

from perpflow import feeds, schemas
from perpflow.operators import ingest

RUN = H + 99


def _pages(spark, rows):
    """rows: (page_id, fetch_id, attempt, exchange, feed, symbol, body, error)."""
    full = [(p, f, 1, a, ex, fd, sym, H, H + 7200000, H, body, err) for p, f, a, ex, fd, sym, body, err in rows]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def _kline(t, o="1.0"):
    return [t, o, "2.0", "0.5", "1.5", "10", t + 3599999, "15", 4, "6", "9", "0"]


def test_binance_klines_keep_text_and_floor_the_open_time(spark):
    body = json.dumps([_kline(H + 5, "1.10"), _kline(H + 3600000)])
    pages = _pages(spark, [(1, 10, 1, "binance", "kline", "1000PEPEUSDT", body, None)])
    rows = ingest.raw_rows(ingest.parse_pages(pages, feeds.BINANCE_KLINE), feeds.BINANCE_KLINE, RUN).collect()
    first = sorted(rows, key=lambda r: r.open_time)[0]
    assert (first.symbol, first.base, first.quot, first.kline_timestamp, first.open_time, first.open,
            first.trade_num, first.updated_timestamp) == ("1000PEPEUSDT", "1000PEPE", "USDT", H, H + 5, "1.10", 4, RUN)
    assert len(rows) == 2


def test_bybit_items_with_bad_time_are_dropped_alone(spark):
    body = json.dumps({"retCode": 0, "result": {"list": [
        [str(H + 3600000), "1", "2", "0.5", "1.5", "10", "100"], ["x", "1", "2", "0.5", "1.5", "10", "100"],
        [str(H + 17), "1", "2", "0.5", "1.5", "10", "100"]]}})
    pages = _pages(spark, [(1, 1, 1, "bybit", "kline", "ETHUSDT", body, None)])
    parsed = ingest.parse_pages(pages, feeds.BYBIT_KLINE)
    rows = ingest.raw_rows(parsed, feeds.BYBIT_KLINE, RUN).collect()
    assert sorted((r.kline_timestamp, r.start_time) for r in rows) == [(H, str(H + 17)), (H + 3600000, str(H + 3600000))]
    assert [(r.item_index, r.reason) for r in ingest.page_rejects(parsed).collect()] == [(1, "bad_time")]


def test_open_interest_pairs_with_the_first_ratio_of_the_same_request(spark):
    ratio_b = json.dumps([{"symbol": "BTCUSDT", "longShortRatio": "1.2", "longAccount": "0.55", "shortAccount": "0.45",
                           "timestamp": H}, {"symbol": "BTCUSDT", "longShortRatio": "9", "longAccount": "9",
                                             "shortAccount": "9", "timestamp": H - 3600000}])
    ratio_y = json.dumps({"result": {"list": [{"symbol": "BTCUSDT", "buyRatio": "0.6", "sellRatio": "0.4",
                                               "timestamp": str(H)}]}})
    pages = _pages(spark, [
        (1, 1, 1, "binance", "oi", "BTCUSDT", json.dumps({"symbol": "BTCUSDT", "openInterest": "5", "time": H + 1234}),
         None),
        (2, 1, 1, "binance", "ratio", "BTCUSDT", ratio_b, None),
        (3, 2, 1, "binance", "oi", "ETHUSDT", json.dumps({"symbol": "ETHUSDT", "openInterest": "6", "time": H + 1}),
         None),
        (4, 2, 1, "binance", "ratio", "ETHUSDT", None, '{"code":-4108}'),
        (5, 3, 1, "bybit", "oi", "BTCUSDT", json.dumps({"result": {"list": [{"openInterest": "7",
                                                                             "timestamp": str(H + 1234)}]}}), None),
        (6, 3, 1, "bybit", "ratio", "BTCUSDT", ratio_y, None),
        (7, 4, 1, "bybit", "oi", "ETHUSDT", json.dumps({"result": {"list": [{"openInterest": "8",
                                                                             "timestamp": str(H + 1234)}]}}), None),
    ])
    b = {r.symbol: r for r in ingest.raw_rows(ingest.parse_pages(pages, feeds.BINANCE_OI), feeds.BINANCE_OI, RUN).collect()}
    assert (b["BTCUSDT"].oi_timestamp, b["BTCUSDT"].long_short_ratio, b["BTCUSDT"].long_account) == (H + 1234, "1.2", "0.55")
    assert (b["ETHUSDT"].long_short_ratio, b["ETHUSDT"].long_account, b["ETHUSDT"].short_account) == ("", "", "")
    y = {r.symbol: r for r in ingest.raw_rows(ingest.parse_pages(pages, feeds.BYBIT_OI), feeds.BYBIT_OI, RUN).collect()}
    assert (y["BTCUSDT"].oi_timestamp, y["BTCUSDT"].buy_ratio, y["BTCUSDT"].sell_ratio) == (H, "0.6", "0.4")
    assert (y["ETHUSDT"].buy_ratio, y["ETHUSDT"].sell_ratio) == ("", "")


def test_funding_uses_the_page_symbol_and_keeps_empty_mark_price(spark):
    body_b = json.dumps([{"symbol": "OTHER", "fundingTime": H + 8, "fundingRate": "0.0001", "markPrice": ""}])
    body_y = json.dumps({"result": {"list": [{"symbol": "X", "fundingRate": "-0.0002",
                                              "fundingRateTimestamp": str(H + 9)}]}})
    pages = _pages(spark, [(1, 1, 1, "binance", "funding", "SOLUSDT", body_b, None),
                           (2, 2, 1, "bybit", "funding", "SOLUSDT", body_y, None),
                           (3, 3, 1, "binance", "funding", "SOLUSDT", "[]", None)])
    b = ingest.raw_rows(ingest.parse_pages(pages, feeds.BINANCE_FUNDING), feeds.BINANCE_FUNDING, RUN).collect()
    assert [(r.symbol, r.funding_timestamp, r.rate, r.mark_price) for r in b] == [("SOLUSDT", H, "0.0001", "")]
    y = ingest.raw_rows(ingest.parse_pages(pages, feeds.BYBIT_FUNDING), feeds.BYBIT_FUNDING, RUN).collect()
    assert [(r.symbol, r.funding_timestamp, r.rate) for r in y] == [("SOLUSDT", H, "-0.0002")]


def test_every_item_is_a_row_or_covered_by_one_reject(spark):
    good = json.dumps([_kline(H), _kline(H + 3600000)])
    pages = _pages(spark, [(1, 1, 1, "binance", "kline", "BTCUSDT", good, None),
                           (2, 2, 1, "binance", "kline", "BTC", good, None)])
    parsed = ingest.parse_pages(pages, feeds.BINANCE_KLINE)
    rows = ingest.raw_rows(parsed, feeds.BINANCE_KLINE, RUN).count()
    rejected_pages = ingest.page_rejects(parsed).where(F.col("item_index").isNull()).count()
    assert rows == 2 and rejected_pages == 1


def test_instruments_and_universe(spark):
    listing_b = json.dumps({"symbols": [{"symbol": s} for s in ["BTCUSDT", "BTCUSDT_240329", "BT", "BTCUSDT"]]})
    listing_y = json.dumps({"result": {"list": [{"symbol": s} for s in ["BTCUSDT", "BTC-29MAR24", "BTCPERP",
                                                                        "ETH_X"]]}})
    pages = _pages(spark, [(1, 1, 1, "binance", "instruments", None, listing_b, None),
                           (2, 2, 1, "bybit", "instruments", None, listing_y, None),
                           (3, 3, 1, "bybit", "instruments", None, "not json", None)])
    assert sorted(r.symbol for r in ingest.binance_instruments(pages).collect()) == ["BT", "BTCUSDT"]
    assert sorted(tuple(r) for r in ingest.bybit_instruments(pages).collect()) == [
        ("funding", "BTCPERP"), ("funding", "BTCUSDT"), ("kline", "BTCPERP"), ("kline", "BTCUSDT"), ("oi", "BTCUSDT")
    ]
    configured = spark.createDataFrame([("binance", "kline", "ETHUSDT"), ("bybit", "oi", "SOLUSDT")],
                                       schemas.CONFIGURED_MARKETS)
    uni = {(r.exchange, r.feed, r.symbol): r.origin for r in ingest.market_universe(configured, pages).collect()}
    assert uni[("binance", "kline", "ETHUSDT")] == "configured"
    assert ("binance", "kline", "BTCUSDT") not in uni
    assert uni[("binance", "funding", "BTCUSDT")] == "discovered"
    assert [k for k in uni if k[:2] == ("bybit", "oi")] == [("bybit", "oi", "SOLUSDT")]
