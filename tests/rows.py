"""Builders of small raw-table rows for tests (made-up market data)."""

from __future__ import annotations

from perpflow import schemas


def binance_kline(symbol="BTCUSDT", ts=0, u=1, open="100", high="110", low="90", close="105", volume="10",
                  trade_num=7, quot_volume="1000", taker_base="4", taker_quot="400", open_time=None):
    return (symbol, symbol[:-4], symbol[-4:], ts, ts if open_time is None else open_time, ts + 3599999,
            open, high, low, close, volume, trade_num, quot_volume, taker_base, taker_quot, u)


def bybit_kline(symbol="BTCUSDT", ts=0, u=1, open="100", high="110", low="90", close="105", volume="10",
                turnover="1000"):
    return (symbol, symbol[:-4], symbol[-4:], ts, str(ts), open, high, low, close, volume, turnover, u)


def binance_funding(symbol="BTCUSDT", ts=0, u=1, rate="0.0001", mark_price="50000"):
    return (symbol, symbol[:-4], symbol[-4:], ts, rate, mark_price, u)


def bybit_funding(symbol="BTCUSDT", ts=0, u=1, rate="0.0001"):
    return (symbol, symbol[:-4], symbol[-4:], ts, rate, u)


def binance_oi(symbol="BTCUSDT", ts=0, u=1, oi="5", ratio="1.5", long="0.6", short="0.4"):
    return (symbol, symbol[:-4], symbol[-4:], ts, oi, ratio, long, short, u)


def bybit_oi(symbol="BTCUSDT", ts=0, u=1, oi="5", buy="0.6", sell="0.4"):
    return (symbol, symbol[:-4], symbol[-4:], ts, oi, buy, sell, u)


def event_row(event="price", ts=0, exchange="binance", market="btc-usd", u=1, source_ts=None, source_symbol=None,
              **metrics):
    """One flat event-table row; metrics not given are NULL."""
    base = market[:-4]
    values = [metrics.get(m) for m in schemas.METRIC_NAMES]
    return (event, ts, exchange, market, base, "usd", *values, u, source_ts, source_symbol)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)
