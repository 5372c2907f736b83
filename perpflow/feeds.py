"""The six raw feeds, described as data rather than as six copies of code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from perpflow import schemas


@dataclass(frozen=True)
class Feed:
    exchange: str  # 'binance' or 'bybit'
    kind: str  # 'kline', 'funding' or 'oi'
    table: str  # raw table name
    time_column: str  # logical key time column
    page_rows: int | None  # rows per full history page; None for snapshots

    @property
    def schema(self) -> T.StructType:
        return schemas.TABLES[self.table][0]

    @property
    def name(self) -> str:
        return f"{self.exchange}_{self.kind}"


BINANCE_KLINE = Feed("binance", "kline", "binance_futures_klines_1h", "kline_timestamp", 1000)
BINANCE_FUNDING = Feed("binance", "funding", "binance_futures_funding_1h", "funding_timestamp", 1000)
BINANCE_OI = Feed("binance", "oi", "binance_futures_open_interest_1h", "oi_timestamp", None)
BYBIT_KLINE = Feed("bybit", "kline", "bybit_futures_klines_1h", "kline_timestamp", 200)
BYBIT_FUNDING = Feed("bybit", "funding", "bybit_futures_funding_1h", "funding_timestamp", 200)
BYBIT_OI = Feed("bybit", "oi", "bybit_futures_open_interest_1h", "oi_timestamp", None)

FEEDS = [BINANCE_KLINE, BINANCE_FUNDING, BINANCE_OI, BYBIT_KLINE, BYBIT_FUNDING, BYBIT_OI]
