"""Fixed schemas of every table the pipeline reads or writes.

Columns are listed in insert order. Readers bind by name and never infer a
schema; writers conform a DataFrame to these types before appending.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feed tables: append-only, versioned by updated_timestamp, measures as text.
BINANCE_KLINES = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("kline_timestamp", L), ("open_time", L), ("close_time", L),
    ("open", S), ("high", S), ("low", S), ("close", S), ("volume", S),
    ("trade_num", L), ("quot_asset_volume", S),
    ("taker_buy_base_asset_volume", S), ("taker_buy_quot_asset_volume", S),
    ("updated_timestamp", L),
)
BINANCE_FUNDING = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("funding_timestamp", L), ("rate", S), ("mark_price", S),
    ("updated_timestamp", L),
)
BINANCE_OPEN_INTEREST = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("oi_timestamp", L), ("open_interest", S), ("long_short_ratio", S),
    ("long_account", S), ("short_account", S),
    ("updated_timestamp", L),
)
BYBIT_KLINES = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("kline_timestamp", L), ("start_time", S),
    ("open", S), ("high", S), ("low", S), ("close", S), ("volume", S),
    ("turnover", S),
    ("updated_timestamp", L),
)
BYBIT_FUNDING = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("funding_timestamp", L), ("rate", S),
    ("updated_timestamp", L),
)
BYBIT_OPEN_INTEREST = _schema(
    ("symbol", S), ("base", S), ("quot", S),
    ("oi_timestamp", L), ("open_interest", S), ("buy_ratio", S), ("sell_ratio", S),
    ("updated_timestamp", L),
)

# The 20 metrics of the event and hourly tables, in table order, grouped by
# the event kind that owns them.
KIND_METRICS: dict[str, list[tuple[str, T.DataType]]] = {
    "price": [("price_open", D), ("price_close", D), ("price_high", D), ("price_low", D)],
    "volume": [
        ("volume_base", D), ("volume_quot", D),
        ("volume_base_buy_taker", D), ("volume_quot_buy_taker", D),
        ("volume_base_sell_taker", D), ("volume_quot_sell_taker", D),
    ],
    "oi": [("oi_open", D)],
    "trades": [("trades_count", L)],
    "liquidations": [
        ("liquidations_shorts_count", L), ("liquidations_longs_count", L),
        ("liquidations_shorts_base_volume", D), ("liquidations_longs_base_volume", D),
        ("liquidations_shorts_quot_volume", D), ("liquidations_longs_quot_volume", D),
    ],
    "funding_rate": [("funding_rate", D), ("funding_price", D)],
}
EVENT_KINDS = list(KIND_METRICS)
METRICS: list[tuple[str, T.DataType]] = [m for ms in KIND_METRICS.values() for m in ms]
METRIC_NAMES = [n for n, _ in METRICS]
METRIC_KIND = {n: k for k, ms in KIND_METRICS.items() for n, _ in ms}

# A decoded event: header, one nullable struct per kind (at most one set),
# processing stamp and the source record it came from.
EVENT = T.StructType(
    [
        T.StructField("event_timestamp", L),
        T.StructField("exchange", S),
        T.StructField("market", S),
        T.StructField("base", S),
        T.StructField("quot", S),
    ]
    + [T.StructField(k, _schema(*ms)) for k, ms in KIND_METRICS.items()]
    + [
        T.StructField("processed_timestamp", L),
        T.StructField("source_timestamp", L),
        T.StructField("source_symbol", S),
    ]
)

# Flat sparse event table: kind label, header, 20 metrics, write stamp, source.
EVENT_TABLE = _schema(
    ("event", S), ("event_timestamp", L), ("exchange", S), ("market", S),
    ("base", S), ("quot", S),
    *METRICS,
    ("updated_timestamp", L), ("source_timestamp", L), ("source_symbol", S),
)
EVENT_TABLE_REQUIRED = ["event", "event_timestamp", "exchange", "market", "base", "quot",
                        "updated_timestamp"]

# Wide hourly table: one row per (agg_timestamp, exchange, market) and version.
HOURLY = _schema(
    ("agg_timestamp", L), ("exchange", S), ("market", S), ("base", S), ("quot", S),
    *METRICS,
    ("updated_timestamp", L),
)
HOURLY_KEY = ["agg_timestamp", "exchange", "market"]
HOURLY_REQUIRED = ["agg_timestamp", "exchange", "market", "base", "quot", "updated_timestamp"]

# Recorded REST responses, one row per page and attempt.
API_RESPONSES = _schema(
    ("page_id", L), ("fetch_id", L), ("run_id", L), ("attempt", T.IntegerType()),
    ("exchange", S), ("feed", S), ("symbol", S),
    ("start_ms", L), ("end_ms", L), ("received_ms", L),
    ("body", S), ("error", S),
)

# The event topic: one serialised event per message.
EVENT_MESSAGES = _schema(("message_id", S), ("publish_time", T.TimestampType()), ("value", S))

# All that the exchanges keep, one record a row.
EXCHANGE_HISTORY = _schema(
    ("record_id", L), ("exchange", S), ("feed", S), ("symbol", S), ("record_ms", L), ("item", S),
)

CONFIGURED_MARKETS = _schema(("exchange", S), ("feed", S), ("symbol", S))

# Side tables.
EVENT_REJECTS = _schema(
    ("exchange", S), ("event", S), ("source_symbol", S), ("source_timestamp", L),
    ("field", S), ("raw_value", S),
)
INGEST_REJECTS = _schema(
    ("page_id", L), ("item_index", T.IntegerType()), ("exchange", S), ("feed", S),
    ("symbol", S), ("reason", S),
)
DEAD_LETTERS = EVENT_MESSAGES
# Messages on their way into the event table: the event, or the message itself if
# it can't be decoded, and when it was taken.
DECODED_MESSAGES = T.StructType(
    EVENT_MESSAGES.fields + _schema(("decodable", T.BooleanType()), ("event", EVENT), ("stamp", L)).fields
)
# Backfill requests and what became of them: 'planned', then 'fetched' or 'failed'.
BACKFILL_REQUESTS = _schema(
    ("run_id", L), ("fetch_id", L), ("exchange", S), ("feed", S), ("symbol", S), ("start_ms", L), ("end_ms", L),
    ("batch", L), ("state", S), ("n_records", L), ("first_ms", L), ("last_ms", L), ("last_error", S),
)
# Answers to backfill requests: pages, with how many records each one holds, when
# they begin and end, how many share the first time, and how many of those at
# ``end_ms`` earlier pages held already.
FETCHED_PAGES = T.StructType(
    API_RESPONSES.fields
    + _schema(("page_rows", L), ("first_ms", L), ("last_ms", L), ("first_rows", L), ("skip", L)).fields
)
# Runs of hours without a candle, and how many of them could be fetched.
CANDLE_GAPS = _schema(
    ("exchange", S), ("symbol", S), ("start_ms", L), ("end_ms", L), ("missing_hours", L), ("recovered_hours", L),
)
# Candles that were unfinished or unreadable, and what took their place.
CANDLE_REPAIRS = _schema(
    ("exchange", S), ("symbol", S), ("kline_timestamp", L), ("reason", S), ("stored_close", S), ("fetched_close", S),
)
# Events recovered from dead letters: the message, the event's place in it, and the run.
REPLAYED_EVENTS = T.StructType(
    _schema(("message_id", S), ("position", T.IntegerType())).fields + EVENT_TABLE.fields + _schema(("run_ms", L)).fields
)
INGESTED_PAGES = _schema(("page_id", L), ("feed_table", S), ("run_ms", L), ("received_ms", L))
INGEST_BATCHES = _schema(("batch_id", S), ("feed_table", S), ("run_ms", L), ("state", S))
APPEND_REJECTS = _schema(("table_name", S), ("reason", S), ("row_json", S), ("written_ms", L))

# Stored tables by name, with the column that orders them in time and so
# decides their day partition.
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "binance_futures_klines_1h": (BINANCE_KLINES, "kline_timestamp"),
    "binance_futures_funding_1h": (BINANCE_FUNDING, "funding_timestamp"),
    "binance_futures_open_interest_1h": (BINANCE_OPEN_INTEREST, "oi_timestamp"),
    "bybit_futures_klines_1h": (BYBIT_KLINES, "kline_timestamp"),
    "bybit_futures_funding_1h": (BYBIT_FUNDING, "funding_timestamp"),
    "bybit_futures_open_interest_1h": (BYBIT_OPEN_INTEREST, "oi_timestamp"),
    "futures_exchanges_events_1h": (EVENT_TABLE, "event_timestamp"),
    "futures_aggregates_1h": (HOURLY, "agg_timestamp"),
    "api_responses": (API_RESPONSES, "received_ms"),
    "event_messages": (EVENT_MESSAGES, None),
    "exchange_history": (EXCHANGE_HISTORY, "record_ms"),
    "configured_markets": (CONFIGURED_MARKETS, None),
    "event_rejects": (EVENT_REJECTS, None),
    "ingest_rejects": (INGEST_REJECTS, None),
    "message_dead_letters": (DEAD_LETTERS, None),
    "backfill_requests": (BACKFILL_REQUESTS, None),
    "fetched_pages": (FETCHED_PAGES, None),
    "candle_gaps": (CANDLE_GAPS, None),
    "candle_repairs": (CANDLE_REPAIRS, None),
    "replayed_events": (REPLAYED_EVENTS, None),
    "ingested_pages": (INGESTED_PAGES, "received_ms"),
    "ingest_batches": (INGEST_BATCHES, None),
    "append_rejects": (APPEND_REJECTS, None),
}
