"""Reference SQL for the replay jobs, written for DuckDB over views named after
the stored tables.

Each constant states what one replay job returns in plain SQL, independently
of the DataFrame code, so that tests can compare the two. The run stamps and
open bounds are those of ``perpflow.plans.replay``.
"""

from __future__ import annotations

from perpflow import feeds, schemas
from perpflow.operators import events as ev
from perpflow.plans.replay import REPLAY_RUN2_MS, REPLAY_RUN_MS

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _lower(c: str) -> str:
    """Full Unicode lower-casing without locale. DuckDB's lower applies the
    simple mapping; the one unconditional special case for lower-casing is
    U+0130 (capital I with dot above), which maps to 'i' + U+0307."""
    return f"lower(replace({c}, chr(304), 'i' || chr(775)))"


def _ok(c: str) -> str:
    return f"(regexp_full_match({c}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({c} AS DOUBLE)))"


def _num(c: str) -> str:
    return f"CASE WHEN {_ok(c)} THEN TRY_CAST({c} AS DOUBLE) END"


def _latest(feed: feeds.Feed) -> str:
    cols = feed.schema.fieldNames()
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_timestamp"] + [c for c in cols if c != "updated_timestamp"])
    out = ", ".join(f"{_lower(c)} AS {c}" if c in ("symbol", "base", "quot") else c for c in cols)
    return (
        f"SELECT {out} FROM (SELECT *, row_number() OVER (PARTITION BY {_lower('symbol')}, {feed.time_column} "
        f"ORDER BY {order}) AS rn FROM {feed.table}) WHERE rn = 1"
    )


def _latest_ordered(feed: feeds.Feed) -> str:
    return f"SELECT * FROM ({_latest(feed)}) ORDER BY {feed.time_column}, symbol"


BINANCE_KLINE_LATEST_SQL = _latest_ordered(feeds.BINANCE_KLINE)
BINANCE_FUNDING_LATEST_SQL = _latest_ordered(feeds.BINANCE_FUNDING)
BINANCE_OI_LATEST_SQL = _latest_ordered(feeds.BINANCE_OI)
BYBIT_KLINE_LATEST_SQL = _latest_ordered(feeds.BYBIT_KLINE)
BYBIT_FUNDING_LATEST_SQL = _latest_ordered(feeds.BYBIT_FUNDING)
BYBIT_OI_LATEST_SQL = _latest_ordered(feeds.BYBIT_OI)

BINANCE_CANDLES_IN_RANGE_SQL = "SELECT * FROM binance_futures_klines_1h"

# Metric expressions of each kind over the newest source row.
_KIND_SQL = {
    "binance_price": {"price_open": _num("open"), "price_close": _num("close"), "price_high": _num("high"),
                      "price_low": _num("low")},
    "binance_volume": {
        "volume_base": _num("volume"), "volume_quot": _num("quot_asset_volume"),
        "volume_base_buy_taker": _num("taker_buy_base_asset_volume"),
        "volume_quot_buy_taker": _num("taker_buy_quot_asset_volume"),
        "volume_base_sell_taker": f"({_num('volume')}) - ({_num('taker_buy_base_asset_volume')})",
        "volume_quot_sell_taker": f"({_num('quot_asset_volume')}) - ({_num('taker_buy_quot_asset_volume')})",
    },
    "binance_trades": {"trades_count": "trade_num"},
    "binance_funding_rate": {"funding_rate": _num("rate"), "funding_price": _num("mark_price")},
    "binance_oi": {"oi_open": _num("open_interest")},
    "bybit_price": {"price_open": _num("open"), "price_close": _num("close"), "price_high": _num("high"),
                    "price_low": _num("low")},
    "bybit_volume": {"volume_base": _num("volume"), "volume_quot": _num("turnover")},
    "bybit_funding_rate": {"funding_rate": _num("rate")},
    "bybit_oi": {"oi_open": _num("open_interest")},
}


def _kind_rows(x: ev.Extraction, metric_names: list[str], with_event: bool, stamp: str) -> str:
    """Events of one kind, with the listed metric columns."""
    t = x.feed.time_column
    event_ts = f"({t} - ({t} % 3600000))" if x.floor_time else t
    exprs = _KIND_SQL[x.name]
    metrics = []
    for m in metric_names:
        dtype = "BIGINT" if dict(schemas.METRICS)[m].typeName() == "long" else "DOUBLE"
        metrics.append(f"CAST({exprs[m]} AS {dtype}) AS {m}" if m in exprs else f"CAST(NULL AS {dtype}) AS {m}")
    cond = " AND ".join(_ok(f) for f in x.fields) or "TRUE"
    head = f"'{x.event}' AS event, " if with_event else ""
    return (
        f"SELECT {head}{event_ts} AS event_timestamp, '{x.feed.exchange}' AS exchange, base || '-usd' AS market, "
        f"base, 'usd' AS quot, {', '.join(metrics)}, {stamp}, symbol AS source_symbol, {t} AS source_timestamp "
        f"FROM ({_latest(x.feed)}) WHERE {cond}"
    )


def _single_kind(x: ev.Extraction) -> str:
    names = [n for n, _ in schemas.KIND_METRICS[x.event]]
    inner = _kind_rows(x, names, False, f"{REPLAY_RUN_MS} AS processed_timestamp")
    cols = ev.kind_columns(x.event)
    return f"SELECT {', '.join(cols)} FROM ({inner})"


BINANCE_PRICE_EVENTS_SQL = _single_kind(ev.BINANCE_PRICE)
BINANCE_VOLUME_EVENTS_SQL = _single_kind(ev.BINANCE_VOLUME)
BINANCE_TRADES_EVENTS_SQL = _single_kind(ev.BINANCE_TRADES)
BINANCE_FUNDING_EVENTS_SQL = _single_kind(ev.BINANCE_FUNDING)
BINANCE_OI_EVENTS_SQL = _single_kind(ev.BINANCE_OI)
BYBIT_PRICE_EVENTS_SQL = _single_kind(ev.BYBIT_PRICE)
BYBIT_VOLUME_EVENTS_SQL = _single_kind(ev.BYBIT_VOLUME)
BYBIT_FUNDING_EVENTS_SQL = _single_kind(ev.BYBIT_FUNDING)
BYBIT_OI_EVENTS_SQL = _single_kind(ev.BYBIT_OI)

_FLAT_COLUMNS = ", ".join(schemas.EVENT_TABLE.fieldNames())


def _flat(xs: list[ev.Extraction]) -> str:
    parts = []
    for x in xs:
        inner = _kind_rows(x, schemas.METRIC_NAMES, True, f"{REPLAY_RUN_MS} AS updated_timestamp")
        parts.append(f"SELECT {_FLAT_COLUMNS} FROM ({inner})")
    return " UNION ALL ".join(parts)


ALL_EXCHANGE_EVENTS_SQL = _flat(ev.EXTRACTIONS)


def _events_of(feed: feeds.Feed) -> str:
    return _flat(ev.extractions_of(feed))


BINANCE_KLINE_EVENT_GENERATION_SQL = _events_of(feeds.BINANCE_KLINE)
BINANCE_FUNDING_EVENT_GENERATION_SQL = _events_of(feeds.BINANCE_FUNDING)
BINANCE_OI_EVENT_GENERATION_SQL = _events_of(feeds.BINANCE_OI)
BYBIT_KLINE_EVENT_GENERATION_SQL = _events_of(feeds.BYBIT_KLINE)
BYBIT_FUNDING_EVENT_GENERATION_SQL = _events_of(feeds.BYBIT_FUNDING)
BYBIT_OI_EVENT_GENERATION_SQL = _events_of(feeds.BYBIT_OI)

_FANOUT_COLUMNS = ", ".join(
    ["event", "event_timestamp", "exchange", "market", "base", "quot", *ev.KLINE_METRICS,
     "source_symbol", "source_timestamp", "processed_timestamp"]
)
KLINE_EVENT_FANOUT_SQL = " UNION ALL ".join(
    f"SELECT {_FANOUT_COLUMNS} FROM ({_kind_rows(x, ev.KLINE_METRICS, True, f'{REPLAY_RUN_MS} AS processed_timestamp')})"
    for x in [ev.BINANCE_PRICE, ev.BINANCE_VOLUME, ev.BINANCE_TRADES, ev.BYBIT_PRICE, ev.BYBIT_VOLUME]
)


def _rejects(x: ev.Extraction) -> str:
    t = x.feed.time_column
    first = " ".join(f"WHEN NOT {_ok(f)} THEN '{f}'" for f in x.fields)
    raw = " ".join(f"WHEN NOT {_ok(f)} THEN {f}" for f in x.fields)
    any_bad = " OR ".join(f"NOT {_ok(f)}" for f in x.fields)
    return (
        f"SELECT '{x.feed.exchange}' AS exchange, '{x.event}' AS event, symbol AS source_symbol, "
        f"{t} AS source_timestamp, CASE {first} END AS field, CASE {raw} END AS raw_value "
        f"FROM ({_latest(x.feed)}) WHERE {any_bad}"
    )


EVENT_REJECTS_SQL = " UNION ALL ".join(_rejects(x) for x in ev.EXTRACTIONS if x.fields)

# Newest non-NULL value of a metric: the version is (updated_timestamp,
# source_timestamp, source_symbol) with NULL lowest, then the value itself.


def _newest(m: str) -> str:
    version = (
        "{'a': updated_timestamp IS NOT NULL, 'u': coalesce(updated_timestamp, 0), "
        "'b': source_timestamp IS NOT NULL, 's': coalesce(source_timestamp, 0), "
        f"'c': source_symbol IS NOT NULL, 'y': coalesce(source_symbol, ''), 'v': {m}}}"
    )
    return f"arg_max({m}, {version}) FILTER (WHERE {m} IS NOT NULL) AS {m}"


_NEWEST_METRICS = ", ".join(_newest(m) for m in schemas.METRIC_NAMES)

LATEST_EVENT_VALUES_SQL = (
    f"SELECT event, event_timestamp, exchange, market, min(base) AS base, min(quot) AS quot, {_NEWEST_METRICS}, "
    "max(updated_timestamp) AS updated_timestamp FROM futures_exchanges_events_1h "
    "GROUP BY exchange, market, event, event_timestamp"
)


def _hourly_from(source: str) -> str:
    return (
        f"SELECT event_timestamp AS agg_timestamp, exchange, market, min(base) AS base, min(quot) AS quot, "
        f"{_NEWEST_METRICS} FROM ({source}) GROUP BY event_timestamp, exchange, market"
    )


HOURLY_MARKET_AGGREGATES_SQL = _hourly_from("SELECT * FROM futures_exchanges_events_1h")

_HOURLY_VALUES = ", ".join(schemas.HOURLY.fieldNames()[:-1])

HOURLY_REFRESH_SQL = (
    f"SELECT {_HOURLY_VALUES}, {REPLAY_RUN_MS} AS updated_timestamp FROM ({HOURLY_MARKET_AGGREGATES_SQL})"
)

RAW_TO_HOURLY_SQL = (
    f"SELECT {_HOURLY_VALUES}, {REPLAY_RUN_MS} AS updated_timestamp FROM ({_hourly_from(ALL_EXCHANGE_EVENTS_SQL)})"
)

BINANCE_MARKET_HOURS_SQL = (
    "SELECT agg_timestamp, exchange, market, base, quot, "
    + ", ".join(ev.KLINE_METRICS)
    + f" FROM ({_hourly_from(_events_of(feeds.BINANCE_KLINE))})"
)

_HOURLY_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["updated_timestamp"] + [c for c in schemas.HOURLY.fieldNames()
                                                          if c not in ("updated_timestamp", *schemas.HOURLY_KEY)]
)


def _current(source: str, priority: str = "") -> str:
    return (
        f"SELECT {', '.join(schemas.HOURLY.fieldNames())} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY agg_timestamp, exchange, market ORDER BY {priority}{_HOURLY_ORDER}) AS rn FROM ({source})) "
        "WHERE rn = 1"
    )


HOURLY_CURRENT_SQL = _current("SELECT * FROM futures_aggregates_1h")

_VALUES_OF_HOUR = "{" + ", ".join(f"'{c}': {c}" for c in schemas.HOURLY.fieldNames()[3:-1]) + "}"

HOURLY_VERSIONS_SQL = (
    f"WITH versions AS (SELECT *, {_VALUES_OF_HOUR} AS held FROM (SELECT *, row_number() OVER (PARTITION BY agg_timestamp, exchange, "
    f"market, updated_timestamp ORDER BY {_HOURLY_ORDER}) AS rn FROM futures_aggregates_1h) WHERE rn = 1), "
    "changed AS (SELECT *, held IS DISTINCT FROM lag(held) OVER key AS new FROM versions "
    "WINDOW key AS (PARTITION BY agg_timestamp, exchange, market ORDER BY updated_timestamp)) "
    f"SELECT {_HOURLY_VALUES}, updated_timestamp AS known_from, lead(updated_timestamp) OVER (PARTITION BY agg_timestamp, exchange, "
    "market ORDER BY updated_timestamp) AS known_to FROM changed WHERE new"
)

HOURLY_MERGE_UPSERT_SQL = _current(
    f"SELECT *, 0 AS src FROM futures_aggregates_1h UNION ALL SELECT *, 1 AS src FROM ({HOURLY_REFRESH_SQL})",
    priority="src DESC, ",
)

MARKET_DAILY_SQL = f"""
SELECT CAST(epoch_ms(agg_timestamp) AS DATE) AS day, exchange, market,
    arg_min(price_open, agg_timestamp) FILTER (WHERE NOT isnan(price_open)) AS open,
    max(price_high) FILTER (WHERE NOT isnan(price_high)) AS high,
    min(price_low) FILTER (WHERE NOT isnan(price_low)) AS low,
    arg_max(price_close, agg_timestamp) FILTER (WHERE NOT isnan(price_close)) AS close,
    sum(volume_base) FILTER (WHERE NOT isnan(volume_base)) AS volume_base,
    sum(volume_quot) FILTER (WHERE NOT isnan(volume_quot)) AS volume_quot,
    CAST(sum(trades_count) AS BIGINT) AS trades_count,
    sum(funding_rate) FILTER (WHERE NOT isnan(funding_rate)) AS funding_rate,
    arg_max(oi_open, agg_timestamp) FILTER (WHERE NOT isnan(oi_open)) AS oi_last,
    count(*) AS hours
FROM ({HOURLY_CURRENT_SQL}) GROUP BY ALL
"""

EXCHANGE_SPREAD_SQL = f"""
WITH hourly AS ({HOURLY_CURRENT_SQL})
SELECT a.agg_timestamp, a.market, a.price_close AS binance_close, b.price_close AS bybit_close,
    (a.price_close - b.price_close) / nullif(b.price_close, 0) AS close_gap,
    a.funding_rate - b.funding_rate AS funding_gap,
    a.volume_base / nullif(a.volume_base + b.volume_base, 0) AS binance_volume_share
FROM hourly a JOIN hourly b USING (agg_timestamp, market)
WHERE a.exchange = 'binance' AND b.exchange = 'bybit'
"""

SYMBOL_COLLISIONS_SQL = (
    "SELECT exchange, market, event_timestamp, list_sort(list_distinct(list(source_symbol))) AS symbols, "
    "CAST(count(DISTINCT source_symbol) AS INTEGER) AS n_symbols, count(*) AS n_rows "
    "FROM futures_exchanges_events_1h GROUP BY exchange, market, event_timestamp "
    "HAVING count(DISTINCT source_symbol) >= 2"
)

# Instrument listings and the market universe -------------------------------


def _listed(exchange: str, path: str) -> str:
    return (
        "SELECT DISTINCT s AS symbol FROM (SELECT unnest(json_extract_string(body, '" + path + "')) AS s "
        f"FROM api_responses WHERE exchange = '{exchange}' AND feed = 'instruments' AND error IS NULL "
        "AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') WHERE s IS NOT NULL"
    )


BINANCE_LISTED_SYMBOLS_SQL = f"SELECT symbol FROM ({_listed('binance', '$.symbols[*].symbol')}) " \
                             "WHERE NOT contains(symbol, '_')"

BYBIT_LISTED_SYMBOLS_SQL = (
    f"SELECT f.feed, u.symbol FROM ({_listed('bybit', '$.result.list[*].symbol')}) u "
    "CROSS JOIN (VALUES ('kline'), ('funding'), ('oi')) f(feed) "
    "WHERE NOT regexp_matches(u.symbol, '[_-]') AND NOT (f.feed = 'oi' AND suffix(u.symbol, 'PERP'))"
)

MARKET_UNIVERSE_SQL = (
    "WITH conf AS (SELECT DISTINCT exchange, feed, symbol FROM configured_markets WHERE symbol IS NOT NULL), "
    "disc AS (SELECT 'binance' AS exchange, f.feed, b.symbol FROM (" + BINANCE_LISTED_SYMBOLS_SQL + ") b "
    "CROSS JOIN (VALUES ('kline'), ('funding'), ('oi')) f(feed) "
    "UNION ALL SELECT 'bybit' AS exchange, feed, symbol FROM (" + BYBIT_LISTED_SYMBOLS_SQL + ")) "
    "SELECT * FROM (SELECT exchange, feed, symbol, 'configured' AS origin FROM conf "
    "UNION ALL SELECT d.exchange, d.feed, d.symbol, 'discovered' AS origin FROM disc d "
    "WHERE NOT EXISTS (SELECT 1 FROM conf c WHERE c.exchange = d.exchange AND c.feed = d.feed)) "
    "WHERE exchange IN ('binance', 'bybit') AND feed IN ('kline', 'funding', 'oi')"
)

# Backfill bookkeeping -------------------------------------------------------

# The replay's backfill range: the whole of 2025 UTC, both ends inclusive.
_BACKFILL_START, _BACKFILL_END = 1_735_689_600_000, 1_767_225_599_999


def _plan(exchange: str, feed: str) -> str:
    p = {"binance": 1000, "bybit": 200}[exchange] * 3_600_000
    return (
        f"SELECT exchange, feed, symbol, s AS start_ms, least(s + {p - 1}, {_BACKFILL_END}) AS end_ms "
        f"FROM (SELECT DISTINCT exchange, feed, symbol FROM ({MARKET_UNIVERSE_SQL}) "
        f"WHERE exchange = '{exchange}' AND feed = '{feed}') "
        f"CROSS JOIN unnest(generate_series({_BACKFILL_START}, {_BACKFILL_END}, {p})) t(s)"
    )


BACKFILL_REQUEST_PLAN_SQL = " UNION ALL ".join(
    _plan(e, f) for e in ("binance", "bybit") for f in ("kline", "funding")
)

_REQUESTS = (
    "SELECT fetch_id, min(run_id) AS run_id, min(exchange) AS exchange, min(feed) AS feed, "
    "min(symbol) AS symbol, min(start_ms) AS start_ms, max(end_ms) AS end_ms, "
    "bool_or(error IS NULL AND body IS NOT NULL) AS finished FROM api_responses "
    "WHERE feed IN ('kline', 'funding', 'oi') GROUP BY fetch_id"
)

BACKFILL_PERCENT_DONE_SQL = (
    "SELECT run_id, exchange, feed, CAST(CASE WHEN coalesce(span * markets, 0) = 0 "
    "THEN CASE WHEN all_finished THEN 100 ELSE 0 END ELSE (100 * done) // (span * markets) END AS INTEGER) "
    "AS percent FROM (SELECT run_id, exchange, feed, max(end_ms) - min(start_ms) AS span, "
    "count(DISTINCT symbol) AS markets, sum(CASE WHEN finished THEN end_ms - start_ms ELSE 0 END) AS done, "
    f"bool_and(finished) AS all_finished FROM ({_REQUESTS}) GROUP BY run_id, exchange, feed)"
)

OPEN_BACKFILL_REQUESTS_SQL = (
    "SELECT fetch_id, newest.exchange AS exchange, newest.feed AS feed, newest.symbol AS symbol, "
    "newest.start_ms AS start_ms, newest.end_ms AS end_ms, attempts, newest.error AS last_error FROM ("
    "SELECT fetch_id, arg_max({'exchange': exchange, 'feed': feed, 'symbol': symbol, 'start_ms': start_ms, "
    "'end_ms': end_ms, 'error': error}, {'a': attempt, 'p': page_id}) AS newest, count(*) AS attempts, "
    "bool_or(error IS NULL AND body IS NOT NULL) AS finished FROM api_responses "
    "WHERE feed IN ('kline', 'funding', 'oi') GROUP BY fetch_id) WHERE NOT finished"
)

# Message decoding ------------------------------------------------------------
# A message decodes when its value is a JSON object, every integer field is a
# JSON integer within 64 bits, every double field a JSON number, every payload
# an object, and at most one payload is set. Text fields take any value.


def _is_long(path: str) -> str:
    t = f"json_type(value, '{path}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(value, '{path}') AS BIGINT) IS NOT NULL))"
    )


def _is_double(path: str) -> str:
    t = f"json_type(value, '{path}')"
    return f"({t} IS NULL OR {t} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"


def _is_object(path: str) -> str:
    t = f"json_type(value, '{path}')"
    return f"({t} IS NULL OR {t} IN ('NULL', 'OBJECT'))"


_FIELD_CHECKS = [_is_long(f"$.{f}") for f in ("event_timestamp", "processed_timestamp", "source_timestamp")]
for _kind, _metrics in schemas.KIND_METRICS.items():
    _FIELD_CHECKS.append(_is_object(f"$.{_kind}"))
    for _m, _t in _metrics:
        _FIELD_CHECKS.append(_is_long(f"$.{_kind}.{_m}") if _t.typeName() == "long" else _is_double(f"$.{_kind}.{_m}"))
_PAYLOADS_SET = " + ".join(f"CAST(json_type(value, '$.{k}') = 'OBJECT' AS INTEGER)" for k in schemas.EVENT_KINDS)

# Nested CASE, because DuckDB evaluates both sides of AND and the JSON
# functions fail on malformed text.
DECODABLE = (
    "CASE WHEN coalesce(json_valid(value), false) THEN CASE WHEN json_type(value) = 'OBJECT' THEN coalesce("
    + " AND ".join(_FIELD_CHECKS)
    + f" AND coalesce({_PAYLOADS_SET}, 0) <= 1, false) ELSE false END ELSE false END"
)

UNDECODABLE_MESSAGES_SQL = (
    "SELECT message_id, min(publish_time) AS publish_time, arg_min(value, publish_time) AS value "
    f"FROM event_messages WHERE NOT {DECODABLE} GROUP BY message_id"
)


def _metric_from_json(kind: str, m: str, t) -> str:
    dtype = "BIGINT" if t.typeName() == "long" else "DOUBLE"
    return f"TRY_CAST(json_extract_string(value, '$.{kind}.{m}') AS {dtype}) AS {m}"


_KIND_LABEL = "CASE " + " ".join(
    f"WHEN json_type(value, '$.{k}') = 'OBJECT' THEN '{k}'" for k in schemas.EVENT_KINDS
) + " ELSE 'price' END"


def _flattened(source: str, stamp: str, first: str = "") -> str:
    """Messages of ``source``, all decodable, in the event-table layout."""
    return (
        f"SELECT {first}{_KIND_LABEL} AS event, "
        "TRY_CAST(json_extract_string(value, '$.event_timestamp') AS BIGINT) AS event_timestamp, "
        + ", ".join(f"json_extract_string(value, '$.{c}') AS {c}" for c in ("exchange", "market", "base", "quot"))
        + ", "
        + ", ".join(_metric_from_json(k, m, t) for k, ms in schemas.KIND_METRICS.items() for m, t in ms)
        + f", {stamp} AS updated_timestamp, "
        "TRY_CAST(json_extract_string(value, '$.source_timestamp') AS BIGINT) AS source_timestamp, "
        f"json_extract_string(value, '$.source_symbol') AS source_symbol FROM ({source})"
    )


FLATTENED_MESSAGES_SQL = _flattened(f"SELECT value FROM event_messages WHERE {DECODABLE}", str(REPLAY_RUN_MS))

# Dead letters once more, with numbers taken out of quotes and arrays taken apart;
# the events of an array count only if all of them decode.
_NUMBER_FIELDS = "|".join(["event_timestamp", "processed_timestamp", "source_timestamp", *schemas.METRIC_NAMES])
_IS_ARRAY = "CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'ARRAY' ELSE false END"

RECOVERED_DEAD_LETTERS_SQL = (
    f"WITH letters AS MATERIALIZED ({UNDECODABLE_MESSAGES_SQL}), bare AS MATERIALIZED (SELECT message_id, publish_time, "
    f"regexp_replace(value, '\"({_NUMBER_FIELDS})\"(\\s*:\\s*)\"(-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?)\"', "
    "'\"\\1\"\\2\\3', 'g') AS value FROM letters), "
    f"parts AS MATERIALIZED (SELECT message_id, publish_time, 0 AS position, value FROM bare WHERE NOT {_IS_ARRAY} UNION ALL "
    "SELECT message_id, publish_time, i, CAST(json_extract(value, '$[' || i || ']') AS VARCHAR) FROM "
    f"(SELECT *, unnest(range(CAST(json_array_length(value) AS BIGINT))) AS i FROM bare WHERE {_IS_ARRAY})), "
    f"judged AS (SELECT *, bool_and({DECODABLE}) OVER (PARTITION BY message_id) AS whole FROM parts) "
    + _flattened("SELECT * FROM judged WHERE whole",
                 "coalesce(TRY_CAST(json_extract_string(value, '$.processed_timestamp') AS BIGINT), epoch_ms(publish_time))",
                 "message_id, CAST(position AS INTEGER) AS position, ")
)


def _payload_from_json(kind: str, metrics) -> str:
    fields = ", ".join(
        f"'{m}': TRY_CAST(json_extract_string(value, '$.{kind}.{m}') AS "
        f"{'BIGINT' if t.typeName() == 'long' else 'DOUBLE'})"
        for m, t in metrics
    )
    return f"CASE WHEN json_type(value, '$.{kind}') = 'OBJECT' THEN {{{fields}}} END AS {kind}"


# Every decodable message as its nested event: header, one struct per payload
# kind (NULL unless the message carries it), processing stamp, source columns.
DECODED_MESSAGES_SQL = (
    "SELECT TRY_CAST(json_extract_string(value, '$.event_timestamp') AS BIGINT) AS event_timestamp, "
    + ", ".join(f"json_extract_string(value, '$.{c}') AS {c}" for c in ("exchange", "market", "base", "quot"))
    + ", "
    + ", ".join(_payload_from_json(k, ms) for k, ms in schemas.KIND_METRICS.items())
    + ", TRY_CAST(json_extract_string(value, '$.processed_timestamp') AS BIGINT) AS processed_timestamp, "
    "TRY_CAST(json_extract_string(value, '$.source_timestamp') AS BIGINT) AS source_timestamp, "
    "json_extract_string(value, '$.source_symbol') AS source_symbol "
    f"FROM (SELECT value FROM event_messages WHERE {DECODABLE})"
)

# Checked append of the stored event table into an empty one: the rows whose
# declared non-NULL columns are set.
EVENT_ROWS_THAT_FIT_SQL = (
    f"SELECT {_FLAT_COLUMNS} FROM futures_exchanges_events_1h WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in schemas.EVENT_TABLE_REQUIRED)
)


# Ingest from recorded pages ---------------------------------------------------
# Raw rows of every usable page of one exchange and feed (error NULL, symbol of
# four or more characters, body of the feed's JSON shape), and the quarantine:
# unusable pages with their first reason, and Bybit items whose time text is
# not a strict integer. JSON checks are nested in CASE, since DuckDB evaluates
# both sides of AND and its JSON functions fail on malformed text.


def _strict_int(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)"


def _hour(x: str) -> str:
    return f"({x} - ((({x}) % 3600000) + 3600000) % 3600000)"


def _is_int(doc: str, path: str) -> str:
    """The JSON value at ``path`` is an integer within 64 bits."""
    return (f"coalesce(json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) IS NOT NULL, false)")


def _valid(doc: str, cond: str) -> str:
    return f"CASE WHEN coalesce(json_valid({doc}), false) THEN coalesce({cond}, false) ELSE false END"


def _all(items: str, var: str, cond: str) -> str:
    return f"coalesce(list_bool_and(list_transform({items}, lambda {var}: {cond})), true)"


_SPLIT = "symbol, left(symbol, length(symbol) - 4) AS base, right(symbol, 4) AS quot"


def _pages(exchange: str, feed: str) -> str:
    return (f"SELECT page_id, fetch_id, attempt, exchange, feed, symbol, body FROM api_responses "
            f"WHERE exchange = '{exchange}' AND feed = '{feed}' AND error IS NULL")


_SHORT = "coalesce(length(symbol) < 4, true)"

# Shape of each feed's body, as a condition on ``body``.
_BINANCE_KLINE_SHAPE = _valid("body", "json_type(body) = 'ARRAY' AND " + _all(
    "json_extract(body, '$[*]')", "k",
    "json_type(k) = 'ARRAY' AND json_array_length(k) >= 11 AND "
    + " AND ".join(_strict_int(f"json_extract_string(k, '$[{i}]')") for i in (0, 6, 8))))
_BINANCE_FUNDING_SHAPE = _valid("body", "json_type(body) = 'ARRAY' AND " + _all(
    "json_extract(body, '$[*]')", "r", "json_type(r) = 'OBJECT' AND " + _is_int("r", "$.fundingTime")))
_BINANCE_OI_SHAPE = _valid(
    "body", "json_type(body) = 'OBJECT' AND (json_type(body, '$.time') IS NULL OR json_type(body, '$.time') = 'NULL' "
    "OR " + _is_int("body", "$.time") + ") AND (json_type(body, '$.openInterest') IS NULL "
    "OR json_type(body, '$.openInterest') = 'NULL' OR " + _is_int("body", "$.time") + ")")
_BINANCE_HAS_OI = "coalesce(json_type(body, '$.openInterest') <> 'NULL', false)"


def _bybit_list(element_ok: str) -> str:
    return _valid("body", "json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT' "
                  "AND json_type(body, '$.result.list') = 'ARRAY' AND "
                  + _all("json_extract(body, '$.result.list[*]')", "e", element_ok))


_BYBIT_KLINE_SHAPE = _bybit_list("json_type(e) = 'ARRAY' AND json_array_length(e) >= 7")
_BYBIT_FUNDING_SHAPE = _bybit_list("json_type(e) = 'OBJECT'")
_BYBIT_OI_SHAPE = _bybit_list("json_type(e) IN ('OBJECT', 'NULL')")
_BYBIT_HAS_OI = "coalesce(json_type(body, '$.result.list[0].openInterest') <> 'NULL', false)"


def _reason(shape: str, has_oi: str | None = None) -> str:
    oi = f" WHEN NOT {has_oi} THEN 'missing_oi'" if has_oi else ""
    return f"CASE WHEN {_SHORT} THEN 'short_symbol' WHEN NOT {shape} THEN 'bad_body'{oi} END"


def _usable(exchange: str, feed: str, shape: str, has_oi: str | None = None) -> str:
    return f"SELECT * FROM ({_pages(exchange, feed)}) WHERE {_reason(shape, has_oi)} IS NULL"


BINANCE_CANDLE_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, {_hour('open_time')} AS kline_timestamp, open_time, close_time, open, high, low, close, "
    "volume, trade_num, quot_asset_volume, taker_buy_base_asset_volume, taker_buy_quot_asset_volume, "
    f"{REPLAY_RUN_MS} AS updated_timestamp FROM (SELECT symbol, "
    "CAST(json_extract_string(k, '$[0]') AS BIGINT) AS open_time, "
    "CAST(json_extract_string(k, '$[6]') AS BIGINT) AS close_time, "
    "json_extract_string(k, '$[1]') AS open, json_extract_string(k, '$[2]') AS high, "
    "json_extract_string(k, '$[3]') AS low, json_extract_string(k, '$[4]') AS close, "
    "json_extract_string(k, '$[5]') AS volume, CAST(json_extract_string(k, '$[8]') AS BIGINT) AS trade_num, "
    "json_extract_string(k, '$[7]') AS quot_asset_volume, json_extract_string(k, '$[9]') AS taker_buy_base_asset_volume, "
    "json_extract_string(k, '$[10]') AS taker_buy_quot_asset_volume "
    f"FROM (SELECT symbol, unnest(json_extract(body, '$[*]')) AS k "
    f"FROM ({_usable('binance', 'kline', _BINANCE_KLINE_SHAPE)})))"
)

BINANCE_FUNDING_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, {_hour('t')} AS funding_timestamp, rate, mark_price, {REPLAY_RUN_MS} AS updated_timestamp "
    "FROM (SELECT symbol, CAST(json_extract_string(r, '$.fundingTime') AS BIGINT) AS t, "
    "json_extract_string(r, '$.fundingRate') AS rate, json_extract_string(r, '$.markPrice') AS mark_price "
    "FROM (SELECT symbol, unnest(json_extract(body, '$[*]')) AS r "
    f"FROM ({_usable('binance', 'funding', _BINANCE_FUNDING_SHAPE)})))"
)


def _first_ratio(exchange: str, first: str, fields: dict[str, str]) -> str:
    """First ratio element per (fetch_id, attempt); with several ratio pages
    for one attempt, the one with the lowest page id."""
    picked = ", ".join(f"'{dst}': json_extract_string(first, '$.{src}')" for dst, src in fields.items())
    return (
        f"SELECT fetch_id, attempt, arg_min({{{picked}}}, page_id) AS ratio FROM (SELECT fetch_id, attempt, page_id, "
        f"{first} AS first FROM api_responses WHERE exchange = '{exchange}' AND feed = 'ratio' AND error IS NULL "
        "AND body IS NOT NULL) GROUP BY fetch_id, attempt"
    )


_BINANCE_RATIO_FIRST = (
    "CASE WHEN coalesce(json_valid(body), false) THEN CASE "
    "WHEN json_type(body) = 'ARRAY' AND " + _all(
        "json_extract(body, '$[*]')", "r",
        "json_type(r) = 'NULL' OR (json_type(r) = 'OBJECT' AND (json_type(r, '$.timestamp') IS NULL "
        "OR json_type(r, '$.timestamp') = 'NULL' OR " + _is_int("r", "$.timestamp") + "))")
    + " THEN json_extract(body, '$[0]') "
    "WHEN json_type(body) = 'OBJECT' AND (json_type(body, '$.timestamp') IS NULL OR json_type(body, '$.timestamp') = 'NULL' "
    "OR " + _is_int("body", "$.timestamp") + ") THEN body END END"
)
_BYBIT_RATIO_FIRST = (
    "CASE WHEN " + _bybit_list("json_type(e) IN ('OBJECT', 'NULL')")
    + " THEN json_extract(body, '$.result.list[0]') END"
)

BINANCE_OI_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, CAST(json_extract_string(o.body, '$.time') AS BIGINT) AS oi_timestamp, "
    "json_extract_string(o.body, '$.openInterest') AS open_interest, "
    "coalesce(ratio.long_short_ratio, '') AS long_short_ratio, coalesce(ratio.long_account, '') AS long_account, "
    f"coalesce(ratio.short_account, '') AS short_account, {REPLAY_RUN_MS} AS updated_timestamp "
    f"FROM ({_usable('binance', 'oi', _BINANCE_OI_SHAPE, _BINANCE_HAS_OI)}) AS o LEFT JOIN ("
    + _first_ratio("binance", _BINANCE_RATIO_FIRST, {"long_short_ratio": "longShortRatio",
                                                     "long_account": "longAccount", "short_account": "shortAccount"})
    + ") AS r USING (fetch_id, attempt)"
)

BYBIT_CANDLE_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, {_hour('CAST(start_time AS BIGINT)')} AS kline_timestamp, start_time, open, high, low, close, "
    f"volume, turnover, {REPLAY_RUN_MS} AS updated_timestamp FROM (SELECT symbol, "
    "json_extract_string(k, '$[0]') AS start_time, json_extract_string(k, '$[1]') AS open, "
    "json_extract_string(k, '$[2]') AS high, json_extract_string(k, '$[3]') AS low, "
    "json_extract_string(k, '$[4]') AS close, json_extract_string(k, '$[5]') AS volume, "
    "json_extract_string(k, '$[6]') AS turnover "
    "FROM (SELECT symbol, unnest(json_extract(body, '$.result.list[*]')) AS k "
    f"FROM ({_usable('bybit', 'kline', _BYBIT_KLINE_SHAPE)}))) WHERE {_strict_int('start_time')}"
)

BYBIT_FUNDING_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, {_hour('CAST(t AS BIGINT)')} AS funding_timestamp, rate, {REPLAY_RUN_MS} AS updated_timestamp "
    "FROM (SELECT symbol, json_extract_string(r, '$.fundingRateTimestamp') AS t, "
    "json_extract_string(r, '$.fundingRate') AS rate "
    "FROM (SELECT symbol, unnest(json_extract(body, '$.result.list[*]')) AS r "
    f"FROM ({_usable('bybit', 'funding', _BYBIT_FUNDING_SHAPE)}))) WHERE {_strict_int('t')}"
)

BYBIT_OI_ROWS_OF_PAGES_SQL = (
    f"SELECT {_SPLIT}, {_hour('CAST(t AS BIGINT)')} AS oi_timestamp, open_interest, "
    "coalesce(ratio.buy_ratio, '') AS buy_ratio, coalesce(ratio.sell_ratio, '') AS sell_ratio, "
    f"{REPLAY_RUN_MS} AS updated_timestamp FROM (SELECT symbol, fetch_id, attempt, "
    "json_extract_string(body, '$.result.list[0].timestamp') AS t, "
    "json_extract_string(body, '$.result.list[0].openInterest') AS open_interest "
    f"FROM ({_usable('bybit', 'oi', _BYBIT_OI_SHAPE, _BYBIT_HAS_OI)})) AS o LEFT JOIN ("
    + _first_ratio("bybit", _BYBIT_RATIO_FIRST, {"buy_ratio": "buyRatio", "sell_ratio": "sellRatio"})
    + f") AS r USING (fetch_id, attempt) WHERE {_strict_int('t')}"
)


def _page_rejects(exchange: str, feed: str, shape: str, has_oi: str | None = None) -> str:
    return (
        "SELECT page_id, CAST(NULL AS INTEGER) AS item_index, exchange, feed, symbol, reason FROM ("
        f"SELECT *, {_reason(shape, has_oi)} AS reason FROM ({_pages(exchange, feed)})) WHERE reason IS NOT NULL"
    )


def _bad_times(feed: str, shape: str, items: str, time_text: str, has_oi: str | None = None) -> str:
    return (
        "SELECT page_id, CAST(i - 1 AS INTEGER) AS item_index, exchange, feed, symbol, 'bad_time' AS reason FROM ("
        f"SELECT page_id, exchange, feed, symbol, unnest({items}) AS e, generate_subscripts({items}, 1) AS i "
        f"FROM ({_usable('bybit', feed, shape, has_oi)})) WHERE NOT {_strict_int(time_text)}"
    )


QUARANTINED_PAGES_AND_ITEMS_SQL = " UNION ALL ".join([
    _page_rejects("binance", "kline", _BINANCE_KLINE_SHAPE),
    _page_rejects("binance", "funding", _BINANCE_FUNDING_SHAPE),
    _page_rejects("binance", "oi", _BINANCE_OI_SHAPE, _BINANCE_HAS_OI),
    _page_rejects("bybit", "kline", _BYBIT_KLINE_SHAPE),
    _page_rejects("bybit", "funding", _BYBIT_FUNDING_SHAPE),
    _page_rejects("bybit", "oi", _BYBIT_OI_SHAPE, _BYBIT_HAS_OI),
    _bad_times("kline", _BYBIT_KLINE_SHAPE, "json_extract(body, '$.result.list[*]')", "json_extract_string(e, '$[0]')"),
    _bad_times("funding", _BYBIT_FUNDING_SHAPE, "json_extract(body, '$.result.list[*]')",
               "json_extract_string(e, '$.fundingRateTimestamp')"),
    _bad_times("oi", _BYBIT_OI_SHAPE, "list_value(json_extract(body, '$.result.list[0]'))",
               "json_extract_string(e, '$.timestamp')", _BYBIT_HAS_OI),
])

# The six ingests stamped with the first run, then newest revisions, events and
# the hourly merge stamped with the second: the raw tables of the direct route
# are replaced by the rows made of the recorded pages.
_RAW_ROWS_OF_PAGES = ", ".join(f"{table} AS ({rows})" for table, rows in [
    ("binance_futures_klines_1h", BINANCE_CANDLE_ROWS_OF_PAGES_SQL),
    ("binance_futures_funding_1h", BINANCE_FUNDING_ROWS_OF_PAGES_SQL),
    ("binance_futures_open_interest_1h", BINANCE_OI_ROWS_OF_PAGES_SQL),
    ("bybit_futures_klines_1h", BYBIT_CANDLE_ROWS_OF_PAGES_SQL),
    ("bybit_futures_funding_1h", BYBIT_FUNDING_ROWS_OF_PAGES_SQL),
    ("bybit_futures_open_interest_1h", BYBIT_OI_ROWS_OF_PAGES_SQL),
])

PAGES_TO_HOURLY_SQL = (
    f"WITH {_RAW_ROWS_OF_PAGES} SELECT {_HOURLY_VALUES}, {REPLAY_RUN2_MS} AS updated_timestamp "
    f"FROM ({_hourly_from(ALL_EXCHANGE_EVENTS_SQL)})"
)

# History of the exchanges ------------------------------------------------------
# Each stored record as a recorded page of its own, so that the rules for pages
# judge it alone.


def _pages_of_records(condition: str) -> str:
    return (
        "api_responses AS (SELECT record_id AS page_id, record_id AS fetch_id, 1 AS attempt, exchange, feed, symbol, "
        "CASE exchange WHEN 'binance' THEN '[' || item || ']' ELSE '{\"result\":{\"list\":[' || item || ']}}' END AS body, "
        f"CAST(NULL AS VARCHAR) AS error FROM exchange_history h WHERE {condition})"
    )


def _one_layout(exchange: str, feed: str, rows: str, **columns: str) -> str:
    names = ("open", "high", "low", "close", "volume", "quote_volume", "rate", "mark_price")
    cells = ", ".join(f"{columns.get(n, 'CAST(NULL AS VARCHAR)')} AS {n}" for n in names)
    return (f"SELECT '{exchange}' AS exchange, '{feed}' AS feed, symbol, base, quot, {columns['time_ms']} AS time_ms, {cells}, "
            f"updated_timestamp FROM ({rows})")


_CANDLE_TEXTS = {name: name for name in ("open", "high", "low", "close", "volume")}

LOADED_EXCHANGE_HISTORY_SQL = (
    f"WITH universe AS MATERIALIZED ({MARKET_UNIVERSE_SQL}), "
    + _pages_of_records("EXISTS (SELECT 1 FROM universe u WHERE u.exchange = h.exchange AND u.feed = h.feed AND u.symbol = h.symbol)")
    + " " + " ".join([
        _one_layout("binance", "kline", BINANCE_CANDLE_ROWS_OF_PAGES_SQL, time_ms="kline_timestamp",
                    quote_volume="quot_asset_volume", **_CANDLE_TEXTS),
        "UNION ALL", _one_layout("binance", "funding", BINANCE_FUNDING_ROWS_OF_PAGES_SQL, time_ms="funding_timestamp",
                                 rate="rate", mark_price="mark_price"),
        "UNION ALL", _one_layout("bybit", "kline", BYBIT_CANDLE_ROWS_OF_PAGES_SQL, time_ms="kline_timestamp",
                                 quote_volume="turnover", **_CANDLE_TEXTS),
        "UNION ALL", _one_layout("bybit", "funding", BYBIT_FUNDING_ROWS_OF_PAGES_SQL, time_ms="funding_timestamp", rate="rate"),
    ])
)

RESUMED_REQUESTS_SQL = (
    "SELECT r.fetch_id, r.exchange, r.feed, r.symbol, r.start_ms, r.end_ms, count(h.record_id) AS n_records, "
    f"min(h.record_ms) AS first_ms, max(h.record_ms) AS last_ms FROM ({OPEN_BACKFILL_REQUESTS_SQL}) r LEFT JOIN exchange_history h "
    "ON h.exchange = r.exchange AND h.feed = r.feed AND h.symbol = r.symbol AND h.record_ms BETWEEN r.start_ms AND r.end_ms "
    "WHERE r.feed IN ('kline', 'funding') AND r.symbol IS NOT NULL AND r.start_ms IS NOT NULL AND r.end_ms IS NOT NULL GROUP BY ALL"
)

_RAW_KEYS = " UNION ALL ".join(
    f"SELECT {f.time_column} - {f.time_column} % 3600000 AS agg_timestamp, '{f.exchange}' AS exchange, "
    f"{_lower('base')} || '-usd' AS market, updated_timestamp FROM {f.table}" if f == feeds.BINANCE_OI else
    f"SELECT {f.time_column} AS agg_timestamp, '{f.exchange}' AS exchange, {_lower('base')} || '-usd' AS market, "
    f"updated_timestamp FROM {f.table}"
    for f in feeds.FEEDS
)

STALE_HOURS_REFRESHED_SQL = (
    f"WITH stale AS MATERIALIZED (SELECT r.agg_timestamp, r.exchange, r.market FROM ({_RAW_KEYS}) r LEFT JOIN ({HOURLY_CURRENT_SQL}) h "
    "USING (agg_timestamp, exchange, market) GROUP BY ALL "
    "HAVING max(h.updated_timestamp) IS NULL OR max(r.updated_timestamp) > max(h.updated_timestamp)), "
    f"every_event AS (SELECT * FROM futures_exchanges_events_1h UNION ALL {ALL_EXCHANGE_EVENTS_SQL}) "
    f"SELECT {_HOURLY_VALUES}, {REPLAY_RUN_MS} AS updated_timestamp FROM ("
    + _hourly_from("SELECT e.* FROM every_event e JOIN stale s ON s.agg_timestamp = e.event_timestamp "
                   "AND s.exchange = e.exchange AND s.market = e.market")
    + ")"
)

_CANDLE_HOURS = " UNION ".join(
    f"SELECT '{f.exchange}' AS exchange, {_lower('symbol')} AS symbol, {_hour(f.time_column)} AS hour FROM {{{f.exchange}}}"
    for f in (feeds.BINANCE_KLINE, feeds.BYBIT_KLINE)
)

MISSING_CANDLE_HOURS_SQL = (
    "WITH held AS MATERIALIZED (" + _CANDLE_HOURS.format(binance="binance_futures_klines_1h", bybit="bybit_futures_klines_1h") + "), "
    + _pages_of_records("feed = 'kline'")
    + ", offered AS MATERIALIZED ("
    + _CANDLE_HOURS.format(binance=f"({BINANCE_CANDLE_ROWS_OF_PAGES_SQL})", bybit=f"({BYBIT_CANDLE_ROWS_OF_PAGES_SQL})")
    + "), gaps AS (SELECT exchange, symbol, hour + 3600000 AS start_ms, next - 3600000 AS end_ms, (next - hour) // 3600000 - 1 "
    "AS missing_hours FROM (SELECT *, lead(hour) OVER (PARTITION BY exchange, symbol ORDER BY hour) AS next FROM held) "
    "WHERE next - hour > 3600000) "
    "SELECT g.exchange, g.symbol, start_ms, end_ms, missing_hours, count(o.hour) AS recovered_hours FROM gaps g LEFT JOIN offered o "
    "ON o.exchange = g.exchange AND o.symbol = g.symbol AND o.hour BETWEEN start_ms AND end_ms GROUP BY ALL"
)

_BOTH_CANDLES = (feeds.BINANCE_KLINE, feeds.BYBIT_KLINE)


def _candles(feed: feeds.Feed, rows: str, record_ms: str) -> str:
    fields = sorted({f for x in ev.extractions_of(feed) for f in x.fields})
    return (f"SELECT '{feed.exchange}' AS exchange, {_lower('symbol')} AS symbol, kline_timestamp, updated_timestamp, close, "
            f"{record_ms} AS record_ms, {' AND '.join(_ok(f) for f in fields)} AS readable FROM ({rows})")


BROKEN_CANDLES_REPLACED_SQL = (
    "WITH newest AS (" + " UNION ALL ".join(_candles(f, _latest(f), "0") for f in _BOTH_CANDLES) + "), "
    "broken AS MATERIALIZED (SELECT *, CASE WHEN updated_timestamp < kline_timestamp + 3600000 THEN 'partial' WHEN NOT readable "
    f"THEN 'corrupt' END AS reason FROM newest WHERE kline_timestamp + 3600000 <= {REPLAY_RUN_MS}), "
    + _pages_of_records("feed = 'kline'")
    + ", final AS (SELECT exchange, symbol, kline_timestamp, arg_max(close, record_ms) AS close FROM ("
    + _candles(feeds.BINANCE_KLINE, BINANCE_CANDLE_ROWS_OF_PAGES_SQL, "open_time") + " UNION ALL "
    + _candles(feeds.BYBIT_KLINE, BYBIT_CANDLE_ROWS_OF_PAGES_SQL, "CAST(start_time AS BIGINT)")
    + ") WHERE readable GROUP BY ALL) "
    "SELECT b.exchange, b.symbol, b.kline_timestamp, b.reason, b.close AS stored_close, f.close AS fetched_close FROM broken b "
    "LEFT JOIN final f ON f.exchange = b.exchange AND f.symbol = b.symbol AND f.kline_timestamp = b.kline_timestamp "
    "WHERE b.reason IS NOT NULL"
)

# A NULL in a version counts as less than any value.
_VERSION = ("({0}.updated_timestamp, {0}.source_timestamp IS NOT NULL, coalesce({0}.source_timestamp, 0), "
            "{0}.source_symbol IS NOT NULL, coalesce({0}.source_symbol, ''))")

COMPACTED_EVENTS_SQL = (
    "SELECT DISTINCT * FROM futures_exchanges_events_1h old WHERE NOT EXISTS (SELECT 1 FROM futures_exchanges_events_1h new WHERE "
    + " AND ".join(f"new.{c} = old.{c}" for c in schemas.EVENT_TABLE.fieldNames()[:6])
    + f" AND {_VERSION.format('new')} > {_VERSION.format('old')} AND "
    + " AND ".join(f"(old.{m} IS NULL OR new.{m} IS NOT NULL)" for m in schemas.METRIC_NAMES)
    + ")"
)

CORRELATED_MARKETS_SQL = (
    f"WITH closes AS MATERIALIZED (SELECT agg_timestamp, exchange, market, price_close FROM ({RAW_TO_HOURLY_SQL})), "
    "moves AS MATERIALIZED (SELECT h.agg_timestamp, h.exchange, h.market, h.price_close / b.price_close - 1 AS move FROM closes h "
    "JOIN closes b ON b.exchange = h.exchange AND b.market = h.market AND b.agg_timestamp = h.agg_timestamp - 3600000 "
    "WHERE h.price_close > 0 AND b.price_close > 0) "
    "SELECT a.exchange, a.market AS market_a, b.market AS market_b, count(*) AS hours, CASE WHEN min(a.move) < max(a.move) "
    "AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation FROM moves a JOIN moves b "
    "ON b.exchange = a.exchange AND b.agg_timestamp = a.agg_timestamp AND a.market < b.market GROUP BY ALL HAVING count(*) >= 2"
)
