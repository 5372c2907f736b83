"""Every replay job with reference SQL gives the same rows as DuckDB over the
same tables, on the small sample and on the copy with nulls and repeats."""

import pytest
from oracle import assert_same_rows, duck

from perpflow.plans import reference_sql as sql
from perpflow.plans import replay

CASES = {
    "binance_kline_latest": sql.BINANCE_KLINE_LATEST_SQL,
    "binance_funding_latest": sql.BINANCE_FUNDING_LATEST_SQL,
    "binance_oi_latest": sql.BINANCE_OI_LATEST_SQL,
    "bybit_kline_latest": sql.BYBIT_KLINE_LATEST_SQL,
    "bybit_funding_latest": sql.BYBIT_FUNDING_LATEST_SQL,
    "bybit_oi_latest": sql.BYBIT_OI_LATEST_SQL,
    "range_scan": sql.BINANCE_CANDLES_IN_RANGE_SQL,
    "binance_price_events": sql.BINANCE_PRICE_EVENTS_SQL,
    "binance_volume_events": sql.BINANCE_VOLUME_EVENTS_SQL,
    "binance_trades_events": sql.BINANCE_TRADES_EVENTS_SQL,
    "binance_funding_events": sql.BINANCE_FUNDING_EVENTS_SQL,
    "binance_oi_events": sql.BINANCE_OI_EVENTS_SQL,
    "bybit_price_events": sql.BYBIT_PRICE_EVENTS_SQL,
    "bybit_volume_events": sql.BYBIT_VOLUME_EVENTS_SQL,
    "bybit_funding_events": sql.BYBIT_FUNDING_EVENTS_SQL,
    "bybit_oi_events": sql.BYBIT_OI_EVENTS_SQL,
    "kline_event_fanout": sql.KLINE_EVENT_FANOUT_SQL,
    "all_exchange_events": sql.ALL_EXCHANGE_EVENTS_SQL,
    "event_rejects": sql.EVENT_REJECTS_SQL,
    "binance_kline_event_generation": sql.BINANCE_KLINE_EVENT_GENERATION_SQL,
    "bybit_oi_event_generation": sql.BYBIT_OI_EVENT_GENERATION_SQL,
    "latest_event_values": sql.LATEST_EVENT_VALUES_SQL,
    "hourly_market_aggregates": sql.HOURLY_MARKET_AGGREGATES_SQL,
    "symbol_collisions": sql.SYMBOL_COLLISIONS_SQL,
    "hourly_current": sql.HOURLY_CURRENT_SQL,
    "hourly_refresh": sql.HOURLY_REFRESH_SQL,
    "hourly_merge_upsert": sql.HOURLY_MERGE_UPSERT_SQL,
    "hourly_point_in_time": sql.HOURLY_VERSIONS_SQL,
    "market_daily": sql.MARKET_DAILY_SQL,
    "exchange_spread": sql.EXCHANGE_SPREAD_SQL,
    "binance_market_hours": sql.BINANCE_MARKET_HOURS_SQL,
    "raw_to_hourly": sql.RAW_TO_HOURLY_SQL,
    "binance_instruments": sql.BINANCE_LISTED_SYMBOLS_SQL,
    "bybit_instruments": sql.BYBIT_LISTED_SYMBOLS_SQL,
    "market_universe": sql.MARKET_UNIVERSE_SQL,
    "backfill_plan": sql.BACKFILL_REQUEST_PLAN_SQL,
    "backfill_progress": sql.BACKFILL_PERCENT_DONE_SQL,
    "backfill_remaining": sql.OPEN_BACKFILL_REQUESTS_SQL,
    "table_append": sql.EVENT_ROWS_THAT_FIT_SQL,
    "message_dead_letters": sql.UNDECODABLE_MESSAGES_SQL,
    "flatten_events": sql.FLATTENED_MESSAGES_SQL,
    "event_decode": sql.DECODED_MESSAGES_SQL,
    "binance_kline_ingest": sql.BINANCE_CANDLE_ROWS_OF_PAGES_SQL,
    "binance_funding_ingest": sql.BINANCE_FUNDING_ROWS_OF_PAGES_SQL,
    "binance_oi_ingest": sql.BINANCE_OI_ROWS_OF_PAGES_SQL,
    "bybit_kline_ingest": sql.BYBIT_CANDLE_ROWS_OF_PAGES_SQL,
    "bybit_funding_ingest": sql.BYBIT_FUNDING_ROWS_OF_PAGES_SQL,
    "bybit_oi_ingest": sql.BYBIT_OI_ROWS_OF_PAGES_SQL,
    "ingest_rejects": sql.QUARANTINED_PAGES_AND_ITEMS_SQL,
    "pages_to_hourly": sql.PAGES_TO_HOURLY_SQL,
    "exchange_backfill": sql.LOADED_EXCHANGE_HISTORY_SQL,
    "backfill_resume": sql.RESUMED_REQUESTS_SQL,
    "late_revision_refresh": sql.STALE_HOURS_REFRESHED_SQL,
    "candle_gap_repair": sql.MISSING_CANDLE_HOURS_SQL,
    "topic_to_hourly": sql.RAW_TO_HOURLY_SQL,
    "candle_value_repair": sql.BROKEN_CANDLES_REPLACED_SQL,
    "event_table_compaction": sql.COMPACTED_EVENTS_SQL,
    "market_correlation": sql.CORRELATED_MARKETS_SQL,
    "dead_letter_replay": sql.RECOVERED_DEAD_LETTERS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"{folder} not present")
    return str(folder), duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sample, name):
    folder, con = sample
    assert_same_rows(getattr(replay, name)(spark, folder), con, CASES[name])
