"""Jobs over a folder of stored tables, one function per job.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet``, runs one job of the pipeline over every row of those
tables (bounds open on both sides) and returns its result as a DataFrame.
Jobs that append write into a fresh warehouse folder under the session's
shared checkpoint folder, layered over the given tables, and return what they
wrote read back. The run stamps are fixed, later than every stamp in the
stored tables, so that a replay gives the same rows every time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow import feeds, schemas
from perpflow.operators import aggregate, events
from perpflow.operators import ingest as ingest_ops
from perpflow.operators.latest import latest_revisions
from perpflow.plans import backfill as backfill_jobs
from perpflow.plans import batch, repair
from perpflow.plans import ingest as ingest_jobs
from perpflow.sinks import append, topic
from perpflow.sources import backfill, fetch, history
from perpflow.streaming import decode
from perpflow.streaming import jobs as stream_jobs
from perpflow.sources.tables import Bounds, TableFolder, Warehouse, new_run_folder

# Run stamp of a replay (2026-06-01T00:00:00Z) and, where a job needs a
# second, later one, the stamp of that run (2026-06-01T01:00:00Z).
REPLAY_RUN_MS = 1_780_272_000_000
REPLAY_RUN2_MS = 1_780_275_600_000

ALL = Bounds()


def _folder(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir)


def _warehouse(spark: SparkSession, data_dir: str, job: str, layered: bool = True) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, job), base=_folder(spark, data_dir) if layered else None)


def _stored_aside(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` written to the side table ``name`` and read back."""
    out = _warehouse(spark, data_dir, name, layered=False)
    return out.written(name, out.append(name, rows, stamp_ms=REPLAY_RUN_MS))


# Newest revisions ---------------------------------------------------------

def _latest(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    raw = _folder(spark, data_dir).read(feed.table)
    return latest_revisions(raw, feed, ALL, ordered=True)


def binance_kline_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BINANCE_KLINE)


def binance_funding_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BINANCE_FUNDING)


def binance_oi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BINANCE_OI)


def bybit_kline_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BYBIT_KLINE)


def bybit_funding_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BYBIT_FUNDING)


def bybit_oi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir, feeds.BYBIT_OI)


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Binance candle row, repeats kept; open bounds include all."""
    return _folder(spark, data_dir).scan("binance_futures_klines_1h", ALL)


# Events -------------------------------------------------------------------

def _kind(spark: SparkSession, data_dir: str, x: events.Extraction) -> DataFrame:
    raw = _folder(spark, data_dir).read(x.feed.table)
    return events.extract(latest_revisions(raw, x.feed), x, REPLAY_RUN_MS)


def binance_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BINANCE_PRICE)


def binance_volume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BINANCE_VOLUME)


def binance_trades_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BINANCE_TRADES)


def binance_funding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BINANCE_FUNDING)


def binance_oi_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BINANCE_OI)


def bybit_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BYBIT_PRICE)


def bybit_volume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BYBIT_VOLUME)


def bybit_funding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BYBIT_FUNDING)


def bybit_oi_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kind(spark, data_dir, events.BYBIT_OI)


def kline_event_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.kline_event_fanout(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)


def all_exchange_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.all_exchange_events(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = batch.all_event_rejects(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)
    return _stored_aside(spark, data_dir, "event_rejects", rejects)


def _generation(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    out = _warehouse(spark, data_dir, f"{feed.name}-events", layered=False)
    return batch.generate_events(_folder(spark, data_dir), out, feed, REPLAY_RUN_MS, ALL).events


def binance_kline_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BINANCE_KLINE)


def binance_funding_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BINANCE_FUNDING)


def binance_oi_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BINANCE_OI)


def bybit_kline_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BYBIT_KLINE)


def bybit_funding_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BYBIT_FUNDING)


def bybit_oi_event_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _generation(spark, data_dir, feeds.BYBIT_OI)


# Hourly table -------------------------------------------------------------

def latest_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.latest_event_values(_folder(spark, data_dir).read("futures_exchanges_events_1h"), ALL)


def hourly_market_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.hourly_market_aggregates(_folder(spark, data_dir).read("futures_exchanges_events_1h"), ALL)


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.symbol_collisions(_folder(spark, data_dir).read("futures_exchanges_events_1h"), ALL)


def hourly_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.hourly_current(_folder(spark, data_dir).read("futures_aggregates_1h"), ALL)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _warehouse(spark, data_dir, "hourly-refresh", layered=False)
    return batch.hourly_refresh(_folder(spark, data_dir), out, REPLAY_RUN_MS, ALL)


def hourly_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir)
    out = _warehouse(spark, data_dir, "hourly-upsert", layered=False)
    return batch.hourly_merge_upsert(
        folder.read("futures_aggregates_1h"), folder.read("futures_exchanges_events_1h"), out, REPLAY_RUN_MS, ALL
    )


def hourly_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.hourly_point_in_time(_folder(spark, data_dir).read("futures_aggregates_1h"))


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.market_daily(_folder(spark, data_dir).read("futures_aggregates_1h"))


def exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.exchange_spread(_folder(spark, data_dir).read("futures_aggregates_1h"))


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _warehouse(spark, data_dir, "event-compaction", layered=False)
    return batch.event_table_compaction(_folder(spark, data_dir).read("futures_exchanges_events_1h"), out)


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.market_correlation(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)


def binance_market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.binance_market_hours(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)


def raw_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _warehouse(spark, data_dir, "raw-to-hourly", layered=False)
    return batch.raw_to_hourly(_folder(spark, data_dir), out, REPLAY_RUN_MS, ALL)


# Ingest from recorded pages ----------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    out = _warehouse(spark, data_dir, f"{feed.name}-ingest", layered=False)
    responses = _folder(spark, data_dir).read("api_responses")
    return ingest_jobs.ingest_feed(responses, out, feed, REPLAY_RUN_MS).rows


def binance_kline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BINANCE_KLINE)


def binance_funding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BINANCE_FUNDING)


def binance_oi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BINANCE_OI)


def bybit_kline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BYBIT_KLINE)


def bybit_funding_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BYBIT_FUNDING)


def bybit_oi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, feeds.BYBIT_OI)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = ingest_jobs.ingest_rejects(_folder(spark, data_dir).read("api_responses"))
    return _stored_aside(spark, data_dir, "ingest_rejects", rejects)


def pages_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _warehouse(spark, data_dir, "pages-to-hourly", layered=False)
    responses = _folder(spark, data_dir).read("api_responses")
    return ingest_jobs.pages_to_hourly(responses, out, REPLAY_RUN_MS, REPLAY_RUN2_MS, ALL)


def binance_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ops.binance_instruments(_folder(spark, data_dir).read("api_responses"))


def bybit_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ops.bybit_instruments(_folder(spark, data_dir).read("api_responses"))


def market_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir)
    return ingest_ops.market_universe(folder.read("configured_markets"), folder.read("api_responses"))


# Backfill bookkeeping -----------------------------------------------------

# Backfill range of a replay: the whole of 2025 UTC, both ends inclusive.
REPLAY_BACKFILL_START_MS = 1_735_689_600_000
REPLAY_BACKFILL_END_MS = 1_767_225_599_999


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-sized requests for every market of both exchanges' candle and
    funding ingests over the replay's backfill range."""
    universe = market_universe(spark, data_dir)
    plans = [
        backfill.backfill_plan(universe, exchange, feed, REPLAY_BACKFILL_START_MS, REPLAY_BACKFILL_END_MS)
        for exchange in ("binance", "bybit")
        for feed in ("kline", "funding")
    ]
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


def exchange_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored history of every market that the candle and funding
    ingests cover, fetched page by page and loaded."""
    folder = _folder(spark, data_dir)
    records = folder.read("exchange_history")
    span = records.agg(F.min("record_ms").alias("start"), F.max("record_ms").alias("end")).first()
    universe = market_universe(spark, data_dir)
    plans = [
        backfill.backfill_plan(universe, exchange, feed, span.start or 0, span.end or 0)
        for exchange in ("binance", "bybit")
        for feed in ("kline", "funding")
    ]
    plan = reduce(DataFrame.unionByName, plans)
    out = _warehouse(spark, data_dir, "exchange-backfill", layered=False)
    return backfill_jobs.exchange_backfill(plan, history.stored_exchange(records), out, REPLAY_RUN_MS)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded candle and funding requests that were never answered,
    fetched from the stored history and loaded."""
    folder = _folder(spark, data_dir)
    out = _warehouse(spark, data_dir, "backfill-resume", layered=False)
    exchange = history.stored_exchange(folder.read("exchange_history"))
    return backfill_jobs.backfill_resume(folder.read("api_responses"), exchange, out, REPLAY_RUN_MS)


def late_revision_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.late_revision_refresh(_warehouse(spark, data_dir, "late-revisions"), REPLAY_RUN_MS)


def candle_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours of every market's stored candles, filled from the stored
    history."""
    folder = _folder(spark, data_dir)
    records = folder.read("exchange_history")
    out = _warehouse(spark, data_dir, "gap-repair", layered=False)
    return repair.candle_gap_repair(folder, records, history.stored_exchange(records), out, REPLAY_RUN_MS)


def candle_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished and unreadable candles, replaced from the stored history."""
    folder = _folder(spark, data_dir)
    records = folder.read("exchange_history")
    out = _warehouse(spark, data_dir, "value-repair", layered=False)
    return repair.candle_value_repair(folder, records, history.stored_exchange(records), out, REPLAY_RUN_MS)


def history_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle and funding history fetched for every recorded request, with
    the recorded responses standing in for the exchanges: up to three
    attempts per request, newest request first."""
    responses = _folder(spark, data_dir).read("api_responses")
    requests = fetch.recorded_requests(responses, ("kline", "funding"))
    return fetch.fetch_pages(requests, fetch.RecordedTransport(), requests_per_second=None)


def snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open interest and long/short ratio fetched for every recorded
    open-interest request, replaying the recorded responses."""
    responses = _folder(spark, data_dir).read("api_responses")
    markets = fetch.recorded_snapshot_markets(responses)
    return fetch.fetch_snapshots(markets, fetch.RecordedTransport(), requests_per_second=None)


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.backfill_progress(_folder(spark, data_dir).read("api_responses"))


def backfill_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.backfill_remaining(_folder(spark, data_dir).read("api_responses"))


# Topic messages --------------------------------------------------------

def _topic_file(data_dir: str) -> str:
    """The stored topic file as a one-file glob, which a file stream accepts
    where it would refuse a plain file path."""
    return f"{data_dir.rstrip('/')}/event_messages[.]parquet"


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable stored message as its nested event (header, one payload
    struct per kind, processing stamp, source columns), copies kept;
    undecodable messages are left out here and listed by
    ``message_dead_letters``."""
    return decode.decoded_events(_folder(spark, data_dir).read("event_messages"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _folder(spark, data_dir).read("event_messages")
    return decode.flatten(decode.decoded_events(messages), REPLAY_RUN_MS)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    letters = decode.dead_letters(_folder(spark, data_dir).read("event_messages"))
    return _stored_aside(spark, data_dir, "message_dead_letters", letters)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    letters = decode.dead_letters(_folder(spark, data_dir).read("event_messages"))
    return repair.dead_letter_replay(_warehouse(spark, data_dir, "dead-letters"), letters, REPLAY_RUN_MS)


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "event-publish")
    events_flat = batch.all_exchange_events(_folder(spark, data_dir), REPLAY_RUN_MS, ALL)
    topic.publish(events_flat, f"{root}/topic", REPLAY_RUN_MS)
    return topic.published_events(topic.read_topic(spark, f"{root}/topic"))


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "event-stream")
    out = Warehouse(spark, f"{root}/tables")
    query = stream_jobs.start_event_ingest(spark, _topic_file(data_dir), out, f"{root}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return out.read("futures_exchanges_events_1h")


def event_stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "event-drain")
    out = Warehouse(spark, f"{root}/tables")
    # A second run on the same checkpoint finds nothing new and appends nothing.
    for _ in range(2):
        stream_jobs.drain_events(spark, _topic_file(data_dir), out, f"{root}/checkpoint")
    return out.read("futures_exchanges_events_1h")


def hourly_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "hourly-stream")
    out = Warehouse(spark, f"{root}/tables", base=_folder(spark, data_dir))
    query = stream_jobs.start_hourly_refresh(
        spark, _topic_file(data_dir), out, f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return aggregate.hourly_current(out.read("futures_aggregates_1h"))


def topic_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed's events through an empty topic to the hourly table."""
    root = new_run_folder(spark, "topic-to-hourly")
    out = Warehouse(spark, f"{root}/tables")
    return stream_jobs.topic_to_hourly(
        _folder(spark, data_dir), feeds.FEEDS, f"{root}/topic", out, f"{root}/checkpoint", REPLAY_RUN_MS, ALL)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _warehouse(spark, data_dir, "table-append", layered=False)
    batch_rows = _folder(spark, data_dir).read("futures_exchanges_events_1h")
    append.append_checked(out, "futures_exchanges_events_1h", batch_rows, schemas.EVENT_TABLE_REQUIRED,
                          REPLAY_RUN_MS)
    return out.read("futures_exchanges_events_1h")
