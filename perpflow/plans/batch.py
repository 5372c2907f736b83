"""Batch jobs of the direct route: raw tables -> events -> hourly table.

Each job reads its inputs through a table store with inclusive bounds,
computes with DataFrame operations only, and appends its output in one Spark
job per table. Bounds and the run stamp are arguments; only a caller that
runs on a schedule reads the clock.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from perpflow import feeds, schemas
from perpflow.feeds import Feed
from perpflow.operators import aggregate, events
from perpflow.operators.latest import latest_revisions
from perpflow.sources.tables import Bounds, TableFolder, Warehouse

Store = TableFolder | Warehouse


def feed_outcomes(store: Store, feed: Feed, run_ms: int, bounds: Bounds,
                  kinds: Sequence[events.Extraction] | None = None) -> DataFrame:
    """Events and rejects of one feed: range scan, newest revision, then one
    pass that extracts every kind of the feed."""
    raw = store.scan(feed.table, bounds)
    latest = latest_revisions(raw, feed)
    return events.event_outcomes(latest, kinds or events.extractions_of(feed), run_ms)


def feed_events(store: Store, feed: Feed, run_ms: int, bounds: Bounds,
                kinds: Sequence[events.Extraction] | None = None) -> DataFrame:
    """Flattened events of one feed, stamped with ``run_ms``."""
    return events.flat_events(events.outcome_events(feed_outcomes(store, feed, run_ms, bounds, kinds)), run_ms)


def all_exchange_events(store: Store, run_ms: int, bounds: Bounds) -> DataFrame:
    """Bag union of the nine extractions over the six raw tables, in the
    event-table layout; colliding symbols stay separate rows."""
    parts = [feed_events(store, f, run_ms, bounds) for f in feeds.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_event_rejects(store: Store, run_ms: int, bounds: Bounds) -> DataFrame:
    """Every event the nine extractions drop, with the first failing field."""
    parts = [events.outcome_rejects(feed_outcomes(store, f, run_ms, bounds)) for f in feeds.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kline_event_fanout(store: Store, run_ms: int, bounds: Bounds) -> DataFrame:
    """Every candle of both exchanges as up to one price, volume and trades
    event each, kept or dropped on its own."""
    cols = ["event", "event_timestamp", "exchange", "market", "base", "quot", *events.KLINE_METRICS,
            "source_symbol", "source_timestamp", "processed_timestamp"]
    b = events.outcome_events(feed_outcomes(store, feeds.BINANCE_KLINE, run_ms, bounds)).select(*cols)
    y = events.outcome_events(feed_outcomes(store, feeds.BYBIT_KLINE, run_ms, bounds)).select(*cols)
    return b.unionByName(y)


@dataclass
class EventRun:
    """What an event generation run appended."""

    events: DataFrame
    rejects: DataFrame


def generate_events(store: Store, out: Warehouse, feed: Feed, run_ms: int,
                    bounds: Bounds | None = None) -> EventRun:
    """Whole event job of one feed.

    Reads the feed's raw table between inclusive bounds (by default the two
    hours before the run's hour), takes the newest revision of each record
    before parsing, appends the events to the event table and the dropped
    events to ``event_rejects``. Rejects never stop the job. The outcomes
    are persisted so both writes share one scan and one shuffle; the write
    id is derived from feed, run stamp and bounds, so re-running the same run
    replaces its own output instead of duplicating it.
    """
    bounds = bounds or Bounds.lookback(run_ms)
    outcomes = feed_outcomes(store, feed, run_ms, bounds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wid = f"{feed.name}-events-{run_ms}-{bounds.lo}-{bounds.hi}"
        out.rewrite("futures_exchanges_events_1h", events.flat_events(events.outcome_events(outcomes), run_ms),
                    wid, bounds)
        out.rewrite("event_rejects", events.outcome_rejects(outcomes), wid, stamp_ms=run_ms)
    finally:
        outcomes.unpersist()
    return EventRun(out.written("futures_exchanges_events_1h", wid, days=bounds), out.written("event_rejects", wid))


def hourly_refresh(store: Store, out: Warehouse, run_ms: int, bounds: Bounds | None = None) -> DataFrame:
    """Whole aggregate job: recompute the hourly rows of ``bounds`` (by
    default the two hours before the run's hour) from the event table,
    stamp them with ``run_ms`` and append them. Earlier versions are never
    modified; readers take the newest version per key."""
    bounds = bounds or Bounds.lookback(run_ms)
    ev = store.scan("futures_exchanges_events_1h", bounds)
    rows = aggregate.stamped(aggregate.hourly_market_aggregates(ev), run_ms)
    wid = out.rewrite("futures_aggregates_1h", rows, f"hourly-{run_ms}-{bounds.lo}-{bounds.hi}", bounds)
    return out.written("futures_aggregates_1h", wid, days=bounds)


def hourly_merge_upsert(target: DataFrame | Warehouse, event_table: DataFrame, out: Warehouse, run_ms: int,
                        bounds: Bounds | None = None) -> DataFrame:
    """Upsert form of the hourly refresh: recompute ``bounds`` and merge the
    rows into the hourly table so that exactly one row per key remains.

    ``target`` is the stored hourly table: ``out`` itself, another warehouse
    or a DataFrame of its rows. Within ``out``, only the days that ``bounds``
    touch are merged and rewritten, and those to which refreshes have appended
    versions since the last merge. Any other target is merged whole into
    ``out``. Returns the whole table after the merge."""
    bounds = bounds or Bounds.lookback(run_ms)
    table = "futures_aggregates_1h"
    source = aggregate.stamped(aggregate.hourly_market_aggregates(event_table, bounds), run_ms)
    days = bounds.days()
    if target is out and days is not None:
        stored = out.scan_on_days(table, sorted({*days, *out.appended_days(table)}))
    else:
        stored = target.read(table) if isinstance(target, Warehouse) else target
    out.replace_days(table, aggregate.merge_hourly(stored, source))
    return out.read(table)


def event_table_compaction(stored: DataFrame, out: Warehouse) -> DataFrame:
    """Rewrite the event table without the rows that newer versions have fully
    replaced. Every hourly result stays as it was.

    ``stored`` are the rows to compact: all of ``out``'s event table, some of
    its days, or those of another table. The new rows come into force in one
    step. Returns the whole table after it."""
    table = "futures_exchanges_events_1h"
    out.replace_days(table, aggregate.without_superseded(stored))
    return out.read(table)


def market_correlation(store: Store, run_ms: int, bounds: Bounds = Bounds()) -> DataFrame:
    """Correlation of the hourly returns of every two markets of an exchange,
    from the newest raw candles."""
    binance = feed_events(store, feeds.BINANCE_KLINE, run_ms, bounds, [events.BINANCE_PRICE])
    prices = binance.unionByName(feed_events(store, feeds.BYBIT_KLINE, run_ms, bounds, [events.BYBIT_PRICE]))
    hourly = aggregate.hourly_market_aggregates(prices)
    return aggregate.return_correlations(hourly.select("agg_timestamp", "exchange", "market", "price_close"))


def raw_to_hourly(store: Store, out: Warehouse, run_ms: int, bounds: Bounds | None = None) -> DataFrame:
    """Direct route end to end in one batch: the six raw tables through
    newest revisions and events to the hourly table. The events are computed
    once and persisted; they are appended to the event table and merged into
    hourly rows from the same persisted rows. Both writes use a write id of
    the run, so a retried run replaces its own output."""
    bounds = bounds or Bounds.lookback(run_ms)
    wid = f"raw-to-hourly-{run_ms}-{bounds.lo}-{bounds.hi}"
    flat = all_exchange_events(store, run_ms, bounds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out.rewrite("futures_exchanges_events_1h", flat, wid, bounds)
        hourly = aggregate.stamped(aggregate.hourly_market_aggregates(flat), run_ms)
        out.rewrite("futures_aggregates_1h", hourly, wid, bounds)
    finally:
        flat.unpersist()
    return out.written("futures_aggregates_1h", wid, days=bounds)


BINANCE_CANDLE_METRICS = [n for n, _ in schemas.KIND_METRICS["price"] + schemas.KIND_METRICS["volume"]] + [
    "trades_count"
]


def binance_market_hours(store: Store, run_ms: int, bounds: Bounds = Bounds()) -> DataFrame:
    """Each market's hourly prices, volumes and trade count from Binance
    candles alone: newest candles, their price, volume and trades events,
    merged per market-hour as the hourly table is."""
    ev = feed_events(store, feeds.BINANCE_KLINE, run_ms, bounds)
    hourly = aggregate.hourly_market_aggregates(ev)
    return hourly.select("agg_timestamp", "exchange", "market", "base", "quot", *BINANCE_CANDLE_METRICS)
