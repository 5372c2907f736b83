"""Jobs that put right what the tables lack or have outdated."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpflow import feeds, schemas
from perpflow.functions.columns import HOUR_MS, day_of, hour_floor, market_of, strict_long
from perpflow.operators import aggregate, events, ingest
from perpflow.operators.latest import latest_revisions, newest_per_key
from perpflow.plans import batch
from perpflow.plans.backfill import fetch_requests
from perpflow.plans.ingest import RowSets
from perpflow.sources.backfill import page_ms
from perpflow.sources.history import Exchange
from perpflow.sources.tables import Bounds, TableFolder, Warehouse
from perpflow.streaming import decode

EVENTS, HOURLY = "futures_exchanges_events_1h", "futures_aggregates_1h"
CANDLE_FEEDS = (feeds.BINANCE_KLINE, feeds.BYBIT_KLINE)


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


# Late revisions -------------------------------------------------------------

def stale_hours(raw: TableFolder | Warehouse, hourly: DataFrame, written_since: int | None = None) -> DataFrame:
    """Keys of the hourly table that the raw tables have newer rows for than
    the current hourly row, or that it lacks.

    Only the newest write stamps are compared, whatever hour they belong to.
    ``written_since`` leaves out raw rows written before that time, which an
    earlier run has dealt with."""
    newest = None
    for feed in feeds.FEEDS:
        rows = raw.read(feed.table)
        if written_since is not None:
            rows = rows.where(F.col("updated_timestamp") >= written_since)
        keys = rows.select(hour_floor(feed.time_column).alias("agg_timestamp") if feed == feeds.BINANCE_OI
                           else F.col(feed.time_column).alias("agg_timestamp"),
                           F.lit(feed.exchange).alias("exchange"), market_of(F.lower("base")).alias("market"), "updated_timestamp")
        newest = keys if newest is None else newest.unionByName(keys)
    newest = newest.groupBy(*schemas.HOURLY_KEY).agg(F.max("updated_timestamp").alias("raw_stamp"))
    current = hourly.groupBy(*schemas.HOURLY_KEY).agg(F.max("updated_timestamp").alias("stamp"))
    joined = newest.join(current, schemas.HOURLY_KEY, "left")
    return joined.where("stamp is null or raw_stamp > stamp").select(*schemas.HOURLY_KEY)


def append_hourly_versions(store: Warehouse, keys: DataFrame, run_ms: int, write_id: str) -> DataFrame:
    """Recompute the hourly rows of ``keys`` from all their events and append
    them, stamped ``run_ms``. Only the day folders of these hours are read."""
    days = [row.day for row in keys.select(day_of("agg_timestamp").alias("day")).distinct().collect()]
    stored = store.scan_on_days(EVENTS, days) if days else store.read(EVENTS).limit(0)
    touched = stored.join(keys.withColumnRenamed("agg_timestamp", "event_timestamp"), ["event_timestamp", "exchange", "market"], "left_semi")
    store.rewrite(HOURLY, aggregate.stamped(aggregate.hourly_market_aggregates(touched), run_ms), write_id)
    return store.written(HOURLY, write_id)


def late_revision_refresh(store: Warehouse, run_ms: int, written_since: int | None = None) -> DataFrame:
    """Carry raw revisions that came after their hourly row was written into
    the hourly table, however old the hour.

    Finds the stale keys, appends their events and the rejects, and appends a
    new version of their hourly rows, which it returns. ``run_ms`` must be
    later than every stored stamp. A stopped run can be started again."""
    write_id = f"late-revisions-{run_ms}"
    earlier = store.read(HOURLY).where(F.col("updated_timestamp") < run_ms)
    with _kept(stale_hours(store, earlier, written_since)) as stale:
        hours = stale.select(F.col("agg_timestamp").alias("_hour")).distinct()
        parts = []
        for feed in feeds.FEEDS:
            # All versions of a record share its time, so none of them is missed.
            raw = store.read(feed.table)
            late = raw.join(hours, hour_floor(feed.time_column) == hours["_hour"], "left_semi")
            parts.append(batch.feed_outcomes(RowSets({feed.table: late}), feed, run_ms, Bounds()))
        outcomes = parts[0]
        for part in parts[1:]:
            outcomes = outcomes.unionByName(part)
        keys = stale.withColumnRenamed("agg_timestamp", "event_timestamp")
        with _kept(outcomes.join(keys, ["event_timestamp", "exchange", "market"], "left_semi")) as late:
            store.rewrite(EVENTS, events.flat_events(events.outcome_events(late), run_ms), write_id)
            store.rewrite("event_rejects", events.outcome_rejects(late), write_id, stamp_ms=run_ms)
        return append_hourly_versions(store, stale, run_ms, write_id)


# Missing candles --------------------------------------------------------------

def candle_gaps(candles: DataFrame) -> DataFrame:
    """The runs of missing hours between the first and the last candle of each
    market. ``candles`` have ``exchange``, ``symbol`` and ``hour``."""
    following = F.lead("hour").over(Window.partitionBy("exchange", "symbol").orderBy("hour"))
    gaps = candles.distinct().withColumn("next", following).where(F.col("next") - F.col("hour") > HOUR_MS)
    return gaps.select("exchange", "symbol", (F.col("hour") + HOUR_MS).alias("start_ms"), (F.col("next") - HOUR_MS).alias("end_ms"),
                       F.expr(f"(next - hour) div {HOUR_MS} - 1").alias("missing_hours"))


def _candles(store: TableFolder | Warehouse, run_ms: int) -> DataFrame:
    """Market and hour of every stored candle that this run has not added."""
    parts = [
        store.read(feed.table).where(F.col("updated_timestamp") != run_ms)
        .select(F.lit(feed.exchange).alias("exchange"), F.lower("symbol").alias("symbol"), hour_floor(feed.time_column).alias("hour"))
        for feed in CANDLE_FEEDS
    ]
    return parts[0].unionByName(parts[1])


def candle_gap_repair(store: TableFolder | Warehouse, listed: DataFrame, exchange: Exchange, out: Warehouse, run_ms: int) -> DataFrame:
    """Fetch the hours that each market's candles lack and append them to the
    raw tables, stamped ``run_ms``.

    ``listed`` has the ``exchange`` and ``symbol`` of every market as the
    exchange writes it. Returns the runs of missing hours and how many of
    their hours were recovered; no candle is added for an hour that has one."""
    with _kept(candle_gaps(_candles(store, run_ms))) as gaps:
        names = listed.select("exchange", F.col("symbol").alias("listed"), F.lower("symbol").alias("symbol")).distinct()
        requests = gaps.join(names, ["exchange", "symbol"]).select(
            F.xxhash64(F.lit(run_ms), "exchange", "listed", "start_ms").alias("fetch_id"), "exchange", F.lit("kline").alias("feed"),
            F.col("listed").alias("symbol"), "start_ms", (F.col("end_ms") + HOUR_MS - 1).alias("end_ms"))
        fetch_requests(requests, exchange, out, run_ms)
        pages = out.scan_own("fetched_pages").where(F.col("run_id") == run_ms)
        write_id = f"gap-repair-{run_ms}"
        for feed in CANDLE_FEEDS:
            own = ingest.single_item_pages(pages.where(F.col("exchange") == feed.exchange), feed.exchange)
            rows = ingest.raw_rows(ingest.parse_pages(own, feed), feed, run_ms).alias("found")
            hour = F.col(f"found.{feed.time_column}")
            missing = (F.col("gap.exchange") == feed.exchange) & (F.col("gap.symbol") == F.lower("found.symbol"))
            lacking = rows.join(gaps.alias("gap"), missing & hour.between(F.col("gap.start_ms"), F.col("gap.end_ms")), "left_semi")
            out.rewrite(feed.table, lacking, write_id)
        added = [
            out.written(feed.table, write_id).select(
                F.lit(feed.exchange).alias("exchange"), F.lower("symbol").alias("symbol"), F.col(feed.time_column).alias("hour"))
            for feed in CANDLE_FEEDS
        ]
        added = added[0].unionByName(added[1]).distinct().alias("added")
        inside = ((F.col("gap.exchange") == F.col("added.exchange")) & (F.col("gap.symbol") == F.col("added.symbol"))
                  & F.col("added.hour").between(F.col("gap.start_ms"), F.col("gap.end_ms")))
        counted = gaps.alias("gap").join(added, inside, "left").groupBy("gap.exchange", "gap.symbol", "gap.start_ms", "gap.end_ms", "gap.missing_hours")
        result = counted.agg(F.count("added.hour").alias("recovered_hours"))
        out.rewrite("candle_gaps", result, write_id, stamp_ms=run_ms)
    return out.written("candle_gaps", write_id)


# Unfinished and unreadable candles ----------------------------------------------

def broken_candles(store: TableFolder | Warehouse, run_ms: int) -> DataFrame:
    """Past hours whose newest candle was stored before the hour ended
    ('partial') or has a price or volume that is no number ('corrupt')."""
    parts = []
    for feed in CANDLE_FEEDS:
        before = store.read(feed.table).where(~F.col("updated_timestamp").eqNullSafe(F.lit(run_ms)))
        end = F.col("kline_timestamp") + HOUR_MS
        reason = F.when(F.col("updated_timestamp") < end, "partial").when(~events.is_readable(feed), "corrupt")
        parts.append(latest_revisions(before, feed).where(end <= run_ms).select(
            F.lit(feed.exchange).alias("exchange"), "symbol", "kline_timestamp", reason.alias("reason"), F.col("close").alias("stored_close")))
    return parts[0].unionByName(parts[1]).where("reason is not null")


def _final_candles(pages: DataFrame, feed: feeds.Feed, run_ms: int) -> DataFrame:
    """The last readable candle that ``pages`` hold for each symbol and hour,
    as raw rows."""
    alone = ingest.single_item_pages(pages.where(F.col("exchange") == feed.exchange), feed.exchange)
    rows = ingest.raw_rows(ingest.parse_pages(alone, feed), feed, run_ms, keep=("item_index", "skip")).where(events.is_readable(feed))
    # Of records with one time, Binance lists the last one last, Bybit first.
    if feed == feeds.BINANCE_KLINE:
        time, place = F.col("open_time"), F.col("item_index")
    else:
        time, place = strict_long("start_time"), -F.col("item_index")
    ranked = rows.withColumns({"_time": time, "_earlier": -F.col("skip"), "_place": place})
    keys = [("_symbol", F.lower("symbol")), ("_hour", F.col("kline_timestamp"))]
    return newest_per_key(ranked, keys, ["_time", "_earlier", "_place", *feed.schema.fieldNames()])


def candle_value_repair(store: TableFolder | Warehouse, listed: DataFrame, exchange: Exchange, out: Warehouse, run_ms: int) -> DataFrame:
    """Fetch the final candle of every past hour whose newest stored one is
    unfinished or unreadable, and append it to the raw tables, stamped
    ``run_ms``, which must be later than every stored stamp.

    ``listed`` has the ``exchange`` and ``symbol`` of every market as the
    exchange writes it. Broken hours that fit one answer share a request.
    Returns each broken candle's close and that of its replacement, NULL where
    the exchange has no readable one; such candles stay as they are."""
    write_id = f"value-repair-{run_ms}"
    with _kept(broken_candles(store, run_ms)) as broken:
        names = listed.select("exchange", F.col("symbol").alias("listed"), F.lower("symbol").alias("symbol")).distinct()
        width = F.when(F.col("exchange") == "binance", F.lit(page_ms("binance"))).otherwise(F.lit(page_ms("bybit")))
        hour = hour_floor("kline_timestamp")
        requests = broken.join(names, ["exchange", "symbol"]).groupBy("exchange", "listed", F.floor(hour / width).alias("page")).agg(
            F.min(hour).alias("start_ms"), (F.max(hour) + HOUR_MS - 1).alias("end_ms"))
        requests = requests.select(F.xxhash64(F.lit(run_ms), "exchange", "listed", "page").alias("fetch_id"), "exchange",
                                   F.lit("kline").alias("feed"), F.col("listed").alias("symbol"), "start_ms", "end_ms")
        fetch_requests(requests, exchange, out, run_ms)
        pages = out.scan_own("fetched_pages").where(F.col("run_id") == run_ms)
        added = []
        for feed in CANDLE_FEEDS:
            wanted = broken.where(F.col("exchange") == feed.exchange).select(F.col("symbol").alias("_symbol"), F.col("kline_timestamp").alias("_hour"))
            out.rewrite(feed.table, _final_candles(pages, feed, run_ms).join(wanted, ["_symbol", "_hour"], "left_semi"), write_id)
            added.append(out.written(feed.table, write_id).select(
                F.lit(feed.exchange).alias("exchange"), F.lower("symbol").alias("symbol"), "kline_timestamp", F.col("close").alias("fetched_close")))
        result = broken.join(added[0].unionByName(added[1]), ["exchange", "symbol", "kline_timestamp"], "left")
        out.rewrite("candle_repairs", result, write_id, stamp_ms=run_ms)
    return out.written("candle_repairs", write_id)


# Dead letters ---------------------------------------------------------------------

def dead_letter_replay(store: Warehouse, letters: DataFrame, run_ms: int) -> DataFrame:
    """Recover the events of dead letters whose only fault is their wrapping,
    append them to the event table and bring their hours up to date.

    ``letters`` has one row for each undecodable message. An event counts as
    written when it was processed, or else published, so that it doesn't
    outrank newer versions. Recovered messages are noted last and never
    replayed again; a stopped run is started again with the same ``run_ms``,
    which must be later than every stored stamp. Returns the recovered events."""
    write_id = f"dead-letters-{run_ms}"
    replayed = store.scan_own("replayed_events").where(F.col("run_ms") != run_ms).select("message_id").distinct()
    found = decode.recovered_events(letters.join(replayed, "message_id", "left_anti"))
    written = F.coalesce("processed_timestamp", F.unix_millis("publish_time"))
    with _kept(decode.flatten(found, written, keep=("message_id", "position"))) as recovered:
        store.rewrite(EVENTS, recovered, write_id)
        keys = recovered.where("event_timestamp is not null").select(F.col("event_timestamp").alias("agg_timestamp"), "exchange", "market")
        append_hourly_versions(store, keys.distinct(), run_ms, write_id)
        store.rewrite("replayed_events", recovered.withColumn("run_ms", F.lit(run_ms)), write_id, stamp_ms=run_ms)
    return store.written("replayed_events", write_id).drop("run_ms")
