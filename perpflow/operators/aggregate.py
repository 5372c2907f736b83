"""From the sparse event table to the wide hourly table.

Nothing is summed: every metric of a group is the value of the newest event
that carries it. Versions are ordered by ``(updated_timestamp,
source_timestamp, source_symbol)`` with NULL lowest; a remaining tie goes to
the greater value. Each metric belongs to exactly one event kind, so merging
the kinds of a market-hour and picking the newest value per kind collapse into
a single aggregation with one shuffle, partially aggregated on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow import schemas
from perpflow.functions.columns import HOUR_MS, day_of
from perpflow.operators.latest import newest_per_key
from perpflow.sources.tables import Bounds

VERSION = ["updated_timestamp", "source_timestamp", "source_symbol"]


def _newest_value(metric: str) -> Column:
    """Value of ``metric`` on the newest row where it is non-NULL."""
    m = F.col(metric)
    versioned = F.struct(*[F.col(v) for v in VERSION], m.alias("value"))
    return F.max(F.when(m.isNotNull(), versioned))["value"].alias(metric)


def _bounded(events: DataFrame, bounds: Bounds) -> DataFrame:
    if bounds.lo is None and bounds.hi is None:
        return events
    return events.where(bounds.on("event_timestamp"))


def latest_event_values(events: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Per (exchange, market, event, event_timestamp): each metric's newest
    non-NULL value on its own (so a row may mix versions), the smallest base
    and quote, and the greatest write stamp."""
    return (
        _bounded(events, bounds)
        .groupBy("exchange", "market", "event", "event_timestamp")
        .agg(
            F.min("base").alias("base"),
            F.min("quot").alias("quot"),
            *[_newest_value(m) for m in schemas.METRIC_NAMES],
            F.max("updated_timestamp").alias("updated_timestamp"),
        )
        .select(
            "event", "event_timestamp", "exchange", "market", "base", "quot",
            *schemas.METRIC_NAMES, "updated_timestamp",
        )
    )


def hourly_market_aggregates(events: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """One wide row per (hour, exchange, market) present in the events: every
    metric is its newest non-NULL value over all event kinds, absent metrics
    NULL. No gap filling, no ordering, no stamp column."""
    return (
        _bounded(events, bounds)
        .groupBy(F.col("event_timestamp").alias("agg_timestamp"), "exchange", "market")
        .agg(
            F.min("base").alias("base"),
            F.min("quot").alias("quot"),
            *[_newest_value(m) for m in schemas.METRIC_NAMES],
        )
    )


def stamped(hourly: DataFrame, run_ms: int) -> DataFrame:
    """Hourly rows in table order with the run's stamp as version."""
    return hourly.select(
        *schemas.HOURLY.fieldNames()[:-1], F.lit(run_ms).cast("long").alias("updated_timestamp")
    )


def _hourly_newest_order() -> list[str]:
    cols = schemas.HOURLY.fieldNames()
    return ["updated_timestamp"] + [c for c in cols if c not in ("updated_timestamp", *schemas.HOURLY_KEY)]


def hourly_current(hourly: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Newest version of each (agg_timestamp, exchange, market) row of the
    versioned hourly table: greatest stamp, then greatest remaining columns
    in table order. A version's NULL metrics stay NULL."""
    scoped = hourly if bounds.lo is None and bounds.hi is None else hourly.where(bounds.on("agg_timestamp"))
    newest = newest_per_key(scoped, [(k, F.col(k)) for k in schemas.HOURLY_KEY], _hourly_newest_order())
    return newest.select(*schemas.HOURLY.fieldNames())


def hourly_point_in_time(hourly: DataFrame) -> DataFrame:
    """The hourly table as it was known at any moment: each version of a row
    with when it came (``known_from``) and when another took its place
    (``known_to``, NULL for the current one). A version that changes nothing
    but the stamp is part of the one before it."""
    values = [c for c in schemas.HOURLY.fieldNames() if c not in ("updated_timestamp", *schemas.HOURLY_KEY)]
    by_stamp = [(c, F.col(c)) for c in (*schemas.HOURLY_KEY, "updated_timestamp")]
    versions = newest_per_key(hourly, by_stamp, values).withColumn("_values", F.struct(*values))
    in_turn = Window.partitionBy(*schemas.HOURLY_KEY).orderBy("updated_timestamp")
    changed = versions.withColumn("_before", F.lag("_values").over(in_turn)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return changed.select(
        *schemas.HOURLY_KEY, *values, F.col("updated_timestamp").alias("known_from"),
        F.lead("updated_timestamp").over(in_turn).alias("known_to"))


def merge_hourly(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` rows into the versioned hourly ``target``.

    Every key of the source takes its source row whole; every other key
    keeps its current row. Both sides go through one aggregation keyed by
    the hourly key, with a leading priority field that lets a source row win
    over any stored version, so the merge costs a single shuffle and no join.
    """
    prioritised = target.select(F.lit(0).alias("_from_source"), *schemas.HOURLY.fieldNames()).unionByName(
        source.select(F.lit(1).alias("_from_source"), *schemas.HOURLY.fieldNames())
    )
    order = ["_from_source"] + _hourly_newest_order()
    newest = newest_per_key(prioritised, [(k, F.col(k)) for k in schemas.HOURLY_KEY], order)
    return newest.select(*schemas.HOURLY.fieldNames())


def without_superseded(events: DataFrame) -> DataFrame:
    """Event rows that can still decide an hourly value, each once.

    A row goes if a newer version of the same event has a value wherever this
    one has. So no reader sees a difference, whatever rows are appended later.
    Versions that are equal never replace each other."""
    event = ["event", *schemas.EVENT_TABLE.fieldNames()[1:6]]
    held = reduce(lambda a, b: a.bitwiseOR(b), (
        F.when(F.col(m).isNotNull(), F.lit(1 << i)).otherwise(0) for i, m in enumerate(schemas.METRIC_NAMES)))
    rows = events.withColumns({"_held": held, "_version": F.struct(*VERSION)})
    # Spread by event once; both windows and the removal of repeats keep to that.
    # The first leaves the newest version for each set of metrics, so that few
    # rows of an event are left to compare.
    newest = F.max("_version").over(Window.partitionBy(*event, "_held"))
    left = rows.repartition(*event).withColumn("_newest", newest).where(F.col("_version") == F.col("_newest"))
    others = F.collect_set(F.struct("_held", "_version")).over(Window.partitionBy(*event))
    superseded = F.exists("_others", lambda other: (other["_version"] > F.col("_version")) & (
        other["_held"].bitwiseAND(F.col("_held")) == F.col("_held")))
    return left.withColumn("_others", others).where(~superseded).select(*schemas.EVENT_TABLE.fieldNames()).distinct()


def return_correlations(hourly: DataFrame) -> DataFrame:
    """How closely the hourly returns of each two markets of an exchange move
    together: Pearson's correlation over the hours in which both have a return.

    A return needs a positive ``price_close`` in its hour and the one before.
    An hour meets with itself only, so its rows are as many as pairs of listed
    markets, and each task sums them up before they are shuffled."""
    hour_before = Window.partitionBy("exchange", "market").orderBy("agg_timestamp").rangeBetween(-HOUR_MS, -HOUR_MS)
    returns = (
        hourly.withColumn("before", F.max("price_close").over(hour_before))
        .where("price_close > 0 and before > 0")
        .select("exchange", "agg_timestamp", "market", (F.col("price_close") / F.col("before") - 1).alias("return"))
    )
    second = returns.withColumnsRenamed({"market": "market_b", "return": "return_b"})
    pairs = returns.withColumnsRenamed({"market": "market_a", "return": "return_a"}).join(second, ["exchange", "agg_timestamp"])
    spread = F.stddev_pop("return_a") * F.stddev_pop("return_b")
    return (
        pairs.where("market_a < market_b")
        .groupBy("exchange", "market_a", "market_b")
        .agg(F.count(F.lit(1)).alias("hours"), (F.covar_pop("return_a", "return_b") / F.nullif(spread, F.lit(0.0))).alias("correlation"))
        .where("hours >= 2")
    )


def symbol_collisions(events: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Market-hours whose events come from two or more source symbols, such
    as btcusdt and btcusdc on btc-usd. ``n_rows`` counts every row of the
    group, repeats and rows without a source symbol included."""
    return (
        _bounded(events, bounds)
        .groupBy("exchange", "market", "event_timestamp")
        .agg(
            F.array_sort(F.collect_set("source_symbol")).alias("symbols"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("n_symbols", F.size("symbols"))
        .where(F.col("n_symbols") >= 2)
        .select("exchange", "market", "event_timestamp", "symbols", "n_symbols", "n_rows")
    )


def _present(metric: str) -> Column:
    """The metric, NULL where it is NaN."""
    return F.when(~F.isnan(metric), F.col(metric))


def market_daily(hourly: DataFrame) -> DataFrame:
    """Each market's UTC days from the versioned hourly table: open, high, low
    and close, summed volumes, trades and funding rates, the last open
    interest, and the number of hours. Only current hourly rows count; each
    column skips NULL and NaN on its own."""
    price_open, price_close, oi = _present("price_open"), _present("price_close"), _present("oi_open")
    hour = F.col("agg_timestamp")

    def at(pick, value: Column) -> Column:
        return pick(value, F.when(value.isNotNull(), hour))

    return (
        hourly_current(hourly)
        .groupBy(day_of("agg_timestamp").cast("date").alias("day"), "exchange", "market")
        .agg(
            at(F.min_by, price_open).alias("open"),
            F.max(_present("price_high")).alias("high"),
            F.min(_present("price_low")).alias("low"),
            at(F.max_by, price_close).alias("close"),
            F.sum(_present("volume_base")).alias("volume_base"),
            F.sum(_present("volume_quot")).alias("volume_quot"),
            F.sum("trades_count").alias("trades_count"),
            F.sum(_present("funding_rate")).alias("funding_rate"),
            at(F.max_by, oi).alias("oi_last"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def exchange_spread(hourly: DataFrame) -> DataFrame:
    """Hours in which both exchanges have a current row for a market: the gap
    between their closes relative to Bybit's, the gap between their funding
    rates, and Binance's share of the base volume. A derived value is NULL if
    an input is NULL or its divisor is 0."""
    values = F.struct("price_close", "funding_rate", "volume_base")
    both = (
        hourly_current(hourly)
        .groupBy("agg_timestamp", "market")
        .agg(*[F.max(F.when(F.col("exchange") == e, values)).alias(e) for e in ("binance", "bybit")])
        .where("binance is not null and bybit is not null")
    )
    return both.selectExpr(
        "agg_timestamp", "market",
        "binance.price_close as binance_close", "bybit.price_close as bybit_close",
        "(binance.price_close - bybit.price_close) / nullif(bybit.price_close, 0) as close_gap",
        "binance.funding_rate - bybit.funding_rate as funding_gap",
        "binance.volume_base / nullif(binance.volume_base + bybit.volume_base, 0) as binance_volume_share",
    )
