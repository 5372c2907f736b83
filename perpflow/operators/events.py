"""Exchange-neutral events from the newest raw records.

Each feed yields one or more event kinds. An event is all or nothing: it is
emitted only when every source field it needs parses as a strict number, and a
failure drops that event alone, never the record's other kinds. A dropped
event becomes a reject naming the first field, in the order listed below,
that failed and its raw text.

All kinds of one feed come out of a single pass: every record becomes an
array of per-kind outcomes that is exploded, so a candle is scanned once for
its price, volume and trades events and its rejects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow import feeds, schemas
from perpflow.feeds import Feed
from perpflow.functions.columns import hour_floor, is_strict_number, market_of, strict_double

Parse = Callable[[str], Column]


@dataclass(frozen=True)
class Extraction:
    """One event kind taken from one feed."""

    feed: Feed
    event: str  # 'price', 'volume', 'trades', 'funding_rate' or 'oi'
    fields: tuple[str, ...]  # source columns that must parse, in check order
    metrics: Callable[[Parse], dict[str, Column]]  # metric -> expression
    floor_time: bool = False  # event hour is the source time floored

    @property
    def name(self) -> str:
        return f"{self.feed.exchange}_{self.event}"


def _price(p: Parse) -> dict[str, Column]:
    return {
        "price_open": p("open"),
        "price_close": p("close"),
        "price_high": p("high"),
        "price_low": p("low"),
    }


def _binance_volume(p: Parse) -> dict[str, Column]:
    base, quot = p("volume"), p("quot_asset_volume")
    base_buy, quot_buy = p("taker_buy_base_asset_volume"), p("taker_buy_quot_asset_volume")
    return {
        "volume_base": base,
        "volume_quot": quot,
        "volume_base_buy_taker": base_buy,
        "volume_quot_buy_taker": quot_buy,
        # Taker sell volume is derived, not reported; it is not clamped at 0.
        "volume_base_sell_taker": base - base_buy,
        "volume_quot_sell_taker": quot - quot_buy,
    }


def _bybit_volume(p: Parse) -> dict[str, Column]:
    return {"volume_base": p("volume"), "volume_quot": p("turnover")}


BINANCE_PRICE = Extraction(feeds.BINANCE_KLINE, "price", ("open", "high", "low", "close"), _price)
BINANCE_VOLUME = Extraction(
    feeds.BINANCE_KLINE,
    "volume",
    ("volume", "quot_asset_volume", "taker_buy_base_asset_volume", "taker_buy_quot_asset_volume"),
    _binance_volume,
)
BINANCE_TRADES = Extraction(feeds.BINANCE_KLINE, "trades", (), lambda p: {"trades_count": F.col("trade_num")})
BINANCE_FUNDING = Extraction(
    feeds.BINANCE_FUNDING,
    "funding_rate",
    ("rate", "mark_price"),
    lambda p: {"funding_rate": p("rate"), "funding_price": p("mark_price")},
)
BINANCE_OI = Extraction(
    feeds.BINANCE_OI, "oi", ("open_interest",), lambda p: {"oi_open": p("open_interest")}, floor_time=True
)
BYBIT_PRICE = Extraction(feeds.BYBIT_KLINE, "price", ("open", "high", "low", "close"), _price)
BYBIT_VOLUME = Extraction(feeds.BYBIT_KLINE, "volume", ("volume", "turnover"), _bybit_volume)
BYBIT_FUNDING = Extraction(feeds.BYBIT_FUNDING, "funding_rate", ("rate",), lambda p: {"funding_rate": p("rate")})
BYBIT_OI = Extraction(
    feeds.BYBIT_OI, "oi", ("open_interest",), lambda p: {"oi_open": p("open_interest")}, floor_time=True
)

EXTRACTIONS = [
    BINANCE_PRICE, BINANCE_VOLUME, BINANCE_TRADES, BINANCE_FUNDING, BINANCE_OI,
    BYBIT_PRICE, BYBIT_VOLUME, BYBIT_FUNDING, BYBIT_OI,
]


def extractions_of(feed: Feed) -> list[Extraction]:
    return [x for x in EXTRACTIONS if x.feed == feed]


def is_readable(feed: Feed) -> Column:
    """Whether no event of a raw record of ``feed`` would be rejected."""
    fields = sorted({f for x in extractions_of(feed) for f in x.fields})
    return reduce(lambda a, b: a & b, map(is_strict_number, fields))


OUTCOME_COLUMNS = (
    ["event", "event_timestamp", "exchange", "market", "base", "quot"]
    + schemas.METRIC_NAMES
    + ["processed_timestamp", "source_timestamp", "source_symbol", "reject_field", "reject_value"]
)


def _parsed(field: str) -> Column:
    """The strictly parsed value of a source field, computed once per record
    by ``event_outcomes`` before the kinds are built."""
    return F.col(f"_parsed_{field}")


def _outcome(x: Extraction, run_ms: int) -> Column:
    """Struct describing what kind ``x`` makes of the current record: an
    event when every field parses, else a reject with the first bad field."""
    metrics = x.metrics(_parsed)
    ok = F.lit(True)
    for f in x.fields:
        ok = ok & _parsed(f).isNotNull()
    if x.fields:
        first_bad = F.coalesce(
            *[F.when(_parsed(f).isNull(), F.struct(F.lit(f).alias("f"), F.col(f).alias("v"))) for f in x.fields]
        )
    else:
        first_bad = F.lit(None).cast("struct<f:string,v:string>")
    t = F.col(x.feed.time_column)
    cells = {
        "event": F.lit(x.event),
        "event_timestamp": hour_floor(t) if x.floor_time else t,
        "exchange": F.lit(x.feed.exchange),
        "market": market_of(F.col("base")),
        "base": F.col("base"),
        "quot": F.lit("usd"),
    }
    for name, dtype in schemas.METRICS:
        value = metrics.get(name)
        cells[name] = F.when(ok, value).cast(dtype) if value is not None else F.lit(None).cast(dtype)
    cells.update(
        {
            "processed_timestamp": F.lit(run_ms).cast("long"),
            "source_timestamp": t,
            "source_symbol": F.col("symbol"),
            "reject_field": F.when(~ok, first_bad["f"]),
            "reject_value": F.when(~ok, first_bad["v"]),
        }
    )
    return F.struct(*[cells[c].alias(c) for c in OUTCOME_COLUMNS])


def event_outcomes(latest: DataFrame, extractions: Sequence[Extraction], run_ms: int) -> DataFrame:
    """Explode newest records into one outcome row per record and kind.

    ``latest`` must hold the newest revisions of one feed, already lower-cased.
    A row with ``reject_field`` NULL is an event; otherwise it is a reject.
    Each source field is parsed once, in a projection ahead of the explode.
    """
    fields = sorted({f for x in extractions for f in x.fields})
    parsed = latest.select("*", *[strict_double(f).alias(f"_parsed_{f}") for f in fields])
    arr = F.array(*[_outcome(x, run_ms) for x in extractions])
    return parsed.select(F.inline(arr))


def outcome_events(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_field").isNull()).drop("reject_field", "reject_value")


def outcome_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_field").isNotNull()).select(
        "exchange",
        "event",
        "source_symbol",
        "source_timestamp",
        F.col("reject_field").alias("field"),
        F.col("reject_value").alias("raw_value"),
    )


def kind_columns(event: str) -> list[str]:
    """Columns of a single-kind event listing: header, the kind's metrics,
    source and processing stamp."""
    return (
        ["event_timestamp", "exchange", "market", "base", "quot"]
        + [n for n, _ in schemas.KIND_METRICS[event]]
        + ["source_symbol", "source_timestamp", "processed_timestamp"]
    )


def extract(latest: DataFrame, x: Extraction, run_ms: int) -> DataFrame:
    """The events of one kind, in the single-kind listing layout."""
    return outcome_events(event_outcomes(latest, [x], run_ms)).select(*kind_columns(x.event))


def flat_events(events: DataFrame, stamp: Column | int) -> DataFrame:
    """Event outcomes in the 29-column event-table layout, stamped with the
    write time ``stamp``; the processing stamp is not kept."""
    stamp_col = stamp if isinstance(stamp, Column) else F.lit(stamp)
    return events.select(
        "event", "event_timestamp", "exchange", "market", "base", "quot",
        *schemas.METRIC_NAMES,
        stamp_col.cast("long").alias("updated_timestamp"),
        "source_timestamp", "source_symbol",
    )


KLINE_METRICS = [n for n, _ in schemas.KIND_METRICS["price"] + schemas.KIND_METRICS["volume"]] + ["trades_count"]
