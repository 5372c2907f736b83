"""Recorded REST response pages -> raw feed rows.

Every ingest keeps the page's symbol in its original case, splits it into
base (all but the last four characters) and quote (the last four), keeps the
measures as the exchange sent them, and stamps rows with the ingest time.

A page that cannot be turned into rows is quarantined with a reason, checked
in this order: ``short_symbol`` (symbol under four characters), ``bad_body``
(no body, or not JSON of the feed's shape), ``missing_oi`` (an open-interest
page without a value). A Bybit item whose time text is not a strict integer
is quarantined alone as ``bad_time`` and the rest of its page is kept.
Failed fetches (error set) and ratio pages are never quarantined.

Parsing is ``from_json`` with a fixed schema per feed; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow import feeds, schemas
from perpflow.feeds import Feed
from perpflow.functions.columns import (
    STRICT_JSON,
    hour_floor,
    is_one_json_value,
    is_strict_long,
    strict_long,
    symbol_base,
    symbol_quot,
)

CORRUPT = "_corrupt"
_JSON_OPTS = {**STRICT_JSON, "columnNameOfCorruptRecord": CORRUPT}

# JSON shapes of the recorded bodies.
BINANCE_KLINE_BODY = "array<array<string>>"
BINANCE_FUNDING_BODY = "array<struct<symbol:string,fundingTime:bigint,fundingRate:string,markPrice:string>>"
BINANCE_OI_BODY = f"struct<symbol:string,openInterest:string,time:bigint,{CORRUPT}:string>"
BINANCE_RATIO_BODY = (
    "array<struct<symbol:string,longShortRatio:string,longAccount:string,shortAccount:string,timestamp:bigint>>"
)
BYBIT_KLINE_BODY = f"struct<result:struct<list:array<array<string>>>,{CORRUPT}:string>"
BYBIT_FUNDING_BODY = (
    f"struct<result:struct<list:array<struct<symbol:string,fundingRate:string,fundingRateTimestamp:string>>>,"
    f"{CORRUPT}:string>"
)
BYBIT_OI_BODY = f"struct<result:struct<list:array<struct<openInterest:string,timestamp:string>>>,{CORRUPT}:string>"
BYBIT_RATIO_BODY = (
    f"struct<result:struct<list:array<struct<symbol:string,buyRatio:string,sellRatio:string,timestamp:string>>>,"
    f"{CORRUPT}:string>"
)
BINANCE_INSTRUMENTS_BODY = f"struct<symbols:array<struct<symbol:string>>,{CORRUPT}:string>"
BYBIT_INSTRUMENTS_BODY = f"struct<result:struct<list:array<struct<symbol:string>>>,{CORRUPT}:string>"


def successful_pages(responses: DataFrame, exchange: str, feed: str) -> DataFrame:
    """Pages of one exchange and feed whose fetch did not fail."""
    return responses.where(
        (F.col("exchange") == exchange) & (F.col("feed") == feed) & F.col("error").isNull()
    )


def _array(schema: str) -> Column:
    """The page's body as a JSON array, NULL when it is no such array."""
    return F.when(is_one_json_value(F.col("body")), F.from_json("body", schema, STRICT_JSON))


def _object(body: Column, schema: str) -> Column:
    """Decoded JSON object, NULL when the text is not such an object."""
    parsed = F.from_json(body, schema, _JSON_OPTS)
    return F.when(parsed.isNotNull() & parsed[CORRUPT].isNull() & is_one_json_value(body), parsed)


def _short_symbol() -> Column:
    return F.coalesce(F.length("symbol") < 4, F.lit(True))


def _with_reason(pages: DataFrame, shape_ok: Column, oi_ok: Column | None = None) -> Column:
    reason = F.when(_short_symbol(), F.lit("short_symbol")).when(~F.coalesce(shape_ok, F.lit(False)), "bad_body")
    if oi_ok is not None:
        reason = reason.when(~F.coalesce(oi_ok, F.lit(False)), "missing_oi")
    return reason


def _page_columns(pages: DataFrame) -> list[str]:
    names = ("page_id", "fetch_id", "attempt", "exchange", "feed", "symbol", "item_index", "skip")
    return [name for name in names if name in pages.columns]


def page_items(exchange: str) -> Column:
    """The JSON text of each item in the body of a history page, NULL when the
    body has no list of items."""
    if exchange == "binance":
        return _array("array<string>")
    return _object(F.col("body"), f"struct<result:struct<list:array<string>>,{CORRUPT}:string>")["result"]["list"]


def page_body(exchange: str, items: Column) -> Column:
    """The body of a history page with these items, given as JSON text."""
    text = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    return text if exchange == "binance" else F.concat(F.lit('{"result":{"list":'), text, F.lit("}}"))


def single_item_pages(pages: DataFrame, exchange: str) -> DataFrame:
    """Every item of a history page as a page of its own, so that a bad item
    does not cost its neighbours; ``item_index`` is its place. A page without
    a list of items stays as it is."""
    whole = F.array(F.struct(F.lit(None).cast("int").alias("item_index"), F.col("body").alias("body")))
    alone = F.transform(
        page_items(exchange),
        lambda item, i: F.struct(
            i.alias("item_index"), page_body(exchange, F.array(F.coalesce(item, F.lit("null")))).alias("body")
        ),
    )
    rest = [c for c in pages.columns if c != "body"]
    return pages.select(*rest, F.explode(F.coalesce(alone, whole)).alias("_part")).select(*rest, "_part.*")


def binance_kline_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "binance", "kline")
    body = _array(BINANCE_KLINE_BODY)

    def valid(k: Column) -> Column:
        return (F.size(k) >= 11) & is_strict_long(F.get(k, 0)) & is_strict_long(F.get(k, 6)) & is_strict_long(
            F.get(k, 8)
        )

    def item(k: Column) -> Column:
        open_time = F.get(k, 0).cast("long")
        return F.struct(
            hour_floor(open_time).alias("kline_timestamp"),
            open_time.alias("open_time"),
            F.get(k, 6).cast("long").alias("close_time"),
            F.get(k, 1).alias("open"),
            F.get(k, 2).alias("high"),
            F.get(k, 3).alias("low"),
            F.get(k, 4).alias("close"),
            F.get(k, 5).alias("volume"),
            F.get(k, 8).cast("long").alias("trade_num"),
            F.get(k, 7).alias("quot_asset_volume"),
            F.get(k, 9).alias("taker_buy_base_asset_volume"),
            F.get(k, 10).alias("taker_buy_quot_asset_volume"),
            F.lit(False).alias("_bad_time"),
        )

    parsed = pages.select(*_page_columns(pages), body.alias("_body"))
    shape_ok = F.col("_body").isNotNull() & F.forall("_body", valid)
    return parsed.select(
        *_page_columns(pages), _with_reason(parsed, shape_ok).alias("reason"), F.transform("_body", item).alias("items")
    )


def binance_funding_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "binance", "funding")
    parsed = pages.select(*_page_columns(pages), _array(BINANCE_FUNDING_BODY).alias("_body"))
    shape_ok = F.col("_body").isNotNull() & F.forall("_body", lambda r: r.isNotNull() & r["fundingTime"].isNotNull())

    def item(r: Column) -> Column:
        return F.struct(
            hour_floor(r["fundingTime"]).alias("funding_timestamp"),
            r["fundingRate"].alias("rate"),
            r["markPrice"].alias("mark_price"),
            F.lit(False).alias("_bad_time"),
        )

    return parsed.select(
        *_page_columns(pages), _with_reason(parsed, shape_ok).alias("reason"), F.transform("_body", item).alias("items")
    )


def _first_ratio(responses: DataFrame, exchange: str, schema: str, fields: dict[str, str]) -> DataFrame:
    """First ratio item of each successful ratio page, keyed by (fetch_id,
    attempt); when a request has several such pages the lowest page id wins."""
    pages = successful_pages(responses, exchange, "ratio").where(F.col("body").isNotNull())
    if exchange == "binance":
        first = F.get(_array(schema), 0)
    else:
        first = F.get(_object(F.col("body"), schema)["result"]["list"], 0)
    ratio = F.struct(*[first[src].alias(dst) for dst, src in fields.items()])
    return (
        pages.select("fetch_id", "attempt", "page_id", ratio.alias("_ratio"))
        .groupBy("fetch_id", "attempt")
        .agg(F.min_by("_ratio", "page_id").alias("_ratio"))
    )


def binance_oi_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "binance", "oi")
    parsed = pages.select(*_page_columns(pages), _object(F.col("body"), BINANCE_OI_BODY).alias("_body"))
    ratios = _first_ratio(
        responses, "binance", BINANCE_RATIO_BODY,
        {"long_short_ratio": "longShortRatio", "long_account": "longAccount", "short_account": "shortAccount"},
    )
    joined = parsed.join(ratios, ["fetch_id", "attempt"], "left")
    has_oi = F.col("_body")["openInterest"].isNotNull()
    shape_ok = F.col("_body").isNotNull() & (~has_oi | F.col("_body")["time"].isNotNull())

    def ratio(name: str) -> Column:
        return F.coalesce(F.col("_ratio")[name], F.lit(""))

    item = F.struct(
        F.col("_body")["time"].alias("oi_timestamp"),
        F.col("_body")["openInterest"].alias("open_interest"),
        ratio("long_short_ratio").alias("long_short_ratio"),
        ratio("long_account").alias("long_account"),
        ratio("short_account").alias("short_account"),
        F.lit(False).alias("_bad_time"),
    )
    return joined.select(
        *_page_columns(pages),
        _with_reason(joined, shape_ok, has_oi).alias("reason"),
        F.array(item).alias("items"),
    )


def bybit_kline_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "bybit", "kline")
    parsed = pages.select(
        *_page_columns(pages), _object(F.col("body"), BYBIT_KLINE_BODY)["result"]["list"].alias("_body")
    )
    shape_ok = F.col("_body").isNotNull() & F.forall("_body", lambda k: F.size(k) >= 7)

    def item(k: Column) -> Column:
        start = F.get(k, 0)
        return F.struct(
            hour_floor(strict_long(start)).alias("kline_timestamp"),
            start.alias("start_time"),
            F.get(k, 1).alias("open"),
            F.get(k, 2).alias("high"),
            F.get(k, 3).alias("low"),
            F.get(k, 4).alias("close"),
            F.get(k, 5).alias("volume"),
            F.get(k, 6).alias("turnover"),
            (~is_strict_long(start)).alias("_bad_time"),
        )

    return parsed.select(
        *_page_columns(pages), _with_reason(parsed, shape_ok).alias("reason"), F.transform("_body", item).alias("items")
    )


def bybit_funding_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "bybit", "funding")
    parsed = pages.select(
        *_page_columns(pages), _object(F.col("body"), BYBIT_FUNDING_BODY)["result"]["list"].alias("_body")
    )
    shape_ok = F.col("_body").isNotNull() & F.forall("_body", lambda r: r.isNotNull())

    def item(r: Column) -> Column:
        t = r["fundingRateTimestamp"]
        return F.struct(
            hour_floor(strict_long(t)).alias("funding_timestamp"),
            r["fundingRate"].alias("rate"),
            (~is_strict_long(t)).alias("_bad_time"),
        )

    return parsed.select(
        *_page_columns(pages), _with_reason(parsed, shape_ok).alias("reason"), F.transform("_body", item).alias("items")
    )


def bybit_oi_pages(responses: DataFrame) -> DataFrame:
    pages = successful_pages(responses, "bybit", "oi")
    parsed = pages.select(
        *_page_columns(pages), _object(F.col("body"), BYBIT_OI_BODY)["result"]["list"].alias("_body")
    )
    ratios = _first_ratio(responses, "bybit", BYBIT_RATIO_BODY, {"buy_ratio": "buyRatio", "sell_ratio": "sellRatio"})
    joined = parsed.join(ratios, ["fetch_id", "attempt"], "left")
    first = F.get(F.col("_body"), 0)
    has_oi = first.isNotNull() & first["openInterest"].isNotNull()
    t = first["timestamp"]
    item = F.struct(
        hour_floor(strict_long(t)).alias("oi_timestamp"),
        first["openInterest"].alias("open_interest"),
        F.coalesce(F.col("_ratio")["buy_ratio"], F.lit("")).alias("buy_ratio"),
        F.coalesce(F.col("_ratio")["sell_ratio"], F.lit("")).alias("sell_ratio"),
        (~is_strict_long(t)).alias("_bad_time"),
    )
    return joined.select(
        *_page_columns(pages),
        _with_reason(joined, F.col("_body").isNotNull(), has_oi).alias("reason"),
        F.array(item).alias("items"),
    )


PAGE_PARSERS = {
    feeds.BINANCE_KLINE.name: binance_kline_pages,
    feeds.BINANCE_FUNDING.name: binance_funding_pages,
    feeds.BINANCE_OI.name: binance_oi_pages,
    feeds.BYBIT_KLINE.name: bybit_kline_pages,
    feeds.BYBIT_FUNDING.name: bybit_funding_pages,
    feeds.BYBIT_OI.name: bybit_oi_pages,
}


def parse_pages(responses: DataFrame, feed: Feed) -> DataFrame:
    """Pages of ``feed`` with their quarantine reason and decoded items."""
    return PAGE_PARSERS[feed.name](responses)


def raw_rows(parsed: DataFrame, feed: Feed, run_ms: int, keep: Sequence[str] = ()) -> DataFrame:
    """Raw-table rows of every usable page and item, stamped ``run_ms``, after
    the page columns named in ``keep``."""
    items = parsed.where(F.col("reason").isNull()).select("symbol", *keep, F.explode("items").alias("_item"))
    good = items.where(~F.col("_item._bad_time")).select("symbol", *keep, "_item.*")
    cells = {
        "symbol": F.col("symbol"),
        "base": symbol_base("symbol"),
        "quot": symbol_quot("symbol"),
        "updated_timestamp": F.lit(run_ms).cast("long"),
    }
    return good.select(
        *keep,
        *[(cells[f.name] if f.name in cells else F.col(f.name)).cast(f.dataType).alias(f.name) for f in feed.schema.fields]
    )


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of one feed: page-level reasons and bad-time items."""
    known = F.col("item_index") if "item_index" in parsed.columns else F.lit(None)
    page_level = parsed.where(F.col("reason").isNotNull()).select(
        "page_id", known.cast("int").alias("item_index"), "exchange", "feed", "symbol", "reason"
    )
    item_level = (
        parsed.where(F.col("reason").isNull())
        .select("page_id", "exchange", "feed", "symbol", known.alias("_known"), F.posexplode("items").alias("_place", "_item"))
        .where(F.col("_item._bad_time"))
        .select("page_id", F.coalesce("_known", "_place").cast("int").alias("item_index"), "exchange", "feed", "symbol",
                F.lit("bad_time").alias("reason"))
    )
    return page_level.unionByName(item_level).select(*schemas.INGEST_REJECTS.fieldNames())


# Instrument listings ------------------------------------------------------

def binance_instruments(responses: DataFrame) -> DataFrame:
    """Every listed Binance symbol except those containing '_' (dated
    contracts); no filter on status, contract type, quote or length."""
    pages = successful_pages(responses, "binance", "instruments").where(F.col("body").isNotNull())
    listed = pages.select(F.explode(_object(F.col("body"), BINANCE_INSTRUMENTS_BODY)["symbols"]).alias("s"))
    return (
        listed.select(F.col("s.symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull() & ~F.col("symbol").contains("_"))
        .distinct()
    )


def bybit_instruments(responses: DataFrame) -> DataFrame:
    """Bybit linear symbols per ingest feed: without '_' or '-' (dated
    contracts) and, for open interest, without a 'PERP' suffix."""
    pages = successful_pages(responses, "bybit", "instruments").where(F.col("body").isNotNull())
    listed = pages.select(F.explode(_object(F.col("body"), BYBIT_INSTRUMENTS_BODY)["result"]["list"]).alias("s"))
    universe = (
        listed.select(F.col("s.symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull() & ~F.col("symbol").rlike("[_-]"))
        .distinct()
    )
    per_feed = universe.select(F.explode(F.array(*[F.lit(f) for f in ("kline", "funding", "oi")])).alias("feed"), "symbol")
    return per_feed.where((F.col("feed") != "oi") | ~F.col("symbol").endswith("PERP")).select("feed", "symbol")


INGEST_FEEDS = ("kline", "funding", "oi")


def market_universe(configured: DataFrame, responses: DataFrame) -> DataFrame:
    """Markets each ingest job fetches per exchange and feed: the configured
    symbols when the list for that exchange and feed is non-empty, else the
    discovered ones. A configured list replaces discovery entirely."""
    discovered = binance_instruments(responses).select(
        F.lit("binance").alias("exchange"),
        F.explode(F.array(*[F.lit(f) for f in INGEST_FEEDS])).alias("feed"),
        "symbol",
    ).unionByName(bybit_instruments(responses).select(F.lit("bybit").alias("exchange"), "feed", "symbol"))
    conf = configured.where(F.col("symbol").isNotNull()).select("exchange", "feed", "symbol").distinct()
    have_conf = conf.select("exchange", "feed").distinct()
    chosen_conf = conf.withColumn("origin", F.lit("configured"))
    chosen_disc = discovered.join(have_conf, ["exchange", "feed"], "left_anti").withColumn("origin", F.lit("discovered"))
    return chosen_conf.unionByName(chosen_disc).where(
        F.col("exchange").isin("binance", "bybit") & F.col("feed").isin(*INGEST_FEEDS)
    )
