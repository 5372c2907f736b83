"""Distributed reads from the exchanges' REST APIs.

Requests are grouped per market and each group runs as one pandas task on an
executor (``applyInPandas``): a market's requests are fetched newest first,
each retried up to ``max_attempts`` times. Every attempt becomes one page row,
shaped like the recorded ``api_responses``; callers store the pages before
normalising them, because Spark may re-run a task and fetching has side
effects.

The transport is injected: ``HttpTransport`` calls the public endpoints
(this needs network access), ``RecordedTransport`` replays attempts recorded
earlier, which is how the jobs are exercised offline. A transport is a
picklable callable ``(request, attempt) -> (body, error)``.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.functions.columns import HOUR_MS

# The functions of this module run in executors' Python workers. Pickling
# them by value ships their code with each task, so executors need only
# pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("page_rows", T.IntegerType()),
])


def page_rows(exchange: str, feed: str, body: str | None) -> int | None:
    """Number of items in a history page body, None if it is not readable."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if exchange == "bybit":
        doc = (doc.get("result") or {}).get("list") if isinstance(doc, dict) else None
    return len(doc) if isinstance(doc, list) else None


# Transports ---------------------------------------------------------------

# Public REST endpoints of the two exchanges' USD-margined perpetual futures.
BINANCE_API = "https://fapi.binance.com"
BYBIT_API = "https://api.bybit.com"


@dataclass(frozen=True)
class HttpTransport:
    """Calls the exchanges' public endpoints; needs network access."""

    timeout_s: float = 10.0

    def url(self, r: dict) -> str:
        ex, feed, sym = r["exchange"], r["feed"], r["symbol"]
        start, end = r.get("start_ms"), r.get("end_ms")
        if ex == "binance":
            if feed == "kline":
                hours = (end - start) // HOUR_MS + 1
                q = {"symbol": sym, "interval": "1h", "startTime": start, "endTime": end, "limit": min(1000, hours)}
                return f"{BINANCE_API}/fapi/v1/klines?{urllib.parse.urlencode(q)}"
            if feed == "funding":
                q = {"symbol": sym, "startTime": start, "endTime": end, "limit": 1000}
                return f"{BINANCE_API}/fapi/v1/fundingRate?{urllib.parse.urlencode(q)}"
            if feed == "oi":
                return f"{BINANCE_API}/fapi/v1/openInterest?{urllib.parse.urlencode({'symbol': sym})}"
            if feed == "ratio":
                q = {"symbol": sym, "period": "1h", "limit": 1}
                return f"{BINANCE_API}/futures/data/globalLongShortAccountRatio?{urllib.parse.urlencode(q)}"
        if ex == "bybit":
            if feed == "kline":
                q = {"category": "linear", "symbol": sym, "interval": "60", "start": start, "end": end, "limit": 200}
                return f"{BYBIT_API}/v5/market/kline?{urllib.parse.urlencode(q)}"
            if feed == "funding":
                q = {"category": "linear", "symbol": sym, "startTime": start, "endTime": end, "limit": 200}
                return f"{BYBIT_API}/v5/market/funding/history?{urllib.parse.urlencode(q)}"
            if feed == "oi":
                q = {"category": "linear", "symbol": sym, "intervalTime": "1h", "limit": 1}
                return f"{BYBIT_API}/v5/market/open-interest?{urllib.parse.urlencode(q)}"
            if feed == "ratio":
                q = {"category": "linear", "symbol": sym, "period": "1h", "limit": 1}
                return f"{BYBIT_API}/v5/market/account-ratio?{urllib.parse.urlencode(q)}"
        raise ValueError(f"no endpoint for {ex} {feed}")

    def __call__(self, request: dict, attempt: int) -> tuple[str | None, str | None]:
        try:
            with urllib.request.urlopen(self.url(request), timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8")
            # Bybit reports errors, such as too many requests, in a normal body.
            failed = request["exchange"] == "bybit" and json.loads(body).get("retCode")
            return (None, f"retCode {failed}") if failed else (body, None)
        except Exception as e:  # an error page, a timeout or a refused call
            return None, str(e)


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the attempt recorded under the same attempt number; a request
    has its recorded attempts in a ``recorded`` list of (attempt, body,
    error)."""

    def __call__(self, request: dict, attempt: int) -> tuple[str | None, str | None]:
        recorded = request.get("recorded")
        for a in [] if recorded is None else recorded:
            if a["attempt"] == attempt:
                return a["body"], a["error"]
        return None, "no recorded response"


# Fetch jobs ---------------------------------------------------------------

def _pacer(requests_per_second: float | None):
    interval = 0.0 if not requests_per_second else 1.0 / requests_per_second
    last = [0.0]

    def wait() -> None:
        if interval:
            delay = last[0] + interval - time.monotonic()
            if delay > 0:
                time.sleep(delay)
            last[0] = time.monotonic()

    return wait


def _fetch_market(requests: pd.DataFrame, transport, max_attempts: int, wait: Callable[[], None]) -> pd.DataFrame:
    out = []
    for r in requests.sort_values("start_ms", ascending=False).to_dict("records"):
        recorded = r.get("recorded")
        attempts = max([max_attempts, *(a["attempt"] for a in ([] if recorded is None else recorded))])
        for attempt in range(1, attempts + 1):
            wait()
            body, error = transport(r, attempt)
            rows = page_rows(r["exchange"], r["feed"], body) if error is None else None
            out.append({
                "fetch_id": r["fetch_id"], "attempt": attempt, "exchange": r["exchange"], "feed": r["feed"],
                "symbol": r["symbol"], "start_ms": r["start_ms"], "end_ms": r["end_ms"],
                "received_ms": int(time.time() * 1000), "body": body, "error": error, "page_rows": rows,
            })
            if error is None and body is not None:
                break
    return pd.DataFrame(out, columns=PAGE_SCHEMA.fieldNames())


def fetch_pages(requests: DataFrame, transport, max_attempts: int = 3, requests_per_second: float | None = 7.0,
                parallel_tasks: int = 1) -> DataFrame:
    """Fetch every request of ``requests`` (exchange, feed, symbol, start_ms,
    end_ms; optionally ``fetch_id``, else derived from these; and for recorded
    replays ``recorded``). A backfill plan can be passed as it is: each of its
    requests fits one page, and a short or empty page ends that request only.

    A failed attempt is repeated up to ``max_attempts`` times, a replay as
    often as it was recorded. Under a limit of ``requests_per_second``, the
    markets are dealt to ``parallel_tasks`` tasks, each of which keeps to its
    even share of the limit."""
    wait = _pacer(requests_per_second / parallel_tasks if requests_per_second else None)
    market = ["exchange", "feed", "symbol"]
    if "fetch_id" not in requests.columns:
        requests = requests.withColumn("fetch_id", F.xxhash64(*market, "start_ms", "end_ms"))

    def fetch(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fetch_market(pdf, transport, max_attempts, wait)

    if requests_per_second:
        requests = requests.repartition(parallel_tasks, *market)
    pages = requests.groupBy(*market).applyInPandas(fetch, PAGE_SCHEMA)
    page_id = F.xxhash64("fetch_id", "feed", "attempt")
    return pages.withColumn("page_id", page_id).select("page_id", *PAGE_SCHEMA.fieldNames())


def _one_page_per_attempt(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One recorded page per request and attempt number (the lowest page id);
    copies are reduced before the shuffle."""
    return (
        pages.groupBy(*keys, "attempt")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
             F.min_by(F.struct("body", "error"), "page_id").alias("_page"))
        .select(*keys, "start_ms", "end_ms", F.struct("attempt", "_page.body", "_page.error").alias("_attempt"))
    )


def recorded_requests(responses: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Requests recorded in ``responses`` for ``feeds``, each with its
    recorded attempts (one per attempt number), as
    input for ``fetch_pages`` with a ``RecordedTransport``; each ingest run
    is one backfill range."""
    keys = ["fetch_id", "range_id", "exchange", "feed", "symbol"]
    pages = responses.where(F.col("feed").isin(*feeds)).withColumnRenamed("run_id", "range_id")
    return (
        _one_page_per_attempt(pages, keys)
        .groupBy(*keys)
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
             F.sort_array(F.collect_list("_attempt")).alias("recorded"))
    )


def fetch_snapshots(markets: DataFrame, transport, max_attempts: int = 3,
                    requests_per_second: float | None = 7.0, parallel_tasks: int = 1) -> DataFrame:
    """Current open interest and latest long/short ratio per market.

    ``markets`` holds exchange, symbol and fetch_id, and for a recorded
    replay ``recorded_oi`` and ``recorded_ratio``. Each market gives one 'oi'
    and one 'ratio' request with the market's fetch id; the endpoints ignore
    any time range, so none is sent.
    """
    both = markets.withColumn("feed", F.explode(F.array(F.lit("oi"), F.lit("ratio"))))
    if "recorded_oi" in markets.columns:
        both = both.withColumn(
            "recorded", F.when(F.col("feed") == "oi", F.col("recorded_oi")).otherwise(F.col("recorded_ratio"))
        ).drop("recorded_oi", "recorded_ratio")
    both = both.withColumn("start_ms", F.lit(None).cast("long")).withColumn("end_ms", F.lit(None).cast("long"))
    return fetch_pages(both, transport, max_attempts, requests_per_second, parallel_tasks)


def recorded_snapshot_markets(responses: DataFrame) -> DataFrame:
    """The open-interest requests recorded in ``responses``, one row per
    fetch id with the recorded attempts (one per attempt number) of its 'oi' and 'ratio' calls."""
    keys = ["fetch_id", "exchange", "symbol", "feed"]
    attempts = _one_page_per_attempt(responses.where(F.col("feed").isin("oi", "ratio")), keys)
    return (
        attempts.groupBy("fetch_id", "exchange", "symbol")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("feed") == "oi", F.col("_attempt")))).alias("recorded_oi"),
            F.sort_array(F.collect_list(F.when(F.col("feed") == "ratio", F.col("_attempt")))).alias("recorded_ratio"),
        )
    )
