"""Distributed fetches with a replaying transport. Response bodies are made up
for the tests."""

import json

from conftest import H, HOUR

from perpflow.sources import fetch


def _requests(spark, rows):
    schema = ("fetch_id long, range_id long, exchange string, feed string, symbol string, start_ms long, "
              "end_ms long, recorded array<struct<attempt:int,body:string,error:string>>")
    return spark.createDataFrame(rows, schema)


def test_a_short_page_ends_only_its_own_request(spark):
    full = json.dumps({"result": {"list": [["1"] * 7] * 200}})
    short = json.dumps({"result": {"list": [["1"] * 7] * 3}})
    rows = [
        (1, 7, "bybit", "kline", "X", H + 400 * HOUR, H + 599 * HOUR, [(1, None, "HTTP 500"), (2, full, None)]),
        (2, 7, "bybit", "kline", "X", H + 200 * HOUR, H + 399 * HOUR, [(1, short, None)]),
        (3, 7, "bybit", "kline", "X", H, H + 199 * HOUR, [(1, full, None)]),
        (4, 8, "bybit", "kline", "X", H, H + 199 * HOUR, [(1, None, "e1"), (2, None, "e2"), (3, None, "e3"),
                                                           (4, full, None)]),
    ]
    pages = fetch.fetch_pages(_requests(spark, rows), fetch.RecordedTransport(), requests_per_second=None)
    got = sorted((r.fetch_id, r.attempt, r.error, r.page_rows) for r in pages.collect())
    assert got == [(1, 1, "HTTP 500", None), (1, 2, None, 200), (2, 1, None, 3), (3, 1, None, 200),
                   (4, 1, "e1", None), (4, 2, "e2", None), (4, 3, "e3", None), (4, 4, None, 200)]
    assert pages.select("page_id").distinct().count() == 8


def test_snapshots_fetch_oi_and_ratio_per_market(spark):
    markets = spark.createDataFrame(
        [(5, "binance", "BTCUSDT", [(1, '{"openInterest":"1"}', None)], [(1, None, "-4108")])],
        "fetch_id long, exchange string, symbol string, recorded_oi array<struct<attempt:int,body:string,"
        "error:string>>, recorded_ratio array<struct<attempt:int,body:string,error:string>>",
    )
    pages = fetch.fetch_snapshots(markets, fetch.RecordedTransport(), max_attempts=1, requests_per_second=None)
    assert sorted((r.feed, r.fetch_id, r.error) for r in pages.collect()) == [("oi", 5, None), ("ratio", 5, "-4108")]


def test_recorded_requests_keep_one_page_per_attempt_number(spark):
    # Made-up recorded responses: request 9 has two pages for attempt 1
    # (the lower page id counts) and four attempts; request 10
    # was recorded only at its second attempt.
    cols = ("page_id long, fetch_id long, run_id long, attempt int, exchange string, feed string, symbol string, "
            "start_ms long, end_ms long, received_ms long, body string, error string")
    short = json.dumps({"result": {"list": [["1"] * 7] * 3}})
    responses = spark.createDataFrame([
        (2, 9, 1, 1, "bybit", "kline", "X", H, H + 199 * HOUR, 0, None, "second copy"),
        (1, 9, 1, 1, "bybit", "kline", "X", H, H + 199 * HOUR, 0, None, "HTTP 500"),
        (3, 9, 1, 2, "bybit", "kline", "X", H, H + 199 * HOUR, 0, None, "HTTP 502"),
        (4, 9, 1, 3, "bybit", "kline", "X", H, H + 199 * HOUR, 0, None, "HTTP 503"),
        (5, 9, 1, 4, "bybit", "kline", "X", H, H + 199 * HOUR, 0, short, None),
        (6, 10, 1, 2, "bybit", "kline", "Y", H, H + 199 * HOUR, 0, short, None),
    ], cols)
    requests = fetch.recorded_requests(responses, ("kline",))
    assert {r.fetch_id: [a.attempt for a in r.recorded] for r in requests.collect()} == {9: [1, 2, 3, 4], 10: [2]}
    pages = fetch.fetch_pages(requests, fetch.RecordedTransport(), requests_per_second=None)
    got = sorted((r.fetch_id, r.attempt, r.error, r.page_rows) for r in pages.collect())
    assert got == [(9, 1, "HTTP 500", None), (9, 2, "HTTP 502", None), (9, 3, "HTTP 503", None), (9, 4, None, 3),
                   (10, 1, "no recorded response", None), (10, 2, None, 3)]
