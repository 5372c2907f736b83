import rows as R
from conftest import H, HOUR

from perpflow import feeds
from perpflow.operators import events as ev
from perpflow.operators.latest import latest_revisions

RUN = H + 10 * HOUR


def _latest(spark, feed, rows):
    return latest_revisions(R.frame(spark, feed.schema, rows), feed)


def test_bad_open_drops_only_the_price_event(spark):
    latest = _latest(spark, feeds.BINANCE_KLINE, [R.binance_kline(ts=H, u=1), R.binance_kline(ts=H, u=2, open="n/a")])
    out = ev.event_outcomes(latest, ev.extractions_of(feeds.BINANCE_KLINE), RUN)
    assert sorted(r.event for r in ev.outcome_events(out).collect()) == ["trades", "volume"]
    rejects = ev.outcome_rejects(out).collect()
    assert [(r.event, r.field, r.raw_value) for r in rejects] == [("price", "open", "n/a")]


def test_first_failing_field_in_check_order_is_reported(spark):
    latest = _latest(spark, feeds.BINANCE_KLINE, [R.binance_kline(ts=H, close=" 1", high="x", volume="1.5d",
                                                                    taker_quot="")])
    rejects = {r.event: (r.field, r.raw_value) for r in
               ev.outcome_rejects(ev.event_outcomes(latest, ev.extractions_of(feeds.BINANCE_KLINE), RUN)).collect()}
    assert rejects == {"price": ("high", "x"), "volume": ("volume", "1.5d")}


def test_taker_sell_is_derived_and_not_clamped(spark):
    latest = _latest(spark, feeds.BINANCE_KLINE, [R.binance_kline(ts=H, volume="10", taker_base="12",
                                                                    quot_volume="100", taker_quot="30")])
    row = ev.extract(latest, ev.BINANCE_VOLUME, RUN).collect()[0]
    assert (row.volume_base_sell_taker, row.volume_quot_sell_taker) == (-2.0, 70.0)
    assert (row.market, row.quot, row.source_symbol, row.processed_timestamp) == ("btc-usd", "usd", "btcusdt", RUN)


def test_binance_funding_needs_a_mark_price_and_bybit_has_none(spark):
    b = _latest(spark, feeds.BINANCE_FUNDING, [R.binance_funding(ts=H, rate="0.0001", mark_price="")])
    assert ev.extract(b, ev.BINANCE_FUNDING, RUN).count() == 0
    y = _latest(spark, feeds.BYBIT_FUNDING, [R.bybit_funding(ts=H, rate="0.0001")])
    row = ev.extract(y, ev.BYBIT_FUNDING, RUN).collect()[0]
    assert (row.funding_rate, row.funding_price) == (0.0001, None)


def test_bybit_volume_has_no_taker_metrics(spark):
    y = _latest(spark, feeds.BYBIT_KLINE, [R.bybit_kline(ts=H, volume="10", turnover="1000")])
    row = ev.extract(y, ev.BYBIT_VOLUME, RUN).collect()[0]
    assert (row.volume_base, row.volume_quot) == (10.0, 1000.0)
    assert (row.volume_base_buy_taker, row.volume_quot_buy_taker, row.volume_base_sell_taker,
            row.volume_quot_sell_taker) == (None, None, None, None)


def test_oi_events_are_floored_to_the_hour_and_keep_the_exact_source_time(spark):
    b = _latest(spark, feeds.BINANCE_OI, [R.binance_oi(ts=H + 1000, oi="5"), R.binance_oi(ts=H + 2000, oi="7")])
    out = sorted((r.event_timestamp, r.source_timestamp, r.oi_open) for r in ev.extract(b, ev.BINANCE_OI, RUN).collect())
    assert out == [(H, H + 1000, 5.0), (H, H + 2000, 7.0)]


def test_trades_events_never_fail(spark):
    latest = _latest(spark, feeds.BINANCE_KLINE, [R.binance_kline(ts=H, open="", volume="", trade_num=3)])
    assert [r.trades_count for r in ev.extract(latest, ev.BINANCE_TRADES, RUN).collect()] == [3]
