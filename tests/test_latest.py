import rows as R
from conftest import H, HOUR

from perpflow import feeds, schemas
from perpflow.operators.latest import latest_revisions
from perpflow.sources.tables import Bounds


def test_case_variants_are_one_record_and_the_newest_wins(spark):
    raw = R.frame(spark, schemas.BINANCE_KLINES, [
        R.binance_kline("BTCUSDT", H, u=1, close="100"),
        R.binance_kline("btcusdt", H, u=2, close="101"),
    ])
    out = latest_revisions(raw, feeds.BINANCE_KLINE).collect()
    assert len(out) == 1
    assert (out[0].symbol, out[0].base, out[0].quot, out[0].close) == ("btcusdt", "btc", "usdt", "101")


def test_corrupt_newest_revision_hides_older_valid_one(spark):
    raw = R.frame(spark, schemas.BINANCE_KLINES, [
        R.binance_kline(ts=H, u=1, open="100"),
        R.binance_kline(ts=H, u=2, open="n/a"),
    ])
    assert [r.open for r in latest_revisions(raw, feeds.BINANCE_KLINE).collect()] == ["n/a"]


def test_equal_stamps_break_ties_on_the_other_columns_in_table_order(spark):
    raw = R.frame(spark, schemas.BYBIT_KLINES, [
        R.bybit_kline(ts=H, u=5, open="100", close="1"),
        R.bybit_kline(ts=H, u=5, open="100", close="2"),
        R.bybit_kline(ts=H, u=5, open="099", close="9"),
    ])
    out = latest_revisions(raw, feeds.BYBIT_KLINE).collect()
    assert [(r.open, r.close) for r in out] == [("100", "2")]


def test_repeats_order_and_partitioning_do_not_matter(spark):
    base = [R.binance_oi(ts=H + i * 1000, u=u, oi=str(i * 10 + u)) for i in range(5) for u in (1, 2, 3)]
    a = R.frame(spark, schemas.BINANCE_OPEN_INTEREST, base)
    b = R.frame(spark, schemas.BINANCE_OPEN_INTEREST, list(reversed(base)) * 2).repartition(7)
    got_a = sorted(latest_revisions(a, feeds.BINANCE_OI).collect())
    got_b = sorted(latest_revisions(b, feeds.BINANCE_OI).collect())
    assert got_a == got_b
    assert len(got_a) == 5 and all(r.updated_timestamp == 3 for r in got_a)


def test_bounds_are_inclusive_and_the_result_is_ordered(spark):
    raw = R.frame(spark, schemas.BYBIT_FUNDING, [
        R.bybit_funding("ETHUSDT", H - 1), R.bybit_funding("ETHUSDT", H), R.bybit_funding("BTCUSDT", H + HOUR),
        R.bybit_funding("ETHUSDT", H + HOUR), R.bybit_funding("ETHUSDT", H + HOUR + 1),
    ])
    out = latest_revisions(raw, feeds.BYBIT_FUNDING, Bounds(H, H + HOUR), ordered=True).collect()
    assert [(r.funding_timestamp, r.symbol) for r in out] == [
        (H, "ethusdt"), (H + HOUR, "btcusdt"), (H + HOUR, "ethusdt")
    ]
