import rows as R
from conftest import H, HOUR
from pyspark.sql import functions as F

from perpflow import schemas
from perpflow.sinks.append import append_checked
from perpflow.sources.tables import Bounds, TableFolder, Warehouse


def _universe(spark, rows):
    return spark.createDataFrame(rows, "exchange string, feed string, symbol string, origin string")


def _responses(spark, rows):
    """rows: (page_id, fetch_id, run_id, attempt, exchange, feed, symbol, start, end, body, error)."""
    full = [(p, f, run, a, ex, fd, s, st, en, 0, body, err) for p, f, run, a, ex, fd, s, st, en, body, err in rows]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def test_range_scan_bounds_are_inclusive_on_stored_and_written_tables(spark, scratch):
    lo, hi = H, H + 5 * HOUR
    rows = [R.binance_kline(ts=t) for t in (lo - 1, lo, hi, hi + 1)]
    df = spark.createDataFrame(rows, schemas.BINANCE_KLINES)
    df.write.parquet(f"{scratch}/src/binance_futures_klines_1h.parquet")
    got = TableFolder(spark, f"{scratch}/src").scan("binance_futures_klines_1h", Bounds(lo, hi))
    assert sorted(r.kline_timestamp for r in got.collect()) == [lo, hi]
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append("binance_futures_klines_1h", df)
    got = wh.scan("binance_futures_klines_1h", Bounds(lo, hi))
    assert sorted(r.kline_timestamp for r in got.collect()) == [lo, hi]


def test_writes_with_one_id_replace_and_fresh_ids_add(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([R.binance_kline(ts=H), R.binance_kline(ts=H + 40 * 24 * HOUR)], schemas.BINANCE_KLINES)
    wh.append("binance_futures_klines_1h", df, write_id="job-1")
    wh.append("binance_futures_klines_1h", df, write_id="job-1")
    assert wh.read("binance_futures_klines_1h").count() == 2
    wh.append("binance_futures_klines_1h", df)
    wh.append("binance_futures_klines_1h", df)
    assert wh.read("binance_futures_klines_1h").count() == 6


def test_table_append_reports_misfits_and_keeps_repeats(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = R.event_row("price", H, u=1, price_open=1.0)
    no_market = list(good)
    no_market[3] = None
    batch = spark.createDataFrame([good, good, tuple(no_market)], schemas.EVENT_TABLE)
    extra = batch.withColumn("price_open", F.lit("not a number")).limit(1)
    for b in (batch, extra):
        append_checked(wh, "futures_exchanges_events_1h", b, schemas.EVENT_TABLE_REQUIRED, 5)
    stored = wh.read("futures_exchanges_events_1h").collect()
    assert len(stored) == 2 and stored[0] == stored[1]
    reasons = sorted(r.reason for r in wh.read("append_rejects").collect())
    assert reasons == ["null:market", "type:price_open"]
