import os

import pytest
import rows as R
from pyspark.sql import functions as F
from conftest import H, HOUR

from perpflow import feeds, schemas
from perpflow.operators import aggregate
from perpflow.plans import batch
from perpflow.sources.tables import Bounds, TableFolder, Warehouse


def _events(spark, rows):
    return R.frame(spark, schemas.EVENT_TABLE, rows)


def test_latest_values_mix_versions_per_metric(spark):
    ev = _events(spark, [
        R.event_row("funding_rate", H, u=1, funding_rate=0.1, funding_price=50.0),
        R.event_row("funding_rate", H, u=2, funding_rate=0.2),
    ])
    row = aggregate.latest_event_values(ev).collect()[0]
    assert (row.funding_rate, row.funding_price, row.updated_timestamp) == (0.2, 50.0, 2)


def test_hourly_rows_exist_only_where_events_do(spark):
    ev = _events(spark, [
        R.event_row("price", H, price_open=1.0, price_close=2.0),
        R.event_row("oi", H, oi_open=5.0),
        R.event_row("funding_rate", H + 2 * HOUR, funding_rate=0.01),
    ])
    out = {r.agg_timestamp: r for r in aggregate.hourly_market_aggregates(ev).collect()}
    assert sorted(out) == [H, H + 2 * HOUR]
    assert (out[H].price_close, out[H].oi_open, out[H].funding_rate) == (2.0, 5.0, None)
    assert (out[H + 2 * HOUR].price_open, out[H + 2 * HOUR].funding_rate) == (None, 0.01)


def test_colliding_symbols_with_equal_stamps_resolve_to_the_greater_symbol(spark):
    ev = _events(spark, [
        R.event_row("price", H, u=9, source_ts=H, source_symbol="btcusdc", price_close=99.0),
        R.event_row("price", H, u=9, source_ts=H, source_symbol="btcusdt", price_close=100.0),
    ])
    assert [r.price_close for r in aggregate.hourly_market_aggregates(ev).collect()] == [100.0]


def test_null_source_columns_rank_lowest_and_value_breaks_remaining_ties(spark):
    ev = _events(spark, [
        R.event_row("price", H, u=3, source_ts=None, source_symbol=None, price_open=7.0),
        R.event_row("price", H, u=3, source_ts=H, source_symbol=None, price_open=6.0),
        R.event_row("oi", H, u=3, oi_open=1.0),
        R.event_row("oi", H, u=3, oi_open=2.0),
    ])
    row = aggregate.hourly_market_aggregates(ev).collect()[0]
    assert (row.price_open, row.oi_open) == (6.0, 2.0)


def test_liquidation_metrics_reach_the_hourly_row(spark):
    ev = _events(spark, [R.event_row("liquidations", H, liquidations_shorts_count=3, liquidations_longs_count=4,
                                     liquidations_shorts_base_volume=1.5, liquidations_longs_quot_volume=9.0)])
    row = aggregate.hourly_market_aggregates(ev).collect()[0]
    assert (row.liquidations_shorts_count, row.liquidations_longs_count, row.liquidations_shorts_base_volume,
            row.liquidations_longs_quot_volume) == (3, 4, 1.5, 9.0)


def test_input_order_partitioning_and_repeats_do_not_change_the_hourly_rows(spark):
    base = [R.event_row(k, H + (i % 3) * HOUR, u=i, source_ts=H, source_symbol=s, **{m: float(i)})
            for i, (k, m, s) in enumerate([("price", "price_open", "a"), ("price", "price_open", "b"),
                                           ("volume", "volume_base", "a"), ("oi", "oi_open", None),
                                           ("price", "price_close", "a"), ("volume", "volume_quot", "b")] * 3)]
    a = aggregate.hourly_market_aggregates(_events(spark, base)).collect()
    b = aggregate.hourly_market_aggregates(_events(spark, list(reversed(base)) * 2).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_hourly_current_takes_one_whole_version(spark):
    cols = schemas.HOURLY.fieldNames()

    def row(u, **m):
        values = {c: None for c in cols}
        values.update(agg_timestamp=H, exchange="binance", market="btc-usd", base="btc", quot="usd",
                      updated_timestamp=u, **m)
        return tuple(values[c] for c in cols)

    hourly = spark.createDataFrame([row(1, price_open=1.0, oi_open=5.0), row(2, price_open=2.0)], schemas.HOURLY)
    out = aggregate.hourly_current(hourly).collect()
    assert [(r.price_open, r.oi_open, r.updated_timestamp) for r in out] == [(2.0, None, 2)]
    older = spark.createDataFrame([row(0, price_open=9.0)], schemas.HOURLY)
    assert aggregate.hourly_current(hourly.unionByName(older)).collect() == out


def test_merge_takes_source_rows_whole_and_is_idempotent(spark):
    cols = schemas.HOURLY.fieldNames()

    def row(ts, u, **m):
        values = {c: None for c in cols}
        values.update(agg_timestamp=ts, exchange="bybit", market="eth-usd", base="eth", quot="usd",
                      updated_timestamp=u, **m)
        return tuple(values[c] for c in cols)

    target = spark.createDataFrame([row(H, 1, price_open=1.0, oi_open=3.0), row(H + HOUR, 1, price_open=5.0)],
                                   schemas.HOURLY)
    source = spark.createDataFrame([row(H, 0, price_open=2.0)], schemas.HOURLY)
    once = aggregate.merge_hourly(target, source)
    got = {r.agg_timestamp: (r.price_open, r.oi_open) for r in once.collect()}
    assert got == {H: (2.0, None), H + HOUR: (5.0, None)}
    assert sorted(aggregate.merge_hourly(once, source).collect()) == sorted(once.collect())


def test_symbol_collisions_count_all_rows_and_distinct_symbols(spark):
    ev = _events(spark, [
        R.event_row("price", H, source_symbol="btcusdt"), R.event_row("price", H, source_symbol="btcusdt"),
        R.event_row("volume", H, source_symbol="btcusdc"), R.event_row("oi", H, source_symbol=None),
        R.event_row("price", H + HOUR, source_symbol="btcusdt"),
    ])
    out = aggregate.symbol_collisions(ev).collect()
    assert [(r.event_timestamp, r.symbols, r.n_symbols, r.n_rows) for r in out] == [
        (H, ["btcusdc", "btcusdt"], 2, 4)
    ]


def test_upsert_rewrites_only_the_days_its_range_touches(spark, scratch):
    day = 24 * HOUR
    out = Warehouse(spark, scratch)
    first = _events(spark, [
        R.event_row("price", H, u=1, price_open=1.0),
        R.event_row("price", H + day, u=1, price_open=2.0),
        R.event_row("oi", H + day + HOUR, u=1, oi_open=7.0),
    ])
    batch.hourly_merge_upsert(spark.createDataFrame([], schemas.HOURLY), first, out, 10, Bounds())
    day_one = os.path.join(out.path("futures_aggregates_1h"), "dt=2024-01-01")
    files_before = sorted(os.listdir(day_one))

    # A revised price on the second day and a late open interest there.
    late = first.unionByName(_events(spark, [
        R.event_row("price", H + day, u=2, price_open=3.0),
        R.event_row("oi", H + day, u=2, oi_open=8.0),
    ]))
    whole = batch.hourly_merge_upsert(out, late, out, 20, Bounds(H + day, H + day + HOUR))
    got = {r.agg_timestamp: (r.price_open, r.oi_open, r.updated_timestamp) for r in whole.collect()}
    assert got == {H: (1.0, None, 10), H + day: (3.0, 8.0, 20), H + day + HOUR: (None, 7.0, 20)}
    assert sorted(os.listdir(day_one)) == files_before


def test_upsert_absorbs_appended_versions_and_survives_a_failed_write(spark, scratch):
    day = 24 * HOUR
    out = Warehouse(spark, scratch)
    hours = [H, H + HOUR, H + day, H + day + HOUR]
    out.append("futures_exchanges_events_1h",
               _events(spark, [R.event_row("price", h, u=1, price_open=1.0) for h in hours]))
    for run in (10, 20):
        batch.hourly_refresh(out, out, run, Bounds())
    assert out.read("futures_aggregates_1h").count() == 8
    events = out.read("futures_exchanges_events_1h")
    for _ in range(2):
        whole = batch.hourly_merge_upsert(out, events, out, 30, Bounds(H, H + HOUR))
        assert sorted((r.agg_timestamp, r.updated_timestamp) for r in whole.collect()) == [
            (H, 30), (H + HOUR, 30), (H + day, 20), (H + day + HOUR, 20)]
    failing = events.withColumn("price_open", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        batch.hourly_merge_upsert(out, failing, out, 40, Bounds(H, H + HOUR))
    assert Warehouse(spark, scratch).read("futures_aggregates_1h").count() == 4


def test_ranges_under_one_stamp_are_kept_and_a_repeat_clears_days_without_rows(spark, scratch):
    day = 24 * HOUR
    out = Warehouse(spark, scratch)
    klines = "binance_futures_klines_1h"
    raw = Warehouse(spark, f"{scratch}/raw")
    raw.append(klines, R.frame(spark, schemas.BINANCE_KLINES, [R.binance_kline(ts=t) for t in (H, H + HOUR, H + day)]))
    for bounds in (Bounds(H, H), Bounds(H + HOUR, H + day)):
        batch.generate_events(raw, out, feeds.BINANCE_KLINE, 10, bounds)
    assert out.read("futures_exchanges_events_1h").count() == 9
    fewer = Warehouse(spark, f"{scratch}/fewer")
    fewer.append(klines, R.frame(spark, schemas.BINANCE_KLINES, [R.binance_kline(ts=H + HOUR)]))
    batch.generate_events(fewer, out, feeds.BINANCE_KLINE, 10, Bounds(H + HOUR, H + day))
    hours = [r.event_timestamp for r in out.read("futures_exchanges_events_1h").collect()]
    assert sorted(hours) == [H] * 3 + [H + HOUR] * 3


def test_a_bounded_read_opens_only_the_days_of_its_range(spark, scratch):
    out = Warehouse(spark, scratch)
    out.append("futures_aggregates_1h", aggregate.stamped(aggregate.hourly_market_aggregates(
        _events(spark, [R.event_row("price", H + d * 24 * HOUR, u=1, price_open=1.0) for d in range(5)])), 1))
    files = out.scan("futures_aggregates_1h", Bounds(H + 23 * HOUR, H + 25 * HOUR)).inputFiles()
    assert {f.split("/dt=")[1][:10] for f in files} == {"2024-01-01", "2024-01-02"}


def test_fused_hourly_merge_equals_latest_values_then_merge(spark, data_root):
    # Each metric belongs to one kind, so merging the per-kind latest values of
    # a market-hour must give the fused merge wherever rows keep to their kind.
    owner = {m: k for k, ms in schemas.KIND_METRICS.items() for m, _ in ms}
    for sample in ("odd", "sf0.001"):
        stored = TableFolder(spark, str(data_root / sample)).read("futures_exchanges_events_1h")
        kept = stored.where(F.col("event").isin(*schemas.EVENT_KINDS))
        for m, k in owner.items():
            kept = kept.withColumn(m, F.when(F.col("event") == k, F.col(m)))
        per_kind = aggregate.latest_event_values(kept)
        merged = per_kind.groupBy(F.col("event_timestamp").alias("agg_timestamp"), "exchange", "market").agg(
            F.min("base").alias("base"), F.min("quot").alias("quot"),
            *[F.max(F.when(F.col("event") == owner[m], F.col(m))).alias(m) for m in schemas.METRIC_NAMES],
        )
        fused = aggregate.hourly_market_aggregates(kept)
        assert fused.count() == merged.count()
        assert fused.exceptAll(merged.select(*fused.columns)).count() == 0


def test_each_past_moment_shows_what_was_known_then(spark):
    stamps = [(1, 5.0), (2, 5.0), (3, float("nan")), (4, float("nan")), (5, None), (6, 5.0), (6, 4.0), (6, 5.0)]
    rows = [(H, "binance", "a-usd", "a", "usd", close, *[None] * (len(schemas.METRICS) - 1), u) for u, close in stamps]
    table = spark.createDataFrame(rows, schemas.HOURLY)
    known = aggregate.hourly_point_in_time(table).orderBy("known_from").collect()
    assert [(str(r.price_open), r.known_from, r.known_to) for r in known] == [("5.0", 1, 3), ("nan", 3, 5), ("None", 5, 6), ("5.0", 6, None)]
