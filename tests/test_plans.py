"""Shape of the physical plans: filters reach the scan, the hourly merge
shuffles once, and nothing in the batch path runs Python."""

from perpflow import feeds
from perpflow.operators import aggregate
from perpflow.plans import batch
from perpflow.sources.tables import Bounds, TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_the_parquet_scan(spark, data_root):
    folder = TableFolder(spark, str(data_root / "sf0.001"))
    df = folder.scan("futures_exchanges_events_1h", Bounds(1, 2))
    plan = _plan(aggregate.hourly_market_aggregates(df))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp,1)" in plan


def test_hourly_merge_has_one_shuffle_and_prunes_columns(spark, data_root):
    folder = TableFolder(spark, str(data_root / "sf0.001"))
    df = aggregate.hourly_market_aggregates(folder.read("futures_exchanges_events_1h"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    narrow = folder.read("futures_exchanges_events_1h").groupBy("market").count()
    assert "ReadSchema: struct<market:string>" in _plan(narrow)


def test_event_path_has_no_python_and_one_shuffle_per_feed(spark, data_root):
    folder = TableFolder(spark, str(data_root / "sf0.001"))
    df = batch.all_exchange_events(folder, 1, Bounds())
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == len(feeds.FEEDS)
