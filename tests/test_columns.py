from conftest import H, HOUR
from pyspark.sql import functions as F

from perpflow.functions.columns import hour_floor, strict_double, strict_long, symbol_base, symbol_quot


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_number_rejects_loose_text(spark):
    bad = [" 1.5 ", "1.5d", "1e999", "NaN", "", "n/a", "Infinity", "0x1p3", "1,5", "１", "1.2.4", "+", ".", "1e", None]
    assert _one(spark, strict_double, bad) == [None] * len(bad)


def test_strict_number_accepts_odd_valid_forms(spark):
    assert _one(spark, strict_double, [".5", "5.", "+1e-3", "-2", "0.0001", "1E+2"]) == [0.5, 5.0, 0.001, -2.0, 0.0001, 100.0]


def test_strict_integer(spark):
    got = _one(spark, strict_long, ["1763784000000", "+5", "-7", "x", "1.0", " 1", "9223372036854775808", ""])
    assert got == [1763784000000, 5, -7, None, None, None, None, None]


def test_hour_floor(spark):
    assert _one(spark, hour_floor, [H, H + 5, H + HOUR - 1, H + HOUR], "bigint") == [H, H, H, H + HOUR]


def test_symbol_split_takes_last_four_characters(spark):
    values = ["BTCUSDT", "1000PEPEUSDT", "ETHBTC", "ÆBAAEUSDC"]
    assert _one(spark, symbol_base, values) == ["BTC", "1000PEPE", "ET", "ÆBAAE"]
    assert _one(spark, symbol_quot, values) == ["USDT", "USDT", "HBTC", "USDC"]
