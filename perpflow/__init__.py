"""Hourly crypto-futures market data on Spark.

Raw exchange feeds (candles, funding rates, open interest) are kept as
append-only versioned tables, reduced to their newest revisions, turned into
exchange-neutral events and merged into one wide row per hour, exchange and
market. Batch backfills and the streaming route share the same DataFrame
transforms.
"""
