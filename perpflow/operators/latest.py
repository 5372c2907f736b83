"""Newest version of each record of an append-only, versioned table.

Every table in the pipeline is append-only: a correction is a new row with a
later stamp. Readers resolve versions with one aggregate per logical key that
keeps the greatest row under a total order (stamp first, then the remaining
columns as tie-breakers). ``max`` over a struct is associative, so Spark
computes a partial maximum on each map task before the shuffle: only one row
per key and task crosses the network, however many revisions were appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.feeds import Feed
from perpflow.sources.tables import Bounds


def newest_per_key(df: DataFrame, keys: Sequence[tuple[str, Column]], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest on ``order``.

    ``keys`` are (name, expression) pairs to group by; ``order`` lists every
    column to keep, most significant first. Struct comparison is field by
    field with NULL lowest and text by code point, so ties on the leading
    columns fall to the following ones, and exact repeats collapse.
    """
    newest = F.max(F.struct(*[F.col(c) for c in order])).alias("_newest")
    grouped = df.groupBy(*[expr.alias(name) for name, expr in keys]).agg(newest)
    return grouped.select(*[F.col(name) for name, _ in keys], "_newest.*")


def latest_revisions(raw: DataFrame, feed: Feed, bounds: Bounds = Bounds(), ordered: bool = False) -> DataFrame:
    """Newest revision of each raw record of ``feed`` in ``bounds``.

    Rows are grouped by lower-cased symbol and the feed's time column. The
    newest has the greatest ``updated_timestamp``; ties go to the row greater
    on the other columns in table order (original text). Symbol, base and
    quote are then lower-cased. Nothing is parsed, so a corrupt newest row
    hides a valid older one. ``ordered`` sorts by time, then symbol, which
    costs a range shuffle and is only wanted when the rows are an end result.
    """
    cols = feed.schema.fieldNames()
    t = feed.time_column
    scoped = raw.where(bounds.on(t)) if (bounds.lo is not None or bounds.hi is not None) else raw
    order = ["updated_timestamp"] + [c for c in cols if c != "updated_timestamp"]
    newest = newest_per_key(scoped, [("_key_symbol", F.lower("symbol")), ("_key_time", F.col(t))], order)
    out = newest.select(
        *[
            F.lower(F.col(c)).alias(c) if c in ("symbol", "base", "quot") else F.col(c)
            for c in cols
        ]
    )
    if ordered:
        out = out.orderBy(t, "symbol")
    return out
