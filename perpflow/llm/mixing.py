"""Mixing of sources to target weights, without sorting the documents.

Every document has a pseudo-random hash of its id and text. A source's budget
becomes a threshold: documents with a smaller hash are taken. The threshold
comes from a histogram of words by source and hash bucket. Only the bucket in
which the budget runs out is looked at more closely, by the next bits of the
hash. So what a document gives depends on the documents alone, not on how they
are dealt to tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.llm.storage import leaves_only_result, stored

WEIGHTS = (5, 2, 1)
_WORD = r"[^\x20\x09-\x0D]++"
# Bits of the hash that each of the histograms tells apart. After two of them a
# bucket holds a 16-millionth of a source, which the last one takes hash by hash.
HASH_BITS = 63
LEVELS = (12, 24, HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the summed ``size`` of
    each source.

    Sources in code-point order, NULL last, have ``weights`` in turn and share
    ``share`` times all words. A source gets at most ``most`` times its own
    size; the excess goes to the others by weight, until none is above. Works
    on one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # A source is full once the words per weight reach its own limit per
    # weight, so the sources fill up in the order of that limit.
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    filled = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < limit)
    final = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(final.isNull(), limit).otherwise(F.least(limit, final * F.col("weight")))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def _measures() -> list[Column]:
    """A document's words, hash and source. A NULL source is told apart by the
    struct, as NULL keys never join."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return [size.alias("size"), drawn.alias("hash"), F.struct("source").alias("key")]


def _cuts(rows: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row for each source of ``rows`` (``key``, ``size``, ``hash``): how
    often it is taken ``whole``, and under which hash (``cut``) once more. At
    the cut itself, each document gives up to ``part`` words."""
    targets = source_targets(rows.select("key.source", "size"), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(
        targets.withColumn("whole", whole.cast("long"))
        .withColumn("budget", F.floor("target") - F.col("whole") * F.col("source_size"))
        .select(F.struct("source").alias("key"), "source_size", "target", "whole", "budget"),
        "source-budgets",
    )
    cuts = budgets.select("key", F.col("budget").alias("left"), F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("rows"))
    known = 0
    for bits in LEVELS:
        within = rows.join(cuts.drop("rows"), "key").where(F.shiftright("hash", HASH_BITS - known) == F.col("cut"))
        bucket = F.shiftright("hash", HASH_BITS - bits).alias("bucket")
        counts = within.groupBy("key", "left", bucket).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        below = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("left") - F.coalesce(F.sum("words").over(below), F.lit(0))
        last = F.max_by(F.struct("left", F.col("bucket").alias("cut"), "rows"), "bucket").alias("last")
        cuts = stored(counts.withColumn("left", left).where("left >= 0").groupBy("key").agg(last).select("key", "last.*"), "source-cuts")
        known = bits
    return budgets.join(cuts, "key").select("key", "source_size", "target", "whole", "cut", F.expr("left div rows").alias("part"))


def _taken() -> Column:
    once_more = F.when(F.col("hash") < F.col("cut"), F.col("size")).when(F.col("hash") == F.col("cut"), F.least("size", "part"))
    return (F.col("whole") * F.col("size") + F.coalesce(once_more, F.lit(0))).cast("long")


@leaves_only_result("source-mix")
def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``. A document is taken whole as often as its source
    must be repeated, once more if its hash lies under the source's threshold,
    and in part where the threshold falls on it; so each source gives its
    target, but for a few words. Reruns agree. A NULL text has no words; NULL
    sources form a source of their own; ids may repeat or be NULL, and equal
    rows give equally much. Columns other than ``doc_id``, ``text`` and
    ``source`` are ignored.
    """
    rows = stored(docs.select("doc_id", *_measures()), "mixing")
    marked = rows.join(_cuts(rows, weights, share, most), "key")
    return marked.select("doc_id", "key.source", "size", "source_size", "target", _taken().alias("taken"))


@leaves_only_result("source-cuts")
def _document_cuts(docs: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    return _cuts(stored(docs.select(*_measures()), "mixing"), weights, share, most)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is taken.

    Texts stay whole: the document in which a source's budget ends is taken
    once more or not, whichever is nearer to the target. Documents without
    words are left out; the columns stay. Texts are read again instead of being
    kept in between, so ``docs`` must give the same rows each time, as a stored
    table does.
    """
    cuts = _document_cuts(docs, weights, share, most)
    rows = docs.select(F.struct("*").alias("document"), *_measures()).where("size > 0")
    times = F.floor(_taken() / F.col("size") + 0.5).cast("int")
    taken = rows.join(cuts, "key").select("document", times.alias("times")).where("times > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(True), F.col("times")))).select("document.*")
