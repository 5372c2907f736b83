"""Near-duplicate documents: a join of word n-gram sets by Jaccard similarity.

Texts with equal sets are one *set* from the start, however many copies there
are. Sets that may be similar meet by the chosen-path method. From every set a
path of sampled tokens is drawn, by a rule that depends only on the path so
far; sets that share the sampled token stay together, the others part. A
bucket that has become small is compared pair by pair on sketches; one that is
still large after ``DEPTH`` tokens holds near copies. This is repeated in as
many runs as the target recall needs. Buckets and pairs join the sets into
clusters, and within each cluster all sets are compared exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.storage import leaves_only_result, stored
from perpflow.llm.workers import share_package

NGRAM, THRESHOLD, RECALL = 5, 0.8, 0.99
# Tokens in a sketch and on a path; the largest bucket that is compared pair
# by pair; the estimated similarity from which a pair is compared exactly
# (four standard errors under the threshold); sets in a block.
SKETCH, DEPTH, SMALL, ESTIMATE, BLOCK = 64, 5, 16, 0.6, 2000
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base, and of its inverse, modulo 2^64."""
    base = np.full(length, _BASE, dtype=np.uint64)
    inverse = np.full(length, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


@cache
def _sketch_factors() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**32, SKETCH, dtype=np.uint32)[:, None] | np.uint32(1)


def ngram_set(text: str, n: int = NGRAM) -> np.ndarray:
    """The sorted 32-bit hashes of the runs of ``n`` words of a text, in lower
    case. A shorter text has one run; one without words has none."""
    plain = " ".join(text.lower().split()).encode("utf-8", "surrogatepass")
    if not plain:
        return np.empty(0, dtype=np.uint32)
    letters = np.frombuffer(plain, dtype=np.uint8)
    up, down = _powers(1 << (len(letters) + 1).bit_length())
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    gaps = np.flatnonzero(letters == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(letters)]])
    n = min(n, len(starts))
    starts, ends = starts[: len(starts) - n + 1], ends[n - 1 :]
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return np.unique(((hashes ^ (hashes >> np.uint64(29))) * np.uint64(_BASE) >> np.uint64(32)).astype(np.uint32))


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` random orders, the token that comes first."""
    least = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(tokens), 4096):
        mixed = tokens[at : at + 4096] * _sketch_factors()
        mixed ^= mixed >> np.uint32(15)
        least = np.minimum(least, (mixed * np.uint32(0x85EBCA6B)).min(axis=1))
    return least.view(np.int32)


def ngram_sets(docs: DataFrame, n: int = NGRAM, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``keep``, ``set_key`` (equal for equal
    sets), ``sketch`` and ``tokens``, the set as packed 32-bit hashes. NULL
    counts as empty."""
    kept = ["doc_id", *keep]
    types = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in kept)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text.as_py() or "", n) for text in batch["text"]]
            columns = {name: batch[name] for name in kept}
            columns["set_key"] = pa.array([blake2b(tokens.tobytes(), digest_size=16).digest() for tokens in sets], pa.binary())
            columns["sketch"] = pa.array(list(map(_sketch, sets)), pa.list_(pa.int32()))
            columns["tokens"] = pa.array([tokens.tobytes() for tokens in sets], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    share_package(docs.sparkSession)
    return docs.select(*kept, "text").mapInArrow(build, f"{types}set_key binary, sketch array<int>, tokens binary")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that is linked with it, for
    every id in ``edges`` (columns ``a`` and ``b``) but the least ones.

    Every id hands its neighbours on to the least of them, in turn among the
    larger and the smaller ones, until nothing changes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        handed = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(handed.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state


def _candidates(sets: DataFrame, runs: int) -> DataFrame:
    """Pairs (``a``, ``b``) that link all sets which may be similar."""

    rows = sets.select("doc_id", "sketch", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"))
    at = F.xxhash64("run")
    for depth in range(DEPTH):
        token = F.element_at("sketch", (F.pmod(at, F.lit(SKETCH)) + 1).cast("int"))
        rows = rows.withColumn(f"p{depth}", F.xxhash64(at, token))
        at = F.col(f"p{depth}")
    rows = rows.drop("sketch", "run")
    pairs = None
    for depth in range(DEPTH):
        bucket = f"p{depth}"
        sizes = rows.groupBy(bucket).agg(F.count("*").alias("size"), F.min("doc_id").alias("least")).where("size > 1")
        rows = stored(rows.drop("size", "least").join(sizes, bucket), "path-buckets")
        small = rows.where(F.col("size") <= SMALL).select(F.col(bucket).alias("bucket"), "doc_id")
        met = small.select("bucket", F.col("doc_id").alias("a")).join(small.select("bucket", F.col("doc_id").alias("b")), "bucket")
        met = met.where("a < b").select("a", "b")
        pairs = met if pairs is None else pairs.unionByName(met)
        rows = rows.where(F.col("size") > SMALL)
    sketches = sets.select("doc_id", "sketch")
    likely = (
        pairs.distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda same: same)) >= ESTIMATE * SKETCH)
    )
    return likely.select("a", "b").unionByName(rows.select(F.col("least").alias("a"), F.col("doc_id").alias("b")).where("a < b"))


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets are similar to which, as a matrix of truth values."""
    sizes = np.array([len(tokens) for tokens in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], number[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 2048):
        low, high = np.searchsorted(token, [first, first + 2048])
        held = np.zeros((len(sets), 2048), dtype=np.float32)
        held[owner[low:high], token[low:high] - first] = 1
        common += held @ held.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def _links(clusters: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``links`` (documents in similar sets) and ``least`` (the
    least id linked with it) for the sets of each cluster and pair of blocks.

    ``clusters`` has ``cluster``, ``size``, ``doc_id``, ``copies``, ``tokens``.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    dealt = clusters.withColumn("blocks", blocks).withColumn("block", own).withColumn("pair", F.explode(pair))
    dealt = dealt.select("cluster", "pair.low", "pair.high", "block", "doc_id", "copies", "tokens")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (_, low, high), members in groupby(rows, key=lambda row: row[:3]):
            block, ids, copies, tokens = (list(column) for column in list(zip(*members, strict=True))[3:])
            similar = _similar([np.frombuffer(t, dtype=np.uint32) for t in tokens], threshold)
            if low != high:
                similar &= np.not_equal.outer(block, block)
            ids = np.array(ids)
            least, before = ids, None
            while before is None or (least != before).any():
                before = least
                least = np.minimum(least, np.where(similar, least[None, :], least.max()).min(axis=1))
            yield pd.DataFrame({"doc_id": ids, "links": similar @ np.array(copies), "least": least})

    keys = ["cluster", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "doc_id long, links long, least long")


@leaves_only_result("similar-documents")
def join_similar(
    docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM, recall: float = RECALL, keep: Sequence[str] = ()
) -> DataFrame:
    """The class of near duplicates of every document.

    Returns ``doc_id``, ``class_id`` (the least document id in the class) and
    ``n_links``: how many other documents have an ``n``-gram set whose Jaccard
    similarity to the document's own is ``threshold`` or more. Documents that
    are linked, directly or through others, form a class. ``recall`` is the
    chance that one pair at the threshold meets even in the largest buckets.

    Texts without words, NULL ones included, count as copies of each other.
    Ids must be unique. The columns named in ``keep`` stay; others than
    ``doc_id`` and ``text`` are ignored.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    sets = stored(ngram_sets(docs, n, keep), "ngram-sets")
    groups = stored(sets.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "equal-sets")
    firsts = groups.select(F.col("first").alias("doc_id"), "copies")
    empty = F.length("tokens") == 0
    sketches = stored(sets.where(~empty).select("doc_id", "sketch").join(firsts, "doc_id").drop("copies"), "sketches")

    near = components(_candidates(sketches, runs)).toDF("doc_id", "cluster")
    members = near.unionByName(near.select(F.col("cluster").alias("doc_id"), "cluster").distinct())
    sizes = near.groupBy("cluster").agg((F.count("*") + 1).alias("size"))
    clusters = stored(members.join(sizes, "cluster").join(firsts, "doc_id"), "clusters")
    links = stored(_links(clusters.join(sets.select("doc_id", "tokens"), "doc_id"), threshold), "links")

    classes = components(links.select(F.col("doc_id").alias("a"), F.col("least").alias("b"))).toDF("first", "class_id")
    counted = links.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    found = groups.join(classes, "first", "left").join(counted, "first", "left")
    return sets.select("doc_id", *keep, "set_key").join(found, "set_key").select(
        "doc_id",
        *keep,
        F.coalesce("class_id", "first").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


@leaves_only_result("chosen-documents")
def _chosen(docs: DataFrame, settings: dict[str, float]) -> DataFrame:
    """The ``mark`` of the document that stays of each class of near
    duplicates, and how many ``copies`` ``docs`` has of that very document."""
    row = F.monotonically_increasing_id()
    marked = docs.select(row.alias("doc_id"), "text", *(F.col(f"mark.{part}").alias(part) for part in _MARK))
    classes = join_similar(marked, keep=_MARK, **settings)
    documents = classes.groupBy("class_id", *_MARK).agg(F.count("*").alias("copies"))
    order = F.struct(F.isnull("id").alias("unnamed"), F.struct(*_MARK).alias("mark"), "copies")
    return documents.groupBy("class_id").agg(F.min(order).alias("first")).select("first.mark", "first.copies")


# What tells a document apart: its id, and 96 bits of hashes of its text.
_MARK = ("id", "hash", "check")


def one_of_each(docs: DataFrame, **settings: float) -> DataFrame:
    """The documents without their near duplicates: of each class, the one
    with the least id stays, or any if none has an id. Ids may repeat; of
    documents that are equal in id and text, one row stays.

    Texts are read again instead of being kept in between, so ``docs`` must
    give the same rows each time, as a stored table does.
    """
    mark = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.hash("text").alias("check"))
    rows = docs.select("text", F.struct("*").alias("document"), mark.alias("mark"))
    chosen = _chosen(rows, settings)
    single = rows.join(chosen.where("copies = 1"), "mark", "left_semi")
    repeated = rows.join(chosen.where("copies > 1"), "mark", "left_semi").dropDuplicates(["mark"])
    return single.unionByName(repeated).select("document.*")
