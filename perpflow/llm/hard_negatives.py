"""Hard negatives by exact inner-product search with shared candidate lists.

Anchors are the queries. Anchors and candidates are dealt into blocks, and each
task takes one block of either. It groups its anchors by direction. The angle
between a candidate and a group's centre, less the group's width, bounds the
angle to every member, and so the score. The candidates are sorted by that
bound once for each group, and every member walks the sorted list until what
follows can't reach its best results any more. So the results are exact, however
little of the list is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.llm.storage import leaves_only_result, stored
from perpflow.llm.workers import share_package

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LEAST, MOST = 50, 95
# Anchors and candidates that one task holds, at most about; candidates that a
# group's members score at a time; anchors in a group, on average.
BLOCK, STEP, GROUP = 50_000, 512, 64


def _groups(anchors: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of ``anchors``, unit vectors, grouped by the nearest of some of
    them, which are moved to the middle of their groups once."""
    centres = anchors[:: GROUP]
    for last in (False, True):
        nearest = np.argmax(anchors @ centres.T, axis=1)
        members = [np.flatnonzero(nearest == group) for group in range(len(centres))]
        members = [rows for rows in members if len(rows)]
        if last:
            yield from members
        centres = np.array([_unit(anchors[rows].sum(axis=0)) for rows in members])


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _walk(anchors: np.ndarray, candidates: np.ndarray, search: Callable) -> None:
    """Show every anchor the candidates in the order of its group's bounds.

    ``search(members, rows, scores)`` takes the scores of some anchors and
    candidates and returns, for each of these anchors, the least score that
    still matters to it.
    """
    lengths, sizes = np.linalg.norm(anchors, axis=1), np.linalg.norm(candidates, axis=1)
    directions, ways = _unit(anchors), _unit(candidates)
    for members in _groups(directions):
        centre = _unit(directions[members].sum(axis=0))
        width = np.arccos(np.clip(directions[members] @ centre, -1, 1)).max()
        apart = np.arccos(np.clip(ways @ centre, -1, 1))
        # A little more than the bound, for what rounding takes from it.
        bound = sizes * (np.cos(np.maximum(apart - width, 0)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        for at in range(0, len(order), STEP):
            rows = order[at : at + STEP]
            needed = search(members, rows, anchors[members] @ candidates[rows].T)
            if at + STEP < len(order):
                following = bound[order[at + STEP]]
                members = members[lengths[members] * following >= needed]
                if not len(members):
                    break


class _Best:
    """The best ``k`` candidates of each anchor, ties by the smaller id."""

    def __init__(self, anchors: int, ids: np.ndarray, k: int) -> None:
        self.k, self.ids = k, ids
        self.score = np.full((anchors, k), -np.inf)
        self.row = np.full((anchors, k), -1)

    def add(self, members: np.ndarray, rows: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Returns the score that a further candidate must reach."""
        hopeful = np.flatnonzero((allowed & (scores >= self.score[members, -1:])).any(axis=1))
        for at in hopeful:
            member = members[at]
            fits = np.flatnonzero(allowed[at] & (scores[at] >= self.score[member, -1]))
            score = np.concatenate([self.score[member], scores[at, fits]])
            row = np.concatenate([self.row[member], rows[fits]])
            best = np.lexsort((np.where(row < 0, 0, self.ids[row]), -score))[: self.k]
            self.score[member], self.row[member] = score[best], row[best]
        return self.score[members, -1]


def _vectors(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["vector"].to_numpy()).astype(np.float64)


def _positives(anchors: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each anchor's best candidates of its own label in a block."""
    ids, best = candidates["vec_id"].to_numpy(), None
    if len(anchors) and len(candidates):
        best = _Best(len(anchors), ids, k)
        labels, own, names = candidates["label"].to_numpy(), anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()

        def search(members: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
            allowed = (own[members, None] == labels[rows]) & (names[members, None] != ids[rows])
            return best.add(members, rows, scores, allowed)

        _walk(_vectors(anchors), _vectors(candidates), search)
    if best is None:
        return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")
    at, place = np.nonzero(best.row >= 0)
    return pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[at], "positive_id": ids[best.row[at, place]],
                         "positive_score": best.score[at, place].astype(np.int64)})


def _negatives(anchors: pd.DataFrame, candidates: pd.DataFrame, k: int, least: int, most: int) -> pd.DataFrame:
    """The best candidates of another label, in a block, whose score lies in
    the range that each positive of an anchor sets."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not len(anchors) or not len(candidates):
        return pd.DataFrame({name: [] for name in names}, dtype="int64")
    ids, labels, own = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), anchors["label"].to_numpy()
    places = max(map(len, anchors["positives"]))
    positive = np.full((len(anchors), places), -1, dtype=np.int64)
    for at, scores in enumerate(anchors["positives"]):
        positive[at, : len(scores)] = [found["positive_score"] for found in scores]
    # A negative score leaves no range; neither does a missing positive.
    low, high = -(-least * positive // 100), most * positive // 100
    best = [_Best(len(anchors), ids, k) for _ in range(places)]

    def search(members: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        other, needed = own[members, None] != labels[rows], np.full(len(members), np.inf)
        for place in range(places):
            floor, top = low[members, place], high[members, place]
            allowed = other & (scores >= floor[:, None]) & (scores <= top[:, None])
            reached = np.maximum(best[place].add(members, rows, scores, allowed), floor)
            needed = np.minimum(needed, np.where(floor <= top, reached, np.inf))
        return needed

    _walk(_vectors(anchors), _vectors(candidates), search)
    rows = []
    for place, found in enumerate(best):
        for at, rank in zip(*np.nonzero(found.row >= 0), strict=True):
            one = anchors["positives"].iloc[at][place]
            rows.append((anchors["vec_id"].iloc[at], one["positive_id"], one["positive_score"], ids[found.row[at, rank]], int(found.score[at, rank])))
    return pd.DataFrame(rows, columns=names).astype("int64")


def _searched(anchors: DataFrame, candidates: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every block of anchors with every block of
    candidates."""
    spark = candidates.sparkSession
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK))
    blocks = max(tasks, -(-candidates.count() // BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = anchors.withColumns({"asked": own(anchor_blocks), "block": every(blocks)})
    given = candidates.withColumns({"block": own(blocks), "asked": every(anchor_blocks)})
    return asked.groupBy("asked", "block").cogroup(given.groupBy("asked", "block")).applyInPandas(search, schema)


@leaves_only_result("hard-negatives")
def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that
    are not too like the anchor to be trusted.

    ``rows`` have a unique ``vec_id``, a ``label`` and a ``vector`` of whole
    numbers, all of one length; ``anchors`` says which rows are queries. The
    positives are the ``positives`` other rows of the anchor's label with the
    greatest inner product; the negatives are the ``negatives`` best rows of
    other labels whose score lies between ``least`` and ``most`` percent of the
    positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL label or vector
    take no part; an anchor without positives, or a positive without
    negatives, gives no row. Scores are exact below 2**53. Other columns are
    ignored.
    """
    share_package(rows.sparkSession)
    candidates = stored(rows.select("vec_id", "label", "vector", anchors.alias("anchor")).where("label is not null and vector is not null"), "candidates")
    queries = candidates.where("anchor").drop("anchor")
    candidates = candidates.drop("anchor")

    found = _searched(queries, candidates, partial(_positives, k=positives), "anchor_id long, positive_id long, positive_score long")
    turn = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = found.withColumn("turn", turn).where(F.col("turn") <= positives)
    # At most ``positives`` entries for each anchor.
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(queries.join(lists, "vec_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _searched(asked, candidates, partial(_negatives, k=negatives, least=least, most=most), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
