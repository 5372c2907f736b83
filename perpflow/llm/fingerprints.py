"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed. Of each ``WINDOW`` neighbouring
hashes the smallest is chosen, the rightmost of equal ones. So two texts that
share ``GRAM + WINDOW - 1`` characters in a row always share a chosen hash,
and its position says where.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from perpflow.llm.workers import share_package

GRAM, WINDOW = 24, 100
SLICE = 256
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def _gram_hashes(letters: np.ndarray, gram: int) -> np.ndarray:
    """The polynomial hash of each run of ``gram`` letters. Runs of twice the
    length come from two shorter ones, so few passes over the text do."""
    total, width, done = None, 1, 0
    hashes = letters.astype(np.uint64) + np.uint64(1)
    while width <= gram:
        if gram & width:
            part = hashes[done:]
            factor = np.uint64(pow(_BASE, width, _WORD))
            total = part if total is None else total[: len(part)] * factor + part
            done += width
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, _WORD)) + hashes[width:]
        width *= 2
    return total[: len(letters) - gram + 1]


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The least value of each ``window`` neighbours."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (window - width)], values[window - width :])


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The chosen hashes of ``text`` and their positions, as rows of two
    32-bit numbers in the order of the text.

    A text shorter than ``gram`` has one hash, that of the whole text; an
    empty text has none.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(letters):
        return np.empty((0, 2), dtype=np.uint32)
    hashes = _gram_hashes(letters, min(gram, len(letters)))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE) >> np.uint64(32)
    # The position counts down in the low half, so that of equal hashes the
    # rightmost is the least.
    last = np.uint64(2**32 - 1)
    ranked = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    chosen = _window_minima(ranked, min(window, len(ranked)))
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    return np.stack([chosen >> np.uint64(32), last - (chosen & last)], axis=1).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of chosen hashes that two fingerprints have in common, 0 to
    1; two empty ones are equal."""
    a, b = np.unique(one[:, 0]), np.unique(other[:, 0])
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def as_text(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits of hash and eight of position for each entry."""
    return fingerprint.astype(">u4").tobytes().hex()


@lru_cache(maxsize=2)
def _marks(text: str) -> np.ndarray:
    """The fingerprint of a text that may also be the next one asked for."""
    return winnow(text)


def fingerprint_batches(
    batches: Iterable[pd.DataFrame], text: str = "text", others: Mapping[str, str] | None = None, keep: Sequence[str] = ()
) -> Iterator[pd.DataFrame]:
    """``fingerprint_texts`` within a task, in slices of ``SLICE`` rows, so
    that few fingerprints are held at once."""
    others = dict(others or {})
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            rows = batch.iloc[at : at + SLICE]
            result = []
            for values in rows[[text, *others.values()]].itertuples(index=False, name=None):
                own, *beside = (_marks(value or "") for value in values)
                result.append([as_text(own), *(x for marks in beside for x in (as_text(marks), likeness(own, marks)))])
            names = ["fingerprint", *(x for name in others for x in (f"{name}_fingerprint", f"near_{name}"))]
            yield pd.concat([rows[["doc_id", *keep]].reset_index(drop=True), pd.DataFrame(result, columns=names)], axis=1)


def result_schema(keep: Mapping[str, str], others: Iterable[str] = ()) -> str:
    """The columns of ``fingerprint_texts``; ``keep`` maps names to types."""
    kept = "".join(f", {name} {kind}" for name, kind in keep.items())
    return f"doc_id long{kept}, fingerprint string" + "".join(f", {name}_fingerprint string, near_{name} double" for name in others)


def fingerprint_texts(
    rows: DataFrame, text: str = "text", others: Mapping[str, str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Fingerprints of a text column, and how like the texts beside it are.

    Returns ``doc_id`` and ``fingerprint``; and for each entry of ``others``,
    which maps a name to a column, that column's ``<name>_fingerprint`` and
    its ``near_<name>`` to the text. NULL counts as empty. The columns named
    in ``keep`` stay; others are ignored.
    """
    others = dict(others or {})
    schema = result_schema({name: rows.schema[name].dataType.simpleString() for name in keep}, others)
    share_package(rows.sparkSession)
    asked = rows.select("doc_id", text, *others.values(), *keep)
    return asked.mapInPandas(lambda batches: fingerprint_batches(batches, text, others, keep), schema)
