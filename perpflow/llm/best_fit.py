"""Best-fit packing of whole documents, in rounds.

Every task packs its own documents: longest first, each into the fullest
sequence that still has room. Sequences that are nearly full are done. The
others go on as items of their own to fewer tasks, which pack them in the same
way, until one task has packed all that is left or a round no longer helps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perpflow.llm.packing import written_bytes
from perpflow.llm.storage import leaves_only_result, stored
from perpflow.llm.workers import share_package

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Sequences with less room are done; items that one task packs together.
LEAST_ROOM, TASK_ITEMS = 16, 100_000

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("offset", pa.int64())])
_SEQUENCES = ("used long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>")


class TextIds(dict):
    """The token ids of words with the space before them, as little-endian
    32-bit integers, for byte-level tokenizers that split words from spaces.

    It is emptied when it has grown to ``most`` words, which bounds its memory.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    # White space that is no single space between words: it may belong together
    # across a space. So may marks in angle brackets, which are special tokens.
    UNSPLITTABLE = re.compile(r"\s (?:\s|\Z)|<\|")

    def __init__(self, definition: str, most: int = 500_000) -> None:
        super().__init__()
        byte_of, vocabulary = written_bytes(), json.loads(definition)["model"]["vocab"]
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if all(c in byte_of for c in token)}
        self.fast = tiktoken.Encoding("words", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.stops = {stop: self.plain(stop) for stop in ".,"}

    def plain(self, text: str) -> bytes:
        return np.array(self.fast.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in self.stops and word[-2].isalnum():
            ids = self[word[:-1]] + self.stops[word[-1]]
        else:
            ids = self.plain(f" {word}")
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if self.UNSPLITTABLE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


@cache
def _text_ids(definition: str) -> TextIds:
    """One for each Python worker, which keeps it from task to task."""
    return TextIds(definition)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The number of the bin that each item goes to: longest first, each into
    the fullest bin that has room for it."""
    bins, made = np.empty(len(lengths), dtype=np.int64), 0
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            into = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, into, made = size, made, made + 1
        by_room[room - length].append(into)
        rooms |= 1 << (room - length)
        bins[item] = into
    return bins


def _packed(items: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Items (``used`` and ``pieces``) packed together into fewer of them."""
    used = items["used"].to_numpy()
    bins = best_fit(used, size)
    order = np.argsort(bins, kind="stable")
    ordered = items["pieces"].take(pa.array(order))
    ends = np.cumsum(np.bincount(bins[order], weights=ordered.value_lengths().to_numpy()).astype(np.int64))
    pieces = ordered.flatten()
    lengths = pieces.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    starts = np.concatenate([[0], ends[:-1]])
    offset = before - np.repeat(before[starts], ends - starts)
    pieces = pa.StructArray.from_arrays([*pieces.flatten()[:-1], pa.array(offset)], fields=list(PIECE))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pieces)
    return pa.RecordBatch.from_arrays([pa.array(np.bincount(bins, weights=used).astype(np.int64)), lists], names=["used", "pieces"])


def _single(rows: list[tuple]) -> pa.RecordBatch:
    """Pieces as items of their own."""
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), PIECE, strict=False)]
    pieces = pa.StructArray.from_arrays([*columns, pa.array(np.zeros(len(rows), dtype=np.int64))], fields=list(PIECE))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1), pa.int32()), pieces)
    return pa.RecordBatch.from_arrays([columns[3], lists], names=["used", "pieces"])


def local_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents of each task, tokenised and packed among themselves.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file. Returns the
    tokens ``used`` of each sequence and its ``pieces``.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, waiting = _text_ids(definition), np.array([END_OF_TEXT], dtype="<u4").tobytes(), []
        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.of_text(text.as_py() or "") + end
                first = (len(ids) // 4 - 1) % size + 1
                for piece, start in enumerate([0, *range(first, len(ids) // 4, size)]):
                    own = ids[4 * start : 4 * (start + size if piece else first)]
                    row = (doc_id, piece, start, len(own) // 4, zlib.crc32(own))
                    (waiting if len(own) < 4 * size else full).append(row)
                if len(waiting) >= TASK_ITEMS:
                    yield _packed(_single(waiting), size)
                    waiting = []
            if full:
                yield _single(full)
        if waiting:
            yield _packed(_single(waiting), size)

    share_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(pack, _SEQUENCES)


def _merged(sequences: DataFrame, size: int) -> DataFrame:
    """The sequences of each task packed together, at most ``TASK_ITEMS`` at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= TASK_ITEMS:
                yield _packed(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], size)
                waiting, rows = [], 0
        if rows:
            yield _packed(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], size)

    return sequences.mapInArrow(pack, _SEQUENCES)


@leaves_only_result("best-fit-sequences")
def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents in as few sequences of at most ``size`` tokens as best fit
    needs.

    A document is its token ids and ``END_OF_TEXT``; NULL texts count as empty.
    Only documents of more than ``size`` tokens are cut; what is over a multiple
    of ``size`` is their first piece. Returns a row for each piece: ``doc_id``,
    ``piece`` from 0, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence. Ids may
    repeat or be NULL; other columns are ignored.
    """
    packed = stored(local_sequences(docs, tokenizer, size), "local-sequences")
    done, before = packed.where(F.col("used") > size - LEAST_ROOM), None
    left = packed.where(F.col("used") <= size - LEAST_ROOM)
    while True:
        items = left.count()
        tasks = -(-items // TASK_ITEMS)
        if items < 2 or (before is not None and items > 0.99 * before):
            break
        packed = stored(_merged(left.repartition(tasks), size), "merged-sequences")
        if tasks == 1:
            left = packed
            break
        done = done.unionByName(packed.where(F.col("used") > size - LEAST_ROOM))
        left, before = packed.where(F.col("used") <= size - LEAST_ROOM), items
    numbered = done.unionByName(left).withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.explode("pieces").alias("piece")).select("piece.doc_id", "piece.piece", "piece.start", "piece.length", "piece.ids_crc32", "sequence_id", "piece.offset")
