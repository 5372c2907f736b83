"""Packing of tokenised documents into training sequences.

Only the histogram of piece lengths decides the packing. Lengths are placed
longest first, each into the emptiest sequences that still have room, by
counting how many sequences share one pattern of lengths. The patterns are
then handed back to the pieces: the n-th piece of a length takes the n-th
place that the patterns have for that length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perpflow.llm.workers import share_package

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
# Pieces of one length are ranked in independent groups of about so many.
RANK_GROUP = 1_000


def written_bytes() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _fast_words(definition: str) -> tiktoken.Encoding:
    """The tokenizer's merges as ranks, for single words of lower-case letters.

    The vocabulary writes bytes as printable characters and marks a word's end
    by ``</w>``; here a zero byte marks it. A token's id is its rank.
    """
    byte_of, ranks = written_bytes(), {}
    for token, rank in json.loads(definition)["model"]["vocab"].items():
        letters = token.removesuffix("</w>") or token
        if all(letter in byte_of for letter in letters) and not token.startswith("<|"):
            ranks[bytes(byte_of[letter] for letter in letters) + b"\0" * (letters != token)] = rank
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """The token ids of words, as little-endian 32-bit integers.

    For tokenizers that never join characters across white space. It is
    emptied when it has grown to ``most`` words, which bounds its memory.
    """

    def __init__(self, definition: str, most: int = 500_000) -> None:
        super().__init__()
        self.tokenizer, self.fast, self.most = Tokenizer.from_str(definition), _fast_words(definition), most

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2].isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word.islower() and is_normalized("NFC", word):
            ids = np.array(self.fast.encode_ordinary(f"{word}\0"), dtype="<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        # The tokenizer lower-cases too. Doing it first makes more words equal;
        # a sigma's lower case depends on its place, and marks in angle
        # brackets are special tokens only as they are written.
        plain = text if "Σ" in text or "<|" in text else text.lower()
        return b"".join(map(self.__getitem__, plain.replace("\n", " ").split(" ")))


@cache
def _word_ids(definition: str) -> WordIds:
    """One for each Python worker, which keeps it from task to task."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The documents' token ids, each document's followed by ``END_OF_TEXT``,
    cut into pieces of ``size`` and a shorter rest.

    ``tokenizer`` is the path of a ``tokenizers`` file that lower-cases and
    splits at white space. Returns ``doc_id``, ``start`` (ids before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens`` and, with ``with_ids``,
    the ``ids``. A NULL text counts as empty and gives one piece of one id.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.of_text(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    if with_ids:
                        pieces.append(piece)
            columns = [pa.array(column, pa.int64()) for column in np.array(rows, dtype=np.int64).reshape(-1, 5).T]
            if with_ids:
                offsets = np.concatenate([[0], np.cumsum([len(piece) // 4 for piece in pieces])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(pieces), dtype="<i4")))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names=names)

    share_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill a sequence of ``size``, and how many
    sequences have each; together they hold every length as often as
    ``histogram`` says."""
    by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        waiting = histogram[length]
        while waiting:
            space = max((space for space, packs in by_space.items() if packs), default=0)
            if space < length:
                by_space[size - length].append(((length,), waiting))
                break
            pattern, packs = by_space[space].pop()
            used = min(packs, waiting)
            if used < packs:
                by_space[space].append((pattern, packs - used))
            by_space[space - length].append(((*pattern, length), used))
            waiting -= used
    return [pack for packs in by_space.values() for pack in packs]


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each lies.

    A piece has a ``doc_id``, a ``start`` and a ``length`` of 1 to ``size``;
    all columns stay. The driver sees one number for each length, and all that
    is broadcast depends on the lengths, not on the data. An empty table stays
    empty. ``pieces`` must give the same rows each time, as a stored table does.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, sequences, used = [], 0, defaultdict(int)
    for pattern, packs in packing_patterns(histogram, size):
        offset = 0
        for length in pattern:
            places.append((length, used[length], used[length] + packs, sequences, offset))
            used[length] += packs
            offset += length
        sequences += packs
    places = spark.createDataFrame(places, "length long, first long, behind long, sequence long, place long")
    groups = spark.createDataFrame([(length, -(-n // RANK_GROUP)) for length, n in histogram.items()], "length long, groups long")

    key = pieces.select("length", F.xxhash64("doc_id", "start").alias("mixed"), F.struct("doc_id", "start").alias("order"), F.struct("*").alias("piece"))
    grouped = key.join(F.broadcast(groups), "length").withColumn("rank_group", F.pmod("mixed", "groups"))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("length", "rank_group").count()
    starts = counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    # Tokens are shuffled once: the join with the starts has the window's keys.
    turn = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("order")) - 1
    ranked = grouped.withColumn("turn", turn).join(starts, ["length", "rank_group"]).withColumn("rank", F.col("turn") + F.col("before"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first and rank < behind")
    return placed.select("piece.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), F.col("place").alias("offset"))
