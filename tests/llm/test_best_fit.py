"""Best-fit packing: every token once, in few sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perpflow.llm import best_fit


@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_item_goes_to_the_fullest_bin_with_room(lengths):
    bins, room = best_fit.best_fit(np.array(lengths, dtype=np.int64), 50), {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        enough = [r for r in room.values() if r >= lengths[item]]
        assert room.get(bins[item], 50) == min(enough, default=50) and (bins[item] in room) == bool(enough)
        room[bins[item]] = room.get(bins[item], 50) - lengths[item]


def test_documents_are_packed_whole_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "TASK_ITEMS", 12)
    # Made-up texts, some with white space and marks that tokenizers treat in their own way.
    texts = [None, "", "  a   b \n c  ", "it's <|endoftext|> 12,5", "x" * 5000, *(f"word{i} " * (i * 7) for i in range(80))]
    rows = [(i if i % 9 else None, text, -1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(9)
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    packed = best_fit.pack_documents(docs, tokenizer, size=256).collect()
    tokens = Tokenizer.from_file(tokenizer)
    expected, total = [], 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        total += len(ids)
        starts = sorted({0, *range(len(ids), 0, -256)} - {len(ids)})
        expected += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(expected, key=str)
    used = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= 256 and len(used) <= total / 256 * 1.1 + 1
    assert best_fit.pack_documents(docs.limit(0), tokenizer).count() == 0
