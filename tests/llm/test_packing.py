"""Packed sequences hold every token once, without gaps and with little padding."""

import numpy as np
from helpers import prose, table
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from retail_spark.llm import packing

TEXTS = [None, "", "It's  3,000!\n\tÜnï 漢字", "a" * 3000, prose(1, 4000), prose(2, 90), prose(3, 7), " \n", "x y"]


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 400, 900)
    sums = np.bincount(packing.balanced_windows(sizes, 60), sizes)
    assert len(sums) == 60 and sums.max() - sums.min() < 40


def test_parts_cover_all_pieces_within_capacity():
    rng = np.random.default_rng(4)
    for sizes in (np.array([5]), np.full(7, 64), rng.integers(1, 65, 200), np.array([63, 63, 63, 2, 1])):
        parts = packing.pack(sizes.astype(np.int64), 64)
        sums = np.bincount(parts[:, 3], parts[:, 2])
        assert sums.max() <= 64 and len(sums) == -(-sizes.sum() // 64)
        ends = {}
        for piece, start, length, _ in sorted(map(tuple, parts)):
            assert start == ends.get(piece, 0) and length > 0
            ends[piece] = start + length
        assert ends == dict(enumerate(sizes))


def test_sequences_hold_every_token_once(spark):
    rows = [*enumerate(TEXTS), (1, "twice"), (None, "no id")]
    found = packing.pack_documents(table(spark, rows), capacity=64, pool_pieces=20).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    want = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in rows)
    places, documents = {}, {}
    for row in found:
        assert len(row.ids) == 4 * row.length
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
    got = [sum((ids for _, ids in sorted(parts)), []) for parts in documents.values()]
    assert sorted(got) == want
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_empty_table_has_no_sequences(spark):
    assert packing.pack_documents(table(spark, [(1, "a")]).where(F.lit(False))).count() == 0
