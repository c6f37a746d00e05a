"""Pack documents into token sequences of equal capacity with little padding.

A document longer than a sequence fills as many whole sequences as it can.
What is left of it, and every shorter document, is dealt into windows by
Karmarkar-Karp differencing: each piece starts as a partial partition of its
own, and the two partial partitions with the largest imbalance are merged over
and over, the fullest windows of one with the emptiest of the other, until one
partition is left. There are as few windows as the pieces need, and as they are
nearly equal, all of them are nearly full. The little by which some exceed the
capacity is cut off and fills the room that the others have left.

Documents are packed where they are read. No text and no token is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_spark.llm.pieces import Cutter, PieceMemory
from retail_spark.llm.textbytes import slices

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_tokenizer_path() -> str:
    """The lower-casing BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
    tokenizer = Tokenizer.from_file(path)

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceMemory(encode, Cutter(" \n", ()))  # this tokenizer drops blanks, so no token spans one


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal pieces into ``windows`` windows of nearly equal sums by multiway
    differencing; returns the window of each piece.

    A partial partition lists the sums of its non-empty windows, largest first,
    and one piece of each window, which stands for all pieces in it.
    """
    leader = np.arange(len(sizes))
    partitions = [(-int(size), i, np.array([size], np.int64), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(partitions)
    for tie in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, pieces = heapq.heappop(partitions)
        _, _, more_sums, more_pieces = heapq.heappop(partitions)
        both = max(0, len(sums) + len(more_sums) - windows)  # windows that have to take from both sides
        if both:
            sums[-both:] += more_sums[:both][::-1]
            leader[more_pieces[:both][::-1]] = pieces[-both:]
        sums, pieces = np.concatenate([sums, more_sums[both:]]), np.concatenate([pieces, more_pieces[both:]])
        order = np.argsort(-sums, kind="stable")
        sums, pieces = sums[order], pieces[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(partitions, (-int(spread), tie, sums, pieces))
    while True:  # follow the pieces that stand for others up to those of the last partition
        above = leader[leader]
        if np.array_equal(above, leader):
            return np.unique(leader, return_inverse=True)[1]
        leader = above


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Deal pieces into windows of at most ``capacity``, cutting a few of them.

    Returns one row (piece, start in the piece, length, window) per part. There
    is one more window whenever the pieces exceed the capacity of those before.
    """
    windows = 0
    while windows * capacity < sizes.sum():
        windows += 1
    found = balanced_windows(sizes, windows)
    room = capacity - np.bincount(found, sizes, windows).astype(np.int64)
    lengths, moved = sizes.copy(), []
    for piece in np.argsort(sizes, kind="stable").tolist():  # short pieces move whole, longer ones are cut
        excess = min(-int(room[found[piece]]), int(lengths[piece]))
        if excess > 0:
            lengths[piece] -= excess
            room[found[piece]] += excess
            moved.append((piece, int(lengths[piece]), excess))
    free = iter(np.flatnonzero(room > 0).tolist())
    window, left, parts = -1, 0, []
    for piece, start, length in moved:
        while length:
            if not left:
                window = next(free)
                left = int(room[window])
            part = min(left, length)
            parts.append((piece, start, part, window))
            start, length, left = start + part, length - part, left - part
    stay = np.flatnonzero(lengths)
    kept = np.stack([stay, np.zeros_like(stay), lengths[stay], found[stay]], axis=1)
    return np.concatenate([kept, np.array(parts, np.int64).reshape(-1, 4)])


class _Pool:
    """Pieces of documents that wait for their sequence."""

    def __init__(self, capacity: int, number: int) -> None:
        self.capacity, self.number = capacity, number
        self.rows: list[tuple[int | None, int, bytes, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.capacity):
            self.rows.append((doc_id, start, ids[start:start + self.capacity].tobytes(), len(ids)))

    def sequences(self) -> pa.RecordBatch:
        """All waiting pieces with their places; the pool is empty afterwards."""
        sizes = np.array([len(ids) // 4 for _, _, ids, _ in self.rows], np.int64)
        whole, short = np.flatnonzero(sizes == self.capacity), np.flatnonzero(sizes < self.capacity)
        parts = np.stack([whole, np.zeros_like(whole), sizes[whole], np.arange(len(whole))], axis=1)
        if len(short):
            more = pack(sizes[short], self.capacity)
            more[:, 0], more[:, 3] = short[more[:, 0]], more[:, 3] + len(whole)
            parts = np.concatenate([parts, more])
        piece, begin, length, window = parts[np.argsort(parts[:, 3], kind="stable")].T
        before = np.cumsum(length) - length
        docs, starts, ids, totals = zip(*(self.rows[i] for i in piece), strict=True)
        cut = [x[4 * a:4 * (a + n)] for x, a, n in zip(ids, begin, length, strict=True)]
        batch = pa.RecordBatch.from_pydict({
            "doc_id": pa.array(docs, pa.int64()), "start": pa.array(np.array(starts) + begin),
            "length": pa.array(length), "ids": pa.array(cut, pa.binary()), "doc_tokens": pa.array(totals, pa.int64()),
            "sequence_id": pa.array(self.number + window),
            "offset": pa.array(before - before[np.searchsorted(window, window)])})
        self.number += int(window[-1]) + 1
        self.rows = []
        return batch


def _packer(path: str, end_id: int, capacity: int, pool_pieces: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, pool = _encoder(path), _Pool(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts, docs = batch.column("text"), batch.column("doc_id")
            for low, high in slices(texts):
                ids, counts = memory.ids(texts[low:high])
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                for doc_id, end, count in zip(docs[low:high].to_pylist(), ends, counts + 1, strict=True):
                    pool.add(doc_id, ids[end - count:end])
                    if len(pool.rows) >= pool_pieces:
                        yield pool.sequences()
        if pool.rows:
            yield pool.sequences()
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", pool_pieces: int = 4096) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack the ids into
    sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: doc_id, start (ids of the document
    before the piece), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens (ids of the whole document), sequence_id and offset (where the
    piece starts in its sequence). The pieces of a sequence follow each other
    without gaps; what it lacks to ``capacity`` is padding, for the reader to add.

    Null and empty texts are the end id alone. Rows that repeat an id, or have
    none, are documents of their own, and an empty table gives no rows. Very long
    texts fill many sequences. ``pool_pieces`` pieces of one partition are dealt
    at a time, which bounds memory. The padding of a pool is less than one sequence.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_packer(tokenizer_path or default_tokenizer_path(), end_id, capacity, pool_pieces), _PIECES)
