"""Find the words of benchmark items inside documents.

A Wu-Manber multi-pattern search over words: a shift table, indexed by the
hash of a block of two words, tells how far a search position can jump
without missing a pattern. Where the shift is zero, the patterns that end in
that block are fetched from their suffix bucket and compared word by word.
All texts of a batch are searched in lockstep, one numpy step for thousands
of positions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.sizing import parts_for
from retail_spark.llm.textbytes import ALPHANUMERIC, mix, slices, split_words
from retail_spark.session import ensure_checkpoint_dir

_FOUND = "struct<n_words: long, hits: array<struct<start: int, end: int>>, items: array<string>>"
_HITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_STRIDE = 256


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block of ``size`` (1 or 2) words that starts at each word."""
    if size == 1:
        return hashes
    return mix(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:])


class PatternTable:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, patterns: np.ndarray, owners: np.ndarray) -> None:
        """patterns: one row of word hashes each; owners: the item of each."""
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        blocks = np.stack([_blocks(row, self.block) for row in patterns])
        suffix = blocks[:, -1]
        order = np.argsort(suffix, kind="stable")
        self.patterns, self.owners, self.suffix = patterns[order], owners[order], suffix[order]
        places = blocks.shape[1]
        bits = max(12, int(blocks.size * 8).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, places, dtype=np.int32)
        for place in range(places):
            np.minimum.at(self.shift, (blocks[:, place] & self.mask).astype(np.int64), places - 1 - place)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the word at which each starts, and its item."""
        if len(hashes) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        last = first[1:] - self.length
        pieces = np.maximum((last - first[:-1]) // _STRIDE + 1, 0) * (last >= first[:-1])
        begin = np.cumsum(pieces) - pieces
        at = (np.repeat(first[:-1] - begin * _STRIDE, pieces) + np.arange(pieces.sum()) * _STRIDE)
        stop = np.minimum(at + _STRIDE - 1, np.repeat(last, pieces))
        shifts = self.shift[(_blocks(hashes, self.block) & self.mask).astype(np.int64)]
        tail, candidates = self.length - self.block, []
        while len(at):
            jump = shifts[at + tail]
            candidates.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            active = at <= stop
            at, stop = at[active], stop[active]
        return self._confirm(hashes, np.concatenate(candidates) if candidates else np.zeros(0, np.int64))

    def _confirm(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = at + self.length
        block = hashes[end - 1] if self.block == 1 else mix(
            hashes[end - 2] * np.uint64(0xD6E8FEB86659FD93) + hashes[end - 1])
        low = np.searchsorted(self.suffix, block)
        count = np.searchsorted(self.suffix, block, side="right") - low
        some = count > 0
        at, low, count = at[some], low[some], count[some]
        place = np.repeat(at, count)
        which = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        for word in range(self.length):
            same = hashes[place + word] == self.patterns[which, word]
            place, which = place[same], which[same]
        return place, self.owners[which]


def pattern_tables(texts: Sequence[str | None], window: int) -> list[PatternTable]:
    """Tables of every window of every item; an item with fewer words than a
    window is one pattern, and items are grouped by pattern length."""
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC, fold_case=True)
    rows: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[int]] = {}
    for item, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        length = min(window, int(high - low))
        for start in range(low, high - length + 1) if length else ():
            rows.setdefault(length, []).append(words.hashes[start:start + length])
            owners.setdefault(length, []).append(item)
    return [PatternTable(np.stack(rows[n]), np.array(owners[n])) for n in sorted(rows)]


def _scan(texts: pa.Array, before: pa.Array | None, tables: list[PatternTable], names: np.ndarray) -> pa.Array:
    counts, hits, items = [], [], []
    old = before.to_pylist() if before is not None else None
    for low, high in slices(texts):
        words = split_words(texts[low:high], ALPHANUMERIC, fold_case=True)
        change = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for table in tables:
            place, item = table.search(words.hashes, words.first)
            np.add.at(change, place, 1)
            np.add.at(change, place + table.length, -1)
            places.append(place)
            found.append(item)
        owner = np.searchsorted(words.first, np.concatenate(places), side="right") - 1
        pairs = np.unique(np.stack([owner, np.concatenate(found)]), axis=1)
        bounds = np.searchsorted(pairs[0], np.arange(high - low + 1))
        if old is not None:
            for i, row in enumerate(old[low:high]):
                for span in row["hits"]:
                    change[words.first[i] + span["start"]] += 1
                    change[words.first[i] + span["end"]] -= 1
        covered = np.cumsum(change[:-1]) > 0
        marked = np.add.reduceat(np.append(covered, False), words.first[:-1]) * (np.diff(words.first) > 0)
        for i in range(high - low):
            spans = []
            if marked[i]:
                mask = covered[words.first[i]:words.first[i + 1]]
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": int(a), "end": int(b)} for a, b in edges]
            hits.append(spans)
            known = set(old[low + i]["items"]) if old is not None else set()
            items.append(sorted(known.union(names[pairs[1][bounds[i]:bounds[i + 1]]].tolist())))
        counts.append(np.diff(words.first))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(hits, _HITS_TYPE),
         pa.array(items, pa.list_(pa.string()))], names=["n_words", "hits", "items"])


def with_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                           found_col: str = "found", part_bytes: int = 16 << 20) -> DataFrame:
    """Add a struct column that tells which words of a text repeat benchmark items.

    ``benchmark`` has item_id and text. Words are runs of ASCII letters and digits
    and of any character beyond ASCII, with A-Z read as a-z. A window is ``window``
    consecutive words of an item; an item with fewer words is one window. The struct
    holds n_words, hits (ranges of words inside any occurrence of a window, end
    exclusive, maximal) and items (distinct ids of the items found, sorted as text).

    Null or empty texts have no words and no hits. Items without words are never
    found, repeated items count once, and a null item id reads as an empty one. A
    column that already has the name ``found_col`` is replaced. The benchmark is
    searched for in parts of about ``part_bytes`` of text. What one part found is
    written to the shared checkpoint folder before the next part is read, so the
    driver and the executors hold one part at a time, whatever the benchmark's size.
    """
    parts = parts_for(benchmark, "text", part_bytes)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for part in range(parts):
        if part:
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().collect()
        search = _searcher([r["item"] for r in rows], [r["text"] for r in rows], window)
        docs = docs.withColumn(found_col, search(F.col(text_col), F.col(found_col) if part else None))
    return docs


def _searcher(names: list[str], texts: list[str | None], window: int):
    labels = np.array(names, dtype=object)
    kept: list[list[PatternTable]] = []

    def tables() -> list[PatternTable]:
        if not kept:
            kept.append(pattern_tables(texts, window))
        return kept[0]

    @F.arrow_udf(_FOUND)
    def search(text: pa.Array) -> pa.Array:
        return _scan(text, None, tables(), labels)

    @F.arrow_udf(_FOUND)
    def search_more(text: pa.Array, before: pa.Array) -> pa.Array:
        return _scan(text, before, tables(), labels)

    return lambda text, before: search(text) if before is None else search_more(text, before)


def hit_words(found: Column) -> Column:
    """The number of words inside the hit ranges of :func:`with_benchmark_overlap`."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
