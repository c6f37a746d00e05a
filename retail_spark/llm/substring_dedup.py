"""Remove passages that repeat anywhere in a corpus.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Spark counts the hashes over the whole corpus; overlapping or touching
windows that occur more than once merge into maximal removal intervals.

The work is spread so that no passage, however common, gathers in one task:

1. Documents are dealt into chunks by id. Each chunk sends every distinct
   window hash once, packed by bucket, so a passage that fills a third of the
   corpus costs one hash per chunk.
2. Each bucket finds the hashes that more than one chunk sent and answers
   every chunk with a bit mask.
3. Each chunk meets its masks, merges the repeated windows and cuts the text.

The bucket number comes from a second, independent hash, so two different
windows are only confused if they agree in 64 bits and in the bucket. As the
number of buckets grows with the corpus, so does the effective hash length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.llm.sizing import parts_for
from retail_spark.llm.textbytes import run_hashes, run_starts, slices, split_words

_CUT_SCHEMA = ("doc_id long, n_words long, n_removed long, "
               "removed array<struct<start: long, end: long>>, kept_text string")


def _chunk_windows(texts: pa.Array, window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """First word, hash and bucket of every window, and each text's word count."""
    starts, hashes, owners, counts, words_before = [], [], [], [], 0
    for low, high in slices(texts):
        words = split_words(texts[low:high])
        at = run_starts(words.first, window)
        starts.append(at + words_before)
        hashes.append(run_hashes(words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64))
        owners.append((run_hashes(words.hashes, window, 1)[at] % np.uint64(buckets)).astype(np.int32)
                      if len(at) else np.zeros(0, np.int32))
        counts.append(np.diff(words.first))
        words_before += len(words.hashes)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(hashes), np.concatenate(owners), np.concatenate(counts)


def _distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows in order of (bucket, hash), and where a new value begins."""
    order = np.lexsort((hashes, owners))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owners[order[1:]] != owners[order[:-1]])
    return order, fresh


def _send_hashes(window: int, buckets: int):
    def send(group: pa.Table) -> pa.Table:
        _, hashes, owners, _ = _chunk_windows(group["text"], window, buckets)
        order, fresh = _distinct(hashes, owners)
        values, owners = hashes[order[fresh]], owners[order[fresh]]
        edges = np.flatnonzero(np.diff(owners, prepend=-1)) if len(owners) else np.zeros(0, np.int64)
        packed = [part.tobytes() for part in np.split(values, edges[1:])] if len(edges) else []
        return pa.table({
            "bucket": pa.array(owners[edges], pa.int32()),
            "chunk": pa.array(np.full(len(edges), group["chunk"][0].as_py()), pa.int32()),
            "hashes": pa.array(packed, pa.binary())})
    return send


def _answer(group: pa.Table) -> pa.Table:
    """Tell every chunk which of its hashes another chunk has sent as well."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
    values = np.concatenate(parts)
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    shared = np.zeros(len(values), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    masks = np.split(shared, np.cumsum([len(x) for x in parts])[:-1])
    some = [i for i, mask in enumerate(masks) if mask.any()]
    return pa.table({
        "chunk": group["chunk"].take(pa.array(some, pa.int64())),
        "bucket": group["bucket"].take(pa.array(some, pa.int64())),
        "mask": pa.array([np.packbits(masks[i]).tobytes() for i in some], pa.binary())})


def _cut_repeats(window: int, buckets: int):
    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        starts, hashes, owners, counts = _chunk_windows(group["text"], window, buckets)
        order, fresh = _distinct(hashes, owners)
        distinct_owner = owners[order[fresh]]
        low = np.searchsorted(distinct_owner, answers["bucket"].to_numpy())
        high = np.searchsorted(distinct_owner, answers["bucket"].to_numpy(), side="right")
        repeated = np.zeros(len(distinct_owner), dtype=bool)
        for a, b, mask in zip(low, high, answers["mask"], strict=True):
            repeated[a:b] = np.unpackbits(np.frombuffer(mask.as_buffer(), np.uint8), count=b - a)
        if len(order):
            repeated |= np.diff(np.append(np.flatnonzero(fresh), len(order))) > 1
        hit = starts[order[repeated[np.cumsum(fresh) - 1]]]
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        change = np.zeros(first[-1] + 1, dtype=np.int32)
        np.add.at(change, hit, 1)
        np.add.at(change, hit + window, -1)
        covered = np.cumsum(change[:-1]) > 0
        return _removals(group, covered, first)
    return cut


def _removals(group: pa.Table, covered: np.ndarray, first: np.ndarray) -> pa.Table:
    removed, spans, kept = [], [], []
    for i, text in enumerate(group["text"]):
        raw = text.as_buffer()
        words = raw.to_pybytes().split() if raw is not None else []
        mask = covered[first[i]:first[i + 1]]
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
        removed.append(int(mask.sum()))
        spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
        if len(edges):
            stays = np.append([0], edges.ravel()), np.append(edges.ravel(), [len(words)])
            words = [w for a, b in zip(stays[0][::2], stays[1][::2], strict=True) for w in words[a:b]]
        kept.append(b" ".join(words))
    return pa.table({
        "doc_id": group["doc_id"],
        "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text", chunk_bytes: int = 8 << 20) -> DataFrame:
    """Cut every word covered by a window of words that occurs more than once.

    Words are separated by blanks, tabs and line ends and compared unchanged.
    Windows are judged on the input, so every copy of a passage goes,
    including copies within one document. Returns per input row: doc_id,
    n_words, n_removed, removed (word ranges, end exclusive, maximal and in
    order) and kept_text (the other words, joined by single spaces).

    A null or empty text has no words and keeps an empty text. Rows that
    repeat are separate documents, so their passages count as repeated. Texts
    shorter than a window are never cut. An empty table gives an empty table,
    and other columns of the input are ignored.
    """
    chunks = parts_for(docs, text_col, chunk_bytes)
    dealt = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
             .repartition(chunks, "chunk"))
    sent = dealt.groupBy("chunk").applyInArrow(
        _send_hashes(window, chunks), "bucket int, chunk int, hashes binary")
    answers = (sent.repartition(chunks, "bucket").groupBy("bucket")
               .applyInArrow(_answer, "chunk int, bucket int, mask binary"))
    return (dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(_cut_repeats(window, chunks), _CUT_SCHEMA))
