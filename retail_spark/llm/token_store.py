"""Store a corpus as token ids in compressed, searchable shards.

Documents are put in order of their id and cut into shards. Each shard is one
row, in a Parquet file of its own unless a partition needed several, with the
ids as a wavelet matrix (see :mod:`retail_spark.llm.wavelet`). A shard's
matrix answers which id stands where, how often an id occurs and where,
without unpacking it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_spark.llm.pieces import Cutter, PieceMemory
from retail_spark.llm.sizing import parts_for
from retail_spark.llm.textbytes import slices
from retail_spark.llm.wavelet import WaveletMatrix

_SHARDS = "shard long, n_ids long, doc_ids array<long>, sizes array<long>, matrix binary"
#: Byte-level BPE never merges a word with white space after it, but it reads
#: runs of mixed white space together, so those are not cut.
_CUTTER = Cutter(" \n", [char for char in map(chr, range(0x3001)) if char.isspace() and char not in " \n"])


def default_tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=4)
def _encoder(path: str) -> tuple[PieceMemory, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
    tokenizer = Tokenizer.from_file(path)
    levels = max(1, (tokenizer.get_vocab_size() - 1).bit_length())

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceMemory(encode, _CUTTER), levels


def _pack_shards(path: str, end_id: int, shard_ids: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, levels = _encoder(path)
        number = TaskContext.get().partitionId() << 32
        kind = np.uint16 if levels <= 16 else np.uint32
        docs: list[int | None] = []
        sizes: list[int] = []
        parts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts), levels)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([number], pa.int64()), "n_ids": pa.array([matrix.length], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "matrix": pa.array([matrix.to_bytes()], pa.binary())})

        for batch in batches:
            texts = batch.column("text")
            for low, high in slices(texts):
                ids, counts = memory.ids(texts[low:high])
                docs += batch.column("doc_id")[low:high].to_pylist()
                sizes += (counts + 1).tolist()
                parts.append(np.insert(ids, np.cumsum(counts), end_id).astype(kind))
                if sum(map(len, parts)) >= shard_ids:
                    yield shard()
                    number += 1
                    docs, sizes, parts = [], [], []
        if parts:
            yield shard()
    return pack


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 16 << 20,
                 shard_ids: int = 1 << 23) -> None:
    """Encode every whole text and write the ids in ascending order of doc_id.

    Each document is followed by ``end_id``; null and empty texts are that id
    alone. Documents with a null id come first, rows that repeat an id follow
    each other in order of their text, and an empty table writes an empty
    store. ``path`` must be new. A shard covers about ``shard_bytes`` of text
    and is closed early once it holds ``shard_ids`` ids.
    """
    parts = parts_for(docs, text_col, shard_bytes)
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_pack_shards(tokenizer_path or default_tokenizer_path(), end_id, shard_ids), _SHARDS)
     .write.option("compression", "zstd").parquet(path))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, docs, sizes, matrix in zip(*(batch.column(c) for c in ("shard", "doc_ids", "sizes", "matrix")),
                                              strict=True):
            ids = WaveletMatrix.from_bytes(matrix.as_buffer()).values().astype("<u4")
            lengths = sizes.values.to_numpy()
            ends = np.cumsum(lengths)
            data = memoryview(ids).cast("B")
            sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends, lengths, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.full(len(ends), shard.as_py()), pa.int64()), "doc_id": docs.values,
                "offset": pa.array(ends - lengths, pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64())})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts, its number of ids and their checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    found = shards.select("shard", "doc_ids", "sizes", "matrix").mapInArrow(
        _unpack, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
