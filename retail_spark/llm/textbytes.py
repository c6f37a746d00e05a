"""Split and hash the words of Arrow text columns with numpy.

All functions work on the UTF-8 bytes of a whole batch at once. A word is a
maximal run of word bytes inside one text, so no word crosses two texts.
Hashes are polynomials modulo 2**64 read off prefix sums, which makes the
hash of any word, or of any run of words, one subtraction and one product.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_WORD_BASE = 0x9E3779B97F4A7C15
_RUN_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

#: Bytes of words that are separated by blanks, tabs and line ends only.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of alphanumeric words: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[0x41:0x5B] = _CODES[0x61:0x7B]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd base and of its inverse."""
    known = _powers.get(base)
    if known is None or len(known[0]) < count:
        size = max(count, 1 << 16)
        pair = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        known = (pair[0], pair[1])
        if size <= 1 << 22:
            _powers[base] = known
    return known[0][:count], known[1][:count]


@dataclass
class Words:
    """The words of a batch of texts.

    data: the texts' bytes; start, end: byte range of every word; first:
    index of each text's first word, with the total at the end; hashes: one
    64-bit hash per word.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can do so.
    Python workers live for many tasks and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own.
    After the last one, memory that the work on them has freed is released."""
    _, bounds = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high
        low = high
    release_memory()


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per range of bytes; ``fold_case`` hashes A-Z as a-z."""
    powers, inverse = _powers_of(_WORD_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def split_words(texts: pa.Array, word_bytes: np.ndarray = UNSPACED, fold_case: bool = False) -> Words:
    """Find and hash all words; ``fold_case`` hashes A-Z as a-z."""
    data, bounds = text_bytes(texts)
    size = len(data)
    inside = word_bytes[data]
    before = np.zeros(size, dtype=bool)
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < size]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(size, dtype=bool)
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, bounds), range_hashes(data, start, end, fold_case))


def run_hashes(hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive words, by first word.

    ``which`` selects one of two independent hash functions.
    """
    count = len(hashes)
    if count < length:
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = _powers_of(_RUN_BASES[which], count + 1)
    sums = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum((mix(hashes + np.uint64(which)) if which else hashes) * powers[:count], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverse[:count - length + 1])


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Word indexes at which a run of ``length`` words fits into its text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)
