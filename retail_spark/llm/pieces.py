"""Remember the token ids of text pieces that keep coming back.

Subword tokenizers never merge across certain places, such as the blank
between two words. Text cut there can be encoded piece by piece, and as most
pieces repeat, the tokenizer only has to see each of them once per process.
Pieces are cut, hashed and looked up for a whole batch at a time with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from retail_spark.llm.textbytes import range_hashes, text_bytes

_AT_ONCE = 4096


class Cutter:
    """Where a text can be cut: before every run of blanks.

    blanks: ASCII characters that count as blanks; sticky: characters after
    which a blank is not cut off; alone: an ASCII character that is a piece
    of its own wherever it stands.
    """

    def __init__(self, blanks: str, sticky: Iterable[str], alone: str = "") -> None:
        self._blank = np.isin(np.arange(256), list(blanks.encode()))
        codes = [char.encode() for char in sticky]
        self._sticky = [(size, np.array([int.from_bytes(c) for c in codes if len(c) == size]))
                        for size in sorted({len(c) for c in codes})]
        self._alone = alone.encode()

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The first byte of every piece of texts that lie end to end."""
        blank = self._blank[data]
        begins = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        before = begins - 1
        free = np.ones(len(begins), dtype=bool)
        for size, codes in self._sticky:
            code = sum(data[np.maximum(before - i, 0)].astype(np.int64) << 8 * i for i in range(size))
            free &= ~np.isin(code, codes)
        first = np.zeros(len(data) + 1, dtype=bool)
        first[begins[free]] = True
        if self._alone:
            places = np.flatnonzero(data == self._alone[0])
            first[places] = first[places + 1] = True
        first[bounds[:-1]] = True
        return np.flatnonzero(first[:-1])


class PieceMemory:
    """Encodes texts by their pieces, with a bounded memory of known pieces.

    encode: gives the ids of new pieces; cutter: cuts texts into pieces, None
    keeps them whole; limit: ids to remember. Frequent pieces come early, so
    later ones are encoded anew in each batch. A piece is known by a 64-bit
    hash of its bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cutter: Cutter | None,
                 limit: int = 1 << 22) -> None:
        self._encode, self._cutter, self._limit = encode, cutter, limit
        self._keys = np.zeros(0, np.uint64)
        self._at, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        starts = self._cutter.starts(data, bounds) if self._cutter else np.unique(bounds[:-1][np.diff(bounds) > 0])
        ends = np.append(starts[1:], len(data))
        hashes, sample, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self._keys, assume_unique=True)
        keys, at, sizes, ids = self._with_new(hashes[new], data, starts[sample[new]], ends[sample[new]])
        if len(ids) <= self._limit:
            self._keys, self._at, self._sizes, self._ids = keys, at, sizes, ids
        place = np.searchsorted(keys, hashes)[which]
        counts = sizes[place].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(counts)])
        found = ids[np.arange(total[-1]) + np.repeat(at[place] - total[:-1], counts)]
        return found, np.diff(total[np.searchsorted(starts, bounds)])

    def _with_new(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The memory with some new pieces, sorted by hash."""
        if not len(hashes):
            return self._keys, self._at, self._sizes, self._ids
        raw, sizes, ids = data.tobytes(), [self._sizes], [self._ids]
        for low in range(0, len(starts), _AT_ONCE):
            spans = zip(starts[low:low + _AT_ONCE].tolist(), ends[low:low + _AT_ONCE].tolist(), strict=True)
            lists = self._encode([raw[a:b].decode() for a, b in spans])
            sizes.append(np.fromiter(map(len, lists), np.int32, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int32, int(sizes[-1].sum())))
        added = np.concatenate(sizes[1:])
        at = np.concatenate([self._at, len(self._ids) + np.cumsum(added, dtype=np.int64) - added])
        keys = np.concatenate([self._keys, hashes])
        order = np.argsort(keys, kind="stable")
        return keys[order], at[order], np.concatenate(sizes)[order], np.concatenate(ids)
