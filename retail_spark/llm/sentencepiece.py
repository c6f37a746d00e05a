"""Encode and decode text with SentencePiece models on the tokenizers library.

The model file is parsed into its normaliser, the marker that stands for
blanks, the pieces with their scores and the byte fallback, and rebuilt as a
tokenizer of the tokenizers library. BPE and unigram models are supported.
Every distinct piece of text that a process encodes is also encoded by the
SentencePiece library. Where the two differ, the latter's ids are used and a
warning tells how many pieces were corrected, so the result always equals
SentencePiece's and a faulty rebuild shows.
"""

from __future__ import annotations

import hashlib
import os
import warnings
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from retail_spark.llm.pieces import Cutter, PieceMemory
from retail_spark.llm.textbytes import slices

MARK = "▁"
_UNIGRAM, _BPE = 1, 2
_CONTROL, _BYTE = 3, 6
#: Ids of known pieces that a process keeps, and bytes of text it encodes at once.
#: Small, because an executor has a process per core and other work leaves it
#: little memory.
_REMEMBERED, _AT_ONCE = 1 << 20, 1 << 19


def default_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """A SentencePiece model rebuilt for the tokenizers library."""

    def __init__(self, path: str) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self._rebuild(proto)

    def _rebuild(self, proto) -> None:
        names = [p.piece for p in proto.pieces]
        spec, kind = proto.normalizer_spec, proto.trainer_spec
        if kind.model_type == _BPE:
            model = models.BPE(vocab={name: i for i, name in enumerate(names)}, merges=_merges(proto),
                               unk_token=names[kind.unk_id], fuse_unk=True, byte_fallback=kind.byte_fallback)
        elif kind.model_type == _UNIGRAM:
            model = models.Unigram([(p.piece, p.score) for p in proto.pieces], kind.unk_id, kind.byte_fallback)
        else:
            raise ValueError(f"only BPE and unigram models are supported, not type {kind.model_type}")
        steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
        if spec.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if spec.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        os.environ.setdefault("RAYON_NUM_THREADS", "2")  # tasks share the cores of an executor
        self.tokenizer = Tokenizer(model)
        self.normalizer = normalizers.Sequence(steps)
        strip = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
        self.tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        self._prefixed = spec.add_dummy_prefix
        written = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode()
                   for p in proto.pieces] + [b""]
        self._written = np.frombuffer(b"".join(written), np.uint8)
        self._sizes = np.array([len(x) for x in written])
        joined = [p.piece for p in proto.pieces if p.type != _CONTROL and len(p.piece) > 1]
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.corrected = 0
        self.memory = PieceMemory(self._encode_new, self._cutter(joined), _REMEMBERED)

    @staticmethod
    def _cutter(joined: list[str]) -> Cutter | None:
        """Cut text before blanks, and around line ends, unless a piece of the
        model spans such a place. Marks in the text itself read as blanks."""
        if any(MARK in piece.lstrip(MARK) for piece in joined):
            return None
        return Cutter(" ", MARK, "" if any("\n" in piece for piece in joined) else "\n")

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        marked = [piece.replace(" ", MARK) for piece in pieces]
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        theirs = self.reference.encode([piece.replace(MARK, " ") for piece in marked], num_threads=1)
        wrong = [i for i, (a, b) in enumerate(zip(ours, theirs, strict=True)) if a != b]
        if wrong:
            self.corrected += len(wrong)
            warnings.warn(f"{self.corrected} pieces corrected to SentencePiece's ids, such as {pieces[wrong[0]]!r}",
                          RuntimeWarning, stacklevel=2)
        for i in wrong:
            ours[i] = theirs[i]
        return ours

    def normalise(self, texts: pa.Array) -> pa.Array:
        """The texts as the model reads them; null is empty."""
        return pa.array([self.normalizer.normalize_str(text) if text else "" for text in texts.to_pylist()],
                        pa.large_string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        return self.memory.ids(self.normalise(texts))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ids that lie end to end, ``counts`` of them per text.

        What each id stands for is looked up for all texts at once. Where byte
        pieces make no valid text, the tokenizer's decoder marks the gaps. Ids
        that the model lacks stand for nothing.
        """
        known = np.where((ids >= 0) & (ids < len(self._sizes)), ids, len(self._sizes) - 1)
        sizes = self._sizes[known]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        begins = (np.cumsum(self._sizes) - self._sizes)[known]
        raw = self._written[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        texts = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            try:
                text = raw[ends[low]:ends[high]].decode()
                texts.append(text.removeprefix(" ") if self._prefixed else text)
            except UnicodeDecodeError:
                texts.append(self.tokenizer.decode(ids[low:high].tolist(), skip_special_tokens=False))
        return texts

    def round_trip(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str], list[bool]]:
        """The ids of all texts, how many each has, the texts that they decode
        to, and whether those are the normalised texts."""
        plain = self.normalise(texts)
        ids, counts = self.memory.ids(plain)
        back = self.decode(ids, counts)
        read = (text.replace(MARK, " ") for text in plain.to_pylist())
        same = [a == (b.removeprefix(" ") if self._prefixed else b) for a, b in zip(back, read, strict=True)]
        return ids, counts, back, same


def _merges(proto) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best scores first."""
    scores = {p.piece: p.score for p in proto.pieces}
    found = []
    for place, piece in enumerate(proto.pieces):
        for cut in range(1, len(piece.piece)):
            left, right = piece.piece[:cut], piece.piece[cut:]
            if left in scores and right in scores:
                found.append((-piece.score, place, cut, left, right))
    return [(left, right) for *_, left, right in sorted(found)]


@lru_cache(maxsize=4)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per process."""
    return PieceCodec(path)


def encode(text: Column, model_path: str | None = None) -> Column:
    """A struct column with the piece ids of each whole text and their number.

    The ids are decoded again: decoded_sha256 is the digest of the text they
    give, and restored tells whether it is the normalised text, in which the
    model's marker reads as a blank. Null and empty texts have no ids.
    ``model_path`` is read on every executor and defaults to the model in the
    folder that TOKENIZER_DIR names.
    """
    path = model_path or default_model_path()

    @F.arrow_udf("struct<n_tokens: long, input_ids: array<int>, decoded_sha256: string, restored: boolean>")
    def apply(texts: pa.Array) -> pa.Array:
        values, sizes, digests, restored = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], []
        for low, high in slices(texts, _AT_ONCE):
            ids, counts, back, same = codec(path).round_trip(texts[low:high])
            values.append(ids)
            sizes.append(counts)
            digests += [hashlib.sha256(x.encode()).hexdigest() for x in back]
            restored += same
        counts = np.concatenate(sizes)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values))),
             pa.array(digests, pa.string()), pa.array(restored, pa.bool_())],
            names=["n_tokens", "input_ids", "decoded_sha256", "restored"])

    return apply(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text of a column of id arrays; null ids give an empty text."""
    path = model_path or default_model_path()

    @F.arrow_udf("string")
    def apply(rows: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        values = pc.fill_null(rows.flatten(), -1).to_numpy(zero_copy_only=False)
        return pa.array(codec(path).decode(values, counts), pa.string())

    return apply(ids)
