"""Tell the language of a text with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter keeps its largest response in the window, and a softmax
layer turns those into language probabilities. A text's answer is the mean
over all of its windows, so every byte counts however long the text is.

The network is trained in numpy on a bounded sample of labelled windows. For
inference the filters are folded into tables indexed by byte pairs, which
turns a convolution into a few lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.llm.textbytes import slices, text_bytes

UNDETERMINED = "und"
WINDOW = 256
_WIDTHS = (2, 3, 4)
_FILTERS = 8
_SPAN = 4
_LETTER = regex.compile(r"\p{L}")
_BUCKETS = 64


@dataclass
class ByteNetwork:
    """Trained weights. kernels: one (4, 256, filters) table per width, with
    zeros beyond the width; weights and bias: the softmax layer."""

    languages: list[str]
    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Filter responses by pairs of neighbouring bytes."""
        pairs = [[(k[i][:, None, :] + k[i + 1][None, :, :]).reshape(65536, -1) for i in (0, 2)] for k in self.kernels]
        return [tables if np.any(tables[1]) else tables[:1] for tables in pairs]


def _pooled(windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
    """The largest response of every filter in every window."""
    codes = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
    places = windows.shape[1] - _SPAN + 1
    out = []
    for parts in tables:
        response = parts[0][codes[:, :places]]
        if len(parts) > 1:
            response += parts[1][codes[:, 2:2 + places]]
        out.append(response.max(axis=1))
    return np.concatenate(out, axis=1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600,
        batch: int = 64, rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Train on windows of bytes with Adam; ``labels`` index ``languages``."""
    rng = np.random.default_rng(seed)
    count, total = len(languages), _FILTERS * len(_WIDTHS)
    kernels = [rng.normal(0, 0.3, (_SPAN, 256, _FILTERS)).astype(np.float32) for _ in _WIDTHS]
    for kernel, width in zip(kernels, _WIDTHS, strict=True):
        kernel[width:] = 0
    state = [*kernels, np.zeros((total, count), np.float32), np.zeros(count, np.float32)]
    means, squares = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1) if count > 1 and len(windows) else ():
        pick = rng.integers(0, len(windows), batch)
        part, places = windows[pick], windows.shape[1] - _SPAN + 1
        pooled, best = [], []
        for kernel, width in zip(state, _WIDTHS, strict=False):
            response = sum(kernel[i][part[:, i:i + places]] for i in range(width))
            best.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, best[-1][:, None, :], axis=1)[:, 0])
        features = np.concatenate(pooled, axis=1)
        error = _softmax(features @ state[-2] + state[-1])
        error[np.arange(batch), labels[pick]] -= 1
        error /= batch
        back = error @ state[-2].T
        slopes = [np.zeros_like(x) for x in kernels]
        for k, width in enumerate(_WIDTHS):
            own = back[:, k * _FILTERS:(k + 1) * _FILTERS]
            for i in range(width):
                byte = np.take_along_axis(part, best[k] + i, axis=1)
                np.add.at(slopes[k][i], (byte, np.arange(_FILTERS)[None, :]), own)
        for value, slope, mean, square in zip(state, [*slopes, features.T @ error, error.sum(axis=0)], means, squares,
                                              strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    return ByteNetwork(languages, state[:-2], state[-2], state[-1])


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows of bytes, zero-padded, and each text's window count."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    begin = np.cumsum(counts) - counts
    windows = np.zeros(counts.sum() * WINDOW, dtype=np.uint8)
    windows[np.arange(len(data)) + np.repeat(begin * WINDOW - bounds[:-1], sizes)] = data
    return windows.reshape(-1, WINDOW), counts


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 1000,
          max_languages: int = 200) -> ByteNetwork:
    """Fit a network on a sample of labelled texts.

    The sample is one window from the middle of each of at most
    ``per_language`` texts of each of the ``max_languages`` most frequent
    languages, chosen by a hash of the text. Rows without a label or without
    letters teach nothing; without any labelled row the network knows no
    language.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - WINDOW) / 2)).cast("int")
    sample = rows.select("lang", F.xxhash64("text").alias("key"), F.substring("text", middle, WINDOW).alias("part"))
    sample = sample.withColumn("bucket", F.pmod("key", F.lit(_BUCKETS)))
    for group in (["lang", "bucket"], ["lang"]):  # a language with most of the texts is cut down in buckets first
        order = Window.partitionBy(*group).orderBy("key", "part")
        sample = sample.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    known = [r["lang"] for r in docs.groupBy(F.col(lang_col).alias("lang")).count().where("lang IS NOT NULL")
             .orderBy(F.desc("count"), "lang").limit(max_languages).collect()]
    found = sample.where(F.col("lang").isin(known)).orderBy("lang", "place").collect() if known else []
    languages = sorted({r["lang"] for r in found})
    cut = pa.array([r["part"].encode()[:WINDOW].decode(errors="ignore") for r in found], pa.string())
    windows, _ = _cut(cut)
    return fit(windows, np.array([languages.index(r["lang"]) for r in found], np.int64), languages)


def classify(texts: pa.Array, network: ByteNetwork, tables: list[list[np.ndarray]]) -> pa.Array:
    """Language and score of every text, as a struct array."""
    langs: list[str] = []
    scores: list[float] = []
    for low, high in slices(texts, 1 << 20):
        windows, counts = _cut(texts[low:high])
        if network.languages:
            odds = np.concatenate([
                _softmax(_pooled(windows[i:i + 256], tables) @ network.weights + network.bias)
                for i in range(0, len(windows), 256)])
            means = np.add.reduceat(odds, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            best, score = means.argmax(axis=1), means.max(axis=1)
        for i, text in enumerate(texts[low:high].to_pylist()):
            known = bool(network.languages) and text is not None and _LETTER.search(text) is not None
            langs.append(network.languages[best[i]] if known else UNDETERMINED)
            scores.append(min(float(score[i]), 1.0) if known else 0.0)
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                      names=["lang", "score"])


def predict(text: Column, network: ByteNetwork) -> Column:
    """A struct column (lang, score) with the language of each whole text.

    A null text and a text without letters are ``und`` with score 0. The
    prediction depends on the text alone.
    """
    ready: list[list[list[np.ndarray]]] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def apply(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(network.pair_tables())
        return classify(texts, network, ready[0])

    return apply(text)
