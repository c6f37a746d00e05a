"""Exact top-k search by inner product with M-trees.

Inner products become distances by giving every vector one more coordinate
that lifts all of them to the same length: the nearest vector is then the one
with the largest product. Vectors are dealt over many trees. A tree has pages
of entries around a routing vector, each with its covering radius, and stores
every entry's distance to it. A query visits the pages best first. The
triangle inequality rules out whole pages by their radius and single entries
by their stored distance, both without computing a product.

Queries go through a tree in blocks, so the work of a task is bounded by the
size of a tree and of a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 256
_EXACT = float(1 << 53)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, row in enumerate(vectors):
        values = row.values.to_numpy(zero_copy_only=False)
        out[i, :len(values)] = values
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products, by floating point where that is exact."""
    reach = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if reach < _EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class MTree:
    """Pages of vectors around routing vectors, in the lifted metric space."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5) -> None:
        values = vectors.astype(np.float64)
        norms = (values ** 2).sum(axis=1)
        self.top = norms.max(initial=0)
        lifted = np.hstack([values, np.sqrt(np.maximum(self.top - norms, 0))[:, None]])
        routers = lifted[np.random.default_rng(seed).permutation(len(ids))[:max(1, len(ids) // (PAGE // 2))]]
        squares = (lifted ** 2).sum(axis=1)[:, None] + (routers ** 2).sum(axis=1)[None, :] - 2 * lifted @ routers.T
        home = squares.argmin(axis=1)
        distance = np.sqrt(np.maximum(squares[np.arange(len(ids)), home], 0))
        self.pages: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        centres, inner, outer = [], [], []
        for router in range(len(routers)):
            own = np.flatnonzero(home == router)
            own = own[np.argsort(distance[own], kind="stable")]
            for start in range(0, len(own), PAGE):
                page = own[start:start + PAGE]
                self.pages.append((ids[page], vectors[page], distance[page]))
                centres.append(routers[router])
                inner.append(distance[page[0]])
                outer.append(distance[page[-1]])
        self.centres, self.inner, self.outer = np.array(centres), np.array(inner), np.array(outer)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The k best entries of every query: row of the query, id and score."""
        values = queries.astype(np.float64)
        norms = (values ** 2).sum(axis=1)
        flat = self.centres[:, :-1]
        to_centre = np.sqrt(np.maximum(
            norms[:, None] + (self.centres ** 2).sum(axis=1)[None, :] - 2 * values @ flat.T, 0))
        least = np.maximum(np.maximum(to_centre - self.outer, self.inner - to_centre), 0)
        order = np.argsort(least, axis=1)
        floor = np.full(len(ids), np.iinfo(np.int64).min)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        active = np.arange(len(ids))
        slack = 1e-6 * (1 + np.sqrt(norms) + np.sqrt(self.top))
        for turn in range(len(self.pages)):
            reach = np.where(floor == np.iinfo(np.int64).min, np.inf,
                             np.sqrt(np.maximum(norms + self.top - 2.0 * floor, 0)) + slack)
            active = active[least[active, order[active, turn]] <= reach[active]]
            if not len(active):
                break
            found = [best]
            turn_pages = order[active, turn]
            for page in np.unique(turn_pages):
                rows = active[turn_pages == page]
                entry_ids, entries, stored = self.pages[page]
                low = np.searchsorted(stored, (to_centre[rows, page] - reach[rows]).min())
                high = np.searchsorted(stored, (to_centre[rows, page] + reach[rows]).max(), side="right")
                scores = _products(queries[rows], entries[low:high])
                good = (scores >= floor[rows][:, None]) & (entry_ids[None, low:high] != ids[rows][:, None])
                at, which = np.nonzero(good)
                found.append((rows[at], entry_ids[low:high][which], scores[at, which]))
            best, floor = _best(found, len(ids), k)
        return best


def _best(found: list[tuple[np.ndarray, ...]], count: int, k: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Keep each query's k best entries; floor is its k-th score so far."""
    row, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    floor = np.full(count, np.iinfo(np.int64).min)
    last = place == k - 1
    floor[row[last]] = scores[last]
    return (row[kept], ids[kept], scores[kept]), floor


def _searcher(k: int):
    def search(queries: pa.Table, entries: pa.Table) -> pa.Table:
        width = max([len(x) for t in (queries, entries) for x in t["vector"]], default=0)
        if not len(queries) or not len(entries):
            row = ids = scores = np.zeros(0, np.int64)
            asked = row
        else:
            tree = MTree(entries["id"].to_numpy(), _matrix(entries["vector"], width))
            asked = queries["id"].to_numpy()
            row, ids, scores = tree.search(asked, _matrix(queries["vector"], width), k)
        return pa.table({"query_id": pa.array(asked[row], pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.int64())})
    return search


def integer_vector(vector: Column, scale: int = 64) -> Column:
    """Every component times ``scale``, rounded down; null if the vector or a
    component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_products(queries: DataFrame, entries: DataFrame, k: int = 20, tree_rows: int = 16384,
                 block_rows: int = 8192) -> DataFrame:
    """The k entries with the largest inner product for every query.

    Both tables have the columns id and vector (array<bigint>). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id, and an
    entry with the query's own id is left out. Shorter vectors count as filled
    up with zeros, rows with a null id or vector take no part, and rows that
    repeat an id and vector count once.
    """
    usable = [t.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL").distinct()
              for t in (queries, entries)]
    blocks, trees = (max(1, -(-t.count() // rows)) for t, rows in zip(usable, (block_rows, tree_rows), strict=True))

    def deal(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(*[F.col(c).alias(c) for c in ("id", "vector", "block", "tree")]))

    asked = deal(usable[0], "block", blocks, "tree", trees)
    held = deal(usable[1], "tree", trees, "block", blocks)
    found = asked.groupBy("block", "tree").cogroup(held.groupBy("block", "tree")).applyInArrow(
        _searcher(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
