"""Whitened vectors against a direct computation with numpy."""

import numpy as np

from pyspark.sql import functions as F
from retail_spark.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n int, index string, x string"


def _table(spark, vectors):
    """Vectors beside columns with names that the job uses itself."""
    return spark.createDataFrame([(i, v, 1, "a", "b") for i, v in vectors], SCHEMA)


def test_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    base = (rng.normal(0, 40, (50, 5)) @ rng.normal(0, 1, (5, 5)) + 1_000_000).astype(int).tolist()
    rows = [*enumerate(base), (0, base[0]), (99, base[1]), (None, base[2]), (7, None), (8, []), (9, [1, 2])]
    found = whitening.whiten(_table(spark, rows), components=3).collect()
    fit = np.array(base)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:3], directions[:, ::-1][:, :3]
    assert len(found) == 53
    signs = None
    for row in found:
        own = next(np.array(v) for i, v in rows if i == row.vec_id and v and len(v) == 5)
        want = (own - total / n) @ directions / np.sqrt(values)
        signs = np.sign(want * row.whitened) if signs is None else signs
        assert np.allclose(want * signs, row.whitened, atol=1e-8)
        assert (row.n, row.deviation) == (n, int(((n * own - total) ** 2).sum())) and row.identity_error < 1e-9


def test_equal_vectors_and_empty_tables(spark):
    same = whitening.whiten(_table(spark, [(1, [4, 4]), (2, [4, 4])])).collect()
    assert [(row.n, row.deviation, row.whitened) for row in same] == [(1, 0, []), (1, 0, [])]
    line = whitening.whiten(_table(spark, [(1, [0, 4]), (2, [2, 4])])).collect()
    assert sorted(round(row.whitened[0], 9) for row in line) == [-1, 1] and all(len(row.whitened) == 1 for row in line)
    assert whitening.whiten(_table(spark, [(1, None)])).count() == 0


def test_shifted_vectors(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.shifted_vector(F.col("v")).alias("x")).collect()
    assert [row.x for row in found] == [[1000032, 999999], None, None, None, None, []]
