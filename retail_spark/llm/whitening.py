"""Whiten embeddings with distributed block matrices.

Centred vectors are indexed into the blocks of a matrix. Multiplied by its own
transpose, it gives the scatter matrix, which is as small as the vectors are
short and is decomposed on the driver. The vectors are then multiplied by the
whitening matrix, so that along every component they vary by one and no two
components vary together.

Vectors are integers, which makes sums and centring exact: with n vectors and
their sums S, n*x - S is n times the centred vector, without rounding.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.session import ensure_checkpoint_dir

_ROWS = 1024
#: Share of the largest variance below which a component counts as constant.
_CONSTANT = 1e-12

_RESULT = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, "
           "identity_error double")


def shifted_vector(vector: Column) -> Column:
    """floor(64 * c) + 1,000,000 of every component c; null for vectors that are
    null or hold components that are null or not finite."""
    values = F.transform(vector, lambda c: c.cast("double"))
    odd = F.exists(values, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(values, lambda c: F.floor(c * 64) + F.lit(1000000)))


def _with_index(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``index``, distinct small numbers. Rows are dealt into buckets by hash
    and numbered there; the few numbers left out are rows of zeros."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*order)) - 1
    return dealt.withColumn("index", place * F.lit(buckets).cast("long") + F.col("bucket")).drop("bucket")


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The blocks of the centred vectors of a table (index, centred)."""
    vectors = rows.select("index", array_to_vector("centred").alias("vector"))
    size = rows.agg(F.max("index")).first()[0] + 1
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), size, width).toBlockMatrix(_ROWS, width)


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of a tall matrix times the matrix. Its result is one block,
    so the rows are split over ``tasks`` partial products, which Python's
    ``multiply`` does not offer."""
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    spark = matrix.blocks.context
    block = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    return matrix.multiply(BlockMatrix(spark.parallelize([((0, 0), block)], 1), *weights.shape))


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector"
           ) -> DataFrame:
    """Project integer vectors on their whitened principal components.

    Mean and covariance are those of the distinct vectors, each counted once.
    Returns per row: vec_id, n (distinct vectors), deviation (the sum over
    dimensions of (n*x - S)^2, exact; null beyond 64 bits), whitened (up to
    ``components`` values, by falling variance), explained (each component's share
    of the total variance) and identity_error (the largest difference between the
    covariance of the whitened distinct vectors and the identity).

    Null and empty vectors take no part, nor do vectors of another length than
    most have. Components without variance are left out, so a table of equal
    vectors gives empty arrays, and an empty table gives no rows. Repeated rows
    get the same values. Scatter matrix and eigenvectors pass through the driver:
    they grow with the square of a vector's length, not with the rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    width = (rows.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    if width is None:
        return spark.createDataFrame([], _RESULT)
    width = width["width"]
    rows = _with_index(rows.where(F.size("x") == width), "vec_id", "x").checkpoint()
    distinct = _with_index(rows.select("x").distinct(), "x").checkpoint()
    n = distinct.count()
    sums = [row["total"] for row in distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    exact = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, total: x * F.lit(n) - total)
    centred = F.transform(exact, lambda d: d.cast("double") / n).alias("centred")
    deviation = F.aggregate(exact, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fitted = _block_matrix(distinct.select("index", centred), width)
    covariance = _scatter(fitted, tasks) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0) * _CONSTANT]
    about = rows.select("index", "vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"))
    if not len(order):
        return about.select("vec_id", "n", "deviation", F.array().cast("array<double>").alias("whitened"),
                            F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    weights = directions[:, order] / np.sqrt(variances[order])
    error = np.abs(_scatter(_project(fitted, weights), tasks) / n - np.eye(len(order))).max()
    projected = _project(_block_matrix(rows.select("index", centred), width), weights).toIndexedRowMatrix().rows
    whitened = spark.createDataFrame(projected.map(lambda row: (row.index, row.vector.toArray().tolist())),
                                     "index long, whitened array<double>")
    explained = (variances[order] / np.trace(covariance)).tolist()
    return about.join(whitened, "index").select(
        "vec_id", "n", "deviation", "whitened", F.array(*map(F.lit, explained)).alias("explained"),
        F.lit(float(error)).alias("identity_error"))
