"""Fit partitions and batches to the size of the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parts_for(docs: DataFrame, text_col: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` bytes of text the table makes."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0
    return max(1, -(-int(total) // part_bytes))


def bound_batches(spark: SparkSession, rows: int = 1000, size: str = "8m") -> None:
    """Let Spark hand text to Python workers in small batches.

    Spark's default counts rows only, up to 10,000 at once, which is a lot of
    memory when rows are whole documents. Applies to the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
