"""Intermediate tables of jobs with many steps.

A table that was written and read again has a known size. Spark then reads a
small one in few tasks and broadcasts it at once, where a checkpoint is read in
as many tasks as wrote it and shuffled before each join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from retail_spark.session import ensure_checkpoint_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder beside the checkpoints, removed with its tables at the end."""
    folder = f"{ensure_checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(table: DataFrame, folder: str) -> DataFrame:
    """The table, written to a place of its own in the folder and read again."""
    path = f"{folder}/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
