"""Running feed jobs with exactly-once output.

Feeds are read with ``readStream`` and a declared schema. Jobs whose output
is a plain transformation use Spark's file sink, which is exactly-once with
a checkpoint. Jobs that carry business state between micro-batches (stock,
claimed order lines, open windows) use ``foreachBatch`` and write every
output of micro-batch ``n`` to its own folder ``b<n>``. A folder counts
only once committed (Spark's ``_SUCCESS`` marker), a replayed micro-batch
whose output is already committed is skipped, and later micro-batches read
the committed folders to recover their state, so a restart neither loses
nor repeats work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir
from ..sources.schema import schema_of


def feed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
         ) -> DataFrame:
    """A table of the folder ``root`` read as a stream, declared schema.

    ``<root>/<name>.parquet`` may be a folder that new files keep arriving
    in (each new file is new feed data) or a single file.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, p, _ = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint
    folder the session names."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run feed jobs")
    return f"{base.rstrip('/')}/retail_spark/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id to path of the committed output folders under ``folder``."""
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("b") or not status.isDirectory():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            batch = int(name[1:].split("-")[0])
            out.setdefault(batch, status.getPath().toString())
    return out


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output unless a committed copy exists."""
    if batch_id in committed_batches(df.sparkSession, folder):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, folder: str, schema, before: int | None = None
                 ) -> DataFrame:
    """Union of the committed micro-batch outputs, optionally only those of
    batches before ``before``."""
    paths = [p for b, p in sorted(committed_batches(spark, folder).items())
             if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_state(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """The state that the last committed micro-batch left, optionally the last one
    before ``before``. Each micro-batch writes its state whole, so one folder is
    read however long the feed has run."""
    done = [b for b in committed_batches(spark, folder) if before is None or b < before]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed_batches(spark, folder)[max(done)])


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
