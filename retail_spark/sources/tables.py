"""Reading store tables with their declared schema, and writing versions.

A table folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reads always pass the declared schema, so a file whose
types drift fails loudly instead of being silently re-inferred.

Writes never overwrite: each write goes to a fresh numbered version folder
``<out>/<table>/v<n>``, which only counts once Spark has committed it (the
``_SUCCESS`` marker). A job started again under the name of an unfinished run
keeps the versions which that run committed and writes the missing ones; a
half-written folder from a stopped run is simply ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from .schema import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, read with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


_VERSION = re.compile(r"^v(\d+)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _list_versions(spark: SparkSession, folder: str, marked: bool = True) -> list[tuple[int, bool]]:
    """(number, committed) of each version folder under ``folder``; without
    ``marked`` every folder counts as committed."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            committed = not marked or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), committed))
    return sorted(out)


def latest_version(spark: SparkSession, out_root: str, name: str) -> str | None:
    """Path of the newest committed version of a written table, or None."""
    folder = f"{out_root.rstrip('/')}/{name}"
    done = [n for n, ok in _list_versions(spark, folder) if ok]
    return f"{folder}/v{done[-1]}" if done else None


def write_version(df: DataFrame, out_root: str, name: str, run: str | None = None,
                  partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` under ``out_root``,
    optionally with a folder per value of ``partition_by``.

    Within an unfinished ``run`` (see :func:`resumable`) a version that the same
    run has committed is reused instead of written again. Returns the path.
    """
    spark = df.sparkSession
    folder = f"{out_root.rstrip('/')}/{name}"
    done = _list_versions(spark, f"{_run_folder(out_root, run)}/{name}", marked=False) if run else []
    if done:
        return f"{folder}/v{done[-1][0]}"
    versions = _list_versions(spark, folder)
    number = versions[-1][0] + 1 if versions else 1
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{folder}/v{number}")
    if run:
        _make_folder(spark, f"{_run_folder(out_root, run)}/{name}/v{number}")
    return f"{folder}/v{number}"


def _run_folder(out_root: str, run: str) -> str:
    return f"{out_root.rstrip('/')}/_runs/{run}"


def _make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def resumable(job: Callable) -> Callable:
    """Let a job ``(spark, root, out, ..., run=None)`` continue after a stop.

    A caller that names a run can start the job again under the same name: the
    tables that the stopped run has written are kept, the others are written.
    When the job ends, the run is closed, and its name is refused from then on,
    so new input never gets the tables of an earlier run. Without a name every
    table is written anew.
    """
    @wraps(job)
    def started(spark: SparkSession, root: str, out: str, *args, run: str | None = None, **options):
        if run is None:
            return job(spark, root, out, *args, **options)
        closed = f"{_run_folder(out, run)}/_COMPLETE"
        fs, jpath = _hadoop_fs(spark, closed)
        if fs.exists(jpath):
            raise ValueError(f"run {run!r} is complete; name a new run for new input")
        result = job(spark, root, out, *args, run=run, **options)
        _make_folder(spark, closed)
        return result
    return started
