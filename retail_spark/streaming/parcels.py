"""Where every parcel is, kept current from the carriers' scan feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import status_key
from .runtime import committed_batches, feed, latest_state, run_folder, run_until_caught_up, write_batch

PARCEL = ("order_id long, last_event string, last_scan_at timestamp, delivered_at timestamp, "
          "failed_attempts long")


def parcel_rows(scans: DataFrame) -> DataFrame:
    """One row per order: its latest scan (on equal times that of the highest id),
    the first delivery and the number of failed attempts. The order in which scans
    arrive makes no difference. Copies of a scan must have been dropped."""
    event = status_key("event")
    return scans.groupBy("order_id").agg(
        F.max(F.struct("scanned_at", "scan_id", event.alias("event"))).alias("last"),
        F.min(F.when(event == "delivered", F.col("scanned_at"))).alias("delivered_at"),
        F.count_if(event == "failed_attempt").alias("failed_attempts")).select(
        "order_id", F.col("last.event").alias("last_event"), F.col("last.scanned_at").alias("last_scan_at"),
        "delivered_at", "failed_attempts")


def stream_parcel_status(spark: SparkSession, root: str, run: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow every parcel through the scan feed.

    Scans already seen and the figures per order are Spark's own streaming state,
    kept in the checkpoint, so a scan counts once however often it is delivered and
    whenever the job stops. No scan is too late. Each micro-batch reads the parcel
    table that the one before it left, replaces the parcels that were scanned, and
    writes the next table.
    """
    run = run or run_folder(spark, "parcel_status")
    scans = feed(spark, root, "delivery_scans", max_files_per_trigger).dropDuplicates(["scan_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{run}/parcels"):
            return
        before = latest_state(spark, f"{run}/parcels", PARCEL, before=batch_id)
        figures = F.struct(*[c for c in before.columns if c != "order_id"])
        merged = before.select("order_id", figures.alias("old")).join(
            batch.select("order_id", figures.alias("new")), "order_id", "full")
        write_batch(merged.select("order_id", F.coalesce("new", "old").alias("now")).select("order_id", "now.*"),
                    f"{run}/parcels", batch_id)

    run_until_caught_up(parcel_rows(scans).writeStream.outputMode("update").foreachBatch(handle),
                        f"{run}/checkpoint")
    return latest_state(spark, f"{run}/parcels", PARCEL)


STREAM_PARCEL_STATUS_SQL = """
WITH s AS (SELECT DISTINCT ON (scan_id) scan_id, order_id, scanned_at, lower(trim(event)) AS event FROM delivery_scans)
SELECT order_id, arg_max(event, (scanned_at, scan_id)) AS last_event, MAX(scanned_at) AS last_scan_at,
  MIN(scanned_at) FILTER (event = 'delivered') AS delivered_at,
  COUNT(*) FILTER (event = 'failed_attempt') AS failed_attempts
FROM s GROUP BY order_id
"""
