"""Feed jobs: the sell-request feed, deliveries, order lines and the
change log processed as streams.

Every job runs with ``trigger(availableNow=True)`` by default, processing
what has arrived and stopping, and keeps its checkpoint and outputs under
one run folder, so rerunning with the same folder resumes where it stopped.
The functions ending in ``_rows`` state each job's final result as a
batch computation over the whole feed; they are what the streams converge
to, and what tests compare the streams with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import ingest as ing
from ..operators import stock
from ..operators.lookup import first_copy
from ..operators.replay import apply_change_log
from ..sources.schema import TABLES
from ..sources.tables import read_table, read_tables
from .runtime import (committed_batches, feed, latest_state, read_batches, run_folder,
                      run_until_caught_up, write_batch)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600


# Deduplicated landing of the request feed -----------------------------------

def stream_request_dedup(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Land sale requests with redelivered copies dropped.

    Copies share their request_id and are identical, so a stateful
    ``dropDuplicates`` on request_id keeps the first delivery. The file sink
    and the checkpoint make the landing exactly-once across restarts. The
    set of seen ids is the state; on a large feed use the RocksDB state
    store provider.
    """
    run = run or run_folder(spark, "request_dedup")
    clean = feed(spark, root, "sale_requests").dropDuplicates(["request_id"])
    run_until_caught_up(clean.writeStream.format("parquet").option("path", f"{run}/requests"),
                        f"{run}/checkpoint")
    return spark.read.schema(clean.schema).parquet(f"{run}/requests")


# Late deliveries ---------------------------------------------------------------

def late_rows(requests: DataFrame, max_delay_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Requests delivered more than ``max_delay_seconds`` after being made."""
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (requests.where(delay > F.lit(max_delay_seconds * MICROS_PER_SECOND))
            .select("request_id", "product_id", "requested_at", "received_at",
                    F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("long")
                    .alias("delay_seconds")))


def stream_late_requests(spark: SparkSession, root: str, max_delay_seconds: int = HOUR_SECONDS,
                         run: str | None = None) -> DataFrame:
    """Side table of late requests, one row per request_id.

    The lateness test is per row, so it runs before the deduplication and
    only late rows are kept in the deduplication state.
    """
    run = run or run_folder(spark, "late_requests")
    late = late_rows(feed(spark, root, "sale_requests"), max_delay_seconds) \
        .dropDuplicates(["request_id"])
    run_until_caught_up(late.writeStream.format("parquet").option("path", f"{run}/late"),
                        f"{run}/checkpoint")
    return spark.read.schema(late.schema).parquet(f"{run}/late")


# Hourly demand with a watermark ---------------------------------------------

def running_max(df: DataFrame, value: str, order_cols: list, chunk_col: str) -> DataFrame:
    """Adds ``_run_max``: the largest ``value`` over rows up to this one in
    ``order_cols`` order, computed as a two-level scan (per chunk, then over
    the small table of chunk maxima) so no single task sorts the feed."""
    upto = Window.partitionBy(chunk_col).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local_max", F.max(value).over(upto))
    chunks = local.groupBy(chunk_col).agg(F.max(value).alias("_chunk_max"))
    # One row per chunk, a span of the feed's time range divided by the width.
    earlier = Window.orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(chunk_col, F.max("_chunk_max").over(earlier).alias("_prior_max"))
    return (local.join(chunks, chunk_col)
            .withColumn("_run_max", F.greatest("_prior_max", "_local_max"))
            .drop("_local_max", "_prior_max"))


def with_watermark_drop(requests: DataFrame, lateness_seconds: int, prior_max=None
                        ) -> DataFrame:
    """Adds ``dropped``: the row's requested_at was already below the
    watermark (largest requested_at seen so far, in arrival order, minus
    the lateness) when it arrived. ``prior_max`` is the largest requested_at
    of earlier micro-batches."""
    chunked = requests.withColumn("_chunk", stock.time_chunk(F.col("received_at")))
    scanned = running_max(chunked, "requested_at", [F.col("received_at"), F.col("request_id")],
                          "_chunk")
    seen = scanned["_run_max"] if prior_max is None else \
        F.greatest(F.col("_run_max"), F.lit(prior_max).cast("timestamp"))
    watermark = seen - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    return scanned.withColumn("dropped", F.col("requested_at") < watermark).drop("_chunk")


def hour_start(ts: F.Column) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR_SECONDS) * HOUR_SECONDS)


def hourly_counts(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("product_id", hour_start(F.col("requested_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units")))


def hourly_demand_rows(requests: DataFrame, lateness_seconds: int = 3 * 86400) -> DataFrame:
    """Final hourly windows of the feed: what the stream has emitted once
    every window has closed."""
    judged = with_watermark_drop(first_copy(requests, "request_id"), lateness_seconds)
    return hourly_counts(judged.where(~F.col("dropped")))


_WINDOW_SCHEMA = "product_id long, window_start timestamp, requests long, units long"
_WM_SCHEMA = "batch_id long, max_requested_at timestamp, dropped long"


def stream_hourly_demand(spark: SparkSession, root: str, lateness_seconds: int = 3 * 86400,
                         run: str | None = None, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Hourly requested units per product, emitted once per window.

    Each micro-batch drops the rows that arrive below the watermark, adds
    the rest to the open windows, and emits the windows whose end the
    watermark has passed; a window is never emitted twice because a later
    row for it would be below the watermark. Dropped rows are counted per
    micro-batch in the ``progress`` table. When the feed is exhausted the
    remaining open windows are emitted. Redelivered copies are dropped by a
    stateful ``dropDuplicates`` before the micro-batch.
    """
    run = run or run_folder(spark, "hourly_demand")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{run}/progress"):
            return
        earlier = read_batches(spark, f"{run}/progress", _WM_SCHEMA, before=batch_id)
        prior = earlier.agg(F.max("max_requested_at")).first()[0]
        judged = with_watermark_drop(batch, lateness_seconds, prior).cache()
        opened = {b: p for b, p in committed_batches(spark, f"{run}/open").items()
                  if b < batch_id}
        open_windows = (spark.read.schema(_WINDOW_SCHEMA).parquet(opened[max(opened)])
                        if opened else spark.createDataFrame([], _WINDOW_SCHEMA))
        merged = (open_windows.unionByName(hourly_counts(judged.where(~F.col("dropped"))))
                  .groupBy("product_id", "window_start")
                  .agg(F.sum("requests").alias("requests"), F.sum("units").alias("units")))
        stats = judged.agg(F.max("requested_at").alias("m"),
                           F.count(F.when(F.col("dropped"), 1)).alias("d")).first()
        top = max([v for v in (prior, stats["m"]) if v is not None], default=None)
        if top is not None:
            wm = F.lit(top).cast("timestamp") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
            closes = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= wm
        else:
            closes = F.lit(False)
        merged = merged.cache()
        write_batch(merged.where(closes), f"{run}/emitted", batch_id)
        write_batch(merged.where(~closes), f"{run}/open", batch_id)
        write_batch(spark.createDataFrame([(batch_id, top, stats["d"])], _WM_SCHEMA),
                    f"{run}/progress", batch_id)
        merged.unpersist()
        judged.unpersist()

    source = feed(spark, root, "sale_requests", max_files_per_trigger) \
        .dropDuplicates(["request_id"])
    run_until_caught_up(source.writeStream.foreachBatch(handle), f"{run}/checkpoint")
    opened = committed_batches(spark, f"{run}/open")
    emitted = read_batches(spark, f"{run}/emitted", _WINDOW_SCHEMA)
    if opened:
        emitted = emitted.unionByName(
            spark.read.schema(_WINDOW_SCHEMA).parquet(opened[max(opened)]))
    return emitted


# Running order totals -------------------------------------------------------

def order_totals_rows(lines: DataFrame) -> DataFrame:
    """Value and line count of every order id seen in the lines."""
    return (lines.groupBy("order_id")
            .agg(F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0).cast("long"))
                 .alias("order_total"),
                 F.count(F.lit(1)).alias("lines")))


def stream_order_totals(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running order totals: a stateful aggregation in update mode whose
    changed rows are written per micro-batch; the current table takes each
    order's row from its latest micro-batch. The aggregation state lives in
    the checkpoint, so a restart counts no line twice."""
    run = run or run_folder(spark, "order_totals")
    totals = order_totals_rows(feed(spark, root, "order_lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                    f"{run}/updates", batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(handle),
                        f"{run}/checkpoint")
    updates = read_batches(spark, f"{run}/updates",
                           "order_id long, order_total long, lines long, batch_id long")
    latest = updates.groupBy("order_id").agg(
        F.max(F.struct("batch_id", "order_total", "lines")).alias("r"))
    return latest.select("order_id", "r.order_total", "r.lines")


# Deliveries -------------------------------------------------------------------

_JUDGED_RECEIPT = ("receipt_id long, quantity_received long, received_date date, "
                   "supplier_id long, product_id long, reason string, stored_date date")
_PAIRS = "supplier_id long, product_id long"
_RECEIVED = "product_id long, received long"


def units_so_far(before: DataFrame, added: DataFrame) -> DataFrame:
    """Units per product after adding those of a micro-batch to those before it."""
    units = before.columns[1]
    return before.unionByName(added).groupBy("product_id").agg(F.sum(units).alias(units))


def stream_stock_receipts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries checked as they arrive; accepted ones written to inventory
    and added to stock per micro-batch, rejected ones quarantined with a
    reason. Copies of a receipt are dropped by a stateful ``dropDuplicates``
    before the micro-batch. The pairs accepted and the units received so far are
    two small tables that every micro-batch reads from the one before it and
    writes anew; a pair accepted earlier makes a receipt a repeat."""
    run = run or run_folder(spark, "stock_receipts")
    t = read_tables(spark, root, "products", "shop_suppliers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{run}/judged"):
            return
        claimed = latest_state(spark, f"{run}/accepted_pairs", _PAIRS, before=batch_id)
        received = latest_state(spark, f"{run}/received", _RECEIVED, before=batch_id)
        judged = ing.judge_receipts(batch, t["shop_suppliers"], t["products"], as_of,
                                    claimed=claimed).select(*[c.split()[0] for c in
                                                              _JUDGED_RECEIPT.split(", ")])
        judged = judged.cache()
        write_batch(ing.accepted_inventory(judged), f"{run}/inventory", batch_id)
        write_batch(judged.where(F.col("reason").isNotNull()), f"{run}/rejected", batch_id)
        accepted = judged.where(F.col("reason").isNull())
        write_batch(claimed.unionByName(accepted.select("supplier_id", "product_id")),
                    f"{run}/accepted_pairs", batch_id)
        write_batch(units_so_far(received, accepted.select(
            "product_id", F.col("quantity_received").alias("received"))), f"{run}/received", batch_id)
        write_batch(judged, f"{run}/judged", batch_id)
        judged.unpersist()

    source = feed(spark, root, "stock_receipts", max_files_per_trigger).dropDuplicates(["receipt_id"])
    run_until_caught_up(source.writeStream.foreachBatch(handle), f"{run}/checkpoint")
    return current_stock(spark, run, t["products"])


def current_stock(spark: SparkSession, run: str, products: DataFrame) -> DataFrame:
    """Stock now: stored balance plus the units received so far."""
    received = latest_state(spark, f"{run}/received", _RECEIVED)
    zero = F.lit(0).cast("long")
    return (products.select("product_id", F.col("stock_quantity").alias("opening_stock"))
            .join(received, "product_id", "left")
            .select("product_id", "opening_stock", F.coalesce("received", zero).alias("received"),
                    (F.col("opening_stock") + F.coalesce("received", zero)).alias("stock")))


# Serving the request feed ---------------------------------------------------

_LEDGER = ("request_id long, product_id long, order_id long, granted long, price long, "
           "reason string, claims boolean")
GUARD_REASONS = ("PRODUCT_NOT_FOUND", "ORDER_NOT_FOUND", "NULL_QUANTITY")


def stream_sale_allocation(spark: SparkSession, root: str, run: str | None = None,
                           chunk_micros: int = stock.CHUNK_MICROS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Serve sell requests as the feed delivers them, in arrival order.

    Redelivered copies are dropped by a stateful ``dropDuplicates`` on
    request_id before the requests reach the micro-batch. Each micro-batch
    then takes the units sold and the (product, order) pairs claimed so far
    from the two tables that the micro-batch before it left, allocates its
    requests with the same parallel scan as the batch job, and writes its
    ledger, its new order lines and the next version of both tables. A replayed micro-batch whose
    ledger is committed is skipped, so a restart never serves a request
    twice. The requests are landed first and read back through ``spark``, as in
    :func:`stream_change_apply`; serving them reads them more than once.
    """
    run = run or run_folder(spark, "sale_allocation")
    t = read_tables(spark, root, "products", "shop_orders", "promotions", "order_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{run}/ledger"):
            return
        write_batch(batch, f"{run}/requests", batch_id)
        requests = spark.read.schema(batch.schema).parquet(committed_batches(spark, f"{run}/requests")[batch_id])
        sold = latest_state(spark, f"{run}/sold", "product_id long, granted long", before=batch_id)
        products_now = (t["products"].join(sold, "product_id", "left")
                        .withColumn("stock_quantity", F.col("stock_quantity")
                                    - F.coalesce("granted", F.lit(0).cast("long")))
                        .drop("granted"))
        claims = latest_state(spark, f"{run}/claims", "product_id long, order_id long",
                              before=batch_id)
        claimed = (t["order_lines"].select("product_id", "order_id").unionByName(claims)
                   .withColumn("quantity", F.lit(None).cast("long"))
                   .withColumn("price", F.lit(None).cast("long")))
        ledger = stock.allocation_ledger(requests, products_now, t["shop_orders"], t["promotions"],
                                         claimed, stock.ARRIVAL_ORDER, chunk_micros)
        ledger = ledger.select("request_id", "product_id", "order_id", "granted", "price",
                               "reason", (~F.coalesce(F.col("reason").isin(*GUARD_REASONS),
                                                      F.lit(False))).alias("claims")).cache()
        write_batch(stock.granted_lines(ledger), f"{run}/order_lines", batch_id)
        write_batch(ledger.where(F.col("reason").isNotNull()), f"{run}/rejected", batch_id)
        write_batch(claims.unionByName(ledger.where("claims").select("product_id", "order_id"))
                    .distinct(), f"{run}/claims", batch_id)
        write_batch(units_so_far(sold, ledger.where("reason IS NULL").select("product_id", "granted")),
                    f"{run}/sold", batch_id)
        write_batch(ledger, f"{run}/ledger", batch_id)
        ledger.unpersist()

    source = feed(spark, root, "sale_requests", max_files_per_trigger) \
        .dropDuplicates(["request_id"])
    run_until_caught_up(source.writeStream.foreachBatch(handle), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/ledger", _LEDGER).drop("claims")


# Applying the change log continuously ----------------------------------------

_STORE = ("shop_customers", "staff", "shop_orders", "promotions", "stock_receipts",
          "products", "shop_suppliers", "order_lines", "carriers", "categories")
_SUMMARY = ("batch_id long, table_name string, rows_before long, updated long, deleted long, "
            "inserted long, rows_after long")


def stream_change_apply(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every store table current as change-log entries arrive.

    Micro-batch ``n`` applies its new entries to the newest version of each table
    (or the table as given) and writes version ``n`` of the tables that its entries
    can have altered; the others keep their version. Redelivered entries are dropped
    by a stateful ``dropDuplicates`` on change_id. The entries of a micro-batch are
    landed first and read back through ``spark``: Spark turns adaptive execution off
    for a streaming query and all that is derived from its rows. Returns the per-table
    summary of every micro-batch.
    """
    run = run or run_folder(spark, "change_apply")

    def newest(name: str, batch_id: int) -> DataFrame:
        done = {b: p for b, p in committed_batches(spark, f"{run}/store/{name}").items() if b < batch_id}
        return (spark.read.schema(TABLES[name].schema).parquet(done[max(done)]) if done
                else read_table(spark, root, name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, f"{run}/summary"):
            return

        def write_table(name: str, rows: DataFrame) -> DataFrame:
            folder = f"{run}/store/{name}"
            write_batch(rows, folder, batch_id)
            return spark.read.schema(rows.schema).parquet(committed_batches(spark, folder)[batch_id])

        write_batch(batch, f"{run}/entries", batch_id)
        entries = spark.read.schema(batch.schema).parquet(committed_batches(spark, f"{run}/entries")[batch_id])
        issued = latest_state(spark, f"{run}/issued_keys", "target_table string, last_id long", before=batch_id)
        _, summary, journal = apply_change_log(entries, {name: newest(name, batch_id) for name in _STORE}, as_of,
                                               write_table, issued=issued)
        write_batch(journal.last_ids, f"{run}/issued_keys", batch_id)
        write_batch(summary.select(F.lit(batch_id).cast("long").alias("batch_id"), "*"),
                    f"{run}/summary", batch_id)

    source = feed(spark, root, "row_changes", max_files_per_trigger).dropDuplicates(["change_id"])
    run_until_caught_up(source.writeStream.foreachBatch(handle), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/summary", _SUMMARY)


# Reference SQL of the final tables -------------------------------------------

STREAM_REQUEST_DEDUP_SQL = """
SELECT DISTINCT ON (request_id) request_id, requested_at, received_at, product_id, order_id,
       quantity
FROM sale_requests
"""

STREAM_LATE_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) request_id, product_id, requested_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT)
    AS delay_seconds
FROM sale_requests
WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""

STREAM_ORDER_TOTALS_SQL = """
SELECT order_id, CAST(COALESCE(SUM(quantity * price), 0) AS BIGINT) AS order_total,
       COUNT(*) AS lines
FROM order_lines GROUP BY order_id
"""

STREAM_HOURLY_DEMAND_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sale_requests),
w AS (SELECT *, MAX(requested_at) OVER (ORDER BY received_at, request_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM r)
SELECT product_id, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
       COUNT(*) AS requests, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM w WHERE requested_at >= m - INTERVAL 3 DAY
GROUP BY 1, 2
"""
