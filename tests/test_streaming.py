"""Feed jobs run as streams and compared with their batch statements."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from retail_spark.sources.schema import TABLES
from retail_spark.sources.tables import read_table, read_tables
from retail_spark.streaming import feeds
from retail_spark.streaming.runtime import latest_state
from conftest import duck, folder, rows_of
from reference_loops import serve_loop


def run_dir():
    return tempfile.mkdtemp(prefix="retail-spark-stream-")


def test_request_dedup(spark):
    root = folder("odd")
    got = feeds.stream_request_dedup(spark, root, run=run_dir())
    n = duck(root).execute("SELECT COUNT(DISTINCT request_id) FROM sale_requests").fetchone()[0]
    assert got.count() == n == got.select("request_id").distinct().count()


def test_late_requests(spark):
    root = folder("odd")
    got = rows_of(feeds.stream_late_requests(spark, root, run=run_dir()))
    want = rows_of(feeds.late_rows(read_table(spark, root, "sale_requests"))
                   .dropDuplicates(["request_id"]))
    assert got == want and got
    assert all(r[4] > 3600 for r in got)


def test_hourly_demand_stream_equals_batch_statement(spark):
    root = folder("odd")
    got = rows_of(feeds.stream_hourly_demand(spark, root, run=run_dir()))
    want = rows_of(feeds.hourly_demand_rows(read_table(spark, root, "sale_requests")))
    assert got == want


def test_hourly_demand_drop_rule(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    rows = [(1, t0 + 100 * h, t0 + 100 * h, 7, 1, 2),
            (2, t0 + 27 * h, t0 + 101 * h, 7, 1, 3),      # 73 h behind the max: dropped
            (3, t0 + 28 * h, t0 + 102 * h, 7, 1, 4),      # exactly 72 h behind: kept
            (2, t0 + 27 * h, t0 + 101 * h, 7, 1, 3)]      # redelivered copy
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, received_at "
                                     "timestamp, product_id long, order_id long, quantity long")
    got = sorted((r.window_start.replace(tzinfo=None), r.requests, r.units)
                 for r in feeds.hourly_demand_rows(df).collect())
    assert [g[1:] for g in got] == [(1, 4), (1, 2)]


def test_order_totals_stream(spark):
    root = folder("odd")
    got = rows_of(feeds.stream_order_totals(spark, root, run=run_dir()))
    want = rows_of(feeds.order_totals_rows(read_table(spark, root, "order_lines")))
    assert got == want


def test_stock_receipts_stream(spark):
    from retail_spark.operators import ingest as ing
    root = folder("odd")
    got = rows_of(feeds.stream_stock_receipts(spark, root, run=run_dir()))
    t = read_tables(spark, root, "stock_receipts", "shop_suppliers", "products")
    judged = ing.judge_receipts(t["stock_receipts"], t["shop_suppliers"], t["products"],
                                "2025-03-27")
    assert got == rows_of(ing.stock_after_receipts(t["products"], judged))


def test_sale_allocation_stream_serves_in_arrival_order(spark):
    root = folder("odd")
    run = run_dir()
    got = {r.request_id: (r.granted, r.price, r.reason)
           for r in feeds.stream_sale_allocation(spark, root, run=run).collect()}
    want, _ = serve_loop(duck(root), arrival=True)
    assert got == want
    again = feeds.stream_sale_allocation(spark, root, run=run)
    assert again.count() == len(want)


def _deal(rows, key: str, parts: int = 3) -> list:
    """The rows cut into ranges of a key of about equal size, in order."""
    cuts = rows.approxQuantile(key, [i / parts for i in range(1, parts)], 0)
    low = sum((F.col(key) > c).cast("int") for c in cuts)
    return [rows.where(low == i).coalesce(1) for i in range(parts)]


def _copy_tables(spark, target: str, *names: str) -> None:
    for name in names:
        spark.read.parquet(f"{folder('odd')}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_change_apply_over_many_batches_and_a_restart_leaves_the_store_of_a_loop(spark):
    from log_loop import apply_log
    from retail_spark.plans.changes import STORE_TABLES
    root, run = run_dir(), run_dir()
    _copy_tables(spark, root, *STORE_TABLES)
    store = read_tables(spark, folder("odd"), *STORE_TABLES, "row_changes")
    log = store.pop("row_changes")
    rows = {n: [r.asDict() for r in store[n].collect()] for n in STORE_TABLES}
    _, want = apply_log(log.collect(), rows, dt.date(2025, 3, 27))
    parts = _deal(log, "change_id")
    # The second file also brings the first one's entries again.
    for files in ([parts[0]], [parts[1].unionByName(parts[0]).coalesce(1), parts[2]]):
        for part in files:
            part.write.mode("append").parquet(f"{root}/row_changes.parquet")
        summary = feeds.stream_change_apply(spark, root, run=run, max_files_per_trigger=1)
    assert summary.select("batch_id").distinct().count() == 3
    for name in {r.table_name for r in summary.collect()}:
        columns = TABLES[name].columns
        written = latest_state(spark, f"{run}/store/{name}", TABLES[name].schema)
        assert rows_of(written) == sorted((tuple(r[c] for c in columns) for r in want[name]), key=repr), name
    for r in summary.collect():
        assert r.rows_after == r.rows_before - r.deleted + r.inserted


def test_tables_that_no_entry_alters_are_not_written_again(spark):
    from retail_spark.plans.changes import STORE_TABLES
    root, run = run_dir(), run_dir()
    _copy_tables(spark, root, *STORE_TABLES)
    log = read_table(spark, folder("odd"), "row_changes").where("target_table = 'customer' AND op = 'insert'")
    log.write.parquet(f"{root}/row_changes.parquet")
    summary = {r.table_name: r for r in feeds.stream_change_apply(spark, root, run=run).collect()}
    assert summary["shop_customers"].inserted > 0 and os.listdir(f"{run}/store") == ["shop_customers"]
    assert all(r.rows_before == r.rows_after for name, r in summary.items() if name != "shop_customers")


def test_change_entries_are_applied_with_adaptive_execution(spark, monkeypatch):
    from types import SimpleNamespace
    seen = []

    def look(changes, *_, **__):
        seen.append((changes.sparkSession.conf.get("spark.sql.adaptive.enabled"), changes.count()))
        return {}, spark.createDataFrame([], "table_name string"), SimpleNamespace(
            last_ids=spark.createDataFrame([], "target_table string, last_id long"))

    monkeypatch.setattr(feeds, "apply_change_log", look)
    feeds.stream_change_apply(spark, folder("odd"), run=run_dir())
    log = read_table(spark, folder("odd"), "row_changes")
    assert seen == [("true", log.select("change_id").distinct().count())]


def test_requests_are_served_with_adaptive_execution(spark, monkeypatch):
    seen, serve = [], feeds.stock.allocation_ledger

    def look(requests, *rest):
        seen.append(requests.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return serve(requests, *rest)

    monkeypatch.setattr(feeds.stock, "allocation_ledger", look)
    feeds.stream_sale_allocation(spark, folder("sf0.001"), run=run_dir())
    assert seen == ["true"]


def test_stock_receipts_over_many_batches_and_a_restart(spark):
    from retail_spark.operators import ingest as ing
    root, run = run_dir(), run_dir()
    _copy_tables(spark, root, "products", "shop_suppliers")
    t = read_tables(spark, folder("odd"), "stock_receipts", "shop_suppliers", "products")
    parts = _deal(t["stock_receipts"], "receipt_id")
    for files in (parts[:1], [*parts[1:], parts[0]]):
        for part in files:
            part.write.mode("append").parquet(f"{root}/stock_receipts.parquet")
        got = feeds.stream_stock_receipts(spark, root, run=run, max_files_per_trigger=1)
    judged = ing.judge_receipts(t["stock_receipts"], t["shop_suppliers"], t["products"], "2025-03-27")
    assert rows_of(got) == rows_of(ing.stock_after_receipts(t["products"], judged))


def test_sale_allocation_over_many_batches_and_a_restart(spark):
    src = folder("odd")
    feed_root = run_dir()
    # The tables the job reads, and the feed cut into files in arrival order.
    for name in ("products", "shop_orders", "promotions", "order_lines"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{feed_root}/{name}.parquet")
    requests = spark.read.parquet(f"{src}/sale_requests.parquet")
    cuts = list(requests.selectExpr(
        "percentile_approx(received_at, array(0.25, 0.5, 0.75))").first()[0])
    bounds = [None] + cuts + [None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = requests
        if lo is not None:
            part = part.where(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_at") < F.lit(hi))
        parts.append(part)
    target = f"{feed_root}/sale_requests.parquet"
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(target)
    run = run_dir()
    first = feeds.stream_sale_allocation(spark, feed_root, run=run, max_files_per_trigger=1)
    served_early = first.count()
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(target)
    final = feeds.stream_sale_allocation(spark, feed_root, run=run, max_files_per_trigger=1)
    got = {r.request_id: (r.granted, r.price, r.reason) for r in final.collect()}
    want, _ = serve_loop(duck(src), arrival=True)
    assert 0 < served_early < len(want)
    assert final.count() == len(want)
    assert got == want
