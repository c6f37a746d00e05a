"""Jobs that write their results as tables.

Every job reads a table folder, runs its operators and writes each output
as a new version under an output folder (see ``sources.tables``), never
overwriting anything. Multi-table jobs materialise their shared
intermediate (the allocation ledger, each loaded table of a bulk load) as a
written table and read it back, which cuts the lineage and lets every
derived output reuse it. Under the name of an unfinished ``run`` a
rerun reuses the versions already committed and writes only the missing ones, so it
produces the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import DEFAULT_AS_OF
from .operators import changes as ch
from .operators import ingest as ing
from .operators import customers, history, journal, mart, net_changes, quality, replay, stock
from .plans import analytics as analytics_plans
from .plans import changes as change_plans
from .plans import ingest as ingest_plans
from .plans import lookup as lookup_plans
from .plans import pricing as pricing_plans
from .plans import sales as sales_plans
from .plans import stock as stock_plans
from .sources.schema import LOAD_ORDER, TABLES, TARGET_TABLES
from .sources.tables import latest_version, read_table, read_tables, resumable, write_version


def _written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


# Reports -------------------------------------------------------------------------

REPORTS = {
    "order_totals": sales_plans.order_totals,
    "customer_totals": sales_plans.customer_totals,
    "customer_order_counts": sales_plans.customer_order_counts,
    "employee_sales_totals": sales_plans.employee_sales_totals,
    "carrier_workload": sales_plans.carrier_workload,
    "orders_without_lines": sales_plans.orders_without_lines,
    "order_status_summary": sales_plans.order_status_summary,
    "revenue_by_day": sales_plans.revenue_by_day,
    "product_sales_totals": sales_plans.product_sales_totals,
    "top_products_by_revenue": sales_plans.top_products_by_revenue,
    "category_sales_totals": sales_plans.category_sales_totals,
    "late_delivery_rate": sales_plans.late_delivery_rate,
    "sales_cube": sales_plans.sales_cube,
    "substitute_products": pricing_plans.substitute_products,
    "customer_cohort_retention": sales_plans.customer_cohort_retention,
    "stock_valuation_after_run": stock_plans.stock_valuation_after_run,
    "stock_valuation": pricing_plans.stock_valuation,
    "promotional_prices": pricing_plans.promotional_prices,
    "daily_price_calendar": pricing_plans.daily_price_calendar,
    "line_price_check": pricing_plans.line_price_check,
    "promotion_sales_effect": pricing_plans.promotion_sales_effect,
    "hidden_promotions": pricing_plans.hidden_promotions,
    "lookup_by_key": lookup_plans.lookup_by_key,
    "daily_stock_ledger": stock_plans.daily_stock_ledger,
    "supplier_receipt_totals": stock_plans.supplier_receipt_totals,
    "trace_deliveries": stock_plans.trace_deliveries,
    "customer_rfm": analytics_plans.customer_rfm,
    "customer_segments": analytics_plans.customer_segments,
    "product_demand_forecast": analytics_plans.product_demand_forecast,
    "reorder_suggestions": analytics_plans.reorder_suggestions,
    "customer_identity_clusters": analytics_plans.customer_identity_clusters,
    "approx_distinct_buyers": analytics_plans.approx_distinct_buyers,
    "order_cancellation_model": analytics_plans.order_cancellation_model,
}


def write_report(spark: SparkSession, name: str, root: str, out: str, **params) -> str:
    """Run one report on the table folder and write it as a table."""
    return write_version(REPORTS[name](spark, root, **params), out, name)


# Audit ---------------------------------------------------------------------------

@resumable
def audit_store(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                run: str | None = None) -> dict[str, str]:
    """Write the fault rows of every check and the per-table summary."""
    store = read_tables(spark, root, *quality.CHECKED_TABLES)
    paths = {name: write_version(df, out, name, run)
             for name, df in quality.audit_details(store, as_of).items()}
    paths["audit_store"] = write_version(quality.audit_store(store, as_of), out, "audit_store",
                                         run)
    return paths


# Bulk load -----------------------------------------------------------------------

@resumable
def bulk_load_store(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                    run: str | None = None) -> DataFrame:
    """Load every table parents first, quarantining rejected rows, and write
    each loaded table. Children are checked against the loaded parents read
    back from their written version. Returns the per-table counts."""
    store = read_tables(spark, root, *LOAD_ORDER)

    def persist(name: str, ok: DataFrame, bad: DataFrame):
        ok_path = write_version(ok, out, name, run)
        bad_path = write_version(bad, out, f"{name}_rejected", run)
        return _written(spark, ok_path, ok), _written(spark, bad_path, bad)

    counts, _ = ing.bulk_load_counts(store, as_of, persist)
    write_version(counts, out, "load_summary", run)
    return counts


# Stock -----------------------------------------------------------------------------

@resumable
def allocate_order_items(spark: SparkSession, root: str, out: str,
                         run: str | None = None) -> DataFrame:
    """Serve the sell requests: write the ledger once, then from it the new
    order lines (appended to the stored ones), the next products version
    with lowered stock, and the rejected requests."""
    t = read_tables(spark, root, "sale_requests", "products", "shop_orders", "promotions",
                    "order_lines")
    ledger = stock.allocation_ledger(t["sale_requests"], t["products"], t["shop_orders"],
                                     t["promotions"], t["order_lines"]).select(
        "request_id", "product_id", "order_id", "quantity", "requested_at", "granted", "price",
        "reason")
    ledger = _written(spark, write_version(ledger, out, "allocation_ledger", run), ledger)
    write_version(t["order_lines"].unionByName(stock.granted_lines(ledger)), out,
                  "order_lines", run)
    after = stock.stock_after_sales(t["products"], ledger)
    write_version(stock.products_with_stock(t["products"], after), out, "products", run)
    write_version(ledger.where(F.col("reason").isNotNull()), out, "rejected_requests", run)
    return ledger


@resumable
def process_stock_movements(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                            run: str | None = None) -> DataFrame:
    """The stock run: inventory, new order lines, next products version and
    quarantined receipts and requests; restartable by naming a ``run``."""
    t = read_tables(spark, root, "stock_receipts", "shop_suppliers", "sale_requests",
                    "products", "shop_orders", "promotions", "order_lines")
    summary, ledger, judged = stock.process_stock_movements(
        t["stock_receipts"], t["shop_suppliers"], t["sale_requests"], t["products"],
        t["shop_orders"], t["promotions"], t["order_lines"], as_of)
    ledger = ledger.select("request_id", "product_id", "order_id", "quantity", "requested_at",
                           "granted", "price", "reason")
    ledger = _written(spark, write_version(ledger, out, "request_ledger", run), ledger)
    judged = _written(spark, write_version(judged, out, "receipt_ledger", run), judged)
    write_version(ing.accepted_inventory(judged), out, "inventory", run)
    write_version(judged.where(F.col("reason").isNotNull()), out, "rejected_receipts", run)
    write_version(ledger.where(F.col("reason").isNotNull()), out, "rejected_requests", run)
    write_version(t["order_lines"].unionByName(stock.granted_lines(ledger)), out,
                  "order_lines", run)
    summary = _written(spark, write_version(summary, out, "stock_summary", run), summary)
    write_version(stock.products_with_stock(t["products"], summary, "closing_stock"), out,
                  "products", run)
    return summary


@resumable
def receive_inventory(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                      run: str | None = None) -> DataFrame:
    """Write accepted receipts as the inventory table, the rejected ones
    with their reason, and the next products version with raised stock."""
    t = read_tables(spark, root, "stock_receipts", "shop_suppliers", "products")
    judged = ing.judge_receipts(t["stock_receipts"], t["shop_suppliers"], t["products"], as_of)
    judged = _written(spark, write_version(judged, out, "receipt_ledger", run), judged)
    write_version(ing.accepted_inventory(judged), out, "inventory", run)
    write_version(judged.where(F.col("reason").isNotNull()), out, "rejected_receipts", run)
    after = ing.stock_after_receipts(t["products"], judged)
    write_version(stock.products_with_stock(t["products"], after), out, "products", run)
    return judged


@resumable
def ingest_inventory(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                     run: str | None = None) -> DataFrame:
    """Write delivery records as the inventory table under the insert rules,
    and the rejected ones with their reason. Stock is left as it is."""
    t = read_tables(spark, root, "stock_receipts", "shop_suppliers", "products")
    judged = ing.judge_receipts(t["stock_receipts"], t["shop_suppliers"], t["products"], as_of,
                                "ingest")
    judged = _written(spark, write_version(judged, out, "inventory_ledger", run), judged)
    write_version(ing.accepted_inventory(judged), out, "inventory", run)
    write_version(judged.where(F.col("reason").isNotNull()), out, "rejected_inventory", run)
    return judged


@resumable
def add_products(spark: SparkSession, root: str, out: str, requests: DataFrame | None = None,
                 run: str | None = None) -> DataFrame:
    """Append new products with stock 0; writes the next products version,
    the rejected requests and the last issued key. The next batch starts
    after that key, even if the product has been deleted since."""
    t = read_tables(spark, root, "products", "categories")
    reqs = requests if requests is not None else ingest_plans.product_requests(t["products"])
    issued = latest_version(spark, out, "product_last_id")
    last = spark.read.parquet(issued).agg(F.max("last_id")).scalar() if issued else F.lit(0)
    res = ing.add_products(reqs, t["products"], t["categories"], last)
    write_version(res.table, out, "products", run)
    write_version(res.rejected, out, "rejected_products", run)
    write_version(res.last_id, out, "product_last_id", run)
    return ing.add_products_report(res)


# Customers and sales -----------------------------------------------------------------

@resumable
def merge_duplicate_customers(spark: SparkSession, root: str, out: str, run: str | None = None
                              ) -> DataFrame:
    """Merge the accounts of the same customer: write the map from old to surviving
    ids, the merged customers and the orders with surviving ids. Returns a row per
    merged customer."""
    t = read_tables(spark, root, "shop_customers", "shop_orders", "order_lines")
    survivors = customers.surviving_accounts(t["shop_customers"])
    survivors = _written(spark, write_version(survivors, out, "customer_id_map", run), survivors)
    merged = customers.merged_customers(t["shop_customers"], survivors)
    write_version(merged.drop("accounts"), out, "shop_customers", run)
    write_version(customers.moved_orders(t["shop_orders"], survivors), out, "shop_orders", run)
    return customers.merge_duplicate_customers(t["shop_customers"], t["shop_orders"], t["order_lines"],
                                               survivors)


@resumable
def build_sales_mart(spark: SparkSession, root: str, out: str, run: str | None = None) -> str:
    """Write the sales mart with a folder per month of order date, and the lines
    without an order or product with their reason. Every build is a whole new version,
    so building again adds no line twice. ``read_sales_mart`` reads the current mart.
    Returns the path of this version."""
    rows, quarantined = mart.build_sales_mart(sales_plans.mart_tables(spark, root))
    write_version(quarantined, out, "quarantined_lines", run)
    monthly = rows.withColumn("month", F.trunc("order_date", "MM"))
    path = write_version(monthly, out, "sales_mart", run, partition_by="month")
    write_version(_months_in(spark, path, monthly), out, "sales_mart_months", run)
    return path


def _months_in(spark: SparkSession, path: str, monthly: DataFrame) -> DataFrame:
    return _written(spark, path, monthly).select("month").distinct().withColumn("path", F.lit(path))


def read_sales_mart(spark: SparkSession, out: str) -> DataFrame:
    """The current mart, each month read from the version that wrote it last."""
    months = spark.read.parquet(latest_version(spark, out, "sales_mart_months")).collect()
    folders = [f"{m.path}/month={m.month or '__HIVE_DEFAULT_PARTITION__'}" for m in months]
    return (spark.read.schema(mart.SCHEMA).parquet(*folders) if folders
            else spark.createDataFrame([], mart.SCHEMA))


@resumable
def refresh_sales_mart(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                       run: str | None = None) -> DataFrame:
    """Bring the mart written by ``build_sales_mart`` up to date with the change log.

    Only the months whose lines differ are written. ``sales_mart_months`` names the
    folder of every month and is written last, so readers see the old mart until the new
    one is whole, and a stopped refresh has no effect. Returns what moved per month.
    """
    def keep(name: str, rows: DataFrame) -> DataFrame:
        return _written(spark, write_version(rows, out, f"{name}_after_log", run), rows)

    listed = spark.read.parquet(latest_version(spark, out, "sales_mart_months"))
    store = read_tables(spark, root, *change_plans.STORE_TABLES)
    after = replay.apply_change_log(read_table(spark, root, "row_changes"), store, as_of, keep)[0]
    rows, quarantined = mart.build_sales_mart(after)
    moved = mart.moved_months(read_sales_mart(spark, out), rows)
    moved = _written(spark, write_version(moved, out, "sales_mart_changes", run), moved)
    write_version(quarantined, out, "quarantined_lines", run)
    monthly, changed = rows.withColumn("month", F.trunc("order_date", "MM")), moved.select(F.col("month").alias("_month"))
    monthly = monthly.join(F.broadcast(changed), F.col("month").eqNullSafe(F.col("_month")), "left_semi")
    path = write_version(monthly, out, "sales_mart", run, partition_by="month")
    kept = listed.join(changed, F.col("month").eqNullSafe(F.col("_month")), "left_anti")
    write_version(kept.unionByName(_months_in(spark, path, monthly)), out, "sales_mart_months", run)
    return moved


# Change log ------------------------------------------------------------------------

_DATE_UPDATES = {
    "customer": ("shop_customers", "registration_date"),
    "employee": ("staff", "hire_date"),
    "orders": ("shop_orders", "order_date"),
    "inventory": ("stock_receipts", "received_date"),
}


@resumable
def apply_date_updates(spark: SparkSession, root: str, out: str, target: str,
                       as_of=DEFAULT_AS_OF, run: str | None = None) -> str:
    """Write the next version of a table after its logged date updates
    (customer, employee, orders, inventory or promotion)."""
    log = read_table(spark, root, "row_changes")
    if target == "promotion":
        table = read_table(spark, root, "promotions")
        steps = ch.promotion_steps(ch.log_entries(log, "update", "promotion"), table, as_of)
        steps = _written(spark, write_version(steps, out, "promotion_date_steps", run), steps)
        write_version(ch.rejected_promotion_updates(steps), out, "rejected_promotion_updates",
                      run)
        return write_version(ch.promotions_after(table, steps).drop("changed"), out,
                             "promotions", run)
    name, column = _DATE_UPDATES[target]
    table = read_table(spark, root, name)
    if target == "inventory":
        table = table.dropDuplicates(["receipt_id"])
    spec = TABLES[name]
    nxt = ch.apply_date_updates(table, ch.log_entries(log, "update", target), column, spec.key,
                                as_of)
    return write_version(nxt.select(*spec.columns), out, name, run)


@resumable
def update_by_key(spark: SparkSession, root: str, out: str, target: str = "product",
                  run: str | None = None) -> DataFrame:
    """Apply logged updates by key to a table without a write rule; writes
    the next version and the rejected entries."""
    name = TARGET_TABLES[target]
    log = read_table(spark, root, "row_changes")
    table = read_table(spark, root, name)
    judged = ch.judge_updates(log, target, table)
    judged = _written(spark, write_version(judged.drop("after", "set_columns"), out,
                                           f"{name}_update_outcomes", run), judged.drop(
        "after", "set_columns"))
    accepted = ch.log_entries(log, "update", target).join(
        judged.where(F.col("applied")).select("change_id"), "change_id", "left_semi")
    write_version(ch.apply_set_columns(table, accepted, target), out, name, run)
    write_version(judged.where(F.col("reason").isNotNull()), out, f"rejected_{name}_updates",
                  run)
    return judged


@resumable
def delete_by_key(spark: SparkSession, root: str, out: str, run: str | None = None) -> DataFrame:
    """Apply logged deletes; writes the next version of every table.
    Product stock is left as it is."""
    log = read_table(spark, root, "row_changes")
    store = read_tables(spark, root, *change_plans.STORE_TABLES)
    judged = ch.check_delete_blocked(log, store)
    judged = _written(spark, write_version(judged, out, "delete_outcomes", run), judged)
    for target, name in TARGET_TABLES.items():
        write_version(ch.remove_deleted(store[name], log, store, target, judged), out, name,
                      run)
    return ch.delete_by_key(log, store)


@resumable
def apply_change_log(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                     run: str | None = None, all_columns: bool = False) -> DataFrame:
    """Apply the log and write the journal of its entries, the next version of
    every table, the versions that every product went through and the last key issued
    in each table. With ``all_columns`` the tables
    with a date write rule also take the other columns their updates set.

    The log may grow: a later run into the same ``out`` applies only the entries
    that no journal holds yet, to the tables that the run before left. What counts
    as left is listed in ``change_log_state``, which a run writes last, so a run
    that stops half-way has no effect. Returns the per-table summary.
    """
    state = latest_version(spark, out, "change_log_state")
    left = [(r["name"], r["path"]) for r in spark.read.parquet(state).collect()] if state else []
    tables, journals = dict(left), [path for name, path in left if name == "change_log_journal"]
    log = read_table(spark, root, "row_changes")
    if journals:
        log = log.join(spark.read.parquet(*journals).select("change_id"), "change_id", "left_anti")
    store = {name: spark.read.schema(TABLES[name].schema).parquet(tables[name]) if name in tables
             else read_table(spark, root, name) for name in change_plans.STORE_TABLES}
    issued = spark.read.parquet(tables["issued_keys"]) if "issued_keys" in tables else None
    nxt, summary, journal = replay.apply_change_log(log, store, as_of, all_columns=all_columns,
                                                    issued=issued)
    new = {name: write_version(nxt[name], out, name, run) for name in TARGET_TABLES.values()}
    write_version(history.product_history(log, store["products"], journal), out, "product_history", run)
    new["issued_keys"] = write_version(journal.last_ids, out, "issued_keys", run)
    new["change_log_journal"] = write_version(journal.entries, out, "change_log_journal", run)
    rows = [("change_log_journal", path) for path in journals] + list(new.items())
    write_version(spark.createDataFrame(rows, "name string, path string"), out, "change_log_state",
                  run)
    return summary


@resumable
def net_store_changes(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF,
                      run: str | None = None) -> DataFrame:
    """Write what a follower of the store needs to catch up with the log: the net
    changes, and ``<table>_final_rows`` with the final values of new and updated rows
    of each altered table. See ``operators.net_changes.apply_net_changes``."""
    store = read_tables(spark, root, *change_plans.STORE_TABLES)
    judged = journal.judge_log(read_table(spark, root, "row_changes"), store, as_of)
    after = replay.store_after(judged, store, as_of)
    net = net_changes.net_changes(judged, store, after)
    net = _written(spark, write_version(net, out, "net_store_changes", run), net)
    for name, rows in net_changes.final_rows(net, after).items():
        write_version(rows, out, f"{name}_final_rows", run)
    return net


@resumable
def ingest(spark: SparkSession, root: str, out: str, target: str, as_of=DEFAULT_AS_OF,
           run: str | None = None) -> DataFrame:
    """Insert the logged rows of one target (customer, employee, orders,
    promotion or supplier); writes the next table version and the rejects."""
    t = read_tables(spark, root, "row_changes", "shop_customers", "staff", "shop_orders",
                    "promotions", "products", "shop_suppliers", "carriers")
    name = TARGET_TABLES[target]
    if target == "customer":
        res = ing.ingest_customers(t["row_changes"], t[name], as_of)
    elif target == "employee":
        res = ing.ingest_employees(t["row_changes"], t[name], as_of)
    elif target == "orders":
        res = ing.ingest_orders(t["row_changes"], t[name], t["staff"], t["shop_customers"],
                                t["carriers"], as_of)
    elif target == "promotion":
        res = ing.ingest_promotions(t["row_changes"], t[name], t["products"], as_of)
    else:
        res = ing.ingest_from_log(t["row_changes"], "supplier", t[name], as_of)
    write_version(res.table, out, name, run)
    write_version(res.rejected, out, f"rejected_{name}", run)
    return res.accepted
