"""Change-log queries read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import changes as ch
from ..operators import history, journal, mart, net_changes, replay
from ..sources.tables import read_table, read_tables

STORE_TABLES = ("shop_customers", "staff", "shop_orders", "promotions", "stock_receipts",
                "products", "shop_suppliers", "order_lines", "carriers", "categories")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "row_changes")


def _store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *STORE_TABLES)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return ch.conform_schema(_log(spark, root), "orders")


def clamp_future_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.clamp_future_dates(read_table(spark, root, "shop_orders"), as_of)


def update_customer_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.update_customer_dates(_log(spark, root), read_table(spark, root, "shop_customers"),
                                    as_of)


def update_employee_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.update_employee_dates(_log(spark, root), read_table(spark, root, "staff"), as_of)


def update_order_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.update_order_dates(_log(spark, root), read_table(spark, root, "shop_orders"), as_of)


def update_inventory_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.update_inventory_dates(_log(spark, root),
                                     read_table(spark, root, "stock_receipts"), as_of)


def update_promotion_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ch.update_promotion_dates(_log(spark, root), read_table(spark, root, "promotions"),
                                     as_of)


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    return ch.update_by_key(_log(spark, root), read_table(spark, root, "products"))


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    return ch.delete_by_key(_log(spark, root), _store(spark, root))


def check_delete_blocked(spark: SparkSession, root: str) -> DataFrame:
    return ch.check_delete_blocked(_log(spark, root), _store(spark, root))


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    return ch.changed_rows(_log(spark, root), _store(spark, root))


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.classify_changes(_log(spark, root), _store(spark, root))


def pair_row_images(spark: SparkSession, root: str) -> DataFrame:
    return ch.pair_row_images(_log(spark, root), read_table(spark, root, "shop_customers"))


def apply_change_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-table summary of replaying the whole log; see
    ``retail_spark.jobs`` for writing the next store version."""
    return replay.apply_change_log(_log(spark, root), _store(spark, root), as_of)[1]


def change_log_journal(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What every logged statement changed, which key it issued or why it was
    refused."""
    return journal.change_log_journal(_log(spark, root), _store(spark, root), as_of)


def net_store_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One net change per stored row that the whole log leaves different."""
    store = _store(spark, root)
    judged = journal.judge_log(_log(spark, root), store, as_of)
    return net_changes.net_changes(judged, store, replay.store_after(judged, store, as_of))


def refresh_sales_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The months of the sales mart that the whole log alters; see ``retail_spark.jobs``
    for bringing a written mart up to date."""
    store = _store(spark, root)
    after = replay.apply_change_log(_log(spark, root), store, as_of)[0]
    return mart.moved_months(mart.build_sales_mart(store)[0], mart.build_sales_mart(after)[0])


def product_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every version of each product with the period it was valid."""
    log, store = _log(spark, root), _store(spark, root)
    return history.product_history(log, store["products"], journal.judge_log(log, store, as_of))
