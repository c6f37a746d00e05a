"""Analytics queries read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import analytics, models, stock
from ..sources.tables import read_table, read_tables


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_buyers(read_table(spark, root, "order_lines"),
                                            read_table(spark, root, "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(read_table(spark, root, "shop_orders"),
                                                  read_table(spark, root, "order_lines"))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_products(read_table(spark, root, "order_lines"))


def sample_orders_for_audit(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    return analytics.sample_orders_for_audit(read_table(spark, root, "shop_orders"),
                                             fraction, seed)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_identity_clusters(read_table(spark, root, "shop_customers"))


def product_co_purchase(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    return analytics.product_co_purchase(read_table(spark, root, "order_lines"), min_orders)


def customer_rfm(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "shop_customers", "shop_orders", "order_lines")
    return analytics.customer_rfm(t["shop_customers"], t["shop_orders"], t["order_lines"], as_of)


def customer_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.customer_segments(customer_rfm(spark, root, as_of))


def order_cancellation_model(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "shop_orders", "order_lines")
    return models.order_cancellation_model(t["shop_orders"], t["order_lines"]) \
        .select("order_id", "p_cancel")


def product_demand_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "products", "order_lines", "shop_orders")
    return analytics.product_demand_forecast(t["products"], t["order_lines"], t["shop_orders"],
                                             as_of)


def reorder_suggestions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "products", "sale_requests", "shop_orders", "order_lines",
                    "promotions", "stock_receipts", "shop_suppliers")
    closing, ledger, judged = stock.process_stock_movements(
        t["stock_receipts"], t["shop_suppliers"], t["sale_requests"], t["products"],
        t["shop_orders"], t["promotions"], t["order_lines"], as_of, priced=False)
    return models.reorder_suggestions(t["products"], ledger, judged, closing, as_of)


def sql_functions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registers the store's SQL functions and runs a report that calls two
    of them for every customer."""
    from ..operators import sql_functions as sqlf
    t = read_tables(spark, root, "shop_orders", "order_lines", "shop_customers", "products",
                    "promotions")
    sqlf.register_store_functions(spark, t, as_of)
    return spark.sql(sqlf.CUSTOMER_REPORT_SQL)
