"""Sales reports read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import customers, mart, sales
from ..sources.tables import read_table, read_tables


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_totals(read_table(spark, root, "shop_orders"),
                              read_table(spark, root, "order_lines"))


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_totals(read_table(spark, root, "shop_customers"),
                                 read_table(spark, root, "shop_orders"),
                                 read_table(spark, root, "order_lines"))


def customer_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_order_counts(read_table(spark, root, "shop_customers"),
                                       read_table(spark, root, "shop_orders"))


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_orders(read_table(spark, root, "shop_customers"),
                                 read_table(spark, root, "shop_orders"))


def employee_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.employee_sales_totals(read_table(spark, root, "staff"),
                                       read_table(spark, root, "shop_orders"),
                                       read_table(spark, root, "order_lines"))


def carrier_workload(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sales.carrier_workload(read_table(spark, root, "carriers"),
                                  read_table(spark, root, "shop_orders"), as_of)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.orders_without_lines(read_table(spark, root, "shop_orders"),
                                      read_table(spark, root, "order_lines"))


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_status_summary(read_table(spark, root, "shop_orders"),
                                      read_table(spark, root, "order_lines"))


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_day(read_table(spark, root, "shop_orders"),
                                read_table(spark, root, "order_lines"))


def product_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_sales_totals(read_table(spark, root, "products"),
                                      read_table(spark, root, "order_lines"))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return sales.top_products_by_revenue(read_table(spark, root, "products"),
                                         read_table(spark, root, "order_lines"), k)


def category_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_sales_totals(read_table(spark, root, "categories"),
                                       read_table(spark, root, "products"),
                                       read_table(spark, root, "order_lines"))


def mart_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, "order_lines", "shop_orders", "products", "categories",
                       "shop_customers", "staff", "carriers")


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    return mart.build_sales_mart(mart_tables(spark, root))[0]


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return mart.sales_cube(build_sales_mart(spark, root))


def late_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "delivery_scans", "shop_orders", "carriers")
    return mart.late_delivery_rate(t["delivery_scans"], t["shop_orders"], t["carriers"])


def customer_cohort_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(spark, root, "shop_customers", "shop_orders")
    return customers.customer_cohort_retention(t["shop_customers"], t["shop_orders"], as_of)


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "shop_customers", "shop_orders", "order_lines")
    survivors = customers.surviving_accounts(t["shop_customers"])
    return customers.merge_duplicate_customers(t["shop_customers"], t["shop_orders"], t["order_lines"],
                                               survivors)
