"""Sales reports against DuckDB over the same tables, on the clean sample
and on the small copy with nulls, repeats and dangling keys."""

import pytest

from retail_spark.operators import sales
from retail_spark.plans import sales as plans
from conftest import assert_matches_sql, folder

CASES = [
    (plans.order_totals, sales.ORDER_TOTALS_SQL),
    (plans.customer_totals, sales.CUSTOMER_TOTALS_SQL),
    (plans.customer_order_counts, sales.CUSTOMER_ORDER_COUNTS_SQL),
    (plans.customer_orders, sales.CUSTOMER_ORDERS_SQL),
    (plans.employee_sales_totals, sales.EMPLOYEE_SALES_TOTALS_SQL),
    (plans.carrier_workload, sales.CARRIER_WORKLOAD_SQL),
    (plans.orders_without_lines, sales.ORDERS_WITHOUT_LINES_SQL),
    (plans.order_status_summary, sales.ORDER_STATUS_SUMMARY_SQL),
    (plans.revenue_by_day, sales.REVENUE_BY_DAY_SQL),
    (plans.product_sales_totals, sales.PRODUCT_SALES_TOTALS_SQL),
    (plans.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (plans.category_sales_totals, sales.CATEGORY_SALES_TOTALS_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sample, job, sql):
    root = folder(sample)
    assert_matches_sql(job(spark, root), root, sql)


def test_order_total_rules(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    lines = spark.createDataFrame(
        [(1, 1, 2, 10), (2, 1, None, 10), (3, 1, 3, None), (1, 2, 100000, 100000),
         (1, 9, 5, 5), (1, 1, 2, 10)],
        "product_id long, order_id long, quantity long, price long")
    got = dict(sales.order_totals(orders, lines).collect())
    # repeats count, NULL factors add nothing, 64-bit products, unknown orders ignored
    assert got == {1: 40, 2: 10_000_000_000, 3: 0}


def test_customer_without_lines_counts_zero(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    orders = spark.createDataFrame([(10, 1), (11, None)], "order_id long, customer_id long")
    lines = spark.createDataFrame([], "product_id long, order_id long, quantity long, price long")
    assert dict(sales.customer_totals(customers, orders, lines).collect()) == {1: 0, 2: 0}
    assert dict(sales.customer_order_counts(customers, orders).collect()) == {1: 1, 2: 0}
