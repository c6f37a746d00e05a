"""The store's per-key functions, callable from Spark SQL.

The store's database offers four scalar functions: an order's total, a
customer's total spend, a customer's order count and a product's price
after its promotion. Here each becomes a SQL temporary function whose body
is a scalar subquery over the store's tables registered as temporary views.
Spark inlines SQL functions and decorrelates the subqueries into joins and
aggregates, so calling them over a whole column, or inside ``SUM``, runs as
one distributed plan, not one lookup per row. Unknown keys give 0, 0, 0 and
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .pricing import promotional_prices

FUNCTIONS_SQL = (
    """CREATE OR REPLACE TEMPORARY FUNCTION order_total(id BIGINT) RETURNS BIGINT
       RETURN (SELECT COALESCE(SUM(l.quantity * l.price), 0) FROM order_lines l
               WHERE l.order_id = id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION customer_total(id BIGINT) RETURNS BIGINT
       RETURN (SELECT COALESCE(SUM(l.quantity * l.price), 0)
               FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
               WHERE o.customer_id = id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION order_count(id BIGINT) RETURNS BIGINT
       RETURN (SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id = id)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION promotional_price(id BIGINT) RETURNS BIGINT
       RETURN (SELECT MAX(p.final_price) FROM product_prices_today p WHERE p.product_id = id)""",
)


def register_store_functions(spark: SparkSession, store: dict[str, DataFrame], as_of) -> None:
    """Register the store tables as temporary views and the four functions."""
    for name in ("shop_orders", "order_lines", "shop_customers", "products", "promotions"):
        store[name].createOrReplaceTempView(name)
    promotional_prices(store["products"], store["promotions"], as_of) \
        .createOrReplaceTempView("product_prices_today")
    for statement in FUNCTIONS_SQL:
        spark.sql(statement)


CUSTOMER_REPORT_SQL = """
SELECT c.customer_id, customer_total(c.customer_id) AS customer_total,
       order_count(c.customer_id) AS order_count
FROM shop_customers c
"""
