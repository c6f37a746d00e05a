"""Order, customer, employee, carrier and product sales reports.

All of them start from one aggregate of ``order_lines`` per order (or per
product), computed before any join so that Spark's partial aggregation
shrinks the largest table on the map side. Hot keys (the shared walk-in
customer, the staple product) only ever meet a ``groupBy``, whose map-side
combine keeps them from landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_date, status_key, status_label
from ..sources.schema import OPEN_STATUSES

def zero():
    return F.lit(0).cast("long")


def line_value(lines: DataFrame) -> DataFrame:
    """Adds ``value``: quantity times charged price, NULL if either is NULL."""
    return lines.withColumn("value", F.col("quantity") * F.col("price"))


def order_line_totals(lines: DataFrame) -> DataFrame:
    """(order_id, order_total, lines) over every line row, one row per order
    id present in ``lines``. Rows with a NULL factor add nothing."""
    return (line_value(lines).groupBy("order_id")
            .agg(F.coalesce(F.sum("value"), zero()).alias("order_total"),
                 F.count(F.lit(1)).alias("lines")))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Value of every order; an order without lines is worth 0."""
    totals = order_line_totals(lines).select("order_id", "order_total")
    return (orders.select("order_id")
            .join(totals, "order_id", "left")
            .select("order_id", F.coalesce("order_total", zero()).alias("order_total")))


ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(COALESCE(SUM(l.quantity * l.price), 0) AS BIGINT) AS order_total
FROM shop_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id
"""


def _orders_with_totals(orders: DataFrame, lines: DataFrame, *cols: str) -> DataFrame:
    totals = order_line_totals(lines).select("order_id", "order_total")
    return (orders.select("order_id", *cols)
            .join(totals, "order_id", "left")
            .withColumn("order_total", F.coalesce("order_total", zero())))


def customer_totals(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total spend of every customer over all their orders, 0 if none.

    Lines are summed per order, the small per-order result joined to order
    headers for the customer, and summed again per customer; orders without
    lines never need to be materialised because they add 0.
    """
    per_order = order_line_totals(lines).select("order_id", "order_total")
    per_customer = (orders.select("order_id", "customer_id")
                    .where(F.col("customer_id").isNotNull())
                    .join(per_order, "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("order_total").alias("customer_total")))
    return (customers.select("customer_id")
            .join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("customer_total", zero()).alias("customer_total")))


CUSTOMER_TOTALS_SQL = """
WITH per_order AS (
  SELECT order_id, SUM(quantity * price) AS t FROM order_lines GROUP BY order_id),
per_customer AS (
  SELECT o.customer_id, SUM(p.t) AS t
  FROM shop_orders o JOIN per_order p ON p.order_id = o.order_id
  GROUP BY o.customer_id)
SELECT c.customer_id, CAST(COALESCE(pc.t, 0) AS BIGINT) AS customer_total
FROM shop_customers c LEFT JOIN per_customer pc ON pc.customer_id = c.customer_id
"""


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order headers per customer, counted before the join, 0 if none."""
    counts = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    return (customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce("order_count", zero()).alias("order_count")))


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, COUNT(o.order_id) AS order_count
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders paired with their known customer; the rest drop out.

    A semi join, so the customer side only contributes keys and the hot
    walk-in customer never fans out.
    """
    return (orders.select("order_id", "customer_id", "order_date", "status")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("order_id", "customer_id", "order_date", "status"))


CUSTOMER_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.status
FROM shop_orders o WHERE o.customer_id IN (SELECT customer_id FROM shop_customers)
"""


def employee_sales_totals(staff: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders handled and their total value per employee, 0 and 0 if none."""
    per_emp = (_orders_with_totals(orders.where(F.col("employee_id").isNotNull()), lines,
                                   "employee_id")
               .groupBy("employee_id")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))
    return (staff.select("employee_id").join(per_emp, "employee_id", "left")
            .select("employee_id", F.coalesce("orders", zero()).alias("orders"),
                    F.coalesce("value", zero()).alias("value")))


EMPLOYEE_SALES_TOTALS_SQL = """
WITH per_order AS (
  SELECT order_id, SUM(quantity * price) AS t FROM order_lines GROUP BY order_id),
per_emp AS (
  SELECT o.employee_id, COUNT(*) AS n, SUM(COALESCE(p.t, 0)) AS v
  FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
  GROUP BY o.employee_id)
SELECT s.employee_id, CAST(COALESCE(e.n, 0) AS BIGINT) AS orders,
       CAST(COALESCE(e.v, 0) AS BIGINT) AS value
FROM staff s LEFT JOIN per_emp e ON e.employee_id = s.employee_id
"""


def carrier_workload(carriers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Orders, fees and overdue open orders per shipping provider."""
    open_late = (F.col("promised_date").isNotNull()
                 & (F.col("promised_date") < as_date(as_of))
                 & status_key("status").isin(list(OPEN_STATUSES)))
    per = (orders.where(F.col("provider_id").isNotNull())
           .groupBy("provider_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("shipping_fees").alias("fees"),
                F.count(F.when(open_late, 1)).alias("overdue")))
    return (carriers.select("provider_id").join(per, "provider_id", "left")
            .select("provider_id", F.coalesce("orders", zero()).alias("orders"),
                    F.coalesce("fees", zero()).alias("fees"),
                    F.coalesce("overdue", zero()).alias("overdue")))


CARRIER_WORKLOAD_SQL = """
SELECT c.provider_id, COUNT(o.order_id) AS orders,
       CAST(COALESCE(SUM(o.shipping_fees), 0) AS BIGINT) AS fees,
       COUNT(*) FILTER (WHERE o.promised_date IS NOT NULL
                          AND o.promised_date < DATE '2025-03-27'
                          AND lower(trim(o.status)) IN ('pending', 'processing', 'shipped'))
         AS overdue
FROM carriers c LEFT JOIN shop_orders o ON o.provider_id = c.provider_id
GROUP BY c.provider_id
"""


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers that no order line points to."""
    return (orders.select("order_id", "order_date", "customer_id", "status")
            .join(lines.select("order_id"), "order_id", "left_anti"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def order_status_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and their value per month of order date and normalised status."""
    dated = orders.where(F.col("order_date").isNotNull())
    return (_orders_with_totals(dated, lines, "order_date", "status")
            .select(F.trunc("order_date", "month").cast("date").alias("month"),
                    status_label("status").alias("status"), "order_total")
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value")))


ORDER_STATUS_SUMMARY_SQL = """
WITH per_order AS (
  SELECT order_id, SUM(quantity * price) AS t FROM order_lines GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       upper(substr(trim(o.status), 1, 1)) || lower(substr(trim(o.status), 2)) AS status,
       COUNT(*) AS orders, CAST(SUM(COALESCE(p.t, 0)) AS BIGINT) AS value
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""


def revenue_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, goods value and shipping fees per order date."""
    dated = orders.where(F.col("order_date").isNotNull())
    return (_orders_with_totals(dated, lines, "order_date", "shipping_fees")
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_total").alias("revenue"),
                 F.coalesce(F.sum("shipping_fees"), zero()).alias("shipping_fees")))


REVENUE_BY_DAY_SQL = """
WITH per_order AS (
  SELECT order_id, SUM(quantity * price) AS t FROM order_lines GROUP BY order_id)
SELECT o.order_date, COUNT(*) AS order_count,
       CAST(SUM(COALESCE(p.t, 0)) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(o.shipping_fees), 0) AS BIGINT) AS shipping_fees
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
"""


def product_line_totals(lines: DataFrame) -> DataFrame:
    """(product_id, line_count, units_sold, revenue) over every line row."""
    return (line_value(lines).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.coalesce(F.sum("quantity"), zero()).alias("units_sold"),
                 F.coalesce(F.sum("value"), zero()).alias("revenue")))


def product_sales_totals(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, value and line count of every catalogue product, 0s if unsold."""
    per = product_line_totals(lines)
    return (products.select("product_id").join(per, "product_id", "left")
            .select("product_id",
                    F.coalesce("line_count", zero()).alias("line_count"),
                    F.coalesce("units_sold", zero()).alias("units_sold"),
                    F.coalesce("revenue", zero()).alias("revenue")))


PRODUCT_SALES_TOTALS_SQL = """
SELECT p.product_id, COUNT(l.product_id) AS line_count,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(l.quantity * l.price), 0) AS BIGINT) AS revenue
FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
GROUP BY p.product_id
"""


def top_products_by_revenue(products: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the highest sales value, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition, so only the winners move; the rank
    is then numbered over those k rows.
    """
    top = (product_sales_totals(products, lines).select("product_id", "revenue")
           .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
           .limit(k))
    ranked = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"),
                      "product_id", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT p.product_id, CAST(COALESCE(SUM(l.quantity * l.price), 0) AS BIGINT) AS revenue
  FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
  GROUP BY p.product_id)
SELECT CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, revenue
  FROM r) WHERE rank <= 100
"""


def category_sales_totals(categories: DataFrame, products: DataFrame, lines: DataFrame
                          ) -> DataFrame:
    """Sales per catalogue category: products listed, lines, units and value.

    Lines are reduced per product first (map-side combined), then joined to
    the catalogue for the category and reduced again, so the staple product's
    many lines become one row before any join. Products without a known
    category and lines of unknown products are left out; categories with no
    sales get 0s.
    """
    per_product = product_line_totals(lines)
    per_category = (products.select("product_id", "category_id")
                    .join(per_product, "product_id", "left")
                    .groupBy("category_id")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.coalesce(F.sum("line_count"), zero()).alias("line_count"),
                         F.coalesce(F.sum("units_sold"), zero()).alias("units_sold"),
                         F.coalesce(F.sum("revenue"), zero()).alias("revenue")))
    return (categories.select("category_id", "category_name")
            .join(per_category, "category_id", "left")
            .select("category_id", "category_name",
                    *[F.coalesce(c, zero()).alias(c)
                      for c in ("products", "line_count", "units_sold", "revenue")]))


CATEGORY_SALES_TOTALS_SQL = """
WITH p AS (
  SELECT pr.category_id, COUNT(*) AS products, SUM(COALESCE(l.n, 0)) AS line_count,
         SUM(COALESCE(l.u, 0)) AS units_sold, SUM(COALESCE(l.v, 0)) AS revenue
  FROM products pr LEFT JOIN (
    SELECT product_id, COUNT(*) AS n, SUM(quantity) AS u, SUM(quantity * price) AS v
    FROM order_lines GROUP BY product_id) l ON l.product_id = pr.product_id
  GROUP BY pr.category_id)
SELECT c.category_id, c.category_name, CAST(COALESCE(p.products, 0) AS BIGINT) AS products,
       CAST(COALESCE(p.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(p.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(p.revenue, 0) AS BIGINT) AS revenue
FROM categories c LEFT JOIN p ON p.category_id = c.category_id
"""
