"""Merging the accounts of customers who registered more than once, and how many
customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import as_date
from .analytics import customer_identity_clusters
from .sales import customer_totals, zero

#: Columns that an account without a value takes from the next oldest one.
FILLED = ("gender", "email")


def surviving_accounts(customers: DataFrame) -> DataFrame:
    """(customer_id, survivor): the account that each customer's accounts are
    merged into, which is their smallest id."""
    groups = customer_identity_clusters(customers).select("customer_id", "cluster_id")
    return customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("survivor"))


def merged_customers(customers: DataFrame, survivors: DataFrame) -> DataFrame:
    """The customer table with one row per group of accounts, and ``accounts``,
    the size of the group.

    Gender and email are those of the smallest id that has one, and the
    registration date is the earliest. Everything else stays as the surviving
    account has it.
    """
    rows = customers.join(survivors, "customer_id")
    best = rows.groupBy("survivor").agg(
        F.count("*").alias("accounts"), F.min("registration_date").alias("registration_date"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in FILLED])
    kept = customers.drop("registration_date", *FILLED)
    merged = kept.join(best.withColumnRenamed("survivor", "customer_id"), "customer_id")
    return merged.select(*customers.columns, "accounts")


def moved_orders(orders: DataFrame, survivors: DataFrame) -> DataFrame:
    """Orders with the surviving customer ids; unknown and missing customers stay.
    Only accounts that were merged away are looked up, and there are few."""
    gone = survivors.where("customer_id <> survivor")
    return orders.join(gone, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("survivor", "customer_id")).select(*orders.columns)


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame, survivors: DataFrame
                              ) -> DataFrame:
    """One row per merged customer with its accounts, and the number and value of
    the orders of all of them. Orders are counted per account before accounts are
    merged, so an account with very many orders is one row by then."""
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    sums = (survivors.join(counts, "customer_id", "left").join(customer_totals(customers, orders, lines), "customer_id")
            .groupBy(F.col("survivor").alias("customer_id"))
            .agg(F.coalesce(F.sum("orders"), zero()).alias("orders"), F.sum("customer_total").alias("total")))
    return merged_customers(customers, survivors).join(sums, "customer_id").select(
        "customer_id", "accounts", "gender", "email", "registration_date", "orders", "total")


def customer_cohort_retention(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Of the customers who first ordered in a month, the share who order in each
    later month. Orders of unknown customers, without a date or after ``as_of`` do
    not count."""
    months = (orders.where(F.col("order_date") <= as_date(as_of))
              .select("customer_id", F.trunc("order_date", "MM").alias("month")).distinct()
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    after = (F.months_between("month", "cohort_month")).cast("int")
    active = (months.join(first, "customer_id").groupBy("cohort_month", after.alias("months_after"))
              .agg(F.count("*").alias("active")))
    sizes = active.where("months_after = 0").select("cohort_month", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM shop_orders
  WHERE order_date <= DATE '2025-03-27' AND customer_id IN (SELECT customer_id FROM shop_customers)),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS months_after,
       COUNT(DISTINCT o.customer_id) AS active, s.cohort_size,
       COUNT(DISTINCT o.customer_id) / s.cohort_size AS retention
FROM o JOIN f USING (customer_id) JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, o.month, s.cohort_size
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') AS key FROM shop_customers
  WHERE customer_id <> 1 AND length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 9
  UNION SELECT customer_id, 'e' || lower(trim(email)) FROM shop_customers
  WHERE customer_id <> 1 AND trim(email) <> ''),
reach(a, b) AS (
  SELECT customer_id, customer_id FROM k
  UNION SELECT r.a, y.customer_id FROM reach r JOIN k x ON x.customer_id = r.b JOIN k y ON y.key = x.key),
s AS (SELECT c.customer_id, COALESCE(MIN(r.b), c.customer_id) AS survivor
      FROM shop_customers c LEFT JOIN reach r ON r.a = c.customer_id GROUP BY c.customer_id),
v AS (SELECT order_id, SUM(quantity * price) AS t FROM order_lines GROUP BY order_id),
o AS (SELECT s.survivor, COUNT(*) AS orders, SUM(v.t) AS total FROM shop_orders o
      JOIN s ON s.customer_id = o.customer_id LEFT JOIN v ON v.order_id = o.order_id GROUP BY s.survivor)
SELECT s.survivor AS customer_id, COUNT(*) AS accounts,
  arg_min(c.gender, c.customer_id) FILTER (c.gender IS NOT NULL) AS gender,
  arg_min(c.email, c.customer_id) FILTER (c.email IS NOT NULL) AS email,
  MIN(c.registration_date) AS registration_date,
  CAST(COALESCE(ANY_VALUE(o.orders), 0) AS BIGINT) AS orders, CAST(COALESCE(ANY_VALUE(o.total), 0) AS BIGINT) AS total
FROM s JOIN shop_customers c ON c.customer_id = s.customer_id LEFT JOIN o ON o.survivor = s.survivor
GROUP BY s.survivor
"""
