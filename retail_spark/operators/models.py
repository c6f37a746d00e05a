"""Learned and planning jobs: cancellation risk and restock suggestions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions import as_date, status_key, utc_date
from .sales import order_line_totals

CATEGORICAL = ("payment_method", "shipping_city", "provider_id", "employee_id")


def order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: its own columns other than status, plus line
    count and value. ``label`` is 1 for a cancelled order, 0 for any other
    status and NULL when the status is missing."""
    totals = order_line_totals(lines)
    key = status_key("status")
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "order_date",
                    F.when(key == "cancelled", 1.0).when(key.isNotNull(), 0.0).alias("label"),
                    *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
                    F.coalesce("lines", F.lit(0)).cast("double").alias("n_lines"),
                    F.log1p(F.greatest(F.coalesce("order_total", F.lit(0)), F.lit(0)))
                    .alias("log_value"),
                    F.log1p(F.greatest(F.col("shipping_fees"), F.lit(0))).alias("log_fees"),
                    F.coalesce(F.datediff("promised_date", "order_date"), F.lit(0))
                    .cast("double").alias("promise_days"),
                    F.col("promised_date").isNull().cast("double").alias("no_promise"),
                    F.col("customer_id").isNull().cast("double").alias("no_customer")))


def target_encodings(train: DataFrame, column: str, prior: float, strength: float = 50.0
                     ) -> DataFrame:
    """Smoothed cancellation rate per value of ``column`` over the training
    orders: one aggregate, shrunk toward the overall rate for rare values."""
    return (train.groupBy(column)
            .agg(((F.sum("label") + F.lit(prior * strength))
                  / (F.count(F.lit(1)) + F.lit(strength))).alias(f"enc_{column}")))


def order_cancellation_model(orders: DataFrame, lines: DataFrame, cutoff: str = "2024-10-01"
                             ) -> DataFrame:
    """Train on labelled orders dated before ``cutoff``; score every order
    dated on or after it. Returns (order_id, p_cancel, label).

    Categorical columns become smoothed per-value cancellation rates learnt
    from the training orders only; a logistic regression over those and the
    numeric features is fitted with Spark ML's distributed optimiser.
    """
    feats = order_features(orders, lines)
    day = as_date(cutoff)
    train = feats.where(F.col("label").isNotNull() & (F.col("order_date") < day))
    prior = float(train.agg(F.avg("label")).first()[0] or 0.0)
    for c in CATEGORICAL:
        enc = target_encodings(train, c, prior)
        feats = (feats.join(enc, c, "left")
                 .withColumn(f"enc_{c}", F.coalesce(F.col(f"enc_{c}"), F.lit(prior))))
    inputs = [f"enc_{c}" for c in CATEGORICAL] + ["n_lines", "log_value", "log_fees",
                                                  "promise_days", "no_promise", "no_customer"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(feats)
    train = assembled.where(F.col("label").isNotNull() & (F.col("order_date") < day))
    model = LogisticRegression(maxIter=100, regParam=0.001, standardization=True).fit(train)
    scored = model.transform(assembled.where(F.col("order_date") >= day))
    return scored.select("order_id",
                         vector_to_array("probability").getItem(1).alias("p_cancel"), "label")


def reorder_suggestions(products: DataFrame, ledger: DataFrame, judged_receipts: DataFrame,
                        closing: DataFrame, as_of=DEFAULT_AS_OF, window_days: int = 28,
                        cover_days: int = 14) -> DataFrame:
    """Restock suggestion per product and its main supplier.

    ``closing`` is each product's stock after deliveries and sales;
    ``ledger`` the served requests. Daily sales speed is the units granted
    over the ``window_days`` up to ``as_of``. The suggestion covers
    ``cover_days`` of sales beyond the stock left, and is 0 when the stock
    already covers them. The supplier is the one that delivered most
    accepted units of the product (NULL if none did).
    """
    day = as_date(as_of)
    start = F.date_sub(day, window_days - 1)
    recent = (ledger.where(F.col("reason").isNull()
                           & (utc_date("requested_at") >= start)
                           & (utc_date("requested_at") <= day))
              .groupBy("product_id").agg(F.sum("granted").alias("_sold")))
    supplied = (judged_receipts.where(F.col("reason").isNull())
                .groupBy("product_id", "supplier_id")
                .agg(F.sum("quantity_received").alias("_units"))
                .groupBy("product_id")
                .agg(F.max(F.struct(F.col("_units"), -F.col("supplier_id"))).alias("_best"))
                .select("product_id", (-F.col("_best.col2")).alias("supplier_id")))
    speed = F.coalesce(F.col("_sold"), F.lit(0)) / F.lit(float(window_days))
    need = F.ceil(speed * cover_days - F.col("stock_left"))
    return (closing.select("product_id", F.col("closing_stock").alias("stock_left"))
            .join(recent, "product_id", "left").join(supplied, "product_id", "left")
            .select("product_id", "supplier_id", "stock_left",
                    F.round(speed, 3).alias("daily_sales"),
                    F.when(speed > 0, F.round(F.col("stock_left") / speed, 1))
                    .alias("days_of_cover"),
                    F.greatest(need, F.lit(0)).cast("long").alias("suggested_quantity")))
