"""Reach, distribution, basket and customer analytics over the store.

Sketches come from Spark's built-in aggregates (an HLL sketch for distinct
buyers, Greenwald-Khanna for quantiles), which merge map-side like any other
aggregate. Graph and iterative jobs (identity clusters) run as repeated
joins with the lineage cut by checkpoints. Where a job needs one global
number (a total, quantile boundaries) it is attached through a one-row
broadcast or read back as a scalar, never by collecting table rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions import as_date, status_key
from ..session import ensure_checkpoint_dir
from .common import attach_one_row, join_frequent, spread_by
from .sales import order_line_totals

QUANTILES = (0.5, 0.9, 0.99, 0.999)
WALK_IN_CUSTOMER = 1


def approx_distinct_buyers(lines: DataFrame, orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per product with a mergeable HLL sketch.

    ``hll_sketch_agg`` keeps small sets as exact coupon lists and switches to
    an HLL sketch of 2^lg_k buckets as they grow (relative error about
    1.04/sqrt(2^lg_k), under 1% at the default). Sketches are built map-side
    and merged per product, so a product on a tenth of all lines costs no
    more than its share of the scan, and stored sketches can be merged
    again across days or regions.
    """
    buyers = (lines.select("product_id", "order_id")
              .join(orders.where(F.col("customer_id").isNotNull())
                    .select("order_id", "customer_id"), "order_id"))
    return (buyers.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
                 .alias("buyers_estimate")))


APPROX_DISTINCT_BUYERS_EXACT_SQL = """
SELECT l.product_id, CAST(COUNT(DISTINCT o.customer_id) AS DOUBLE) AS buyers_estimate
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.customer_id IS NOT NULL GROUP BY l.product_id
"""


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame,
                                 accuracy: int = 100_000) -> DataFrame:
    """Quantiles of order value over every order, zeros included; each value
    is an actual order total whose rank is within n/accuracy of q·n."""
    totals = (orders.select("order_id")
              .join(order_line_totals(lines).select("order_id", "order_total"), "order_id",
                    "left")
              .select(F.coalesce("order_total", F.lit(0).cast("long")).alias("v")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (totals.agg(F.percentile_approx("v", qs, accuracy).alias("vals"))
            .select(F.posexplode("vals").alias("i", "value"))
            .select(F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("long")))


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products whose positive units reach ``min_share`` of all units.

    One scan of the lines: units are summed per product with map-side
    combining, the total is summed from those per-product rows, and the
    one-row total is broadcast back. Spark reuses the per-product shuffle
    for both, so the lines are read once and the estimates are exact.
    """
    units = (lines.where(F.col("quantity") > 0).groupBy("product_id")
             .agg(F.sum("quantity").alias("units")))
    total = units.agg(F.sum("units").alias("_total"))
    return (attach_one_row(units, total)
            .where(F.col("units") >= F.col("_total") * F.lit(min_share))
            .select("product_id", F.col("units").cast("double").alias("units_estimate")))


APPROX_TOP_PRODUCTS_SQL = """
WITH u AS (SELECT product_id, SUM(quantity) AS units FROM order_lines WHERE quantity > 0
           GROUP BY product_id)
SELECT product_id, CAST(units AS DOUBLE) AS units_estimate FROM u
WHERE units >= 0.01 * (SELECT SUM(units) FROM u)
"""


def sample_orders_for_audit(orders: DataFrame, fraction: float = 0.01, seed: int = 17
                            ) -> DataFrame:
    """Each order independently with probability ``fraction``.

    The draw is a hash of (seed, order_id) mapped to [0, 1), so the sample
    depends only on the seed and the order, not on partitioning, file
    layout or retries.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return orders.where(u < F.lit(fraction)).select("order_id", "status", "order_date")


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for each normalised phone (9+ digits) and email."""
    phone = F.regexp_replace(F.col("phone_number"), r"[^0-9]", "")
    email = F.lower(F.trim(F.col("email")))
    base = customers.where(F.col("customer_id") != WALK_IN_CUSTOMER)
    phones = base.select("customer_id", F.concat(F.lit("p:"), phone).alias("key")) \
        .where(F.length(phone) >= 9)
    emails = base.select("customer_id", F.concat(F.lit("e:"), email).alias("key")) \
        .where(email.isNotNull() & (email != ""))
    return phones.unionByName(emails).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers sharing a phone or email, linked transitively.

    Connected components by minimum-label propagation over the bipartite
    graph of customers and contact keys: each round a key takes the
    smallest label among its customers and each customer the smallest label
    among its keys, both as map-side combined aggregates, so a contact
    shared by very many accounts is never gathered in one place. A
    pointer-jumping step then lets each customer take its label's own label,
    which shortens long chains geometrically. Labels only ever decrease, so
    the rounds repeat until none changes, with no cap; each round's labels
    are checkpointed to the session's checkpoint folder so the plan does
    not grow.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    keys = contact_keys(customers).cache()
    labels = keys.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    while True:
        key_label = (keys.join(labels, "customer_id").groupBy("key")
                     .agg(F.min("label").alias("klabel")))
        new = (keys.join(key_label, "key").groupBy("customer_id")
               .agg(F.min("klabel").alias("label")))
        jumped = (new.join(new.select(F.col("customer_id").alias("label"),
                                      F.col("label").alias("label_of_label")), "label")
                  .select("customer_id", F.least("label", "label_of_label").alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "customer_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    keys.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes.where(F.col("size") >= 2), "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "size"))


def product_co_purchase(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs that share at least ``min_orders`` baskets.

    Products in fewer than ``min_orders`` baskets cannot be in such a pair,
    so they are removed before baskets are paired with themselves (the
    a-priori rule); only the surviving items of each basket are paired.
    """
    baskets = spread_by(lines.select("order_id", "product_id").where(
        F.col("product_id").isNotNull()), "order_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = spread_by(join_frequent(baskets, support.where(F.col("support") >= min_orders),
                                       "product_id", "order_id"), "order_id")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"),
                        F.col("support").alias("support_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"),
                        F.col("support").alias("support_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b", "support_a", "support_b")
            .agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders)
            .select("product_a", "product_b", "orders", "support_a", "support_b"))


PRODUCT_CO_PURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders,
       sa.n AS support_a, sb.n AS support_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id
GROUP BY 1, 2, 4, 5 HAVING COUNT(*) >= 5
"""


def customer_rfm(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every customer."""
    day = as_date(as_of)
    counted = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                           & (F.col("order_date") <= day)
                           & (status_key("status").isNull()
                              | (status_key("status") != "cancelled")))
    totals = order_line_totals(lines).select("order_id", "order_total")
    per = (counted.select("order_id", "customer_id", "order_date")
           .join(totals, "order_id", "left")
           .groupBy("customer_id")
           .agg(F.max("order_date").alias("last_order_date"),
                F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("order_total"), F.lit(0).cast("long")).alias("monetary")))
    zero = F.lit(0).cast("long")
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", "last_order_date",
                    F.datediff(day, F.col("last_order_date")).alias("recency_days"),
                    F.coalesce("frequency", zero).alias("frequency"),
                    F.coalesce("monetary", zero).alias("monetary")))


CUSTOMER_RFM_SQL = """
WITH t AS (SELECT order_id, SUM(quantity * price) AS v FROM order_lines GROUP BY order_id),
c AS (SELECT o.customer_id, MAX(o.order_date) AS d, COUNT(*) AS n, SUM(COALESCE(t.v, 0)) AS m
      FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id
      WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
        AND o.order_date <= DATE '2025-03-27'
        AND (o.status IS NULL OR lower(trim(o.status)) <> 'cancelled')
      GROUP BY o.customer_id)
SELECT s.customer_id, c.d AS last_order_date,
       CAST(DATE '2025-03-27' - c.d AS INTEGER) AS recency_days,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS frequency, CAST(COALESCE(c.m, 0) AS BIGINT) AS monetary
FROM shop_customers s LEFT JOIN c ON c.customer_id = s.customer_id
"""


def _score(col: str, bounds: list, higher_is_better: bool) -> F.Column:
    """1..5 from quantile boundaries of the column."""
    c = F.col(col)
    idx = F.lit(1)
    for b in bounds:
        idx = idx + F.when(c > F.lit(b), 1).otherwise(0)
    return idx if higher_is_better else F.lit(6) - idx


def customer_segments(rfm: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores from 1 to 5, and a segment.

    Score boundaries are approximate quintiles over the customers who have
    ordered (a handful of numbers read back to the driver); customers who
    never ordered form their own segment.
    """
    active = rfm.where(F.col("last_order_date").isNotNull())
    probs = [0.2, 0.4, 0.6, 0.8]
    rb, fb, mb = active.approxQuantile(["recency_days", "frequency", "monetary"], probs, 0.001)
    scored = (rfm.withColumn("r_score", _score("recency_days", rb, False))
              .withColumn("f_score", _score("frequency", fb, True))
              .withColumn("m_score", _score("monetary", mb, True)))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when(F.col("last_order_date").isNull(), F.lit("never_ordered"))
               .when((r >= 4) & (f >= 4) & (m >= 4), F.lit("champions"))
               .when((r >= 3) & (f >= 3), F.lit("loyal"))
               .when((r >= 4) & (f <= 2), F.lit("new_or_promising"))
               .when((r <= 2) & (f >= 3), F.lit("at_risk"))
               .when((r <= 2) & (f <= 2), F.lit("lost"))
               .otherwise(F.lit("needs_attention")))
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         F.when(F.col("last_order_date").isNotNull(), r).alias("r_score"),
                         F.when(F.col("last_order_date").isNotNull(), f).alias("f_score"),
                         F.when(F.col("last_order_date").isNotNull(), m).alias("m_score"),
                         segment.alias("segment"))


def weekly_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per product and order week (weeks start on Monday)."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (lines.join(spread_by(dated, "order_id"), "order_id")
            .groupBy("product_id", F.date_trunc("week", "order_date").cast("date").alias("week"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("units")))


def product_demand_forecast(products: DataFrame, lines: DataFrame, orders: DataFrame,
                            as_of=DEFAULT_AS_OF, alpha: float = 0.4) -> DataFrame:
    """Next week's units per product by exponential smoothing of weekly units.

    The history is every whole week from the first order on to the week
    before that of ``as_of``; weeks without sales count as 0. The forecast is
    the exponentially weighted mean with weight ``alpha`` on the latest week.
    Weeks without sales add nothing to the sums, so one aggregate over the
    sold weeks is enough, whatever the length of the history.
    """
    day = as_date(as_of)
    this_week = F.date_trunc("week", day).cast("date")
    age = F.datediff(this_week, "week") / 7
    sold = weekly_units(lines, orders).withColumn("age", age).where("age >= 1")
    weeks = sold.agg(F.max("age")).scalar()
    zero = F.lit(0).cast("long")
    sums = sold.groupBy("product_id").agg(
        F.sum(F.col("units") * F.pow(F.lit(1 - alpha), F.col("age") - 1) * alpha).alias("weighted"),
        F.sum("units").alias("total"), F.sum(F.when(F.col("age") == 1, F.col("units"))).alias("last"))
    share = F.lit(1.0) - F.pow(F.lit(1 - alpha), weeks)
    return (products.select("product_id").join(sums, "product_id", "left")
            .select("product_id", F.date_add(this_week, 7).alias("forecast_week"),
                    F.round(F.coalesce(F.col("weighted") / share, F.lit(0.0)), 2).alias("forecast_units"),
                    F.round(F.coalesce(F.col("total") / weeks, F.lit(0.0)), 2).alias("mean_weekly_units"),
                    F.coalesce("last", zero).alias("last_week_units")))
