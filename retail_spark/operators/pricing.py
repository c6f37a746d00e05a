"""Promotions and prices.

A product's price on a day is set by one promotion: among those active that
day (start and end inclusive, NULL end open, NULL start never), the one with
the latest start, the higher ``promotion_id`` breaking ties. It wins even
when it gives no discount.

For a single day this is a filter and a grouped ``max`` of a struct ordered
(start_date, promotion_id), which Spark combines map-side, so a product with
thousands of promotions never lands whole on one task. For many days at once
(pricing each order or request on its own date) the distinct product-days
asked for meet the promotions by product and month and are reduced the same
way; promotions are never paired with the requests themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_date, promo_price
from .common import attach_one_row, spread_by

_WINNER_FIELDS = ("start_date", "promotion_id", "end_date", "discount_percentage",
                  "discount_amount")


def active_promotions(promotions: DataFrame, as_of) -> DataFrame:
    """Promotions in force on ``as_of``."""
    day = as_date(as_of)
    return promotions.where((F.col("start_date") <= day)
                            & (F.col("end_date").isNull() | (F.col("end_date") >= day)))


def _winner_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in _WINNER_FIELDS]).alias("w")


def latest_promotion(promotions: DataFrame, as_of) -> DataFrame:
    """The one promotion per product that sets its price on ``as_of``."""
    return (active_promotions(promotions, as_of)
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.max(_winner_struct()).alias("w"))
            .select("product_id", "w.promotion_id", "w.start_date", "w.end_date",
                    "w.discount_percentage", "w.discount_amount"))


def promotional_prices(products: DataFrame, promotions: DataFrame, as_of) -> DataFrame:
    """Every product's price on ``as_of`` after its winning promotion."""
    win = latest_promotion(promotions, as_of)
    return (products.select("product_id", F.col("price").alias("list_price"))
            .join(win, "product_id", "left")
            .select("product_id", "list_price", "promotion_id",
                    promo_price(F.col("list_price"), F.col("discount_percentage"),
                                F.col("discount_amount")).alias("final_price")))


def hidden_promotions(promotions: DataFrame, as_of) -> DataFrame:
    """Active promotions with a real discount that lose to a newer one."""
    win = latest_promotion(promotions, as_of).select(
        "product_id", F.col("promotion_id").alias("winner_id"),
        ((F.col("discount_percentage") > 0) | (F.col("discount_amount") > 0))
        .alias("winner_has_discount"))
    losers = (active_promotions(promotions, as_of)
              .where(F.col("product_id").isNotNull()
                     & ((F.col("discount_percentage") > 0) | (F.col("discount_amount") > 0))))
    return (losers.join(win, "product_id")
            .where(F.col("promotion_id") != F.col("winner_id"))
            .select("promotion_id", "product_id", "winner_id", "winner_has_discount"))


def _best_promotions(promotions: DataFrame, keys: DataFrame, days: DataFrame | None) -> DataFrame:
    """Each distinct (product_id, day) of ``keys`` with its winning promotion ``w``,
    NULL if none is active.

    Promotions meet the product-days by product and month. Each is listed
    once for every month it covers among the months asked for, so open ends
    and far dates cost no more than the calendar in use. The months come
    from ``days``, any table whose ``day`` column holds at least all days of
    ``keys``; naming a small one saves computing ``keys`` twice. Product and
    month also decide where rows go, so one shuffle serves every step.
    """
    wanted = spread_by(keys.select("product_id", "day", F.trunc("day", "MM").alias("_month")),
                       "product_id", "_month").distinct()
    months = (days if days is not None else keys).agg(
        F.collect_set(F.trunc("day", "MM")).alias("_months"))
    live = promotions.where(F.col("product_id").isNotNull() & F.col("start_date").isNotNull())
    covered = F.filter("_months", lambda month: (month >= F.trunc("start_date", "MM"))
                       & (F.col("end_date").isNull() | (month <= F.col("end_date"))))
    listed = attach_one_row(live, months).select(
        "product_id", F.explode(covered).alias("_month"), _winner_struct())
    active = (F.col("w.start_date") <= F.col("day")) & (
        F.col("w.end_date").isNull() | (F.col("w.end_date") >= F.col("day")))
    return (wanted.join(listed, ["product_id", "_month"], "left")
            .groupBy("product_id", "_month", "day").agg(F.max(F.when(active, F.col("w"))).alias("w"))
            .select("product_id", "day", "w"))


def promotion_winners(promotions: DataFrame, keys: DataFrame,
                      days: DataFrame | None = None) -> DataFrame:
    """Winning promotion of every (product_id, day) row of ``keys``.

    Returns (product_id, day, promotion_id, start_date, end_date,
    discount_percentage, discount_amount) for the product-days that have an
    active promotion. ``days`` may be any table whose ``day`` column holds at
    least all days of ``keys``.
    """
    return (_best_promotions(promotions, keys, days).where(F.col("w").isNotNull())
            .select("product_id", "day", "w.promotion_id", "w.start_date", "w.end_date",
                    "w.discount_percentage", "w.discount_amount"))


def prices_on_days(products: DataFrame, promotions: DataFrame, keys: DataFrame,
                   days: DataFrame | None = None, known_only: bool = False) -> DataFrame:
    """Promotional price for each (product_id, day) row of ``keys``.

    Returns (product_id, day, list_price, promotion_id, final_price); keys
    whose product is unknown get NULL prices, or with ``known_only`` no row.
    ``days`` is as in :func:`promotion_winners`.
    """
    listed = spread_by(products.select("product_id", F.col("price").alias("list_price")), "product_id")
    return (_best_promotions(promotions, keys, days)
            .join(listed, "product_id", "inner" if known_only else "left")
            .select("product_id", "day", "list_price", "w.promotion_id",
                    promo_price(F.col("list_price"), F.col("w.discount_percentage"),
                                F.col("w.discount_amount")).alias("final_price")))


def daily_price_calendar(products: DataFrame, promotions: DataFrame, date_from, date_to
                         ) -> DataFrame:
    """Price of every product on every day of [date_from, date_to]."""
    lo, hi = as_date(date_from), as_date(date_to)
    spark = products.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    grid = products.select("product_id", F.col("price").alias("list_price"),
                           F.explode(F.sequence(lo, hi)).alias("price_date"))
    win = promotion_winners(promotions, grid.withColumnRenamed("price_date", "day"), days) \
        .withColumnRenamed("day", "price_date")
    return (grid.join(win.select("product_id", "price_date", "promotion_id",
                                 "discount_percentage", "discount_amount"),
                      ["product_id", "price_date"], "left")
            .select("product_id", "price_date", "promotion_id",
                    promo_price(F.col("list_price"), F.col("discount_percentage"),
                                F.col("discount_amount")).alias("final_price")))


def promotion_as_of(lines: DataFrame, orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Promotion in force for each ordered (product, order) on the order date."""
    pairs = (spread_by(lines.select("product_id", "order_id"), "order_id").distinct()
             .join(orders.select("order_id", "order_date"), "order_id"))
    win = promotion_winners(promotions, pairs.withColumnRenamed("order_date", "day"),
                            orders.select(F.col("order_date").alias("day")))
    return (spread_by(pairs, "product_id", "order_date")
            .join(win.select("product_id", F.col("day").alias("order_date"),
                             "promotion_id"), ["product_id", "order_date"], "left")
            .select("product_id", "order_id", "order_date", "promotion_id"))


def line_price_check(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     promotions: DataFrame) -> DataFrame:
    """Charged unit price of each distinct line against the promotional price
    of its product on its order date."""
    charged = (spread_by(lines.where(F.col("price").isNotNull())
                         .select("product_id", "order_id", "price"), "order_id").distinct()
               .join(orders.where(F.col("order_date").isNotNull())
                     .select("order_id", "order_date"), "order_id"))
    expected = prices_on_days(products, promotions,
                              charged.select("product_id", F.col("order_date").alias("day")),
                              orders.select(F.col("order_date").alias("day")), known_only=True)
    return (spread_by(charged, "product_id", "order_date")
            .join(expected.select("product_id", F.col("day").alias("order_date"),
                                  F.col("final_price").alias("expected_price")),
                  ["product_id", "order_date"])
            .select("product_id", "order_id", "order_date", "price", "expected_price",
                    (F.col("price") - F.col("expected_price")).alias("difference")))


def promotion_sales_effect(promotions: DataFrame, lines: DataFrame, orders: DataFrame
                           ) -> DataFrame:
    """Units and value of a promotion's product during its period and during
    the same number of days just before it.

    Both are differences of running totals, read at the ends of the two
    periods, so a promotion costs three lookups however long it runs. The
    totals have one row per product and day that has sales or is looked up.
    """
    day = F.unix_date("order_date").alias("day")
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sold = (lines.join(spread_by(dated, "order_id"), "order_id")
            .select("product_id", day, "quantity", (F.col("quantity") * F.col("price")).alias("value")))
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    days = end - start + 1
    promos = (promotions
              .where(F.col("product_id").isNotNull() & (F.col("end_date") >= F.col("start_date")))
              .select("promotion_id", "product_id", days.alias("days"), end.alias("_end"),
                      (start - 1).alias("_mid"), (start - 1 - days).alias("_begin")))
    nothing = F.lit(None).cast("long")
    asked = promos.select("product_id", F.explode(F.array("_begin", "_mid", "_end")).alias("day"),
                          nothing.alias("quantity"), nothing.alias("value"))
    upto = Window.partitionBy("product_id").orderBy("day")
    daily = (spread_by(sold.unionByName(asked), "product_id", "day").groupBy("product_id", "day")
             .agg(F.sum("quantity").alias("units"), F.sum("value").alias("value")))
    totals = (spread_by(daily, "product_id")
              .select("product_id", "day", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c)
                                             for c in ("units", "value")]))
    for at in ("_begin", "_mid", "_end"):
        promos = spread_by(promos, "product_id", at).join(totals.select("product_id", F.col("day").alias(at),
                                           F.col("units").alias(f"{at}_units"),
                                           F.col("value").alias(f"{at}_value")),
                             ["product_id", at])
    return promos.select(
        "promotion_id", "product_id", "days",
        *[(F.col(f"{high}_{c}") - F.col(f"{low}_{c}")).alias(f"{period}_{c}")
          for period, low, high in (("during", "_mid", "_end"), ("before", "_begin", "_mid"))
          for c in ("units", "value")])


ACTIVE_PROMOTIONS_SQL = """
SELECT * FROM promotions
WHERE start_date <= DATE '2025-03-27' AND (end_date IS NULL OR end_date >= DATE '2025-03-27')
"""

LATEST_PROMOTION_SQL = """
SELECT product_id, promotion_id, start_date, end_date, discount_percentage, discount_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY start_date DESC, promotion_id DESC) AS rn
  FROM promotions
  WHERE product_id IS NOT NULL AND start_date <= DATE '2025-03-27'
    AND (end_date IS NULL OR end_date >= DATE '2025-03-27'))
WHERE rn = 1
"""

PROMOTIONAL_PRICES_SQL = f"""
WITH w AS ({LATEST_PROMOTION_SQL}),
r AS (
  SELECT p.product_id, p.price AS list_price, w.promotion_id,
         CASE WHEN w.discount_percentage > 0
                THEN p.price - (p.price * w.discount_percentage) // 100
              WHEN w.discount_amount > 0 THEN p.price - w.discount_amount
              ELSE p.price END AS f
  FROM products p LEFT JOIN w ON w.product_id = p.product_id)
SELECT product_id, list_price, promotion_id,
       CAST(CASE WHEN f < 0 THEN 0 ELSE f END AS BIGINT) AS final_price FROM r
"""

HIDDEN_PROMOTIONS_SQL = f"""
WITH w AS ({LATEST_PROMOTION_SQL})
SELECT a.promotion_id, a.product_id, w.promotion_id AS winner_id,
       (w.discount_percentage > 0 OR w.discount_amount > 0) AS winner_has_discount
FROM promotions a JOIN w ON w.product_id = a.product_id
WHERE a.start_date <= DATE '2025-03-27'
  AND (a.end_date IS NULL OR a.end_date >= DATE '2025-03-27')
  AND (a.discount_percentage > 0 OR a.discount_amount > 0)
  AND a.promotion_id <> w.promotion_id
"""

# Winning promotion of a product on a date d, as a lateral subquery.
_WINNER_ON = """
(SELECT x.promotion_id FROM promotions x
 WHERE x.product_id = {p} AND x.start_date <= {d} AND (x.end_date IS NULL OR x.end_date >= {d})
 ORDER BY x.start_date DESC, x.promotion_id DESC LIMIT 1)
"""

PROMOTION_AS_OF_SQL = f"""
WITH pairs AS (SELECT DISTINCT l.product_id, l.order_id, o.order_date
               FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id)
SELECT product_id, order_id, order_date,
       {_WINNER_ON.format(p='pairs.product_id', d='pairs.order_date')} AS promotion_id
FROM pairs
"""

PROMOTION_SALES_EFFECT_SQL = """
WITH dl AS (SELECT l.product_id, o.order_date AS d, l.quantity AS q, l.quantity * l.price AS v
            FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
            WHERE o.order_date IS NOT NULL),
p AS (SELECT promotion_id, product_id, start_date, end_date,
             (end_date - start_date) + 1 AS n FROM promotions
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND product_id IS NOT NULL
        AND end_date >= start_date)
SELECT p.promotion_id, p.product_id, CAST(p.n AS INTEGER) AS days,
  CAST(COALESCE(SUM(dl.q) FILTER (WHERE dl.d >= p.start_date), 0) AS BIGINT) AS during_units,
  CAST(COALESCE(SUM(dl.v) FILTER (WHERE dl.d >= p.start_date), 0) AS BIGINT) AS during_value,
  CAST(COALESCE(SUM(dl.q) FILTER (WHERE dl.d < p.start_date), 0) AS BIGINT) AS before_units,
  CAST(COALESCE(SUM(dl.v) FILTER (WHERE dl.d < p.start_date), 0) AS BIGINT) AS before_value
FROM p LEFT JOIN dl ON dl.product_id = p.product_id
  AND dl.d BETWEEN p.start_date - CAST(p.n AS INTEGER) AND p.end_date
GROUP BY p.promotion_id, p.product_id, p.n
"""

DAILY_PRICE_CALENDAR_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS price_date
           FROM generate_series(DATE '2025-03-01', DATE '2025-03-27', INTERVAL 1 DAY) t(g)),
cand AS (
  SELECT p.product_id, d.price_date, p.price, x.promotion_id, x.discount_percentage AS pct,
         x.discount_amount AS amt,
         row_number() OVER (PARTITION BY p.product_id, d.price_date
                            ORDER BY x.start_date DESC, x.promotion_id DESC) AS rn
  FROM products p CROSS JOIN d
  LEFT JOIN promotions x ON x.product_id = p.product_id AND x.start_date <= d.price_date
       AND (x.end_date IS NULL OR x.end_date >= d.price_date)),
r AS (SELECT product_id, price_date, promotion_id,
             CASE WHEN pct > 0 THEN price - (price * pct) // 100
                  WHEN amt > 0 THEN price - amt ELSE price END AS f
      FROM cand WHERE rn = 1)
SELECT product_id, price_date, promotion_id, CAST(CASE WHEN f < 0 THEN 0 ELSE f END AS BIGINT)
  AS final_price FROM r
"""

LINE_PRICE_CHECK_SQL = """
WITH c AS (
  SELECT DISTINCT l.product_id, l.order_id, l.price, o.order_date
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE l.price IS NOT NULL AND o.order_date IS NOT NULL
    AND l.product_id IN (SELECT product_id FROM products)),
cand AS (
  SELECT c.*, p.price AS list_price, x.discount_percentage AS pct, x.discount_amount AS amt,
         row_number() OVER (PARTITION BY c.product_id, c.order_id, c.price
                            ORDER BY x.start_date DESC, x.promotion_id DESC) AS rn
  FROM c JOIN products p ON p.product_id = c.product_id
  LEFT JOIN promotions x ON x.product_id = c.product_id AND x.start_date <= c.order_date
       AND (x.end_date IS NULL OR x.end_date >= c.order_date)),
e AS (SELECT product_id, order_id, order_date, price,
             CASE WHEN pct > 0 THEN list_price - (list_price * pct) // 100
                  WHEN amt > 0 THEN list_price - amt ELSE list_price END AS f
      FROM cand WHERE rn = 1)
SELECT product_id, order_id, order_date, price,
       CAST(CASE WHEN f < 0 THEN 0 ELSE f END AS BIGINT) AS expected_price,
       price - CAST(CASE WHEN f < 0 THEN 0 ELSE f END AS BIGINT) AS difference
FROM e
"""


def substitute_products(products: DataFrame, promotions: DataFrame, as_of, k: int = 3) -> DataFrame:
    """For every product that has run out, the ``k`` products in stock of its category
    that are closest in price on ``as_of``; ties go to the smaller product_id.

    Products meet by price, not one by one. Each price at which a category has stock
    keeps its ``k`` smallest ids and gets a place in the order of prices. The answer for
    any price lies within ``k`` places of its own, so a category may hold most of the
    catalogue.
    """
    prices = promotional_prices(products, promotions, as_of).select("product_id", F.col("final_price").alias("price"))
    listed = (products.where("category_id IS NOT NULL").select("product_id", "category_id", "stock_quantity")
              .join(prices, "product_id"))
    gone = listed.where("stock_quantity <= 0").drop("stock_quantity")
    by_id = Window.partitionBy("category_id", "price").orderBy("product_id")
    offers = (listed.where("stock_quantity > 0").withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k)
              .groupBy("category_id", "price").agg(F.collect_list("product_id").alias("ids")))
    asked = gone.select("category_id", "price", F.lit(None).cast("array<long>").alias("ids")).distinct()
    by_price = Window.partitionBy("category_id").orderBy("price")
    placed = offers.unionByName(asked).withColumn("place", F.count("ids").over(by_price))
    near = (placed.where("ids IS NULL")
            .select("category_id", "price", F.explode(F.sequence(F.col("place") - k + 1, F.col("place") + k)).alias("place"))
            .join(placed.where("ids IS NOT NULL").select("category_id", "place", F.col("price").alias("_offered"), "ids"),
                  ["category_id", "place"])
            .select("category_id", "price", F.explode("ids").alias("substitute_id"),
                    (F.col("_offered") - F.col("price")).alias("price_difference")))
    closest = Window.partitionBy("category_id", "price").orderBy(F.abs("price_difference"), "substitute_id")
    best = near.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
    return gone.join(best, ["category_id", "price"]).select("product_id", "rank", "substitute_id", "price_difference")


def stock_valuation(categories: DataFrame, products: DataFrame, promotions: DataFrame, as_of
                    ) -> DataFrame:
    """Stored stock valued at list price and at the promotional price on
    ``as_of``, per category. Negative balances count as no stock. Products
    with no known category are reported under a NULL category."""
    priced = promotional_prices(products, promotions, as_of)
    units = F.when(F.col("stock_quantity") > 0, F.col("stock_quantity")).otherwise(F.lit(0))
    per = (products.select("product_id", "category_id", units.cast("long").alias("units"))
           .join(priced, "product_id")
           .groupBy("category_id")
           .agg(F.count(F.lit(1)).alias("products"), F.sum("units").alias("units"),
                F.sum(F.col("units") * F.col("list_price")).alias("list_value"),
                F.sum(F.col("units") * F.col("final_price")).alias("promo_value")))
    known = categories.select("category_id").withColumn("_known", F.lit(True))
    return (per.join(known, "category_id", "left")
            .select(F.when(F.col("_known"), F.col("category_id")).alias("category_id"),
                    "products", "units", "list_value", "promo_value")
            .groupBy("category_id")
            .agg(F.sum("products").alias("products"), F.sum("units").alias("units"),
                 F.sum("list_value").alias("list_value"),
                 F.sum("promo_value").alias("promo_value")))


def stock_valuation_after_run(categories: DataFrame, products: DataFrame, promotions: DataFrame,
                              closing: DataFrame, as_of) -> DataFrame:
    """The stock that a stock run leaves, valued per category at list price and at
    the promotional price on ``as_of``.

    ``closing`` is the run's summary (product_id, closing_stock). Every category has
    a row, with 0 if it has no products; products without a known category share one
    with a null id."""
    left = products.drop("stock_quantity").join(
        closing.select("product_id", F.col("closing_stock").alias("stock_quantity")), "product_id")
    value = stock_valuation(categories, left, promotions, as_of).select(
        "category_id", "units", "list_value", F.col("promo_value").alias("promotional_value"))
    # The row without a category matches none, so one join keeps it and all categories.
    return categories.select("category_id").join(value, "category_id", "full").select(
        "category_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                         for c in ("units", "list_value", "promotional_value")])


STOCK_VALUATION_SQL = f"""
WITH pp AS ({PROMOTIONAL_PRICES_SQL}),
per AS (
  SELECT CASE WHEN p.category_id IN (SELECT category_id FROM categories) THEN p.category_id END
           AS category_id,
         CASE WHEN p.stock_quantity > 0 THEN p.stock_quantity ELSE 0 END AS units,
         pp.list_price, pp.final_price
  FROM products p JOIN pp ON pp.product_id = p.product_id)
SELECT category_id, COUNT(*) AS products, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(units * list_price) AS BIGINT) AS list_value,
       CAST(SUM(units * final_price) AS BIGINT) AS promo_value
FROM per GROUP BY category_id
"""

SUBSTITUTE_PRODUCTS_SQL = f"""
WITH p AS (SELECT p.product_id, p.category_id, p.stock_quantity, x.final_price
           FROM products p JOIN ({PROMOTIONAL_PRICES_SQL}) x ON x.product_id = p.product_id),
ranked AS (
  SELECT a.product_id, b.product_id AS substitute_id, b.final_price - a.final_price AS price_difference,
    row_number() OVER (PARTITION BY a.product_id
                       ORDER BY abs(b.final_price - a.final_price), b.product_id) AS rank
  FROM p a JOIN p b ON b.category_id = a.category_id AND b.stock_quantity > 0
  WHERE a.stock_quantity <= 0)
SELECT product_id, CAST(rank AS INTEGER) AS rank, substitute_id, price_difference FROM ranked WHERE rank <= 3
"""
