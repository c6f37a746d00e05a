"""The SQL functions agree with the DataFrame jobs, over columns and inside
aggregates, and give 0, 0, 0 and NULL for unknown keys."""

from retail_spark.operators import pricing, sales
from retail_spark.plans import analytics as plans
from retail_spark.sources.tables import read_tables
from conftest import folder


def test_functions_match_jobs(spark):
    root = folder("odd")
    report = {r.customer_id: (r.customer_total, r.order_count)
              for r in plans.sql_functions(spark, root).collect()}
    t = read_tables(spark, root, "shop_orders", "order_lines", "shop_customers", "products",
                    "promotions")
    totals = dict(sales.customer_totals(t["shop_customers"], t["shop_orders"],
                                        t["order_lines"]).collect())
    counts = dict(sales.customer_order_counts(t["shop_customers"], t["shop_orders"]).collect())
    assert report == {c: (totals[c], counts[c]) for c in totals}
    prices = {r.product_id: r.final_price for r in
              pricing.promotional_prices(t["products"], t["promotions"], "2025-03-27").collect()}
    got = dict(spark.sql("SELECT product_id, promotional_price(product_id) FROM products")
               .collect())
    assert got == prices
    whole = spark.sql("SELECT SUM(order_total(order_id)) FROM shop_orders").first()[0]
    want = sum(r.order_total for r in sales.order_totals(t["shop_orders"], t["order_lines"]).collect())
    assert whole == want
    unknown = spark.sql("SELECT order_total(-1), customer_total(-1), order_count(-1), "
                        "promotional_price(-1)").first()
    assert tuple(unknown) == (0, 0, 0, None)
