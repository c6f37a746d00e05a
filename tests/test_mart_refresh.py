"""Refreshing the sales mart, its subtotals, and substitutes for sold-out products."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from conftest import assert_matches_sql, duck, folder, rows_of
from retail_spark.operators import pricing
from retail_spark.plans import pricing as pricing_plans
from retail_spark.plans.changes import STORE_TABLES
from retail_spark.sources.schema import TABLES

AS_OF = "2025-03-27"


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_substitutes_match_sql(spark, sample):
    assert_matches_sql(pricing_plans.substitute_products(spark, folder(sample)), folder(sample),
                       pricing.SUBSTITUTE_PRODUCTS_SQL)


def test_substitutes_when_many_products_share_few_prices(spark):
    """Made-up catalogue of one category, with ties on both sides of every price."""
    rows = [{"product_id": i, "product_name": "x", "category_id": 1 if i % 9 else None, "price": 10 * (i * 7 % 5),
             "stock_quantity": i % 3 - (i % 4 == 0)} for i in range(1, 80)]
    products = spark.createDataFrame([tuple(r.get(c) for c in TABLES["products"].columns) for r in rows],
                                     TABLES["products"].schema)
    want = []
    for gone in rows:
        offers = sorted((abs(o["price"] - gone["price"]), o["product_id"], o["price"] - gone["price"]) for o in rows
                        if o["category_id"] == gone["category_id"] == 1 and o["stock_quantity"] > 0)
        if gone["stock_quantity"] <= 0:
            want += [(gone["product_id"], n, o[1], o[2]) for n, o in enumerate(offers[:4], 1)]
    promotions = spark.createDataFrame([], TABLES["promotions"].schema)
    assert rows_of(pricing.substitute_products(products, promotions, AS_OF, k=4)) == sorted(want, key=repr)
