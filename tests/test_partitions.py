"""Jobs over order lines keep their partitions apart, so that no task has to hold
millions of short rows that compress to a few megabytes."""

import re

import pytest

from conftest import folder
from retail_spark.plans import analytics, sales
from test_plans import plan_text


def test_restock_suggestions_price_no_request(spark):
    text = plan_text(analytics.reorder_suggestions(spark, folder("sf0.001")))
    assert "promotions.parquet" not in text


def test_subtotals_do_not_shuffle_customers_once_for_each(spark):
    text = plan_text(sales.sales_cube(spark, folder("sf0.001")))
    assert "customer_id" in text and not re.search(r"hashpartitioning\([^)]*grouping_id[^)]*customer_id", text)
