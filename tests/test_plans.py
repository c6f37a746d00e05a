"""Plan checks: the jobs stay inside the JVM (no Python UDF), never build a
Cartesian product or a nested-loop join, and read only the columns they use."""

import pytest

from retail_spark.plans import analytics, changes, lookup, pricing, quality, sales
from conftest import folder

QUERIES = [
    sales.order_totals, sales.customer_totals, sales.customer_order_counts,
    sales.customer_orders, sales.employee_sales_totals, sales.carrier_workload,
    sales.orders_without_lines, sales.order_status_summary, sales.revenue_by_day,
    sales.product_sales_totals, sales.top_products_by_revenue, sales.category_sales_totals,
    pricing.active_promotions, pricing.latest_promotion, pricing.promotional_prices,
    pricing.hidden_promotions, pricing.promotion_as_of, pricing.daily_price_calendar,
    pricing.line_price_check, pricing.promotion_sales_effect, pricing.stock_valuation,
    lookup.lookup_by_key, lookup.lookup_by_composite_key, lookup.filter_by_parent,
    lookup.with_parent, lookup.without_parent,
    quality.check_not_null, quality.check_max_length, quality.check_primary_key,
    quality.check_foreign_keys, quality.check_allowed_values, quality.check_not_future,
    quality.check_date_order, quality.audit_store,
    changes.conform_schema, changes.clamp_future_dates, changes.update_customer_dates,
    changes.update_employee_dates, changes.update_order_dates, changes.update_inventory_dates,
    changes.update_promotion_dates, changes.update_by_key, changes.delete_by_key,
    changes.check_delete_blocked, changes.changed_rows, changes.classify_changes,
    changes.pair_row_images, changes.apply_change_log,
    
    
    
    
    
    
    analytics.approx_distinct_buyers, analytics.approx_order_value_quantiles,
    analytics.approx_top_products, analytics.sample_orders_for_audit,
    analytics.product_co_purchase, analytics.customer_rfm, analytics.product_demand_forecast,
    analytics.reorder_suggestions,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}"
                                              for q in QUERIES])
def test_plan_shape(spark, job):
    text = plan_text(job(spark, folder("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_scan_reads_only_used_columns(spark):
    text = plan_text(sales.customer_totals(spark, folder("sf0.001")))
    assert "ReadSchema: struct<product_id" not in text
    assert "struct<order_id:bigint,quantity:bigint,price:bigint>" in text
    assert "struct<order_id:bigint,customer_id:bigint>" in text


def test_key_filter_reaches_the_scan(spark):
    text = plan_text(lookup.filter_by_parent(spark, folder("sf0.001"), 3))
    assert "EqualTo(provider_id,3)" in text
