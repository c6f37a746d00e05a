"""Lookups, guards and constraint checks against DuckDB, plus planted faults."""

import datetime as dt

import pytest

from retail_spark.operators import quality
from retail_spark.plans import lookup as lookup_plans
from retail_spark.plans import quality as quality_plans
from conftest import assert_matches_sql, duck, folder, rows_of


def test_guards_partition_requests(spark):
    root = folder("odd")
    ok = lookup_plans.with_parent(spark, root).count()
    bad = lookup_plans.without_parent(spark, root).count()
    total = duck(root).execute("SELECT COUNT(DISTINCT request_id) FROM sale_requests").fetchone()[0]
    assert ok + bad == total


def test_audit_counts_match_detail_checks(spark):
    root = folder("odd")
    audit = {(r.table_name, r.reason): r.offending_rows
             for r in quality_plans.audit_store(spark, root).collect()}
    con = duck(root)
    # every row of a repeated key counts, exact repeats included
    dup_lines = con.execute("""
        SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM order_lines
        GROUP BY product_id, order_id HAVING COUNT(*) > 1)""").fetchone()[0]
    assert audit.get(("order_lines", "DUPLICATE_KEY"), 0) == dup_lines
    orphan_orders = con.execute("""
        SELECT COUNT(*) FROM shop_orders WHERE
          (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
       OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff))
       OR (provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM carriers))
    """).fetchone()[0]
    assert audit.get(("shop_orders", "ORPHAN"), 0) == orphan_orders
    future = con.execute(
        "SELECT COUNT(*) FROM shop_orders WHERE order_date > DATE '2025-03-27'").fetchone()[0]
    assert audit[("shop_orders", "FUTURE_DATE")] == future
    nulls = con.execute("SELECT COUNT(*) FROM staff WHERE salary IS NULL").fetchone()[0]
    assert audit.get(("staff", "NULL_VALUE"), 0) >= nulls


def test_planted_faults(spark):
    # Made-up rows for the test: phones of 11 and 12 digits, odd genders.
    cust = spark.createDataFrame(
        [(1, "An", "Le", "male", "09012345678", None, "x", "y", None),
         (2, "Bao", "Tran", "X", "090123456789", None, "x", "y", None),
         (3, "Chi", "Vo", None, "0901234567", "a@b.c", "x", None, None),
         (4, "Dung", "Pham", " Male", "0901", None, "x", "y", dt.date(2030, 1, 1))],
        quality.TABLES["shop_customers"].schema)
    store = {"shop_customers": cust}
    too_long = rows_of(quality.check_max_length(store, tables=("shop_customers",)))
    assert too_long == [("shop_customers", "2", "phone_number", 12, 11, "TOO_LONG")]
    bad_gender = rows_of(quality.check_allowed_values(store, tables=("shop_customers",)))
    assert [r[1] for r in bad_gender] == ["2", "4"]
    nulls = rows_of(quality.check_not_null(store, tables=("shop_customers",)))
    assert nulls == [("shop_customers", "3", "city", 1, "NULL_VALUE")]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_audit_matches_sql(spark, sample):
    root = folder(sample)
    assert_matches_sql(quality_plans.audit_store(spark, root), root, quality.AUDIT_STORE_SQL)
