"""Write jobs: versions are written, never overwritten, read back equal to
the queries, and a stopped run continues to the same store."""

import os

import pytest

from pyspark.sql import functions as F

from retail_spark import jobs
from retail_spark.plans import sales as sales_plans
from retail_spark.sources.tables import latest_version, read_table
from conftest import folder, rows_of


def test_report_is_written_as_a_table(spark, scratch_dir):
    root = folder("odd")
    path = jobs.write_report(spark, "customer_totals", root, scratch_dir)
    assert rows_of(spark.read.parquet(path)) == rows_of(sales_plans.customer_totals(spark, root))
    again = jobs.write_report(spark, "customer_totals", root, scratch_dir)
    assert again != path and again.endswith("v2")


def test_new_products_never_take_an_issued_key(spark, scratch_dir):
    root = folder("odd")
    jobs.add_products(spark, root, scratch_dir)
    path = latest_version(spark, scratch_dir, "products")
    products = spark.read.parquet(path)
    assert products.count() - products.select("product_id").distinct().count() == (
        lambda t: t.count() - t.select("product_id").distinct().count())(
            spark.read.parquet(os.path.join(root, "products.parquet")))
    last = products.agg(F.max("product_id")).first()[0]
    report = jobs.add_products(spark, root, scratch_dir)
    assert report.agg(F.min("new_product_id")).first()[0] == last + 1


def test_reads_files_added_to_a_subfolder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "categories.parquet")
    table = spark.read.parquet(os.path.join(folder("odd"), "categories.parquet"))
    table.write.parquet(os.path.join(path, "day=1"))
    count = read_table(spark, scratch_dir, "categories").count()
    table.write.mode("append").parquet(os.path.join(path, "day=1"))
    assert read_table(spark, scratch_dir, "categories").count() == 2 * count


def test_allocation_writes_lines_stock_and_rejects(spark, scratch_dir):
    root = folder("odd")
    ledger = jobs.allocate_order_items(spark, root, scratch_dir)
    granted = ledger.where(F.col("reason").isNull()).count()
    rejected = ledger.where(F.col("reason").isNotNull()).count()
    lines = spark.read.parquet(latest_version(spark, scratch_dir, "order_lines")).count()
    stored = spark.read.parquet(os.path.join(root, "order_lines.parquet")).count()
    assert lines == stored + granted
    rej = spark.read.parquet(latest_version(spark, scratch_dir, "rejected_requests")).count()
    assert rej == rejected
    products = spark.read.parquet(latest_version(spark, scratch_dir, "products"))
    assert products.count() == spark.read.parquet(os.path.join(root, "products.parquet")).count()


def test_change_jobs_write_versions(spark, scratch_dir):
    root = folder("odd")
    jobs.apply_date_updates(spark, root, scratch_dir, "promotion")
    jobs.update_by_key(spark, root, scratch_dir)
    jobs.ingest(spark, root, scratch_dir, "customer")
    for name in ("promotions", "products", "shop_customers", "rejected_promotion_updates"):
        assert latest_version(spark, scratch_dir, name) is not None
