"""Product versions, merged customers, the sales mart and punctuality reports."""

import datetime as dt
import random

import pytest
from conftest import  folder

from pyspark.sql import functions as F
from retail_spark import jobs
from retail_spark.operators import customers
from retail_spark.plans import sales as plans
from retail_spark.plans.changes import STORE_TABLES
from retail_spark.sources.schema import TABLES
from retail_spark.sources.tables import latest_version, read_table


def _versions(log, products, journal):
    """Product versions by a loop over the journal."""
    fields = ("product_name", "description", "brand", "price")
    rows = {p.product_id: [[tuple(p[c] for c in fields), None, None]] for p in products}
    for e in sorted({e.change_id: e for e in log}.values(), key=lambda e: e.change_id):
        if e.target_table != "product" or not journal[e.change_id]:
            continue
        versions = rows[e.key_1]
        values, start, _ = versions[-1]
        if e.op == "delete":
            versions[-1][2] = max(e.changed_at, start or e.changed_at)
            continue
        start = max(e.changed_at, start or e.changed_at)
        versions[-1][2] = start
        versions.append([tuple(e.after[c] if c in e.set_columns else old for c, old in zip(fields, values, strict=True)),
                         start, None])
    return {(key, i + 1, *values, start, end) for key, versions in rows.items()
            for i, (values, start, end) in enumerate(versions)}


def test_merged_accounts_and_totals_add_up(spark, scratch_dir):
    root = folder("odd")
    merged = jobs.merge_duplicate_customers(spark, root, scratch_dir)
    sums = merged.agg(F.sum("accounts"), F.sum("total"), F.count("*")).first()
    assert sums[0] == read_table(spark, root, "shop_customers").count() > sums[2]
    assert sums[1] == plans.customer_totals(spark, root).agg(F.sum("customer_total")).first()[0]
    written = {name: spark.read.parquet(latest_version(spark, scratch_dir, name))
               for name in ("shop_customers", "shop_orders", "customer_id_map")}
    assert written["shop_customers"].count() == sums[2]
    gone = written["customer_id_map"].where("customer_id <> survivor").select("customer_id")
    assert gone.count() and not written["shop_orders"].join(gone, "customer_id").count()
    assert written["shop_orders"].count() == read_table(spark, root, "shop_orders").count()
