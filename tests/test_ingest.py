"""Inserts, key issuing, deliveries and bulk loads."""

import datetime as dt

import pytest

from retail_spark.operators import ingest as ing
from retail_spark.sources.schema import TABLES


def test_promotion_insert_clamps_then_checks_order(spark):
    t = dt.date(2025, 3, 27)
    promos = spark.createDataFrame([(5, 1, 0, t, None, None, 1)], TABLES["promotions"].schema)
    products = spark.createDataFrame([(1,)], "product_id long")
    images = spark.createDataFrame(
        [(1, None, 10, 0, t + dt.timedelta(9), t + dt.timedelta(2), None, 1),
         (2, None, 10, 0, t + dt.timedelta(1), t - dt.timedelta(1), None, 1),
         (3, None, 10, 0, t, None, None, 99)],
        "change_id long, promotion_id long, discount_percentage long, discount_amount long, "
        "start_date date, end_date date, description string, product_id long")
    res = ing.ingest(images, promos, "promotions", t, {"products": products})
    got = {r.change_id: (r.promotion_id, r.start_date, r.end_date, r.reason)
           for r in ing.ingest_report(res, "promotion_id", "start_date", "end_date").collect()}
    assert got[1] == (6, t, t, None)
    assert got[2][3] == "END_BEFORE_START"
    assert got[3][3] == "ORPHAN"



def test_strict_insert_raises_on_a_bad_row(spark):
    t = dt.date(2025, 3, 27)
    promos = spark.createDataFrame([(5, 1, 0, t, None, None, 1)], TABLES["promotions"].schema)
    products = spark.createDataFrame([(1,)], "product_id long")
    images = spark.createDataFrame(
        [(1, None, 10, 0, t, None, None, 1), (2, None, None, 0, t, None, None, 1)],
        "change_id long, promotion_id long, discount_percentage long, discount_amount long, "
        "start_date date, end_date date, description string, product_id long")
    lenient = ing.ingest(images, promos, "promotions", t, {"products": products})
    assert lenient.accepted.count() == 1 and lenient.rejected.count() == 1
    with pytest.raises(ing.RejectedRows):
        ing.ingest(images, promos, "promotions", t, {"products": products}, strict=True)
