"""Promotion choice and price arithmetic."""

import datetime as dt

import pytest

from retail_spark.operators import pricing
from retail_spark.plans import pricing as plans
from conftest import assert_matches_sql, folder, rows_of

CASES = [
    (plans.active_promotions, pricing.ACTIVE_PROMOTIONS_SQL),
    (plans.latest_promotion, pricing.LATEST_PROMOTION_SQL),
    (plans.promotional_prices, pricing.PROMOTIONAL_PRICES_SQL),
    (plans.hidden_promotions, pricing.HIDDEN_PROMOTIONS_SQL),
    (plans.promotion_as_of, pricing.PROMOTION_AS_OF_SQL),
    (plans.daily_price_calendar, pricing.DAILY_PRICE_CALENDAR_SQL),
    (plans.line_price_check, pricing.LINE_PRICE_CHECK_SQL),
    (plans.promotion_sales_effect, pricing.PROMOTION_SALES_EFFECT_SQL),
    (plans.stock_valuation, pricing.STOCK_VALUATION_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_pricing_matches_sql(spark, sample, job, sql):
    root = folder(sample)
    assert_matches_sql(job(spark, root), root, sql)


T = dt.date(2025, 3, 27)
PROMO = "promotion_id long, discount_percentage long, discount_amount long, " \
        "start_date date, end_date date, description string, product_id long"


def d(days):
    return T + dt.timedelta(days=days)


@pytest.mark.parametrize("price,pct,amt,want", [
    (999, 15, 0, 850), (1000, 10, 500, 900), (1000, -5, 200, 800),
    (1000, 150, 0, 0), (1000, 0, 2000, 0), (1000, 0, 0, 1000)])
def test_price_arithmetic(spark, price, pct, amt, want):
    products = spark.createDataFrame([(1, price)], "product_id long, price long")
    promos = spark.createDataFrame([(1, pct, amt, d(-1), None, None, 1)], PROMO)
    row = pricing.promotional_prices(products, promos, T).collect()[0]
    assert row.final_price == want


def test_newer_promotion_without_discount_hides_older(spark):
    products = spark.createDataFrame([(1, 1000), (2, 500)], "product_id long, price long")
    promos = spark.createDataFrame(
        [(1, 50, 0, d(-5), None, None, 1), (2, 0, 0, d(-1), None, None, 1),
         (3, 10, 0, d(-3), d(-3), None, 2), (4, 10, 0, d(-3), d(-3), None, 2)], PROMO)
    got = {r.product_id: (r.promotion_id, r.final_price)
           for r in pricing.promotional_prices(products, promos, T).collect()}
    assert got == {1: (2, 1000), 2: (None, 500)}
    hidden = pricing.hidden_promotions(promos, T).collect()
    assert [(r.promotion_id, r.winner_id, r.winner_has_discount) for r in hidden] == [
        (1, 2, False)]


def test_equal_starts_pick_higher_id(spark):
    promos = spark.createDataFrame(
        [(5, 10, 0, d(-2), None, None, 1), (9, 20, 0, d(-2), None, None, 1)], PROMO)
    assert pricing.latest_promotion(promos, T).collect()[0].promotion_id == 9


def test_activity_bounds(spark):
    promos = spark.createDataFrame(
        [(1, 1, 0, T, T, None, 1), (2, 1, 0, d(-2), d(-1), None, 1),
         (3, 1, 0, d(-1), None, None, 1), (4, 1, 0, None, T, None, 1),
         (5, 1, 0, d(-1), d(-3), None, 1)], PROMO)
    got = sorted(r.promotion_id for r in pricing.active_promotions(promos, T).collect())
    assert got == [1, 3]


def test_winners_match_single_day_rule(spark):
    promos = spark.read.parquet(folder("odd") + "/promotions.parquet")
    days = spark.createDataFrame([(d(-40),), (T,), (d(200),)], "day date")
    keys = promos.select("product_id").distinct().crossJoin(days)
    many = {(r.product_id, r.day): r.promotion_id
            for r in pricing.promotion_winners(promos, keys).collect()}
    for day in (d(-40), T, d(200)):
        one = {(r.product_id, day): r.promotion_id
               for r in pricing.latest_promotion(promos, day).collect()}
        assert {k: v for k, v in many.items() if k[1] == day} == one


def test_far_dates_cost_nothing_and_change_no_other_day(spark):
    day = dt.date
    promotions = spark.createDataFrame(
        [(1, 7, day(2025, 3, 1), None, 10, 0), (2, 7, day(2025, 3, 5), day(2025, 4, 2), 0, 5),
         (3, 7, day(2025, 3, 5), day(9999, 12, 31), 0, 7), (4, 7, day(2025, 3, 9), day(2025, 3, 8), 50, 0)],
        "promotion_id long, product_id long, start_date date, end_date date, "
        "discount_percentage long, discount_amount long")
    keys = spark.createDataFrame(
        [(7, day(2025, 2, 28)), (7, day(2025, 3, 4)), (7, day(2025, 3, 5)), (7, day(9999, 12, 31)),
         (7, None), (8, day(2025, 3, 5))], "product_id long, day date")
    winners = pricing.promotion_winners(promotions, keys).select("day", "promotion_id")
    assert rows_of(winners) == [(day(2025, 3, 4), 1), (day(2025, 3, 5), 3), (day(9999, 12, 31), 3)]

    orders = spark.createDataFrame([(1, day(2025, 3, 4)), (2, day(2025, 3, 5)), (3, day(2025, 4, 2))],
                                   "order_id long, order_date date")
    lines = spark.createDataFrame([(7, 1, 2, 10), (7, 2, 3, 10), (7, 3, None, 10), (7, 3, 4, None)],
                                  "product_id long, order_id long, quantity long, price long")
    effect = pricing.promotion_sales_effect(promotions, lines, orders)
    assert rows_of(effect) == [(2, 7, 29, 7, 30, 2, 20), (3, 7, 2912745, 7, 30, 2, 20)]
