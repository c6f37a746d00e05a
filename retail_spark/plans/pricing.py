"""Promotion and price queries read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import pricing
from ..sources.tables import read_table


def active_promotions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pricing.active_promotions(read_table(spark, root, "promotions"), as_of)


def latest_promotion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pricing.latest_promotion(read_table(spark, root, "promotions"), as_of)


def promotional_prices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pricing.promotional_prices(read_table(spark, root, "products"),
                                      read_table(spark, root, "promotions"), as_of)


def hidden_promotions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pricing.hidden_promotions(read_table(spark, root, "promotions"), as_of)


def promotion_as_of(spark: SparkSession, root: str) -> DataFrame:
    return pricing.promotion_as_of(read_table(spark, root, "order_lines"),
                                   read_table(spark, root, "shop_orders"),
                                   read_table(spark, root, "promotions"))


def daily_price_calendar(spark: SparkSession, root: str, date_from="2025-03-01",
                         date_to=DEFAULT_AS_OF) -> DataFrame:
    return pricing.daily_price_calendar(read_table(spark, root, "products"),
                                        read_table(spark, root, "promotions"),
                                        date_from, date_to)


def line_price_check(spark: SparkSession, root: str) -> DataFrame:
    return pricing.line_price_check(read_table(spark, root, "order_lines"),
                                    read_table(spark, root, "shop_orders"),
                                    read_table(spark, root, "products"),
                                    read_table(spark, root, "promotions"))


def promotion_sales_effect(spark: SparkSession, root: str) -> DataFrame:
    return pricing.promotion_sales_effect(read_table(spark, root, "promotions"),
                                          read_table(spark, root, "order_lines"),
                                          read_table(spark, root, "shop_orders"))


def stock_valuation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pricing.stock_valuation(read_table(spark, root, "categories"),
                                   read_table(spark, root, "products"),
                                   read_table(spark, root, "promotions"), as_of)


def substitute_products(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return pricing.substitute_products(read_table(spark, root, "products"), read_table(spark, root, "promotions"),
                                       as_of, k)
