"""Batch lookups and existence guards, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookup
from ..sources.tables import read_table


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_by_key(read_table(spark, root, "sale_requests"),
                                read_table(spark, root, "products"))


def lookup_by_composite_key(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_by_composite_key(read_table(spark, root, "sale_requests"),
                                          read_table(spark, root, "order_lines"))


def filter_by_parent(spark: SparkSession, root: str, provider_id: int = 1) -> DataFrame:
    return lookup.filter_by_parent(read_table(spark, root, "shop_orders"),
                                   read_table(spark, root, "order_lines"), provider_id)


def with_parent(spark: SparkSession, root: str) -> DataFrame:
    return lookup.with_parent(read_table(spark, root, "sale_requests"),
                              read_table(spark, root, "products"),
                              read_table(spark, root, "shop_orders"))


def without_parent(spark: SparkSession, root: str) -> DataFrame:
    return lookup.without_parent(read_table(spark, root, "sale_requests"),
                                 read_table(spark, root, "products"),
                                 read_table(spark, root, "shop_orders"))
