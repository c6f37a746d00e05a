"""Constraint checks and the audit, read from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import quality
from ..sources.tables import read_tables


def _store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *quality.CHECKED_TABLES)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_store(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_max_length(_store(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(_store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_store(spark, root))


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_allowed_values(_store(spark, root))


def check_not_future(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_not_future(_store(spark, root), as_of)


def check_date_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_date_order(_store(spark, root)["promotions"])


def audit_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.audit_store(_store(spark, root), as_of)
