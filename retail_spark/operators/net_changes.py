"""One net change per stored row, for systems that follow the store.

A follower that was away while many statements were logged needs none of them: it
is enough to know which rows differ now, and their final values. Only rows that an
accepted statement names are compared, so the work after the journal grows with the
log, not with the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schema import TABLES, TARGET_TABLES
from .journal import Journal

NET_CHANGE = "target_table string, key_1 long, key_2 long, op string, changed_columns string"


def table_keys(changes: DataFrame, target: str) -> DataFrame:
    """The distinct keys that ``changes`` names in one table, under the table's own
    column names."""
    key = TABLES[TARGET_TABLES[target]].key
    return changes.where(F.col("target_table") == target).select(
        *[F.col(k).alias(c) for k, c in zip(("key_1", "key_2"), key)]).distinct()


def net_changes(journal: Journal, store: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between ``store`` and ``after``, the tables that the log alters.

    Returns target_table, key_1, key_2 (null for tables with a single key), op (insert,
    update or delete) and, for updates, changed_columns: the names of the columns whose
    value differs, sorted and joined by commas. Changes to and from null count.
    Statements that cancel out leave no row. Rows that share a key give one row with
    every column that differs in any of them: each column's values are counted in both
    versions, so copies need not be paired.
    """
    found = [_table_changes(journal, target, store[name], after[name])
             for target, name in TARGET_TABLES.items() if name in after]
    if not found:
        return journal.entries.sparkSession.createDataFrame([], NET_CHANGE)
    return reduce(DataFrame.unionByName, found)


def _table_changes(journal: Journal, target: str, old: DataFrame, new: DataFrame) -> DataFrame:
    spec = TABLES[TARGET_TABLES[target]]
    named = table_keys(journal.updates, target).union(table_keys(journal.deleted, target))
    if target in journal.inserted:
        named = named.union(journal.inserted[target].select(*spec.key))
    both = old.select(*spec.columns, F.lit(-1).alias("side")).union(new.select(*spec.columns, F.lit(1)))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                       for c in spec.columns if c not in spec.key])
    key_2 = F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None)
    counted = (both.join(named.distinct(), list(spec.key), "left_semi")
               .select(F.col(spec.key[0]).alias("key_1"), key_2.cast("long").alias("key_2"), "side",
                       F.explode(values).alias("v"))
               .groupBy("key_1", "key_2", "v.column", "v.value")
               .agg(F.sum("side").alias("moved"), F.min("side").alias("low"), F.max("side").alias("high")))
    rows = counted.groupBy("key_1", "key_2").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.array_sort(F.collect_set(F.when(F.col("moved") != 0, F.col("column")))).alias("columns"))
    op = (F.when(F.col("low") > 0, "insert").when(F.col("high") < 0, "delete")
          .when(F.size("columns") > 0, "update"))
    return rows.withColumn("op", op).where("op IS NOT NULL").select(
        F.lit(target).alias("target_table"), "key_1", "key_2", "op",
        F.when(F.col("op") == "update", F.array_join("columns", ",")).alias("changed_columns"))


def final_rows(net: DataFrame, after: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per altered table, the rows that were inserted or updated, as they are now."""
    return {name: after[name].join(table_keys(net, target), list(TABLES[name].key), "left_semi")
            .select(*TABLES[name].columns) for target, name in TARGET_TABLES.items() if name in after}


def apply_net_changes(store: dict[str, DataFrame], net: DataFrame, rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring a follower's tables up to date: drop the rows that changed and add their
    final values."""
    return store | {name: store[name].join(table_keys(net, target), list(TABLES[name].key), "left_anti")
                    .select(*TABLES[name].columns).unionByName(rows[name])
                    for target, name in TARGET_TABLES.items() if name in rows}
