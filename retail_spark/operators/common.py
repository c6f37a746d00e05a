"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global total, a set of
    calendar days) to every row of ``df`` as scalar subqueries: Spark runs
    the one-row query once and inlines its values, so the large side is
    never moved or joined."""
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows by ``keys`` into ``spark.sql.shuffle.partitions`` partitions that
    stay apart.

    Spark merges shuffle partitions that are small in bytes. Rows of a few numbers
    compress so well that a merged partition holds millions of them, and a hash table
    or sort over it takes gigabytes; so does combining nearly unique keys while a table
    is scanned. Naming the number of partitions prevents both. A join keeps its
    partitions apart if one side is spread, so spread the smaller one there.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def frequent(key: str, *tables: DataFrame) -> DataFrame:
    """The values of ``key`` that so many rows of ``tables`` hold that no single task
    should get them all: more than a quarter of what a shuffle partition holds on average.

    There are at most four times as many of them as partitions, however large the tables
    are, so the list is sent to every task.
    """
    rows = reduce(DataFrame.unionByName, [table.select(key) for table in tables])
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = attach_one_row(rows.groupBy(key).agg(F.count("*").alias("_rows")), rows.agg(F.count("*").alias("_all")))
    return F.broadcast(counted.where(F.col("_rows") * F.lit(4 * partitions) > F.col("_all")).select(key))


#: Above so many keys, a list of keys is not sent to every task.
SHORT_LIST = 100_000


def hashed(keys: DataFrame, rows: int) -> DataFrame:
    """``keys``, a list of about ``rows`` distinct keys, for a join with a much larger table.

    Spark sends a short list to every task. For a long one it would sort both sides; a
    hash table of the list in each partition spares sorting the large table.
    """
    return keys.hint("shuffle_hash") if rows > SHORT_LIST else keys


def join_frequent(rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner",
                  shares: int = 16) -> DataFrame:
    """Join ``rows`` to a much smaller ``table`` on a ``key`` that very many rows may hold,
    such as a best-selling product. Each key's rows are divided into ``shares`` by the
    column ``by``, and every share meets its own copy of the table."""
    copies = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return (rows.withColumn("_share", F.pmod(F.hash(by), F.lit(shares)))
            .join(spread_by(copies, key, "_share"), [key, "_share"], how).drop("_share"))
