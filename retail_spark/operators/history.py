"""Every version of each catalogue product, with the period it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .changes import sets
from .journal import Journal, with_earlier

TRACKED = ("product_name", "description", "brand", "price")


def _later(a: str, b: str):
    return F.greatest(a, b)


def product_history(changes: DataFrame, products: DataFrame, journal: Journal) -> DataFrame:
    """Versions of every product: the stored row, then one per logged update that
    altered it, in log order.

    A version is valid from the latest time logged so far for the product, so that
    entries with a clock running behind never let two versions overlap, until the
    next one starts; the last one until the product is deleted, if it is. Versions
    are numbered and dated by running aggregates over pieces of the log, so a
    product with very many updates is spread over several tasks.
    """
    altered = journal.entries.where("target_table = 'product' AND op = 'update' AND rows > 0")
    entries = (changes.dropDuplicates(["change_id"]).join(altered.select("change_id"), "change_id", "left_semi")
               .withColumn("product_id", F.col("key_1")))
    values = {c: F.when(sets(c), F.struct("change_id", F.col(f"after.{c}").alias("value"))) for c in TRACKED}
    steps = with_earlier(
        entries, ["product_id"], seen=(F.max, _later, F.col("changed_at")),
        before=(F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.lit(1)),
        **{f"last_{c}": (F.max, _later, value) for c, value in values.items()})
    steps = steps.select(
        "product_id", (F.col("before") + 2).cast("long").alias("version"),
        F.greatest("changed_at", "seen").alias("valid_from"),
        *[F.coalesce(value, F.col(f"last_{c}")).alias(c) for c, value in values.items()])
    stored = products.select("product_id", *[F.col(c).alias(f"stored_{c}") for c in TRACKED])
    later = steps.join(stored, "product_id").select(
        "product_id", "version",
        *[F.when(F.col(c).isNull(), F.col(f"stored_{c}")).otherwise(F.col(f"{c}.value")).alias(c) for c in TRACKED],
        "valid_from")
    first = products.select("product_id", F.lit(1).cast("long").alias("version"), *TRACKED,
                            F.lit(None).cast("timestamp").alias("valid_from"))
    following = steps.select("product_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("next"))
    ended = (journal.deleted.where("target_table = 'product'").select(F.col("died").alias("change_id"))
             .join(changes.dropDuplicates(["change_id"]), "change_id")
             .select(F.col("key_1").alias("product_id"), F.col("changed_at").alias("ended")))
    return (first.unionByName(later).join(following, ["product_id", "version"], "left")
            .join(ended, "product_id", "left")
            .select("product_id", "version", *TRACKED, "valid_from",
                    F.coalesce("next", F.when(F.col("ended").isNotNull(), F.greatest("ended", "valid_from")))
                    .alias("valid_to")))
