"""Which delivery every sold unit came from, for a supplier's recall.

Units leave the stock in the order in which they came in. So number a product's
units as they arrive: the starting stock first, then each delivery. A delivery is a
range of these numbers, and so are the units of a sale, because each sale takes up
where the one before it stopped. Matching sales to deliveries then means finding the
ranges that overlap, and every overlap begins where one of its two ranges begins.

One task can do both for most products. But one product may have a third of all sales.
The sales and deliveries of such products are therefore cut into blocks twice, once by
date and once by unit number, and each block carries on from a one-row summary of the
blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import frequent, spread_by
from .lookup import first_copy
from .stock import stock_scan

#: A block holds at most this many different ids, or this many units.
BLOCK = 1 << 20
#: Before every date that Spark can hold.
NO_DAY = -1_000_000


def _dated_block(day: Column, is_sale: Column, number: Column, block: int) -> Column:
    """A number that never falls along (day, deliveries before sales, id)."""
    ids = F.least(F.greatest(F.floor(number / F.lit(block)), F.lit(0)), F.lit((1 << 40) - 1))
    return day * F.lit(1 << 41) + F.when(is_sale, F.lit(1 << 40)).otherwise(F.lit(0)) + ids


def _movements(receipts: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries and sales with their day, id and units. Repeated receipts count
    once; an order's lines of one product are one sale."""
    deliveries = (first_copy(receipts, "receipt_id")
                  .where("product_id IS NOT NULL AND quantity_received > 0")
                  .select("product_id", F.col("received_date").alias("_date"), F.lit(False).alias("is_sale"),
                          F.col("receipt_id").alias("_id"), F.col("quantity_received").alias("_units")))
    dated = orders.where("order_date IS NOT NULL").select("order_id", "order_date").dropDuplicates(["order_id"])
    sales = (spread_by(lines.where("product_id IS NOT NULL AND quantity > 0"), "order_id").groupBy("order_id", "product_id").agg(F.sum("quantity").alias("_units"))
             .join(dated, "order_id")
             .select("product_id", F.col("order_date").alias("_date"), F.lit(True).alias("is_sale"),
                     F.col("order_id").alias("_id"), "_units"))
    return deliveries.unionByName(sales).withColumn("_day", F.coalesce(F.unix_date("_date"), F.lit(NO_DAY)).cast("long"))


def unit_ranges(receipts: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame,
                block: int | None = BLOCK) -> DataFrame:
    """Every delivery and sale with the range [``start``, ``end``) of unit numbers
    that it brought in or took, and the ``opening`` stock of its product. Without
    ``block``, one task numbers all units of a product."""
    opening = products.select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("opening_stock"))
    moves = _movements(receipts, lines, orders).select(
        "product_id", "is_sale", "_day", "_id",
        F.when(F.col("is_sale"), -F.col("_units")).otherwise(F.col("_units")).alias("move"),
        F.when(F.col("is_sale"), F.lit(0)).otherwise(F.col("_units")).alias("delivered"))
    if block:
        moves = moves.withColumn("_chunk", _dated_block(F.col("_day"), F.col("is_sale"), F.col("_id"), block))
    order = [F.col("_day"), F.col("is_sale"), F.col("_id")]
    scanned = stock_scan(moves, opening, order, totals=("delivered",)).join(opening, "product_id", "left")
    opened = F.coalesce("opening_stock", F.lit(0))
    arrived = opened + F.col("delivered_total")
    units = F.abs("move")
    return scanned.select(
        "product_id", "is_sale", F.col("_id").alias("id"), units.alias("units"), opened.alias("opening"),
        F.when(F.col("is_sale"), arrived - F.col("stock_before")).otherwise(arrived - units).alias("start"),
        F.when(F.col("is_sale"), arrived - F.col("stock_after")).otherwise(arrived).alias("end"))


def trace_deliveries(receipts: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame,
                     block: int = BLOCK) -> DataFrame:
    """One row per sale and delivery that supplied it, with the units taken. A null
    receipt_id stands for a sale's units from the starting stock and those it went
    without, so the units of a sale always add up to what was ordered."""
    large = frequent("product_id", receipts, lines)

    def traced(how: str, block: int | None) -> DataFrame:
        some_receipts, some_lines, some_products = [
            table.join(large, "product_id", how) for table in (receipts, lines, products)]
        return match_units(unit_ranges(some_receipts, some_lines, orders, some_products, block), block)

    return traced("left_anti", None).unionByName(traced("left_semi", block))


def match_units(ranges: DataFrame, block: int | None) -> DataFrame:
    """The overlaps of sales with deliveries, and what sales got from elsewhere."""
    from_opening = F.greatest(F.least("end", "opening") - F.col("start"), F.lit(0))
    untraced = F.when(F.col("is_sale"), F.col("units") - (F.col("end") - F.col("start")) + from_opening)
    rows = ranges.select("product_id", "is_sale", "id", "start", "end", untraced.alias("untraced"))
    taking = ~F.col("is_sale") | (F.col("end") > F.col("start"))
    group = ["product_id"]
    if block:
        # Sales that took nothing all stand at the same unit number; they get blocks by id.
        part = F.when(taking, F.floor(F.col("start") / F.lit(block))).otherwise(
            -1 - F.abs(F.floor(F.col("id") / F.lit(block))))
        group = ["product_id", "_block"]
        rows = spread_by(rows.withColumn("_block", part), *group)
    reach = F.struct("start", "end", "id")
    latest = {"_sale": F.max(F.when(taking & F.col("is_sale"), reach)), "_delivery": F.max(F.when(~F.col("is_sale"), reach))}
    upto = (Window.partitionBy(*group).orderBy("start", "is_sale", "id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumns({c: f.over(upto) for c, f in latest.items()})
    if block:
        earlier = Window.partitionBy("product_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        before = (rows.groupBy(*group).agg(*[f.alias(c) for c, f in latest.items()])
                  .select(*group, *[F.max(c).over(earlier).alias(f"{c}_before") for c in latest]))
        found = found.join(before, group).withColumns({c: F.coalesce(c, f"{c}_before") for c in latest})
    shared = F.least("_sale.end", "_delivery.end") - F.col("start")
    nothing = F.lit(None).cast("long")
    pieces = F.array(
        F.struct(F.col("id").alias("order_id"), nothing.alias("receipt_id"), F.col("untraced").alias("units")),
        F.struct(F.col("_sale.id").alias("order_id"), F.col("_delivery.id").alias("receipt_id"),
                 F.when(taking & F.col("_sale").isNotNull() & F.col("_delivery").isNotNull(), shared).alias("units")))
    return (found.select("product_id", F.explode(pieces).alias("_piece")).where("_piece.units > 0")
            .select("_piece.order_id", "product_id", "_piece.receipt_id", "_piece.units"))
