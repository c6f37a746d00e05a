"""Applying the store's change log: updates, deletes and their write rules.

``row_changes`` holds insert, update and delete statements against the
store. Copies of a log entry share its ``change_id`` and count once.

The store's write rules on five tables replace an update by a narrower one:
only a changed date is written, clamped to the as-of date, and the other
columns keep their values. Applied one entry at a time in log order, the
rule for a single date has a closed form (see ``apply_date_updates``), so a
whole log is applied with one map-side combined aggregate per key and one
join, however many entries hit the same row. The promotion rule, which
writes two dates and may reject an entry, is walked through in log order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import as_date, clamp_date, utf16_length
from ..sources.schema import AFTER_IMAGE, TABLES, TARGET_TABLES
from .common import hashed

AFTER_FIELDS = tuple(f.name for f in AFTER_IMAGE.fields)

# Child references that block deleting a row of each target; rows of the
# other targets have no children.
CHILDREN = {
    "customer": (("shop_orders", "customer_id"),),
    "employee": (("shop_orders", "employee_id"),),
    "orders": (("order_lines", "order_id"),),
    "product": (("order_lines", "product_id"), ("promotions", "product_id"),
                ("stock_receipts", "product_id")),
    "supplier": (("stock_receipts", "supplier_id"),),
}


def log_entries(changes: DataFrame, op: str | tuple[str, ...] | None = None,
                target: str | tuple[str, ...] | None = None) -> DataFrame:
    """Log entries, one per change_id, optionally of some ops and targets."""
    out = changes
    if op is not None:
        out = out.where(F.col("op").isin(*([op] if isinstance(op, str) else op)))
    if target is not None:
        out = out.where(F.col("target_table").isin(
            *([target] if isinstance(target, str) else target)))
    return out.dropDuplicates(["change_id"])


def sets(column: str) -> Column:
    """True when the entry's statement sets ``column``."""
    return F.array_contains(F.col("set_columns"), column)


def new_value(column: str) -> Column:
    """The value the entry writes to ``column``, NULL when it does not set it."""
    return F.when(sets(column), F.col(f"after.{column}"))


# Insert images ---------------------------------------------------------------

def conform_images(entries: DataFrame, table: str) -> DataFrame:
    """Insert images with the declared columns, order and types of ``table``.

    A column takes the logged value when the statement sets it, and NULL
    otherwise; a generated key is NULL because keys are issued later.
    """
    spec = TABLES[table]
    cols = []
    for f in spec.schema.fields:
        if f.name in AFTER_FIELDS and not (spec.generated_key and f.name == spec.key[0]):
            cols.append(new_value(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return entries.select("change_id", *cols)


def conform_schema(changes: DataFrame, target: str = "orders") -> DataFrame:
    """Logged inserts of ``target`` as rows of its table."""
    return conform_images(log_entries(changes, "insert", target), TARGET_TABLES[target])


def clamp_future_dates(orders: DataFrame, as_of) -> DataFrame:
    """Order dates after ``as_of`` pulled back to it; applying twice is the
    same as once."""
    return orders.select("order_id", clamp_date("order_date", as_of).alias("order_date"),
                         "promised_date",
                         F.coalesce(F.col("order_date") > as_date(as_of), F.lit(False))
                         .alias("clamped"))


# Date-only update rules ------------------------------------------------------

def date_update_summary(entries: DataFrame, column: str, keys: tuple[str, ...]) -> DataFrame:
    """Per key: the last non-NULL new value of ``column`` in log order, and
    the smallest and largest non-NULL new values."""
    named = entries.where(sets(column)).select(
        *[F.col(k) for k in keys], "change_id", F.col(f"after.{column}").alias("v"))
    return (named.where(F.col("v").isNotNull()).groupBy(*keys)
            .agg(F.max_by("v", "change_id").alias("_last"), F.min("v").alias("_lo"),
                 F.max("v").alias("_hi")))


def apply_date_updates(rows: DataFrame, entries: DataFrame, column: str,
                       keys: tuple[str, ...], as_of, n_entries: int = 0) -> DataFrame:
    """Apply logged changes of one date column under the store's rule.

    Entry by entry in log order the rule is: write ``clamp(new)`` if the new
    value and the current value are both non-NULL and differ. A NULL current
    date therefore never moves. Otherwise every write lands on or before
    ``as_of``, and a later entry equal to the current value is already
    clamped, so the final date is ``clamp(last non-NULL new value)``, unless
    every non-NULL new value equals the original date, which leaves it as it
    was. That is an aggregate per key (last, min and max new value) and one
    join, whatever the number of entries per row.

    ``rows`` must carry the key columns named in ``keys`` (matched against
    key_1 and key_2). ``n_entries`` may tell how many entries there are. Returns
    ``rows`` with ``column`` replaced and a ``changed`` flag.
    """
    summary = date_update_summary(entries, column, ("key_1", "key_2")[:len(keys)])
    summary = summary.select(*[F.col(k).alias(c) for k, c in
                               zip(("key_1", "key_2"), keys)], "_last", "_lo", "_hi")
    old = F.col(column)
    untouched = (F.col("_lo") == old) & (F.col("_hi") == old)
    new = (F.when(old.isNotNull() & F.col("_last").isNotNull()
                  & ~F.coalesce(untouched, F.lit(False)),
                  clamp_date(F.col("_last"), as_of))
           .otherwise(old))
    joined = rows.join(hashed(summary, n_entries), list(keys), "left")
    return (joined.withColumn("_new", new)
            .withColumn("changed", ~F.col("_new").eqNullSafe(old))
            .withColumn(column, F.col("_new"))
            .drop("_new", "_last", "_lo", "_hi"))


def update_customer_dates(changes: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    out = apply_date_updates(customers, log_entries(changes, "update", "customer"),
                             "registration_date", ("customer_id",), as_of)
    return out.select("customer_id", "registration_date", "changed")


def update_employee_dates(changes: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    out = apply_date_updates(staff, log_entries(changes, "update", "employee"),
                             "hire_date", ("employee_id",), as_of)
    return out.select("employee_id", "hire_date", "changed")


def update_order_dates(changes: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    out = apply_date_updates(orders, log_entries(changes, "update", "orders"),
                             "order_date", ("order_id",), as_of)
    return out.select("order_id", "order_date", "changed")


def update_inventory_dates(changes: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Every receipt row of a logged (supplier, product) pair gets the rule
    on its own date."""
    out = apply_date_updates(receipts.dropDuplicates(["receipt_id"]),
                             log_entries(changes, "update", "inventory"),
                             "received_date", ("supplier_id", "product_id"), as_of)
    return out.select("receipt_id", "received_date", "changed")


def _fold_dates(limit: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        promotion, start, end = None, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                reason = None
                new_start = row["start"] if row["sets_start"] else start
                new_end = row["end"] if row["sets_end"] else end
                if row["stored"]:
                    promotion, start, end, moved = row["promotion_id"], row["start"], row["end"], False
                elif row["promotion_id"] != promotion:
                    continue
                else:
                    moved = any(a is not None and b is not None and a != b
                                for a, b in ((new_start, start), (new_end, end)))
                if moved:
                    new_start, new_end = (None if d is None else min(d, limit) for d in (new_start, new_end))
                    if new_start is not None and new_end is not None and new_end < new_start:
                        reason, moved = "END_BEFORE_START", False
                    else:
                        moved = (new_start, new_end) != (start, end)
                        start, end = new_start, new_end
                out.append({"promotion_id": promotion, "change_id": row["change_id"], "start": start, "end": end,
                            "moved": moved, "reason": reason})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("promotion_id", pa.int64()), ("change_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                 ("moved", pa.bool_()), ("reason", pa.string())]))
    return fold


def promotion_steps(entries: DataFrame, promotions: DataFrame, as_of) -> DataFrame:
    """The two dates of every promotion after each of its logged updates.

    If an entry changes either date, both are written, clamped to ``as_of``; an
    entry that would end a promotion before it starts is refused. Returns
    (promotion_id, change_id, start_date, end_date, moved, reason), and the stored
    dates with a null change_id. The log is read in order and only the two current
    dates are kept at any time, however many entries a promotion has.
    """
    flag, none = F.lit(False), F.lit(None).cast("long")
    stored = promotions.where("promotion_id IS NOT NULL").select(
        "promotion_id", none.alias("change_id"), F.lit(True).alias("stored"), flag.alias("sets_start"),
        F.unix_date("start_date").alias("start"), flag.alias("sets_end"), F.unix_date("end_date").alias("end"))
    steps = (entries.where(sets("start_date") | sets("end_date")).where("key_1 IS NOT NULL")
             .select(F.col("key_1").alias("promotion_id"), "change_id", flag.alias("stored"),
                     sets("start_date").alias("sets_start"), F.unix_date("after.start_date").alias("start"),
                     sets("end_date").alias("sets_end"), F.unix_date("after.end_date").alias("end")))
    limit = entries.sparkSession.range(1).select(F.unix_date(F.lit(str(as_of)).cast("date"))).first()[0]
    walked = (stored.union(steps).repartition("promotion_id").sortWithinPartitions("promotion_id", "change_id")
              .mapInArrow(_fold_dates(limit), "promotion_id long, change_id long, start int, end int, moved boolean, "
                                              "reason string"))
    return walked.select("promotion_id", "change_id", F.date_from_unix_date("start").alias("start_date"),
                         F.date_from_unix_date("end").alias("end_date"), "moved", "reason")


def promotions_after(promotions: DataFrame, steps: DataFrame) -> DataFrame:
    """``promotions`` with the dates that ``promotion_steps`` leaves, and ``changed``."""
    last = steps.groupBy("promotion_id").agg(F.max_by(
        F.struct("start_date", "end_date"), F.coalesce("change_id", F.lit(-1))).alias("_last"))
    joined = promotions.join(last, "promotion_id", "left")
    dates = {c: F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col(f"_last.{c}"))
             for c in ("start_date", "end_date")}
    changed = ~(dates["start_date"].eqNullSafe(F.col("start_date"))
                & dates["end_date"].eqNullSafe(F.col("end_date")))
    return joined.select(*[dates[c].alias(c) if c in dates else c for c in promotions.columns],
                         changed.alias("changed"))


def apply_promotion_date_updates(changes: DataFrame, promotions: DataFrame, as_of) -> DataFrame:
    """Promotions after their logged date changes, with ``changed``."""
    entries = log_entries(changes, "update", "promotion")
    return promotions_after(promotions, promotion_steps(entries, promotions, as_of))


def update_promotion_dates(changes: DataFrame, promotions: DataFrame, as_of) -> DataFrame:
    return apply_promotion_date_updates(changes, promotions, as_of).select(
        "promotion_id", "start_date", "end_date", "changed")


def rejected_promotion_updates(steps: DataFrame) -> DataFrame:
    """The entries that ``promotion_steps`` refused."""
    return steps.where("reason IS NOT NULL").select("promotion_id", "change_id", "reason")


# Applying every set column ------------------------------------------------------

DATE_RULE_COLUMNS = {"customer": ("registration_date",), "employee": ("hire_date",),
                     "orders": ("order_date",), "inventory": ("received_date",),
                     "promotion": ("start_date", "end_date")}


def apply_all_columns(changes: DataFrame, rows: DataFrame, target: str, as_of) -> DataFrame:
    """Logged updates of a table with a date write rule, applying every set
    column instead of only the dates.

    The store's write rule drops the non-date columns of such updates; this
    variant is for callers that want them applied. Each non-date column
    takes the value of the last entry in log order that sets it, NULL
    included, through one map-side combined ``max`` of (change_id, value)
    per key. Dates still follow the rule and are clamped. Returns ``rows``
    with the new values and ``changed``.
    """
    spec = TABLES[TARGET_TABLES[target]]
    entries = log_entries(changes, "update", target)
    dates = DATE_RULE_COLUMNS[target]
    others = [c for c in spec.columns if c in AFTER_FIELDS and c not in spec.key
              and c not in dates]
    if target == "promotion":
        dated = apply_promotion_date_updates(changes, rows, as_of)
    else:
        base = rows.dropDuplicates(["receipt_id"]) if target == "inventory" else rows
        dated = apply_date_updates(base, entries, dates[0], spec.key, as_of)
    return apply_last_values(dated, entries, target, others)


def apply_last_values(rows: DataFrame, entries: DataFrame, target: str,
                      columns: list[str], n_entries: int = 0) -> DataFrame:
    """``rows`` after entries that set some of ``columns``: each column takes
    the value of the last entry in log order that sets it, NULL included.
    Adds ``changed``, or extends it where ``rows`` carry it already. ``n_entries``
    may tell how many entries there are."""
    spec = TABLES[TARGET_TABLES[target]]
    logged = ("key_1", "key_2")[:len(spec.key)]
    last = (entries.groupBy(*logged)
            .agg(*[F.max(F.when(sets(c), F.struct(F.col("change_id"),
                                                  F.col(f"after.{c}").alias("v"))))
                   .alias(f"_last_{c}") for c in columns])
            .select(*[F.col(k).alias(c) for k, c in zip(logged, spec.key)],
                    *[f"_last_{c}" for c in columns]))
    joined = rows.join(hashed(last, n_entries), list(spec.key), "left")
    touched = [F.col(f"_last_{c}").isNotNull()
               & ~F.col(f"_last_{c}.v").eqNullSafe(F.col(c)) for c in columns]
    changed = reduce(lambda a, b: a | b, touched,
                     F.col("changed") if "changed" in rows.columns else F.lit(False))
    out = [F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v").cast(f.dataType))
           .otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c, f in ((f.name, f) for f in spec.schema.fields)]
    return joined.select(*out, changed.alias("changed"))


# Generic update by key -------------------------------------------------------

def valid_updates(changes: DataFrame, target: str) -> DataFrame:
    """Logged updates of ``target`` that break no rule of its columns, each
    judged on its own."""
    name = TARGET_TABLES[target]
    required = tuple(c for c in TABLES[name].required if c not in TABLES[name].key)
    broken = F.coalesce(made_null(required) | too_long(name), F.lit(False))
    return log_entries(changes, "update", target).where(~broken)


def too_long(spec_name: str) -> Column:
    spec = TABLES[spec_name]
    conds = [sets(c) & (utf16_length(F.col(f"after.{c}")) > n)
             for c, n in spec.text_limits().items() if c in AFTER_FIELDS]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def made_null(columns: tuple[str, ...]) -> Column:
    conds = [sets(c) & F.col(f"after.{c}").isNull() for c in columns if c in AFTER_FIELDS]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def judge_updates(changes: DataFrame, target: str, table: DataFrame) -> DataFrame:
    """Logged updates of ``target`` with matched, applied and reason.

    The first failing reason wins: DUPLICATE_KEY (another entry in the batch
    has the same key, and then all of them fail), NULL_VALUE (a required
    column set to NULL), TOO_LONG. An unknown key does nothing and carries
    no reason.
    """
    name = TARGET_TABLES[target]
    spec = TABLES[name]
    key = spec.key
    logged = ("key_1", "key_2")[:len(key)]
    entries = log_entries(changes, "update", target)
    repeats = entries.groupBy(*logged).agg(F.count(F.lit(1)).alias("_n"))
    present = (table.select(*[F.col(c).alias(k) for c, k in zip(key, logged)])
               .distinct().withColumn("_m", F.lit(True)))
    required = tuple(c for c in spec.required if c not in key)
    judged = (entries.join(repeats, list(logged), "left").join(present, list(logged), "left")
              .withColumn("matched", F.col("_m").isNotNull())
              .withColumn("reason",
                          F.when(~F.col("matched"), F.lit(None).cast("string"))
                          .when(F.col("_n") > 1, F.lit("DUPLICATE_KEY"))
                          .when(made_null(required), F.lit("NULL_VALUE"))
                          .when(too_long(name), F.lit("TOO_LONG")))
              .withColumn("applied", F.col("matched") & F.col("reason").isNull())
              .drop("_n", "_m"))
    return judged


def apply_set_columns(table: DataFrame, accepted: DataFrame, target: str) -> DataFrame:
    """``table`` with each accepted entry's named columns set, NULL included.
    Keys are immutable and at most one accepted entry targets a row."""
    spec = TABLES[TARGET_TABLES[target]]
    logged = ("key_1", "key_2")[:len(spec.key)]
    acc = accepted.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(logged)],
                          F.col("set_columns").alias("_set"), F.col("after").alias("_after"),
                          F.lit(True).alias("_hit"))
    cond = [table[c] == acc[f"_k{i}"] for i, c in enumerate(spec.key)]
    joined = table.join(acc, reduce(lambda a, b: a & b, cond), "left")
    cols = []
    for f in spec.schema.fields:
        if f.name in AFTER_FIELDS and f.name not in spec.key:
            cols.append(F.when(F.col("_hit") & F.array_contains("_set", f.name),
                               F.col(f"_after.{f.name}").cast(f.dataType))
                        .otherwise(table[f.name]).alias(f.name))
        else:
            cols.append(table[f.name])
    return joined.select(*cols)


def update_by_key(changes: DataFrame, products: DataFrame, target: str = "product"
                  ) -> DataFrame:
    """Outcome of each logged update of ``target`` (products by default)."""
    return judge_updates(changes, target, products).select(
        "change_id", F.col("key_1").alias("product_id"), "matched", "applied", "reason")


# Deletes ---------------------------------------------------------------------

def referenced_keys(deletes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """(target_table, key_1) of every row named in ``deletes`` that some child
    row points to. Child tables are cut down to those rows first."""
    parts = []
    for target, children in CHILDREN.items():
        named = deletes.where(F.col("target_table") == target).select("key_1")
        for child, col in children:
            parts.append(store[child].select(F.col(col).alias("key_1"))
                         .join(named, "key_1", "left_semi")
                         .select(F.lit(target).alias("target_table"), "key_1"))
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def check_delete_blocked(changes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """Whether each logged delete is blocked by a child row; nothing cascades."""
    deletes = log_entries(changes, "delete")
    refs = referenced_keys(deletes, store).withColumn("referenced", F.lit(True))
    return (deletes.join(refs, ["target_table", "key_1"], "left")
            .select("change_id", "target_table", "key_1", "key_2",
                    F.coalesce("referenced", F.lit(False)).alias("referenced"),
                    F.when(F.col("referenced"), F.lit("REFERENCED")).alias("reason")))


def delete_by_key(changes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """Rows each logged delete removes, judged against the tables as given."""
    judged = check_delete_blocked(changes, store)
    parts = []
    for target, name in TARGET_TABLES.items():
        key = TABLES[name].key
        logged = ("key_1", "key_2")[:len(key)]
        mine = judged.where(F.col("target_table") == target)
        keys = mine.select(*logged).distinct()
        table = store[name].select(*[F.col(c).alias(k) for c, k in zip(key, logged)])
        counts = (table.join(keys, list(logged), "left_semi")
                  .groupBy(*logged).agg(F.count(F.lit(1)).alias("_rows")))
        parts.append(mine.join(counts, list(logged), "left")
                     .select("change_id", "target_table",
                             F.when(F.col("referenced"), F.lit(0).cast("long"))
                             .otherwise(F.coalesce("_rows", F.lit(0).cast("long")))
                             .alias("deleted_rows"), "reason"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def remove_deleted(table: DataFrame, changes: DataFrame, store: dict[str, DataFrame],
                   target: str, judged: DataFrame | None = None) -> DataFrame:
    """``table`` without the rows that unblocked deletes of ``target`` name.
    ``judged`` is ``check_delete_blocked`` of the log, when already built."""
    spec = TABLES[TARGET_TABLES[target]]
    logged = ("key_1", "key_2")[:len(spec.key)]
    judged = judged if judged is not None else check_delete_blocked(changes, store)
    gone = (judged
            .where((F.col("target_table") == target) & ~F.col("referenced"))
            .select(*[F.col(k).alias(c) for k, c in zip(logged, spec.key)]).distinct())
    return table.join(gone, list(spec.key), "left_anti")


# Reading the log against the tables ------------------------------------------

def changed_rows(changes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """(change_id, target_table, column_name) for each set column whose new
    value differs from the stored one, both non-NULL, compared exactly."""
    parts = []
    for target in ("customer", "employee", "orders", "promotion", "product", "supplier"):
        name = TARGET_TABLES[target]
        spec = TABLES[name]
        table = store[name]
        entries = log_entries(changes, "update", target)
        cols = [c for c in spec.columns if c in AFTER_FIELDS and c not in spec.key]
        joined = entries.join(table, entries["key_1"] == table[spec.key[0]])
        diffs = F.array(*[F.when(sets(c) & (F.col(f"after.{c}") != table[c]), F.lit(c))
                          for c in cols])
        parts.append(joined.select("change_id", "target_table",
                                   F.explode(F.filter(diffs, lambda x: x.isNotNull()))
                                   .alias("column_name")))
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def classify_changes(changes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """'update' when the logged key matches a row of the target, else
    'insert'; decided per entry."""
    entries = log_entries(changes, ("insert", "update"))
    parts = []
    for target, name in TARGET_TABLES.items():
        key = TABLES[name].key
        logged = ("key_1", "key_2")[:len(key)]
        mine = entries.where(F.col("target_table") == target)
        present = (store[name].select(*[F.col(c).alias(k) for c, k in zip(key, logged)])
                   .join(mine, list(logged), "left_semi").distinct()
                   .withColumn("_m", F.lit(True)))
        parts.append(mine.join(present, list(logged), "left")
                     .select("change_id", "target_table", "op",
                             F.when(F.col("_m").isNotNull(), F.lit("update"))
                             .otherwise(F.lit("insert")).alias("kind")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def pair_row_images(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Each logged customer update beside the stored row it targets."""
    entries = log_entries(changes, "update", "customer")
    return (entries.join(customers.select("customer_id", "registration_date"),
                         entries["key_1"] == customers["customer_id"])
            .select("change_id", "customer_id",
                    F.col("registration_date").alias("old_date"),
                    F.when(sets("registration_date"), F.col("after.registration_date"))
                    .otherwise(F.col("registration_date")).alias("new_date"),
                    sets("registration_date").alias("sets_date")))


# Reference SQL ---------------------------------------------------------------

_ENTRIES = """(SELECT DISTINCT ON (change_id) * FROM row_changes
               WHERE op = '{op}' AND target_table = '{t}')"""

CLAMP_FUTURE_DATES_SQL = """
SELECT order_id,
       CASE WHEN order_date > DATE '2025-03-27' THEN DATE '2025-03-27' ELSE order_date END
         AS order_date,
       promised_date, COALESCE(order_date > DATE '2025-03-27', false) AS clamped
FROM shop_orders
"""

CONFORM_SCHEMA_SQL = f"""
SELECT change_id, CAST(NULL AS BIGINT) AS order_id,
  CASE WHEN list_contains(set_columns, 'order_date') THEN after.order_date END AS order_date,
  CASE WHEN list_contains(set_columns, 'shipping_address') THEN after.shipping_address END
    AS shipping_address,
  CASE WHEN list_contains(set_columns, 'shipping_city') THEN after.shipping_city END
    AS shipping_city,
  CASE WHEN list_contains(set_columns, 'status') THEN after.status END AS status,
  CASE WHEN list_contains(set_columns, 'payment_method') THEN after.payment_method END
    AS payment_method,
  CASE WHEN list_contains(set_columns, 'promised_date') THEN after.promised_date END
    AS promised_date,
  CASE WHEN list_contains(set_columns, 'shipping_fees') THEN after.shipping_fees END
    AS shipping_fees,
  CASE WHEN list_contains(set_columns, 'tracking_code') THEN after.tracking_code END
    AS tracking_code,
  CASE WHEN list_contains(set_columns, 'employee_id') THEN after.employee_id END AS employee_id,
  CASE WHEN list_contains(set_columns, 'customer_id') THEN after.customer_id END AS customer_id,
  CASE WHEN list_contains(set_columns, 'provider_id') THEN after.provider_id END AS provider_id
FROM {_ENTRIES.format(op='insert', t='orders')}
"""

PAIR_ROW_IMAGES_SQL = f"""
SELECT e.change_id, c.customer_id, c.registration_date AS old_date,
  CASE WHEN list_contains(e.set_columns, 'registration_date') THEN e.after.registration_date
       ELSE c.registration_date END AS new_date,
  list_contains(e.set_columns, 'registration_date') AS sets_date
FROM {_ENTRIES.format(op='update', t='customer')} e
JOIN shop_customers c ON c.customer_id = e.key_1
"""

CHECK_DELETE_BLOCKED_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE op = 'delete'),
refs AS (
  SELECT 'customer' AS t, customer_id AS k FROM shop_orders
  UNION SELECT 'employee', employee_id FROM shop_orders
  UNION SELECT 'orders', order_id FROM order_lines
  UNION SELECT 'product', product_id FROM order_lines
  UNION SELECT 'product', product_id FROM promotions
  UNION SELECT 'product', product_id FROM stock_receipts
  UNION SELECT 'supplier', supplier_id FROM stock_receipts)
SELECT d.change_id, d.target_table, d.key_1, d.key_2,
  EXISTS (SELECT 1 FROM refs WHERE refs.t = d.target_table AND refs.k = d.key_1) AS referenced,
  CASE WHEN EXISTS (SELECT 1 FROM refs WHERE refs.t = d.target_table AND refs.k = d.key_1)
       THEN 'REFERENCED' END AS reason
FROM d
"""


def _date_rule_sql(target: str, table: str, key: str, column: str) -> str:
    """Entry-by-entry application of a date rule, written as a recursive
    query over each row's entries in log order."""
    return f"""
WITH RECURSIVE e AS (
  SELECT key_1 AS k, change_id, after.{column} AS v,
         row_number() OVER (PARTITION BY key_1 ORDER BY change_id) AS n
  FROM {_ENTRIES.format(op='update', t=target)}
  WHERE list_contains(set_columns, '{column}')),
walk(k, n, d) AS (
  SELECT {key}, 0, {column} FROM {table}
  UNION ALL
  SELECT w.k, e.n,
    CASE WHEN e.v IS NOT NULL AND w.d IS NOT NULL AND e.v <> w.d
         THEN CASE WHEN e.v > DATE '2025-03-27' THEN DATE '2025-03-27' ELSE e.v END
         ELSE w.d END
  FROM walk w JOIN e ON e.k = w.k AND e.n = w.n + 1),
last AS (SELECT k, arg_max(d, n) AS d FROM walk GROUP BY k)
SELECT t.{key}, l.d AS {column}, (l.d IS DISTINCT FROM t.{column}) AS changed
FROM {table} t JOIN last l ON l.k = t.{key}
"""


UPDATE_CUSTOMER_DATES_SQL = _date_rule_sql("customer", "shop_customers", "customer_id",
                                           "registration_date")
UPDATE_EMPLOYEE_DATES_SQL = _date_rule_sql("employee", "staff", "employee_id", "hire_date")
UPDATE_ORDER_DATES_SQL = _date_rule_sql("orders", "shop_orders", "order_id", "order_date")


def _sql_targets() -> list[tuple[str, str, tuple[str, ...], list[str]]]:
    out = []
    for target, name in TARGET_TABLES.items():
        spec = TABLES[name]
        cols = [c for c in spec.columns if c in AFTER_FIELDS and c not in spec.key]
        out.append((target, name, spec.key, cols))
    return out


def _changed_rows_sql() -> str:
    parts = []
    for target, name, key, cols in _sql_targets():
        if target in ("inventory", "order_items"):
            continue
        cases = " ".join(f"WHEN '{c}' THEN e.after.{c} <> t.{c}" for c in cols)
        parts.append(
            f"SELECT e.change_id, e.target_table, e.col AS column_name, "
            f"CASE e.col {cases} END AS diff FROM u e JOIN {name} t ON t.{key[0]} = e.key_1 "
            f"WHERE e.target_table = '{target}'")
    return ("WITH e AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE op = 'update'),\n"
            "u AS (SELECT *, unnest(set_columns) AS col FROM e)\n"
            "SELECT DISTINCT change_id, target_table, column_name FROM (\n"
            + "\nUNION ALL\n".join(parts) + ") WHERE diff")


def _key_match(name: str, key: tuple[str, ...], alias: str = "e") -> str:
    cond = " AND ".join(f"t.{c} = {alias}.{k}" for c, k in zip(key, ("key_1", "key_2")))
    return f"EXISTS (SELECT 1 FROM {name} t WHERE {cond})"


def _classify_sql() -> str:
    cases = " ".join(f"WHEN e.target_table = '{t}' AND {_key_match(n, k)} THEN 'update'"
                     for t, n, k, _ in _sql_targets())
    return ("SELECT change_id, target_table, op, CASE " + cases + " ELSE 'insert' END AS kind\n"
            "FROM (SELECT DISTINCT ON (change_id) * FROM row_changes "
            "WHERE op IN ('insert', 'update')) e")


def _delete_sql() -> str:
    counts = " ".join(
        f"WHEN d.target_table = '{t}' THEN (SELECT COUNT(*) FROM {n} t WHERE "
        + " AND ".join(f"t.{c} = d.{k}" for c, k in zip(key, ("key_1", "key_2"))) + ")"
        for t, n, key, _ in _sql_targets())
    return (f"WITH b AS ({CHECK_DELETE_BLOCKED_SQL})\n"
            "SELECT b.change_id, b.target_table, CAST(CASE WHEN b.referenced THEN 0 ELSE "
            f"CASE {counts} END END AS BIGINT) AS deleted_rows, b.reason\n"
            "FROM b JOIN (SELECT DISTINCT ON (change_id) * FROM row_changes "
            "WHERE op = 'delete') d ON d.change_id = b.change_id")


def _sql_utf16(expr: str) -> str:
    t = f"rtrim({expr}, ' ')"
    return f"(length({t}) + length(regexp_replace({t}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))"


def _update_by_key_sql() -> str:
    spec = TABLES["products"]
    required = [c for c in spec.required if c not in spec.key and c in AFTER_FIELDS]
    nulls = " OR ".join(f"(list_contains(e.set_columns, '{c}') AND e.after.{c} IS NULL)"
                        for c in required)
    longs = " OR ".join(
        f"(list_contains(e.set_columns, '{c}') AND {_sql_utf16('e.after.' + c)} > {n})"
        for c, n in spec.text_limits().items() if c in AFTER_FIELDS)
    return f"""
WITH e AS (SELECT DISTINCT ON (change_id) * FROM row_changes
           WHERE op = 'update' AND target_table = 'product'),
n AS (SELECT key_1, COUNT(*) AS n FROM e GROUP BY key_1),
j AS (
  SELECT e.change_id, e.key_1 AS product_id,
    EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.key_1) AS matched,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.key_1) THEN NULL
         WHEN n.n > 1 THEN 'DUPLICATE_KEY'
         WHEN {nulls} THEN 'NULL_VALUE'
         WHEN {longs} THEN 'TOO_LONG' END AS reason
  FROM e LEFT JOIN n ON n.key_1 = e.key_1)
SELECT change_id, product_id, matched, matched AND reason IS NULL AS applied, reason FROM j
"""


CHANGED_ROWS_SQL = _changed_rows_sql()
CLASSIFY_CHANGES_SQL = _classify_sql()
DELETE_BY_KEY_SQL = _delete_sql()
UPDATE_BY_KEY_SQL = _update_by_key_sql()

UPDATE_INVENTORY_DATES_SQL = """
WITH RECURSIVE e AS (
  SELECT key_1, key_2, after.received_date AS v,
         row_number() OVER (PARTITION BY key_1, key_2 ORDER BY change_id) AS n
  FROM (SELECT DISTINCT ON (change_id) * FROM row_changes
        WHERE op = 'update' AND target_table = 'inventory')
  WHERE list_contains(set_columns, 'received_date')),
r AS (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts),
walk(rid, s, p, n, d) AS (
  SELECT receipt_id, supplier_id, product_id, 0, received_date FROM r
  UNION ALL
  SELECT w.rid, w.s, w.p, e.n,
    CASE WHEN e.v IS NOT NULL AND w.d IS NOT NULL AND e.v <> w.d
         THEN CASE WHEN e.v > DATE '2025-03-27' THEN DATE '2025-03-27' ELSE e.v END
         ELSE w.d END
  FROM walk w JOIN e ON e.key_1 = w.s AND e.key_2 = w.p AND e.n = w.n + 1),
last AS (SELECT rid, arg_max(d, n) AS d FROM walk GROUP BY rid)
SELECT r.receipt_id, l.d AS received_date, (l.d IS DISTINCT FROM r.received_date) AS changed
FROM r JOIN last l ON l.rid = r.receipt_id
"""


def _promotion_dates_sql(as_of: str = "2025-03-27") -> str:
    """Entry-by-entry application of the promotion date rule as a recursive
    query over each promotion's entries in log order."""
    day = f"DATE '{as_of}'"
    ns = "(CASE WHEN x.ss THEN x.vs ELSE w.s END)"
    ne = "(CASE WHEN x.se THEN x.ve ELSE w.e END)"
    cs = f"(CASE WHEN {ns} > {day} THEN {day} ELSE {ns} END)"
    ce = f"(CASE WHEN {ne} > {day} THEN {day} ELSE {ne} END)"
    fire = f"(COALESCE({ns} <> w.s, false) OR COALESCE({ne} <> w.e, false))"
    ok = f"({fire} AND NOT COALESCE({ce} < {cs}, false))"
    return f"""
WITH RECURSIVE x AS (
  SELECT key_1 AS k, list_contains(set_columns, 'start_date') AS ss, after.start_date AS vs,
         list_contains(set_columns, 'end_date') AS se, after.end_date AS ve,
         row_number() OVER (PARTITION BY key_1 ORDER BY change_id) AS n
  FROM (SELECT DISTINCT ON (change_id) * FROM row_changes
        WHERE op = 'update' AND target_table = 'promotion')
  WHERE list_contains(set_columns, 'start_date') OR list_contains(set_columns, 'end_date')),
walk(k, n, s, e) AS (
  SELECT promotion_id, 0, start_date, end_date FROM promotions
  UNION ALL
  SELECT w.k, x.n, CASE WHEN {ok} THEN {cs} ELSE w.s END, CASE WHEN {ok} THEN {ce} ELSE w.e END
  FROM walk w JOIN x ON x.k = w.k AND x.n = w.n + 1),
last AS (SELECT k, MAX(n) AS n FROM walk GROUP BY k)
SELECT p.promotion_id, w.s AS start_date, w.e AS end_date,
       (w.s IS DISTINCT FROM p.start_date OR w.e IS DISTINCT FROM p.end_date) AS changed
FROM promotions p JOIN last l ON l.k = p.promotion_id
JOIN walk w ON w.k = l.k AND w.n = l.n
"""


UPDATE_PROMOTION_DATES_SQL = _promotion_dates_sql()
