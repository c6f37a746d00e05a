"""Inserting rows under the store's write rules, and loading a whole store.

An insert is conformed to the table's declared columns, its dates are
clamped to the as-of date (the store's write rule), it is checked against
the table's constraints, and accepted rows get consecutive new keys after
the last key in use. Rejected rows come back with the first failing reason
instead of failing the whole batch.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clamp_date, gender_allowed, utf16_length
from ..sources.schema import LOAD_ORDER, TABLES, TARGET_TABLES, TableSpec
from .changes import conform_images, log_entries
from .identity import consecutive_ids, last_key


class Result(NamedTuple):
    """Outcome of a write: the next version of the table, the accepted rows
    with their keys, and the rejected rows with a reason."""
    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    last_id: DataFrame | None = None


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def clamp_dates(df: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    for c in spec.clamped_dates:
        df = df.withColumn(c, clamp_date(c, as_of))
    return df


def null_fault(spec: TableSpec, columns=None) -> Column:
    cols = columns if columns is not None else [c for c in spec.required
                                                 if not (spec.generated_key and c == spec.key[0])]
    return _any([F.col(c).isNull() for c in cols])


def length_fault(spec: TableSpec, columns=None) -> Column:
    limits = spec.text_limits()
    cols = columns if columns is not None else list(limits)
    return _any([F.coalesce(utf16_length(c) > limits[c], F.lit(False)) for c in cols])


def allowed_fault(spec: TableSpec) -> Column:
    return _any([~gender_allowed(c) for c in spec.allowed])


def date_order_fault(spec: TableSpec) -> Column:
    if spec.name != "promotions":
        return F.lit(False)
    return F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))


def with_orphan_fault(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]
                      ) -> DataFrame:
    """Adds ``_orphan``: some non-NULL reference has no row in ``parents``."""
    flags = []
    for col, parent, pcol in spec.parents:
        if parent not in parents:
            continue
        keys = (parents[parent].select(F.col(pcol).alias(f"_pk_{col}"))
                .where(F.col(f"_pk_{col}").isNotNull()).distinct()
                .withColumn(f"_has_{col}", F.lit(True)))
        df = df.join(keys, df[col] == keys[f"_pk_{col}"], "left").drop(f"_pk_{col}")
        flags.append(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
    return df.withColumn("_orphan", _any(flags)).drop(
        *[f"_has_{c}" for c, _, _ in spec.parents])


def first_reason(pairs: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, cond in pairs:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


class RejectedRows(ValueError):
    """Raised by a strict write when some rows break the table's rules."""


def raise_if_rejected(rejected: DataFrame, table: str) -> None:
    """For strict writes: fail the whole batch if any row was rejected, as
    the store's database fails a statement on its first bad row."""
    first = rejected.select("reason").limit(1).collect()
    if first:
        raise RejectedRows(f"{table}: rows rejected, first reason {first[0]['reason']}")


def ingest(images: DataFrame, existing: DataFrame, table: str, as_of,
           parents: dict[str, DataFrame] | None = None,
           null_columns=None, length_columns=None, order_col: str = "change_id",
           strict: bool = False) -> Result:
    """Insert conformed ``images`` into ``existing`` under the write rules.

    The reasons, first failing wins: NULL_VALUE, TOO_LONG, ORPHAN,
    NOT_ALLOWED, END_BEFORE_START. Accepted rows get keys after the largest
    key of ``existing``, in ``order_col`` order, with no gaps. With
    ``strict`` any rejected row raises ``RejectedRows`` instead.
    """
    spec = TABLES[table]
    key = spec.key[0]
    rows = clamp_dates(images, spec, as_of)
    rows = with_orphan_fault(rows, spec, parents or {})
    reason = first_reason([
        ("NULL_VALUE", null_fault(spec, null_columns)),
        ("TOO_LONG", length_fault(spec, length_columns)),
        ("ORPHAN", F.col("_orphan")),
        ("NOT_ALLOWED", allowed_fault(spec)),
        ("END_BEFORE_START", date_order_fault(spec)),
    ])
    judged = rows.withColumn("reason", reason).drop("_orphan")
    if strict:
        raise_if_rejected(judged.where(F.col("reason").isNotNull()), table)
    start = last_key(existing, key)
    accepted = consecutive_ids(judged.where(F.col("reason").isNull()).drop(key),
                               order_col, start, key)
    rejected = judged.where(F.col("reason").isNotNull())
    table_next = existing.unionByName(accepted.select(*spec.columns))
    return Result(table_next, accepted, rejected)


def ingest_report(result: Result, key: str, *cols: str) -> DataFrame:
    """One row per log entry: its new key (NULL if rejected), the stored
    columns and the reason (NULL if accepted)."""
    acc = result.accepted.select("change_id", key, *cols, F.lit(None).cast("string")
                                 .alias("reason"))
    rej = result.rejected.select("change_id", F.lit(None).cast("long").alias(key),
                                 *cols, "reason")
    return acc.unionByName(rej)


def ingest_from_log(changes: DataFrame, target: str, existing: DataFrame, as_of,
                    parents: dict[str, DataFrame] | None = None, **kw) -> Result:
    table = TARGET_TABLES[target]
    images = conform_images(log_entries(changes, "insert", target), table)
    return ingest(images, existing, table, as_of, parents, **kw)


def insert_rows(changes: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Logged supplier inserts appended with new keys, or rejected."""
    res = ingest_from_log(changes, "supplier", suppliers, "9999-12-31")
    return ingest_report(res, "supplier_id")


def ingest_customers(changes: DataFrame, customers: DataFrame, as_of) -> Result:
    return ingest_from_log(changes, "customer", customers, as_of)


def ingest_employees(changes: DataFrame, staff: DataFrame, as_of) -> Result:
    return ingest_from_log(changes, "employee", staff, as_of)


def ingest_orders(changes: DataFrame, orders: DataFrame, staff: DataFrame,
                  customers: DataFrame, carriers: DataFrame, as_of) -> Result:
    parents = {"staff": staff, "shop_customers": customers, "carriers": carriers}
    return ingest_from_log(changes, "orders", orders, as_of, parents)


def ingest_promotions(changes: DataFrame, promotions: DataFrame, products: DataFrame,
                      as_of) -> Result:
    return ingest_from_log(changes, "promotion", promotions, as_of, {"products": products})


def assign_identity(changes: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """New consecutive keys for every logged insert, per target table, after
    the largest key of that table; whatever the inserted values."""
    targets = ("customer", "employee", "orders", "promotion", "supplier")
    inserts = log_entries(changes, "insert", targets).select("change_id", "target_table")
    starts = reduce(lambda a, b: a.unionByName(b), [
        store[TARGET_TABLES[t]].agg(F.coalesce(F.max(TABLES[TARGET_TABLES[t]].key[0]),
                                               F.lit(0).cast("long")).alias("start"))
        .select(F.lit(t).alias("target_table"), "start") for t in targets])
    return consecutive_ids(inserts, "change_id", starts, "new_id", ("target_table",)) \
        .select("change_id", "target_table", "new_id")


# Deliveries ------------------------------------------------------------------

def first_per_pair(valid: DataFrame, order_col: str = "receipt_id") -> DataFrame:
    """Flag ``_first``: the earliest valid row of its (supplier, product) pair.

    The earliest id per pair is a map-side combined aggregate; joining it
    back is an equi-join on the pair, which adaptive execution splits if
    one pair is hot.
    """
    firsts = (valid.groupBy("supplier_id", "product_id")
              .agg(F.min(order_col).alias("_first_id")))
    return (valid.join(firsts, ["supplier_id", "product_id"], "left")
            .withColumn("_first", F.col(order_col) == F.col("_first_id")).drop("_first_id"))


def judge_receipts(receipts: DataFrame, suppliers: DataFrame, products: DataFrame, as_of,
                   reasons: str = "receive", claimed: DataFrame | None = None) -> DataFrame:
    """Each distinct receipt with ``reason`` (NULL if accepted) and
    ``stored_date`` (clamped, NULL if rejected).

    Receipts are taken in receipt_id order into an empty inventory, so a
    pair is accepted once: for its earliest receipt that passes the other
    checks. ``reasons`` selects the rule set: "receive" (PRODUCT_NOT_FOUND,
    SUPPLIER_NOT_FOUND, NULL_QUANTITY, DUPLICATE_KEY) or "ingest"
    (NULL_VALUE, ORPHAN, DUPLICATE_KEY). ``claimed`` holds (supplier_id,
    product_id) pairs accepted earlier, which make a receipt a repeat.
    """
    rows = receipts.dropDuplicates(["receipt_id"])
    known_p = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    known_s = suppliers.select("supplier_id").distinct().withColumn("_s", F.lit(True))
    rows = rows.join(known_p, "product_id", "left").join(known_s, "supplier_id", "left")
    if reasons == "receive":
        pre = first_reason([
            ("PRODUCT_NOT_FOUND", F.col("_p").isNull()),
            ("SUPPLIER_NOT_FOUND", F.col("_s").isNull()),
            ("NULL_QUANTITY", F.col("quantity_received").isNull())])
    else:
        pre = first_reason([
            ("NULL_VALUE", F.col("supplier_id").isNull() | F.col("product_id").isNull()),
            ("ORPHAN", F.col("_p").isNull() | F.col("_s").isNull())])
    rows = rows.withColumn("reason", pre).drop("_p", "_s")
    valid = first_per_pair(rows.where(F.col("reason").isNull()))
    if claimed is not None:
        seen = claimed.select("supplier_id", "product_id").distinct() \
            .withColumn("_seen", F.lit(True))
        valid = (valid.join(seen, ["supplier_id", "product_id"], "left")
                 .withColumn("_first", F.col("_first") & F.col("_seen").isNull()).drop("_seen"))
    valid = valid.withColumn("reason", F.when(~F.col("_first"), F.lit("DUPLICATE_KEY"))) \
        .drop("_first")
    judged = valid.unionByName(rows.where(F.col("reason").isNotNull()))
    return judged.withColumn("stored_date", F.when(F.col("reason").isNull(),
                                                   clamp_date("received_date", as_of)))


def receive_inventory(receipts: DataFrame, suppliers: DataFrame, products: DataFrame,
                      as_of) -> DataFrame:
    return judge_receipts(receipts, suppliers, products, as_of).select(
        "receipt_id", F.col("reason").isNull().alias("accepted"), "stored_date", "reason")


def ingest_inventory(receipts: DataFrame, suppliers: DataFrame, products: DataFrame,
                     as_of) -> DataFrame:
    return judge_receipts(receipts, suppliers, products, as_of, "ingest").select(
        "receipt_id", "stored_date", "reason")


def accepted_inventory(judged: DataFrame) -> DataFrame:
    """The inventory table written from judged receipts."""
    return judged.where(F.col("reason").isNull()).select(
        "receipt_id", "quantity_received", F.col("stored_date").alias("received_date"),
        "supplier_id", "product_id")


def stock_after_receipts(products: DataFrame, judged: DataFrame) -> DataFrame:
    """Stored stock plus the accepted delivered quantities, per product."""
    received = (judged.where(F.col("reason").isNull()).groupBy("product_id")
                .agg(F.sum("quantity_received").alias("received")))
    zero = F.lit(0).cast("long")
    return (products.select("product_id", F.col("stock_quantity").alias("opening_stock"))
            .join(received, "product_id", "left")
            .select("product_id", "opening_stock",
                    F.coalesce("received", zero).alias("received"),
                    (F.col("opening_stock") + F.coalesce("received", zero)).alias("stock")))


# New catalogue products ------------------------------------------------------

def add_products(requests: DataFrame, products: DataFrame, categories: DataFrame,
                 last_issued: Column | None = None) -> Result:
    """New products with stock 0, keyed after the largest product_id and after
    ``last_issued``, the last key of an earlier batch.

    Each request row carries the product's fields and a ``source_id``; the
    first failing reason wins: CATEGORY_NOT_FOUND (NULL or unknown),
    NULL_VALUE, TOO_LONG.
    """
    spec = TABLES["products"]
    known = categories.select("category_id").distinct().withColumn("_c", F.lit(True))
    rows = requests.join(known, "category_id", "left")
    reason = first_reason([
        ("CATEGORY_NOT_FOUND", F.col("_c").isNull()),
        ("NULL_VALUE", null_fault(spec, ["product_name", "description", "price", "image_url"])),
        ("TOO_LONG", length_fault(spec, ["product_name", "description", "brand", "unit"]))])
    judged = rows.withColumn("reason", reason).drop("_c")
    issued = F.coalesce(last_issued, F.lit(0)).cast("long") if last_issued is not None else F.lit(0).cast("long")
    accepted = consecutive_ids(
        judged.where(F.col("reason").isNull()).drop("product_id")
        .withColumn("stock_quantity", F.lit(0).cast("long")),
        "source_id", F.greatest(last_key(products, "product_id"), issued), "product_id")
    table = products.unionByName(accepted.select(*spec.columns))
    last = table.agg(F.greatest(F.max("product_id"), issued).alias("last_id"))
    return Result(table, accepted, judged.where(F.col("reason").isNotNull()), last)


def add_products_report(result: Result) -> DataFrame:
    acc = result.accepted.select("source_id", F.col("product_id").alias("new_product_id"),
                                 "stock_quantity", F.lit(None).cast("string").alias("reason"))
    rej = result.rejected.select("source_id", F.lit(None).cast("long").alias("new_product_id"),
                                 F.lit(None).cast("long").alias("stock_quantity"), "reason")
    return acc.unionByName(rej)


# Loading a whole store -------------------------------------------------------

def load_table(df: DataFrame, spec: TableSpec, as_of, parents: dict[str, DataFrame]
               ) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) rows of one table of a bulk load.

    Exact repeats count once. Dates are clamped first; then the first failing
    of NULL_VALUE, TOO_LONG, DUPLICATE_KEY (a key held by two or more
    distinct rows rejects all of them), ORPHAN (against parents already
    loaded), NOT_ALLOWED, END_BEFORE_START.
    """
    rows = clamp_dates(df.distinct(), spec, as_of)
    nonnull_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key])
    repeated = (rows.where(nonnull_key).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*spec.key, F.lit(True).alias("_dup")))
    rows = rows.join(repeated, list(spec.key), "left")
    rows = with_orphan_fault(rows, spec, parents)
    reason = first_reason([
        ("NULL_VALUE", null_fault(spec, list(spec.required))),
        ("TOO_LONG", length_fault(spec)),
        ("DUPLICATE_KEY", F.col("_dup").isNotNull()),
        ("ORPHAN", F.col("_orphan")),
        ("NOT_ALLOWED", allowed_fault(spec)),
        ("END_BEFORE_START", date_order_fault(spec))])
    judged = rows.withColumn("reason", reason).drop("_dup", "_orphan")
    return (judged.where(F.col("reason").isNull()).select(*spec.columns),
            judged.where(F.col("reason").isNotNull()).select(*spec.columns, "reason"))


def bulk_load_counts(store: dict[str, DataFrame], as_of,
                     persist=None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load every table parents first; returns per-table counts and the
    loaded tables. ``persist(name, loaded, rejected)`` may write each table
    and return the loaded rows read back, which cuts the lineage that
    otherwise grows with every child table."""
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        ok, bad = load_table(store[name], TABLES[name], as_of, loaded)
        if persist is not None:
            ok, bad = persist(name, ok, bad)
        loaded[name] = ok
        flagged = (ok.select(F.lit(True).alias("_ok"))
                   .unionByName(bad.select(F.lit(False).alias("_ok"))))
        counts.append(flagged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(F.col("_ok"), 1)).alias("loaded_rows"),
            F.count(F.when(~F.col("_ok"), 1)).alias("rejected_rows")))
    return reduce(lambda a, b: a.unionByName(b), counts), loaded


# Reference SQL ---------------------------------------------------------------

ASSIGN_IDENTITY_SQL = """
WITH e AS (SELECT DISTINCT ON (change_id) change_id, target_table FROM row_changes
           WHERE op = 'insert'
             AND target_table IN ('customer', 'employee', 'orders', 'promotion', 'supplier')),
m AS (SELECT 'customer' AS t, MAX(customer_id) AS m FROM shop_customers
      UNION ALL SELECT 'employee', MAX(employee_id) FROM staff
      UNION ALL SELECT 'orders', MAX(order_id) FROM shop_orders
      UNION ALL SELECT 'promotion', MAX(promotion_id) FROM promotions
      UNION ALL SELECT 'supplier', MAX(supplier_id) FROM shop_suppliers)
SELECT e.change_id, e.target_table,
       CAST(COALESCE(m.m, 0) + row_number() OVER (PARTITION BY e.target_table
                                                  ORDER BY e.change_id) AS BIGINT) AS new_id
FROM e JOIN m ON m.t = e.target_table
"""

RECEIVE_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts),
j AS (
  SELECT r.*, CASE
    WHEN r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM products)
      THEN 'PRODUCT_NOT_FOUND'
    WHEN r.supplier_id IS NULL OR r.supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers)
      THEN 'SUPPLIER_NOT_FOUND'
    WHEN r.quantity_received IS NULL THEN 'NULL_QUANTITY' END AS pre
  FROM r),
k AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
    WHEN row_number() OVER (PARTITION BY supplier_id, product_id, pre IS NULL
                            ORDER BY receipt_id) > 1 THEN 'DUPLICATE_KEY' END AS reason
  FROM j)
SELECT receipt_id, reason IS NULL AS accepted,
  CASE WHEN reason IS NULL THEN
    CASE WHEN received_date > DATE '2025-03-27' THEN DATE '2025-03-27' ELSE received_date END
  END AS stored_date, reason
FROM k
"""

STOCK_AFTER_RECEIPTS_SQL = f"""
WITH acc AS ({RECEIVE_INVENTORY_SQL}),
q AS (SELECT r.product_id, SUM(r.quantity_received) AS q
      FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) r
      JOIN acc ON acc.receipt_id = r.receipt_id AND acc.accepted GROUP BY r.product_id)
SELECT p.product_id, p.stock_quantity AS opening_stock,
       CAST(COALESCE(q.q, 0) AS BIGINT) AS received,
       CAST(p.stock_quantity + COALESCE(q.q, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN q ON q.product_id = p.product_id
"""

SCAN_TABLE_SQL = """
SELECT product_id, product_name, description, brand, price, stock_quantity, unit, image_url,
       category_id FROM products
"""

INGEST_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts),
j AS (
  SELECT r.*, CASE
    WHEN r.supplier_id IS NULL OR r.product_id IS NULL THEN 'NULL_VALUE'
    WHEN r.product_id NOT IN (SELECT product_id FROM products)
      OR r.supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers) THEN 'ORPHAN' END AS pre
  FROM r),
k AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
    WHEN row_number() OVER (PARTITION BY supplier_id, product_id, pre IS NULL
                            ORDER BY receipt_id) > 1 THEN 'DUPLICATE_KEY' END AS reason
  FROM j)
SELECT receipt_id,
  CASE WHEN reason IS NULL THEN
    CASE WHEN received_date > DATE '2025-03-27' THEN DATE '2025-03-27' ELSE received_date END
  END AS stored_date, reason
FROM k
"""


def _sql_utf16(expr: str) -> str:
    t = f"rtrim({expr}, ' ')"
    return f"(length({t}) + length(regexp_replace({t}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))"


def _ingest_sql(target: str, out_cols: tuple[str, ...], as_of: str = "2025-03-27") -> str:
    """Reference SQL for inserting the logged rows of one target."""
    from .changes import AFTER_FIELDS
    name = TARGET_TABLES[target]
    spec = TABLES[name]
    key = spec.key[0]
    cols = [c for c in spec.columns if c in AFTER_FIELDS and c != key]
    day = f"DATE '{as_of}'"
    values = ", ".join(
        (f"CASE WHEN list_contains(set_columns, '{c}') THEN "
         f"CASE WHEN after.{c} > {day} THEN {day} ELSE after.{c} END END AS {c}")
        if c in spec.clamped_dates else
        f"CASE WHEN list_contains(set_columns, '{c}') THEN after.{c} END AS {c}" for c in cols)
    limits = spec.text_limits()
    nulls = " OR ".join(f"{c} IS NULL" for c in spec.required if c != key) or "false"
    longs = " OR ".join(f"COALESCE({_sql_utf16(c)} > {limits[c]}, false)"
                        for c in limits) or "false"
    orphans = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} "
                          f"WHERE {pc} IS NOT NULL))" for c, p, pc in spec.parents
                          if target in ("orders", "promotion")) or "false"
    genders = " OR ".join(f"({c} IS NOT NULL AND lower(rtrim({c}, ' ')) NOT IN ('male', 'female'))"
                          for c in spec.allowed) or "false"
    order = "COALESCE(end_date < start_date, false)" if name == "promotions" else "false"
    outs = "".join(f", {c}" for c in out_cols)
    return f"""
WITH e AS (SELECT DISTINCT ON (change_id) * FROM row_changes
           WHERE op = 'insert' AND target_table = '{target}'),
v AS (SELECT change_id, {values} FROM e),
j AS (SELECT *, CASE WHEN {nulls} THEN 'NULL_VALUE' WHEN {longs} THEN 'TOO_LONG'
                     WHEN {orphans} THEN 'ORPHAN' WHEN {genders} THEN 'NOT_ALLOWED'
                     WHEN {order} THEN 'END_BEFORE_START' END AS reason FROM v),
m AS (SELECT COALESCE(MAX({key}), 0) AS m FROM {name})
SELECT change_id,
  CAST(CASE WHEN reason IS NULL THEN m.m + row_number() OVER (PARTITION BY reason IS NULL
                                                              ORDER BY change_id) END
       AS BIGINT) AS {key}{outs}, reason
FROM j, m
"""


INSERT_ROWS_SQL = _ingest_sql("supplier", ())
INGEST_CUSTOMERS_SQL = _ingest_sql("customer", ("registration_date",))
INGEST_EMPLOYEES_SQL = _ingest_sql("employee", ("hire_date",))
INGEST_ORDERS_SQL = _ingest_sql("orders", ("order_date",))
INGEST_PROMOTIONS_SQL = _ingest_sql("promotion", ("start_date", "end_date"))

ADD_PRODUCTS_SQL = f"""
WITH j AS (
  SELECT product_id AS source_id, CASE
    WHEN category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories)
      THEN 'CATEGORY_NOT_FOUND'
    WHEN product_name IS NULL OR description IS NULL OR price IS NULL OR image_url IS NULL
      THEN 'NULL_VALUE'
    WHEN COALESCE({_sql_utf16('product_name')} > 250, false)
      OR COALESCE({_sql_utf16('description')} > 250, false)
      OR COALESCE({_sql_utf16('brand')} > 250, false)
      OR COALESCE({_sql_utf16('unit')} > 50, false) THEN 'TOO_LONG' END AS reason
  FROM products),
m AS (SELECT MAX(product_id) AS m FROM products)
SELECT source_id,
  CAST(CASE WHEN reason IS NULL THEN m.m + row_number() OVER (PARTITION BY reason IS NULL
                                                              ORDER BY source_id) END
       AS BIGINT) AS new_product_id,
  CAST(CASE WHEN reason IS NULL THEN 0 END AS BIGINT) AS stock_quantity, reason
FROM j, m
"""


def _bulk_load_sql(as_of: str = "2025-03-27") -> str:
    """Reference SQL for a bulk load: one chain of steps per table in load
    order, each checking references against the rows its parents loaded."""
    day = f"DATE '{as_of}'"
    ctes, counts = [], []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        cols = ", ".join(f"CASE WHEN {c} > {day} THEN {day} ELSE {c} END AS {c}"
                         if c in spec.clamped_dates else c for c in spec.columns)
        limits = spec.text_limits()
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.required)
        longs = " OR ".join(f"COALESCE({_sql_utf16(c)} > {n}, false)"
                            for c, n in limits.items()) or "false"
        keys_ok = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
        orphans = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM l_{p} "
                              f"WHERE {pc} IS NOT NULL))" for c, p, pc in spec.parents) or "false"
        genders = " OR ".join(f"({c} IS NOT NULL AND lower(rtrim({c}, ' ')) NOT IN "
                              f"('male', 'female'))" for c in spec.allowed) or "false"
        order = "COALESCE(end_date < start_date, false)" if name == "promotions" else "false"
        ctes.append(f"""c_{name} AS (SELECT {cols} FROM (SELECT DISTINCT * FROM {name})),
k_{name} AS (SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(spec.key)}) AS _n FROM c_{name}),
j_{name} AS (SELECT *, CASE WHEN {nulls} THEN 'NULL_VALUE' WHEN {longs} THEN 'TOO_LONG'
  WHEN ({keys_ok}) AND _n > 1 THEN 'DUPLICATE_KEY' WHEN {orphans} THEN 'ORPHAN'
  WHEN {genders} THEN 'NOT_ALLOWED' WHEN {order} THEN 'END_BEFORE_START' END AS reason
  FROM k_{name}),
l_{name} AS (SELECT * FROM j_{name} WHERE reason IS NULL)""")
        counts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS input_rows, "
                      f"COUNT(*) FILTER (WHERE reason IS NULL) AS loaded_rows, "
                      f"COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows "
                      f"FROM j_{name}")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(counts)


BULK_LOAD_STORE_SQL = _bulk_load_sql()
