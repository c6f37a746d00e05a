"""Constraint checks and the store audit.

The store's database declared keys, required columns, text lengths,
references, allowed genders and date rules. Parquet tables enforce none of
them, so each becomes a job that returns the offending rows. All checks are
driven by the ``TableSpec`` of each table, so adding a table or a rule needs
no new code.

Row-local rules (nulls, lengths, genders, dates) are one projection per
table. Key and reference rules are aggregates and joins on the key:
duplicate keys are counted with a map-side combined ``groupBy`` and parent
keys are reduced to distinct values before they are joined.
"""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import as_date, gender_allowed, utf16_length
from ..sources.schema import TABLES, TableSpec
from .common import spread_by

CHECKED_TABLES = ("shop_suppliers", "shop_customers", "staff", "carriers", "categories",
                  "products", "stock_receipts", "shop_orders", "order_lines", "promotions")


def row_key(spec: TableSpec, columns: tuple[str, ...] | None = None) -> Column:
    """The row's id as text; parts of a two-column id joined by '|', a NULL
    part written as 'null'."""
    cols = columns or spec.row_key
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in pairs]),
                    lambda x: x.isNotNull())


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


# Row-local rules -------------------------------------------------------------

def null_columns(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in spec.required]


def long_columns(spec: TableSpec) -> list[tuple[str, Column, int]]:
    return [(c, utf16_length(c), n) for c, n in spec.text_limits().items()]


def check_not_null(store: dict[str, DataFrame], tables=CHECKED_TABLES) -> DataFrame:
    """(table_name, row_key, column_name, rows, reason) for each NULL in a
    required or key column."""
    out = []
    for name in tables:
        spec = TABLES[name]
        pairs = null_columns(spec)
        out.append(store[name].where(_any([c for _, c in pairs]))
                   .select(F.lit(name).alias("table_name"), row_key(spec).alias("row_key"),
                           F.explode(_names_where(pairs)).alias("column_name")))
    return (_union(out).groupBy("table_name", "row_key", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("reason", F.lit("NULL_VALUE")))


def check_max_length(store: dict[str, DataFrame], tables=CHECKED_TABLES) -> DataFrame:
    """Text longer than its declared limit, counted in UTF-16 units."""
    out = []
    for name in tables:
        spec = TABLES[name]
        limits = long_columns(spec)
        if not limits:
            continue
        found = F.array(*[F.when(length > n, F.struct(F.lit(c).alias("column_name"),
                                                      length.alias("length"),
                                                      F.lit(n).alias("max_length")))
                          for c, length, n in limits])
        out.append(store[name]
                   .select(F.lit(name).alias("table_name"), row_key(spec).alias("row_key"),
                           F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
                   .select("table_name", "row_key", "f.*"))
    return (_union(out).dropDuplicates(["table_name", "row_key", "column_name"])
            .withColumn("reason", F.lit("TOO_LONG")))


def complete_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """The key of every row, keys with a NULL part left out."""
    return df.where(~_any([F.col(c).isNull() for c in spec.key])).select(*spec.key)


def key_counts(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows per key value, keys with a NULL part left out."""
    return (spread_by(complete_keys(spec, df), *spec.key)
            .groupBy(*spec.key).agg(F.count(F.lit(1)).alias("occurrences")))


def check_primary_key(store: dict[str, DataFrame], tables=CHECKED_TABLES) -> DataFrame:
    """Key values held by two or more rows. The keys of all tables are counted in
    one go; a table with a single key column has a NULL second part."""
    keys = _union([complete_keys(TABLES[name], store[name]).select(
        F.lit(name).alias("table_name"),
        *[F.col(c).alias(p) if c else F.lit(None).cast("long").alias(p)
          for p, c in zip_longest(("_key_1", "_key_2"), TABLES[name].key)]) for name in tables])
    parts = ("table_name", "_key_1", "_key_2")
    return (spread_by(keys, *parts).groupBy(*parts).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select("table_name", F.concat_ws("|", "_key_1", "_key_2").alias("row_key"), "occurrences",
                    F.lit("DUPLICATE_KEY").alias("reason")))


def _parent_keys(store: dict[str, DataFrame], parent: str, pcol: str) -> DataFrame:
    return spread_by(store[parent].select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull()),
                     "_pk").distinct()


def with_orphan_flags(spec: TableSpec, df: DataFrame, store: dict[str, DataFrame]
                      ) -> DataFrame:
    """Adds ``_orphan_<col>`` flags: a non-NULL reference without a parent."""
    for col, parent, pcol in spec.parents:
        keys = _parent_keys(store, parent, pcol).withColumn(f"_has_{col}", F.lit(True))
        df = (df.join(keys, df[col] == keys["_pk"], "left").drop("_pk")
              .withColumn(f"_orphan_{col}",
                          F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
              .drop(f"_has_{col}"))
    return df


def check_foreign_keys(store: dict[str, DataFrame], tables=CHECKED_TABLES) -> DataFrame:
    """References to parents that do not exist; NULL references pass."""
    out = []
    for name in tables:
        spec = TABLES[name]
        for col, parent, pcol in spec.parents:
            refs = store[name].where(F.col(col).isNotNull())
            out.append(refs.join(_parent_keys(store, parent, pcol),
                                 refs[col] == F.col("_pk"), "left_anti")
                       .select(F.lit(name).alias("table_name"),
                               row_key(spec).alias("row_key"),
                               F.lit(col).alias("column_name"),
                               F.col(col).alias("value")))
    return _union(out).distinct().withColumn("reason", F.lit("ORPHAN"))


def check_allowed_values(store: dict[str, DataFrame],
                         tables=("shop_customers", "staff")) -> DataFrame:
    """Genders other than Male or Female, ignoring case and trailing spaces."""
    out = []
    for name in tables:
        spec = TABLES[name]
        for col in spec.allowed:
            out.append(store[name].where(~gender_allowed(col))
                       .select(F.lit(name).alias("table_name"),
                               row_key(spec).alias("row_key"),
                               F.col(col).alias("value")))
    return _union(out).withColumn("reason", F.lit("NOT_ALLOWED"))


def check_not_future(store: dict[str, DataFrame], as_of,
                     tables=("staff", "stock_receipts", "shop_orders", "promotions")
                     ) -> DataFrame:
    """Hire, receipt, order and promotion-start dates after ``as_of``."""
    day = as_date(as_of)
    out = []
    for name in tables:
        spec = TABLES[name]
        for col in spec.future_checked:
            out.append(store[name].where(F.col(col) > day)
                       .select(F.lit(name).alias("table_name"),
                               row_key(spec).alias("row_key"),
                               F.lit(col).alias("column_name"), F.col(col).alias("value")))
    return _union(out).distinct().withColumn("reason", F.lit("FUTURE_DATE"))


def date_order_broken() -> Column:
    return F.col("end_date") < F.col("start_date")


def check_date_order(promotions: DataFrame) -> DataFrame:
    """Promotions ending before they start; NULLs and equal dates pass."""
    return (promotions.where(date_order_broken())
            .select("promotion_id", "start_date", "end_date",
                    F.lit("END_BEFORE_START").alias("reason")))


# The audit -------------------------------------------------------------------

REASONS = ("NULL_VALUE", "TOO_LONG", "DUPLICATE_KEY", "ORPHAN", "NOT_ALLOWED",
           "FUTURE_DATE", "END_BEFORE_START")


def fault_flags(spec: TableSpec, df: DataFrame, store: dict[str, DataFrame], as_of
                ) -> DataFrame:
    """``df`` with one boolean column per reason, each row judged on its own.

    A row breaks DUPLICATE_KEY when its complete key is held by two or more
    rows, exact repeats included.
    """
    day = as_date(as_of)
    flags = {
        "NULL_VALUE": _any([c for _, c in null_columns(spec)]),
        "TOO_LONG": _any([length > n for _, length, n in long_columns(spec)])
        if long_columns(spec) else F.lit(False),
        "NOT_ALLOWED": _any([~gender_allowed(c) for c in spec.allowed])
        if spec.allowed else F.lit(False),
        "FUTURE_DATE": _any([F.col(c) > day for c in spec.future_checked])
        if spec.future_checked else F.lit(False),
        "END_BEFORE_START": date_order_broken() if spec.name == "promotions"
        else F.lit(False),
    }
    counts = key_counts(spec, df).where(F.col("occurrences") > 1) \
        .select(*spec.key, F.lit(True).alias("_dup"))
    out = df.join(counts, list(spec.key), "left")
    out = with_orphan_flags(spec, out, store)
    orphan = _any([F.col(f"_orphan_{c}") for c, _, _ in spec.parents]) \
        if spec.parents else F.lit(False)
    out = out.select(*spec.columns,
                     *[F.coalesce(cond, F.lit(False)).alias(r) for r, cond in flags.items()],
                     F.col("_dup").isNotNull().alias("DUPLICATE_KEY"),
                     F.coalesce(orphan, F.lit(False)).alias("ORPHAN"))
    return out


def audit_store(store: dict[str, DataFrame], as_of, tables=CHECKED_TABLES) -> DataFrame:
    """(table_name, reason, offending_rows) over every check and table."""
    out = []
    for name in tables:
        flagged = fault_flags(TABLES[name], store[name], store, as_of)
        out.append(flagged.select(
            F.lit(name).alias("table_name"),
            F.explode(_names_where([(r, F.col(r)) for r in REASONS])).alias("reason")))
    return (_union(out).groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("offending_rows")))


def audit_details(store: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The fault rows of every check, by check name."""
    return {
        "check_not_null": check_not_null(store),
        "check_max_length": check_max_length(store),
        "check_primary_key": check_primary_key(store),
        "check_foreign_keys": check_foreign_keys(store),
        "check_allowed_values": check_allowed_values(store),
        "check_not_future": check_not_future(store, as_of),
        "check_date_order": check_date_order(store["promotions"]),
    }


# Reference SQL, written out from the same table rules ------------------------

def _sql_row_key(spec: TableSpec, cols=None) -> str:
    cols = cols or spec.row_key
    parts = [f"COALESCE(CAST({c} AS VARCHAR), 'null')" for c in cols]
    return parts[0] if len(parts) == 1 else " || '|' || ".join(parts)


def _sql_utf16(c: str) -> str:
    t = f"rtrim({c}, ' ')"
    return (f"(length({t}) + length(regexp_replace({t}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))")


def _not_null_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        for c in spec.required:
            parts.append(f"SELECT '{name}' AS table_name, {_sql_row_key(spec)} AS row_key, "
                         f"'{c}' AS column_name FROM {name} WHERE {c} IS NULL")
    return ("SELECT table_name, row_key, column_name, COUNT(*) AS rows, 'NULL_VALUE' AS reason "
            "FROM (" + "\nUNION ALL\n".join(parts) + ") GROUP BY 1, 2, 3")


def _max_length_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        for c, n in spec.text_limits().items():
            parts.append(f"SELECT '{name}' AS table_name, {_sql_row_key(spec)} AS row_key, "
                         f"'{c}' AS column_name, CAST({_sql_utf16(c)} AS INTEGER) AS length, "
                         f"{n} AS max_length FROM {name} WHERE {_sql_utf16(c)} > {n}")
    return ("SELECT DISTINCT *, 'TOO_LONG' AS reason FROM ("
            + "\nUNION ALL\n".join(parts) + ")")


def _primary_key_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        keys = ", ".join(spec.key)
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
        parts.append(f"SELECT '{name}' AS table_name, {_sql_row_key(spec, spec.key)} AS row_key, "
                     f"COUNT(*) AS occurrences FROM {name} WHERE {notnull} "
                     f"GROUP BY {keys} HAVING COUNT(*) > 1")
    return ("SELECT *, 'DUPLICATE_KEY' AS reason FROM ("
            + "\nUNION ALL\n".join(parts) + ")")


def _foreign_keys_sql() -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        for col, parent, pcol in spec.parents:
            parts.append(f"SELECT '{name}' AS table_name, {_sql_row_key(spec)} AS row_key, "
                         f"'{col}' AS column_name, {col} AS value FROM {name} "
                         f"WHERE {col} IS NOT NULL AND {col} NOT IN "
                         f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    return "SELECT DISTINCT *, 'ORPHAN' AS reason FROM (" + "\nUNION ALL\n".join(parts) + ")"


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_MAX_LENGTH_SQL = _max_length_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

CHECK_ALLOWED_VALUES_SQL = """
SELECT 'shop_customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, gender AS value,
       'NOT_ALLOWED' AS reason
FROM shop_customers WHERE gender IS NOT NULL AND lower(rtrim(gender, ' ')) NOT IN ('male', 'female')
UNION ALL
SELECT 'staff', CAST(employee_id AS VARCHAR), gender, 'NOT_ALLOWED'
FROM staff WHERE gender IS NOT NULL AND lower(rtrim(gender, ' ')) NOT IN ('male', 'female')
"""

CHECK_NOT_FUTURE_SQL = """
SELECT DISTINCT * FROM (
SELECT 'staff' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, 'hire_date' AS column_name,
       hire_date AS value, 'FUTURE_DATE' AS reason FROM staff WHERE hire_date > DATE '2025-03-27'
UNION ALL
SELECT 'stock_receipts', CAST(receipt_id AS VARCHAR), 'received_date', received_date, 'FUTURE_DATE'
FROM stock_receipts WHERE received_date > DATE '2025-03-27'
UNION ALL
SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'order_date', order_date, 'FUTURE_DATE'
FROM shop_orders WHERE order_date > DATE '2025-03-27'
UNION ALL
SELECT 'promotions', CAST(promotion_id AS VARCHAR), 'start_date', start_date, 'FUTURE_DATE'
FROM promotions WHERE start_date > DATE '2025-03-27')
"""

CHECK_DATE_ORDER_SQL = """
SELECT promotion_id, start_date, end_date, 'END_BEFORE_START' AS reason
FROM promotions WHERE end_date < start_date
"""


def _audit_sql(as_of: str = "2025-03-27") -> str:
    parts = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        limits = spec.text_limits()
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.required)
        longs = " OR ".join(f"COALESCE({_sql_utf16(c)} > {n}, false)"
                            for c, n in limits.items()) or "false"
        keys_ok = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
        orphans = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} "
                              f"WHERE {pc} IS NOT NULL))" for c, p, pc in spec.parents) or "false"
        genders = " OR ".join(f"({c} IS NOT NULL AND lower(rtrim({c}, ' ')) NOT IN "
                              f"('male', 'female'))" for c in spec.allowed) or "false"
        future = " OR ".join(f"COALESCE({c} > DATE '{as_of}', false)"
                             for c in spec.future_checked) or "false"
        order = "COALESCE(end_date < start_date, false)" if name == "promotions" else "false"
        flags = ", ".join(f"CASE WHEN {cond} THEN '{r}' END" for r, cond in (
            ("NULL_VALUE", nulls), ("TOO_LONG", longs),
            ("DUPLICATE_KEY", f"({keys_ok}) AND _n > 1"), ("ORPHAN", orphans),
            ("NOT_ALLOWED", genders), ("FUTURE_DATE", future), ("END_BEFORE_START", order)))
        parts.append(
            f"SELECT '{name}' AS table_name, "
            f"unnest(list_filter([{flags}], lambda x: x IS NOT NULL)) AS reason FROM (SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(spec.key)}) AS _n "
            f"FROM {name})")
    return ("SELECT table_name, reason, COUNT(*) AS offending_rows FROM (\n"
            + "\nUNION ALL\n".join(parts) + ") GROUP BY 1, 2")


AUDIT_STORE_SQL = _audit_sql()
