"""Declared schemas and rules of the store's tables.

Every table is read with its declared ``StructType``; nothing is inferred.
A ``TableSpec`` also carries the rules that the store's database declared
for the table: key, required columns, text length limits, references to
parent tables, dates that are clamped on write and columns with a fixed set
of allowed values. The generic operators (checks, ingest, updates) are driven
by these specs instead of being written out once per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (ArrayType, DateType, LongType, StringType,
                               StructField, StructType, TimestampType)

L, S, D, TS = LongType(), StringType(), DateType(), TimestampType()

# Longest text each column may hold, in UTF-16 code units without trailing
# spaces. Any other text column holds 250, and image_url has no limit.
NARROW_TEXT_LIMITS = {
    "first_name": 20, "last_name": 20, "gender": 6, "phone_number": 11,
    "email": 50, "city": 50, "shipping_city": 50, "job_title": 50,
    "department": 50, "unit": 50,
}
DEFAULT_TEXT_LIMIT = 250
UNLIMITED_TEXT = {"image_url"}

# Genders the store accepts, compared ignoring case and trailing spaces.
ALLOWED_GENDERS = ("Male", "Female")

# Order statuses that are still open, compared trimmed and ignoring case.
OPEN_STATUSES = ("pending", "processing", "shipped")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    row_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: tuple[tuple[str, str, str], ...] = ()
    clamped_dates: tuple[str, ...] = ()
    future_checked: tuple[str, ...] = ()
    allowed: dict = field(default_factory=dict)
    generated_key: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def text_limits(self) -> dict[str, int]:
        limits = {}
        for f in self.schema.fields:
            if isinstance(f.dataType, StringType) and f.name not in UNLIMITED_TEXT:
                limits[f.name] = NARROW_TEXT_LIMITS.get(f.name, DEFAULT_TEXT_LIMIT)
        return limits


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "categories",
    _struct(("category_id", L), ("category_name", S), ("description", S)),
    key=("category_id",), row_key=("category_id",),
    required=("category_id", "category_name")))
_add(TableSpec(
    "carriers",
    _struct(("provider_id", L), ("provider_name", S), ("phone_number", S), ("email", S)),
    key=("provider_id",), row_key=("provider_id",),
    required=("provider_id", "provider_name", "phone_number")))
_add(TableSpec(
    "staff",
    _struct(("employee_id", L), ("first_name", S), ("last_name", S), ("gender", S),
            ("phone_number", S), ("email", S), ("address", S), ("city", S),
            ("hire_date", D), ("job_title", S), ("department", S), ("salary", L)),
    key=("employee_id",), row_key=("employee_id",),
    required=("employee_id", "first_name", "last_name", "phone_number", "address", "city",
              "job_title", "department", "salary"),
    clamped_dates=("hire_date",), future_checked=("hire_date",),
    allowed={"gender": ALLOWED_GENDERS}))
_add(TableSpec(
    "shop_suppliers",
    _struct(("supplier_id", L), ("supplier_name", S), ("phone_number", S), ("email", S),
            ("address", S), ("city", S)),
    key=("supplier_id",), row_key=("supplier_id",),
    required=("supplier_id", "supplier_name", "phone_number", "address", "city")))
_add(TableSpec(
    "shop_customers",
    _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("gender", S),
            ("phone_number", S), ("email", S), ("address", S), ("city", S),
            ("registration_date", D)),
    key=("customer_id",), row_key=("customer_id",),
    required=("customer_id", "first_name", "last_name", "phone_number", "address", "city"),
    clamped_dates=("registration_date",),
    allowed={"gender": ALLOWED_GENDERS}))
_add(TableSpec(
    "products",
    _struct(("product_id", L), ("product_name", S), ("description", S), ("brand", S),
            ("price", L), ("stock_quantity", L), ("unit", S), ("image_url", S),
            ("category_id", L)),
    key=("product_id",), row_key=("product_id",),
    required=("product_id", "product_name", "description", "price", "stock_quantity",
              "image_url"),
    parents=(("category_id", "categories", "category_id"),)))
_add(TableSpec(
    "promotions",
    _struct(("promotion_id", L), ("discount_percentage", L), ("discount_amount", L),
            ("start_date", D), ("end_date", D), ("description", S), ("product_id", L)),
    key=("promotion_id",), row_key=("promotion_id",),
    required=("promotion_id", "discount_percentage", "discount_amount"),
    parents=(("product_id", "products", "product_id"),),
    clamped_dates=("start_date", "end_date"), future_checked=("start_date",)))
_add(TableSpec(
    "shop_orders",
    _struct(("order_id", L), ("order_date", D), ("shipping_address", S), ("shipping_city", S),
            ("status", S), ("payment_method", S), ("promised_date", D), ("shipping_fees", L),
            ("tracking_code", S), ("employee_id", L), ("customer_id", L), ("provider_id", L)),
    key=("order_id",), row_key=("order_id",),
    required=("order_id", "shipping_address", "shipping_city", "payment_method",
              "shipping_fees", "tracking_code"),
    parents=(("employee_id", "staff", "employee_id"),
             ("customer_id", "shop_customers", "customer_id"),
             ("provider_id", "carriers", "provider_id")),
    clamped_dates=("order_date",), future_checked=("order_date",)))
_add(TableSpec(
    "stock_receipts",
    _struct(("receipt_id", L), ("quantity_received", L), ("received_date", D),
            ("supplier_id", L), ("product_id", L)),
    key=("supplier_id", "product_id"), row_key=("receipt_id",),
    required=("receipt_id", "supplier_id", "product_id"),
    parents=(("supplier_id", "shop_suppliers", "supplier_id"),
             ("product_id", "products", "product_id")),
    clamped_dates=("received_date",), future_checked=("received_date",),
    generated_key=False))
_add(TableSpec(
    "order_lines",
    _struct(("product_id", L), ("order_id", L), ("quantity", L), ("price", L)),
    key=("product_id", "order_id"), row_key=("product_id", "order_id"),
    required=("product_id", "order_id"),
    parents=(("product_id", "products", "product_id"),
             ("order_id", "shop_orders", "order_id")),
    generated_key=False))

# Tables in the order parents come before children.
LOAD_ORDER = ("categories", "carriers", "staff", "shop_suppliers", "shop_customers",
              "products", "promotions", "shop_orders", "stock_receipts", "order_lines")

# Feeds that are not store tables but requests or logs against them.
AFTER_IMAGE = _struct(
    ("first_name", S), ("last_name", S), ("gender", S), ("phone_number", S), ("email", S),
    ("address", S), ("city", S), ("registration_date", D), ("hire_date", D),
    ("job_title", S), ("department", S), ("salary", L), ("supplier_name", S),
    ("order_date", D), ("shipping_address", S), ("shipping_city", S), ("status", S),
    ("payment_method", S), ("promised_date", D), ("shipping_fees", L), ("tracking_code", S),
    ("employee_id", L), ("customer_id", L), ("provider_id", L),
    ("discount_percentage", L), ("discount_amount", L), ("start_date", D), ("end_date", D),
    ("description", S), ("product_id", L), ("product_name", S), ("brand", S), ("price", L),
    ("quantity_received", L), ("received_date", D), ("supplier_id", L), ("quantity", L))

FEEDS: dict[str, StructType] = {
    "sale_requests": _struct(("request_id", L), ("requested_at", TS), ("received_at", TS),
                             ("product_id", L), ("order_id", L), ("quantity", L)),
    "delivery_scans": _struct(("scan_id", L), ("order_id", L), ("scanned_at", TS), ("event", S)),
    "row_changes": StructType([
        StructField("change_id", L), StructField("changed_at", TS),
        StructField("target_table", S), StructField("op", S),
        StructField("key_1", L), StructField("key_2", L),
        StructField("set_columns", ArrayType(S)), StructField("after", AFTER_IMAGE)]),
}

# The change log names its targets with the store's entity names.
TARGET_TABLES = {
    "customer": "shop_customers", "employee": "staff", "orders": "shop_orders",
    "promotion": "promotions", "inventory": "stock_receipts", "product": "products",
    "supplier": "shop_suppliers", "order_items": "order_lines",
}


def schema_of(name: str) -> StructType:
    if name in TABLES:
        return TABLES[name].schema
    return FEEDS[name]
