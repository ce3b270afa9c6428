"""Declared shape of the ten operational source tables.

Holds the schema each table is read with, the raw-layer manifest, primary
keys, references, unique constraints, value lists and numeric bounds that the
source database declares, plus the declared column types used when conforming
incoming rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_DATE = T.DateType()
_INT = T.IntegerType()


def _money(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT_FIELDS = (
    ("created_timestamp", _TS),
    ("updated_timestamp", _TS),
    ("source_system", _STR),
    ("is_deleted", _BOOL),
)

# Schemas of the raw tables as delivered (ids widened to bigint, timestamps
# without zone, money as decimal).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _LONG), ("first_name", _STR), ("last_name", _STR), ("email", _STR),
        ("phone", _STR), ("date_of_birth", _DATE), ("gender", _STR), ("city", _STR),
        ("state", _STR), ("country", _STR), *AUDIT_FIELDS),
    "suppliers": _schema(
        ("supplier_id", _LONG), ("supplier_name", _STR), ("contact_name", _STR), ("email", _STR),
        ("phone", _STR), ("country", _STR), *AUDIT_FIELDS),
    "products": _schema(
        ("product_id", _LONG), ("supplier_id", _LONG), ("product_name", _STR), ("category", _STR),
        ("subcategory", _STR), ("brand", _STR), ("unit_price", _money(10)), ("cost_price", _money(10)),
        ("is_active", _BOOL), *AUDIT_FIELDS),
    "stores": _schema(
        ("store_id", _LONG), ("store_name", _STR), ("city", _STR), ("state", _STR), ("country", _STR),
        ("store_type", _STR), ("opened_date", _DATE), *AUDIT_FIELDS),
    "employees": _schema(
        ("employee_id", _LONG), ("store_id", _LONG), ("first_name", _STR), ("last_name", _STR),
        ("email", _STR), ("phone", _STR), ("job_title", _STR), ("hire_date", _DATE),
        ("salary", _money(12)), ("manager_id", _LONG), *AUDIT_FIELDS),
    "sales_orders": _schema(
        ("order_id", _LONG), ("customer_id", _LONG), ("store_id", _LONG), ("order_date", _TS),
        ("order_status", _STR), ("payment_method", _STR), ("order_total", _money(12)), *AUDIT_FIELDS),
    "order_items": _schema(
        ("order_item_id", _LONG), ("order_id", _LONG), ("product_id", _LONG), ("quantity", _INT),
        ("unit_price", _money(10)), ("discount_amount", _money(10)), ("line_total", _money(12)),
        *AUDIT_FIELDS),
    "inventory": _schema(
        ("inventory_id", _LONG), ("store_id", _LONG), ("product_id", _LONG), ("quantity_on_hand", _INT),
        ("reorder_level", _INT), ("last_updated", _TS), *AUDIT_FIELDS),
    "inventory_transactions": _schema(
        ("transaction_id", _LONG), ("store_id", _LONG), ("product_id", _LONG),
        ("transaction_type", _STR), ("quantity", _INT), ("transaction_timestamp", _TS),
        ("reference_id", _LONG), *AUDIT_FIELDS),
    "etl_run_history": _schema(
        ("run_id", _LONG), ("pipeline_name", _STR), ("source_system", _STR), ("source_table", _STR),
        ("target_table", _STR), ("load_type", _STR), ("batch_id", _STR), ("rows_read", _LONG),
        ("rows_written", _LONG), ("rows_rejected", _LONG), ("start_timestamp", _TS),
        ("end_timestamp", _TS), ("status", _STR), ("error_message", _STR), ("created_timestamp", _TS)),
}

SOURCE_TABLES = tuple(RAW_SCHEMAS)

_CHANGE_FIELDS = [T.StructField("change_id", _LONG), T.StructField("operation", _STR), T.StructField("changed_at", _TS)]

# Feeds of changes made after the extract: a change's number, kind and time, then the changed row.
CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "order_changes": T.StructType(_CHANGE_FIELDS + RAW_SCHEMAS["sales_orders"].fields),
    "order_item_changes": T.StructType(_CHANGE_FIELDS + RAW_SCHEMAS["order_items"].fields),
}

# Raw-layer manifest: target name -> qualified name of the source table.
# The file holding each source is named after the last part of the qualified
# name, except sales.orders which is delivered as sales_orders.
MANIFEST: dict[str, str] = {
    "orders": "sales.orders",
    "order_items": "sales.order_items",
    "customers": "master_data.customers",
    "products": "master_data.products",
    "stores": "master_data.stores",
    "suppliers": "master_data.suppliers",
    "inventory": "inventory.inventory",
    "inventory_transactions": "inventory.inventory_transactions",
    "employees": "hr.employees",
}

# Target name -> name of the delivered source table.
MANIFEST_SOURCE_FILE: dict[str, str] = {
    target: ("sales_orders" if target == "orders" else target) for target in MANIFEST
}

# Declared single-column primary keys.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "suppliers": "supplier_id",
    "products": "product_id",
    "stores": "store_id",
    "sales_orders": "order_id",
    "order_items": "order_item_id",
    "inventory": "inventory_id",
    "inventory_transactions": "transaction_id",
    "employees": "employee_id",
    "etl_run_history": "run_id",
}


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Declared foreign keys, child column -> parent key.
REFERENCES: tuple[Reference, ...] = (
    Reference("products", "supplier_id", "suppliers", "supplier_id"),
    Reference("sales_orders", "customer_id", "customers", "customer_id"),
    Reference("sales_orders", "store_id", "stores", "store_id"),
    Reference("order_items", "order_id", "sales_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("inventory", "store_id", "stores", "store_id"),
    Reference("inventory", "product_id", "products", "product_id"),
    Reference("inventory_transactions", "store_id", "stores", "store_id"),
    Reference("inventory_transactions", "product_id", "products", "product_id"),
    Reference("employees", "store_id", "stores", "store_id"),
    Reference("employees", "manager_id", "employees", "employee_id"),
)

# Declared unique constraints: table -> columns.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("customers", ("email",)),
    ("products", ("product_name", "brand")),
    ("stores", ("store_name",)),
    ("suppliers", ("email",)),
)

# Accepted order status and payment method values (case-sensitive).
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
PAYMENT_METHODS = ("CASH", "CREDIT_CARD", "DEBIT_CARD", "UPI", "NET_BANKING")
TRANSACTION_TYPES = ("SALE", "PURCHASE", "RETURN", "ADJUSTMENT")
GENDERS = ("M", "F", "O")

# Declared value lists: (table, column, allowed values).
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("customers", "gender", GENDERS),
    ("sales_orders", "order_status", ORDER_STATUSES),
    ("sales_orders", "payment_method", PAYMENT_METHODS),
    ("inventory_transactions", "transaction_type", TRANSACTION_TYPES),
)

# Declared numeric bounds: (table, column, bound), bound is '> 0' or '>= 0'.
RANGES: tuple[tuple[str, str, str], ...] = (
    ("order_items", "quantity", "> 0"),
    ("products", "unit_price", ">= 0"),
    ("products", "cost_price", ">= 0"),
    ("sales_orders", "order_total", ">= 0"),
    ("order_items", "unit_price", ">= 0"),
    ("order_items", "discount_amount", ">= 0"),
    ("order_items", "line_total", ">= 0"),
    ("inventory", "quantity_on_hand", ">= 0"),
    ("inventory", "reorder_level", ">= 0"),
    ("employees", "salary", ">= 0"),
)


@dataclass(frozen=True)
class DeclaredColumn:
    """A column as the source DDL declares it."""

    name: str
    type: T.DataType
    not_null: bool = False
    max_length: int | None = None


def _d(name: str, dtype: T.DataType, not_null: bool = False, max_length: int | None = None) -> DeclaredColumn:
    return DeclaredColumn(name, dtype, not_null, max_length)


_AUDIT_DECL = (
    _d("created_timestamp", _TS, True),
    _d("updated_timestamp", _TS, True),
    _d("source_system", _STR, True, 50),
    _d("is_deleted", _BOOL, True),
)

# Declared column types, NOT NULL flags and string lengths of the source DDL.
DECLARED: dict[str, tuple[DeclaredColumn, ...]] = {
    "customers": (
        _d("customer_id", _INT, True), _d("first_name", _STR, True, 100), _d("last_name", _STR, True, 100),
        _d("email", _STR, True, 255), _d("phone", _STR, False, 25), _d("date_of_birth", _DATE),
        _d("gender", _STR, False, 1), _d("city", _STR, False, 100), _d("state", _STR, False, 100),
        _d("country", _STR, False, 100), *_AUDIT_DECL),
    "suppliers": (
        _d("supplier_id", _INT, True), _d("supplier_name", _STR, True, 255), _d("contact_name", _STR, False, 255),
        _d("email", _STR, False, 255), _d("phone", _STR, False, 25), _d("country", _STR, False, 100),
        *_AUDIT_DECL),
    "products": (
        _d("product_id", _INT, True), _d("supplier_id", _INT, True), _d("product_name", _STR, True, 255),
        _d("category", _STR, False, 100), _d("subcategory", _STR, False, 100), _d("brand", _STR, False, 100),
        _d("unit_price", _money(10), True), _d("cost_price", _money(10), True), _d("is_active", _BOOL, True),
        *_AUDIT_DECL),
    "stores": (
        _d("store_id", _INT, True), _d("store_name", _STR, True, 255), _d("city", _STR, False, 100),
        _d("state", _STR, False, 100), _d("country", _STR, False, 100), _d("store_type", _STR, False, 50),
        _d("opened_date", _DATE), *_AUDIT_DECL),
    "sales_orders": (
        _d("order_id", _INT, True), _d("customer_id", _INT, True), _d("store_id", _INT, True),
        _d("order_date", _TS, True), _d("order_status", _STR, True, 30), _d("payment_method", _STR, True, 30),
        _d("order_total", _money(12), True), *_AUDIT_DECL),
    "order_items": (
        _d("order_item_id", _INT, True), _d("order_id", _INT, True), _d("product_id", _INT, True),
        _d("quantity", _INT, True), _d("unit_price", _money(10), True), _d("discount_amount", _money(10), True),
        _d("line_total", _money(12), True), *_AUDIT_DECL),
    "inventory": (
        _d("inventory_id", _INT, True), _d("store_id", _INT, True), _d("product_id", _INT, True),
        _d("quantity_on_hand", _INT, True), _d("reorder_level", _INT, True), _d("last_updated", _TS, True),
        *_AUDIT_DECL),
    "inventory_transactions": (
        _d("transaction_id", _INT, True), _d("store_id", _INT, True), _d("product_id", _INT, True),
        _d("transaction_type", _STR, True, 20), _d("quantity", _INT, True), _d("transaction_timestamp", _TS, True),
        _d("reference_id", _INT), *_AUDIT_DECL),
    "employees": (
        _d("employee_id", _INT, True), _d("store_id", _INT, True), _d("first_name", _STR, True, 100),
        _d("last_name", _STR, True, 100), _d("email", _STR, False, 255), _d("phone", _STR, False, 25),
        _d("job_title", _STR, False, 100), _d("hire_date", _DATE, True), _d("salary", _money(12)),
        _d("manager_id", _INT), *_AUDIT_DECL),
    "etl_run_history": (
        _d("run_id", _LONG, True), _d("pipeline_name", _STR, True, 100), _d("source_system", _STR, True, 50),
        _d("source_table", _STR, True, 200), _d("target_table", _STR, True, 200), _d("load_type", _STR, True, 20),
        _d("batch_id", _STR, True, 100), _d("rows_read", _LONG), _d("rows_written", _LONG),
        _d("rows_rejected", _LONG), _d("start_timestamp", _TS, True), _d("end_timestamp", _TS),
        _d("status", _STR, True, 20), _d("error_message", _STR), _d("created_timestamp", _TS, True)),
}

# Declared column defaults that a loader may omit.
PRODUCT_DEFAULTS_OMITTABLE = ("is_active", "created_timestamp", "updated_timestamp", "source_system", "is_deleted")
DEFAULT_SOURCE_SYSTEM = "SQLSERVER"
