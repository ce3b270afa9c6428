"""Builders of small raw tables for tests, with every column the schema has."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.specs import RAW_SCHEMAS

TS = dt.datetime(2024, 1, 2, 3, 4, 5)

_DEFAULTS = {
    "customers": dict(first_name="Ann", last_name="Lee", email="ann@example.com", phone="9876543210",
                      date_of_birth=dt.date(1990, 1, 1), gender="F", city="Oslo", state="Viken", country="Norland",
                      created_timestamp=TS, updated_timestamp=TS, source_system="SQLSERVER", is_deleted=False),
    "products": dict(supplier_id=1, product_name="Bag", category="Home", subcategory="Bags", brand="Acme",
                     unit_price=Decimal("10.00"), cost_price=Decimal("5.00"), is_active=True,
                     created_timestamp=TS, updated_timestamp=TS, source_system="SQLSERVER", is_deleted=False),
    "sales_orders": dict(customer_id=1, store_id=1, order_date=TS, order_status="DELIVERED", payment_method="CASH",
                         order_total=Decimal("0.00"), created_timestamp=TS, updated_timestamp=TS,
                         source_system="SQLSERVER", is_deleted=False),
    "order_items": dict(order_id=1, product_id=1, quantity=1, unit_price=Decimal("10.00"),
                        discount_amount=Decimal("0.00"), line_total=Decimal("10.00"), created_timestamp=TS,
                        updated_timestamp=TS, source_system="SQLSERVER", is_deleted=False),
    "employees": dict(store_id=1, first_name="A", last_name="B", email=None, phone=None, job_title="Clerk",
                      hire_date=dt.date(2020, 1, 1), salary=Decimal("100.00"), manager_id=None,
                      created_timestamp=TS, updated_timestamp=TS, source_system="SQLSERVER", is_deleted=False),
    "inventory_transactions": dict(store_id=1, product_id=1, transaction_type="SALE", quantity=1,
                                   transaction_timestamp=TS, reference_id=None, created_timestamp=TS,
                                   updated_timestamp=TS, source_system="SQLSERVER", is_deleted=False),
}


def table(spark, name: str, rows: list[dict]):
    """A raw table from partial rows: missing columns take ordinary values."""
    schema = RAW_SCHEMAS[name]
    key = schema.fields[0].name
    full = []
    for i, r in enumerate(rows, start=1):
        row = {key: i, **_DEFAULTS.get(name, {}), **r}
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
