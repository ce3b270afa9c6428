"""Row-level data quality: declarative rule sets, the tagger and the split.

A rule is a code and a condition. The tagger evaluates every rule of an
entity in one projection and keeps the codes whose condition is true, in
rule order, as ``dq_errors``; a condition that is NULL does not fire. Valid
rows have an empty list. The split into valid rows and quarantine is two
filters over the same tagged frame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import is_blank
from tillroll.operators import cleansing
from tillroll.operators.lineage import run_stamp
from tillroll.specs import ORDER_STATUSES, PAYMENT_METHODS

# Accepted e-mail shape. Java's '$' also matches before one final line
# terminator, so a trailing newline is tolerated.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

Rule = tuple[str, Callable[[DataFrame], Column]]


def _blank(name: str) -> Callable[[DataFrame], Column]:
    def cond(df: DataFrame) -> Column:
        return is_blank(name, df.schema[name].dataType)
    return cond


def _null(name: str) -> Callable[[DataFrame], Column]:
    return lambda df: F.col(name).isNull()


def _negative(name: str) -> Callable[[DataFrame], Column]:
    return lambda df: F.col(name) < F.lit(0)


def _audit_rules() -> list[Rule]:
    return [(f"{c}_MISSING", _blank(c)) for c in (
        "created_timestamp", "updated_timestamp", "source_system", "is_deleted",
        "ingestion_timestamp", "source_table")]


def _invalid_email(df: DataFrame) -> Column:
    e = F.col("email")
    return e.isNotNull() & (e != F.lit("")) & ~e.rlike(EMAIL_PATTERN)


def _invalid_phone(df: DataFrame) -> Column:
    p = F.col("phone")
    return p.isNull() | (p == F.lit("")) | (F.length(p) < 10) | (F.length(p) > 15)


def customer_rules(lenient_phone: bool = False) -> list[Rule]:
    """Customer rules. ``lenient_phone`` swaps the phone length rule for a
    presence rule (``phone_MISSING``), as the profiling variant does."""
    phone_rule: Rule = ("phone_MISSING", _blank("phone")) if lenient_phone else ("INVALID_PHONE", _invalid_phone)
    return [
        ("CUSTOMER_ID_MISSING", _null("customer_id")),
        ("FNAME_MISSING", _blank("first_name")),
        ("LNAME_MISSING", _blank("last_name")),
        ("INVALID_EMAIL", _invalid_email),
        phone_rule,
        ("date_of_birth_MISSING", _blank("date_of_birth")),
        ("gender_MISSING", _blank("gender")),
        ("city_MISSING", _blank("city")),
        ("state_MISSING", _blank("state")),
        ("country_MISSING", _blank("country")),
        *_audit_rules(),
    ]


def product_rules() -> list[Rule]:
    return [
        ("PRODUCT_ID_MISSING", _null("product_id")),
        ("SUPPLIER_ID_MISSING", _null("supplier_id")),
        ("PRODUCT_NAME_MISSING", _blank("product_name")),
        ("CATEGORY_MISSING", _blank("category")),
        ("SUBCATEGORY_MISSING", _blank("subcategory")),
        ("BRAND_MISSING", _blank("brand")),
        ("UNIT_PRICE_MISSING", _null("unit_price")),
        ("UNIT_PRICE_<=0", lambda df: F.col("unit_price") <= F.lit(0)),
        ("COST_PRICE_MISSING", _null("cost_price")),
        ("UNIT_PRICE_LESS_THAN_COST_PRICE", lambda df: F.col("cost_price") > F.col("unit_price")),
        *_audit_rules(),
    ]


def order_rules() -> list[Rule]:
    return [
        ("ORDER_ID_MISSING", _null("order_id")),
        ("CUSTOMER_ID_MISSING", _null("customer_id")),
        ("STORE_ID_MISSING", _null("store_id")),
        ("ORDER_DATE_MISSING", _null("order_date")),
        ("ORDER_STATUS_MISSING", _blank("order_status")),
        ("INVALID_ORDER_STATUS", lambda df: ~F.col("order_status").isin(*ORDER_STATUSES)),
        ("PAYMENT_METHOD_MISSING", _blank("payment_method")),
        ("INVALID_PAYMENT_METHOD", lambda df: ~F.col("payment_method").isin(*PAYMENT_METHODS)),
        ("ORDER_TOTAL_MISSING", _null("order_total")),
        ("ORDER_TOTAL < 0", _negative("order_total")),
        *_audit_rules(),
    ]


def order_item_rules() -> list[Rule]:
    return [
        ("ORDER_ITEM_ID_MISSING", _null("order_item_id")),
        ("ORDER_ID_MISSING", _null("order_id")),
        ("PRODUCT_ID_MISSING", _null("product_id")),
        ("QUANTITY < 0", _negative("quantity")),
        ("UNIT_PRICE < 0", _negative("unit_price")),
        ("DISCOUNT_AMOUNT < 0", _negative("discount_amount")),
        ("LINE_TOTAL < 0", _negative("line_total")),
        *_audit_rules(),
    ]


def employee_rules() -> list[Rule]:
    """Contact data, job title, salary and manager may be missing; a salary can't be negative."""
    return [
        ("EMPLOYEE_ID_MISSING", _null("employee_id")),
        ("STORE_ID_MISSING", _null("store_id")),
        ("FNAME_MISSING", _blank("first_name")),
        ("LNAME_MISSING", _blank("last_name")),
        ("HIRE_DATE_MISSING", _null("hire_date")),
        ("SALARY < 0", _negative("salary")),
        *[(f"{name}_MISSING", _null(name)) for name in ("created_timestamp", "updated_timestamp", "is_deleted")],
    ]


@dataclass(frozen=True)
class EntitySpec:
    """Everything the generic cleansing job needs to know about one entity."""

    entity: str
    raw_table: str
    source_table: str
    key: str
    cleaner: Callable[[DataFrame], DataFrame]
    rules: Callable[[], list[Rule]]


CUSTOMERS = EntitySpec("customers", "customers", "master_data.customers", "customer_id",
                       cleansing.clean_customers, customer_rules)
CUSTOMERS_LENIENT = EntitySpec("customers", "customers", "master_data.customers", "customer_id",
                               cleansing.clean_customers, lambda: customer_rules(lenient_phone=True))
PRODUCTS = EntitySpec("products", "products", "master_data.products", "product_id",
                      cleansing.clean_products, product_rules)
ORDERS = EntitySpec("orders", "sales_orders", "sales.orders", "order_id",
                    cleansing.clean_orders, order_rules)
ORDER_ITEMS = EntitySpec("order_items", "order_items", "sales.order_items", "order_item_id",
                         cleansing.clean_order_items, order_item_rules)
EMPLOYEES = EntitySpec("employees", "employees", "hr.employees", "employee_id",
                       cleansing.clean_employees, employee_rules)

# The entities that the sales fact is built from.
ENTITIES: tuple[EntitySpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def tag_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Append ``dq_errors``: the codes of all rules that fire, in rule order."""
    flags = [F.when(cond(df), F.lit(code)) for code, cond in rules]
    return df.withColumn("dq_errors", F.array_compact(F.array(*flags)))


def split_valid(tagged: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Rows that broke no rule, without ``dq_errors``, stamped as processed."""
    return (tagged.filter(F.size("dq_errors") == 0).drop("dq_errors")
            .withColumn("_silver_processed_timestamp", run_stamp(run_time)))


def split_rejected(tagged: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Rows that broke at least one rule, with their codes, stamped as rejected."""
    return (tagged.filter(F.size("dq_errors") > 0)
            .withColumn("_rejected_timestamp", run_stamp(run_time)))


def clean_and_tag(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    return tag_errors(spec.cleaner(bronze), spec.rules())


def error_summary(rejected: DataFrame, entity: str | None = None) -> DataFrame:
    """Rejected rows per rule code; a row counts once for each of its codes.

    The explode happens map-side and the count is partially aggregated before
    the shuffle, so the shuffle holds one row per (task, code) at most.
    """
    exploded = rejected.select(F.explode("dq_errors").alias("dq_error"))
    out = exploded.groupBy("dq_error").agg(F.count(F.lit(1)).alias("row_count"))
    if entity is not None:
        out = out.select(F.lit(entity).alias("entity"), "dq_error", "row_count")
    return out


def top_errors(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent codes per entity, ties by code (binary order).

    Runs over the per-code summary, which holds at most one row per rule."""
    w = Window.partitionBy("entity").orderBy(F.col("row_count").desc(), F.col("dq_error").asc())
    return (summary.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("entity", F.col("position").cast(T.IntegerType()).alias("position"), "dq_error", "row_count"))
