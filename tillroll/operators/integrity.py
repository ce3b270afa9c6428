"""Key checks, the orphan cascade and the declared-constraint audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.context import Batch
from tillroll.operators.lineage import run_stamp, stamp_batch
from tillroll.specs import DOMAINS, PRIMARY_KEYS, RANGES, REFERENCES, UNIQUE_KEYS

CUSTOMER_NOT_FOUND = "CUSTOMER NOT FOUND"
VALID_ORDER_NOT_FOUND = "VALID_ORDER_NOT_FOUND"
PRODUCT_NOT_FOUND = "PRODUCT_NOT_FOUND"


class DataCheckError(ValueError):
    """A reconciliation or integrity check failed; nothing was written."""


def key_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: row, non-NULL and distinct key counts, and the error.

    ``DUPLICATE_KEY`` when a key repeats, else ``NULL_KEY`` when a key is
    missing. Never deduplicates."""
    k = F.col(key)
    counted = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(k).alias("non_null_count"),
        F.count_distinct(k).alias("distinct_count"),
    )
    error = (F.when(F.col("non_null_count") != F.col("distinct_count"), F.lit("DUPLICATE_KEY"))
             .when(F.col("non_null_count") != F.col("row_count"), F.lit("NULL_KEY")))
    return counted.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        "row_count", "non_null_count", "distinct_count",
        error.cast(T.StringType()).alias("error"),
    ).withColumn("passed", F.col("error").isNull())


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key audit of every raw table."""
    return union_all([key_check(tables[t], k, t) for t, k in PRIMARY_KEYS.items() if t in tables])


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, per reference.

    Parents are reduced to their distinct keys before the anti-join, so a
    repeated parent key cannot multiply child rows."""
    rows = []
    for ref in REFERENCES:
        child = tables[ref.child_table].select(F.col(ref.child_column).alias("_k")).filter(F.col("_k").isNotNull())
        parent = tables[ref.parent_table].select(F.col(ref.parent_column).alias("_k")).distinct()
        orphans = child.join(parent, "_k", "left_anti")
        rows.append(orphans.agg(F.count(F.lit(1)).alias("violating_rows")).select(
            F.lit(ref.child_table).alias("child_table"), F.lit(ref.child_column).alias("child_column"),
            F.lit(ref.parent_table).alias("parent_table"), "violating_rows"))
    return union_all(rows).withColumn("passed", F.col("violating_rows") == 0)


def audit_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Value combinations held by more than one row, per unique constraint.

    Values are compared exactly and NULL groups with NULL. Grouping is
    partially aggregated before the shuffle."""
    rows = []
    for table, cols in UNIQUE_KEYS:
        grouped = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
        rows.append(grouped.filter(F.col("row_count") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"), "row_count"))
    return union_all(rows)


def audit_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values outside each declared value list (exact comparison; NULL passes)."""
    rows = []
    for table, column, allowed in DOMAINS:
        c = F.col(column)
        rows.append(tables[table].agg(
            F.count_if(c.isNotNull() & ~c.isin(*allowed)).alias("violating_rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violating_rows"))
    return union_all(rows).withColumn("passed", F.col("violating_rows") == 0)


def audit_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values breaking each declared numeric bound (NULL passes).

    Bounds of one table are counted in a single aggregate over it."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, bound in RANGES:
        by_table.setdefault(table, []).append((column, bound))
    rows = []
    for table, checks in by_table.items():
        fails = [F.count_if(~(F.col(column) > 0 if bound == "> 0" else F.col(column) >= 0)).alias(column)
                 for column, bound in checks]
        rows.append(tables[table].agg(*fails).select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(bound).alias("bound"),
                     F.col(column).alias("violating_rows")) for column, bound in checks]))))
    return union_all(rows).withColumn("passed", F.col("violating_rows") == 0)


def _relationship_reject(df: DataFrame, reason: str, batch: Batch, run_time: dt.datetime | None) -> DataFrame:
    return stamp_batch(
        df.withColumns({"_relationship_error": F.lit(reason), "_rejected_timestamp": run_stamp(run_time)}),
        batch)


def orders_without_customer(orders: DataFrame, customers: DataFrame, batch: Batch,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """Valid orders whose customer is not a valid customer."""
    ids = customers.select("customer_id")
    return _relationship_reject(orders.join(ids, "customer_id", "left_anti").select(*orders.columns),
                                CUSTOMER_NOT_FOUND, batch, run_time)


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id"), "customer_id", "left_semi").select(*orders.columns)


def items_without_order(items: DataFrame, surviving_orders: DataFrame, batch: Batch,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Valid lines whose order did not survive (rejected, orphaned or absent)."""
    ids = surviving_orders.select("order_id")
    return _relationship_reject(items.join(ids, "order_id", "left_anti").select(*items.columns),
                                VALID_ORDER_NOT_FOUND, batch, run_time)


def items_with_order(items: DataFrame, surviving_orders: DataFrame) -> DataFrame:
    return items.join(surviving_orders.select("order_id"), "order_id", "left_semi").select(*items.columns)


def items_without_product(items_with_order_df: DataFrame, products: DataFrame, batch: Batch,
                          run_time: dt.datetime | None = None) -> DataFrame:
    """Lines with a surviving order whose product is not a valid product."""
    ids = products.select("product_id")
    kept = items_with_order_df.join(ids, "product_id", "left_anti")
    return _relationship_reject(kept.select(*items_with_order_df.columns), PRODUCT_NOT_FOUND, batch, run_time)
