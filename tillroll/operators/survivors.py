"""One surviving record for customer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.graphs import duplicate_customer_groups

MERGED_COLUMNS = ("first_name", "last_name", "email", "phone", "date_of_birth", "gender", "city", "state", "country")


def merge_map(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``surviving_id`` of every customer: the smallest id of
    its group of duplicates, or its own."""
    groups = duplicate_customer_groups(customers).select("customer_id", "group_id")
    return customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("surviving_id"))


def _latest_filled(column: str, data_type: T.DataType) -> Column:
    """The column's value in the row updated last among those where it isn't
    blank; rows without update time are oldest, ties go to the smallest id."""
    filled = F.col(column).isNotNull()
    if isinstance(data_type, T.StringType):
        filled &= F.trim(column) != ""
    age = F.struct("updated_timestamp", -F.col("customer_id"))
    return F.max_by(F.col(column), F.when(filled, age)).alias(column)


def merge_customers(customers: DataFrame, orders: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per surviving customer: the number of merged records, each column
    from the latest record that fills it, and the orders of all of them.

    ``survivors`` is what ``merge_map`` returns. Orders are counted per
    customer before the join, so an account with very many of them is one row."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    rows = customers.join(survivors, "customer_id").join(counts, "customer_id", "left")
    return rows.groupBy(F.col("surviving_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("merged_records"),
        *[_latest_filled(name, customers.schema[name].dataType) for name in MERGED_COLUMNS],
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"))
