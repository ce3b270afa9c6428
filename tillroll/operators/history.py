"""Histories of changing rows, from an extract and the feed of changes made after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = ("customer_id", "store_id", "order_date", "order_status", "payment_method", "order_total", "is_deleted")


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each order with the period in which it held.

    The order's row in the extract comes first, then one version for each insert
    or update, in order of change_id however late it landed. A copy of a change
    counts once. A version ends with the order's next change; a delete ends it
    without starting another.

    One shuffle by order serves both the copies and the periods."""
    stored = orders.select("order_id", *ORDER_COLUMNS, F.lit(None).cast("long").alias("change_id"),
                           F.lit("EXTRACT").alias("operation"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    changed = changes.select("order_id", *ORDER_COLUMNS, "change_id", "operation", F.col("changed_at").alias("valid_from"))
    rows = stored.unionByName(changed).repartition("order_id").dropDuplicates(["order_id", "change_id"])
    by_order = Window.partitionBy("order_id").orderBy(F.col("change_id").asc_nulls_first())
    rows = rows.withColumns({
        "version": F.count_if(F.col("operation") != "DELETE").over(
            by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
        "valid_to": F.lead("valid_from").over(by_order),
        "is_current": F.lead("change_id").over(by_order).isNull()})
    return rows.filter(F.col("operation") != "DELETE").select(
        "order_id", "version", *ORDER_COLUMNS, "valid_from", "valid_to", "is_current")


def current_rows(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table as it stands after all ``changes``: per key, the change with the
    highest change_id decides; a delete removes the row."""
    columns = stored.columns
    rows = stored.withColumns({"change_id": F.lit(None).cast("long"), "operation": F.lit("EXTRACT")}).unionByName(
        changes.select(*columns, "change_id", "operation"))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*columns, "operation"), F.coalesce("change_id", F.lit(-1))).alias("row"))
    return latest.filter(F.col("row.operation") != "DELETE").select("row.*").select(columns)


def fulfilment_times(changes: DataFrame) -> DataFrame:
    """Per store and status: how long new orders take to reach it and stay in it, in whole seconds.

    Changes in a row with the same status are one phase. It ends with the next
    change to another status or a delete, and is open without one. Only orders
    whose first change is an insert count, as the others began before the feed."""
    rows = changes.select("order_id", "change_id", "operation", "changed_at", "store_id",
                          F.upper(F.trim("order_status")).alias("order_status"))
    rows = rows.repartition("order_id").dropDuplicates(["order_id", "change_id"])
    by_order = Window.partitionBy("order_id").orderBy("change_id")
    deleted, before = F.col("operation") == "DELETE", F.lag("operation").over(by_order)
    goes_on = (before != "DELETE") & F.lag("order_status").over(by_order).eqNullSafe(F.col("order_status"))
    rows = rows.withColumns({"first_operation": F.first("operation").over(by_order), "placed_at": F.first("changed_at").over(by_order),
                             "turns": deleted | ~F.coalesce(goes_on, F.lit(False))})
    turns = rows.filter(F.col("turns") & (F.col("first_operation") == "INSERT"))
    turns = turns.withColumn("ended_at", F.lead("changed_at").over(by_order)).filter(~deleted)

    def seconds(start: str, end: str) -> Column:
        return F.floor((F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / 1_000_000)

    times = turns.select("store_id", "order_status", seconds("placed_at", "changed_at").alias("lead"),
                         seconds("changed_at", "ended_at").alias("stay"))
    return times.groupBy("store_id", "order_status").agg(
        F.count(F.lit(1)).alias("phases"), F.count_if(F.col("stay").isNull()).alias("open_phases"),
        *[F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY {time}) AS BIGINT)").alias(name)
          for name, share, time in (("median_lead_seconds", 0.5, "lead"), ("p90_lead_seconds", 0.9, "lead"),
                                    ("median_stay_seconds", 0.5, "stay"))])
