"""The order-line sales fact and the daily delivered-sales summary.

The fact is built from one pass: valid orders are left-joined to valid
customers, valid lines to the surviving orders, and those to valid products.
Each line then carries its outcome (kept, no surviving order, no valid
product), so the fact and both line quarantines come from the same joined
frame. With unique keys (checked beforehand) the left joins keep exactly the
rows the inner joins of the fact would.

No join is hinted. Spark broadcasts a side only when its size is known to be
small: at planning time from file statistics, and at run time from the
measured size of the side's shuffle output (adaptive execution), falling
back to a sort-merge join otherwise. In a sort-merge join adaptive execution
splits the partitions of hot keys (a walk-in customer account holding a
large share of orders, a carrier bag on a tenth of all lines) into several
tasks, each joined with a copy of the matching dimension rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.context import Batch
from tillroll.operators.integrity import PRODUCT_NOT_FOUND, VALID_ORDER_NOT_FOUND
from tillroll.operators.lineage import run_stamp, stamp_batch

FACT_COLUMNS = (
    "order_item_id", "order_id", "order_date", "customer_id", "customer_name", "customer_state",
    "customer_country", "product_id", "product_name", "category", "brand", "quantity", "unit_price",
    "discount_amount", "line_total", "order_status", "gross_line_amount", "net_line_amount",
    "order_year", "order_month", "order_date_key", "_silver_processed_timestamp", "batch_id", "batch_date",
)

SUMMARY_KEYS = ("sales_date", "category", "customer_state", "customer_country")

DELIVERED = "DELIVERED"


def gross_line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, rounded half up to the cent."""
    return F.round(quantity * unit_price, 2)


def net_line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit price less the discount (NULL as 0), rounded half up."""
    return F.round(quantity * unit_price - F.coalesce(discount, F.lit(0)), 2)


def surviving_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders with the attributes of their valid customer and a flag
    telling whether that customer exists."""
    cust = customers.select(
        "customer_id",
        F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("customer_name"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
        F.lit(True).alias("_has_customer"),
    )
    return orders.join(cust, "customer_id", "left")


def classify_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines with their order, customer and product attributes and
    ``_outcome``: NULL when kept, else the quarantine reason."""
    ords = (surviving_orders(orders, customers)
            .filter(F.col("_has_customer"))
            .select(F.col("order_id"), F.col("order_date").alias("_order_date"),
                    F.col("customer_id").alias("_customer_id"), "customer_name", "customer_state",
                    "customer_country", F.col("order_status").alias("_order_status"),
                    F.lit(True).alias("_has_order")))
    prods = products.select(
        "product_id", F.col("product_name").alias("_product_name"), F.col("category").alias("_category"),
        F.col("brand").alias("_brand"), F.lit(True).alias("_has_product"))
    lines = items.join(ords, "order_id", "left")
    lines = lines.join(prods, "product_id", "left")
    outcome = (F.when(F.col("_has_order").isNull(), F.lit(VALID_ORDER_NOT_FOUND))
               .when(F.col("_has_product").isNull(), F.lit(PRODUCT_NOT_FOUND)))
    return lines.withColumn("_outcome", outcome)


def line_rejects(classified: DataFrame, item_columns: list[str], reason: str, batch: Batch,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Lines quarantined for one reason, with the valid line's columns."""
    return stamp_batch(
        classified.filter(F.col("_outcome") == F.lit(reason)).select(*item_columns).withColumns({
            "_relationship_error": F.lit(reason), "_rejected_timestamp": run_stamp(run_time)}),
        batch)


def fact_from_classified(classified: DataFrame, batch: Batch, run_time: dt.datetime | None = None) -> DataFrame:
    """The sales fact: kept lines with line amounts, date keys and batch label."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_amount")
    kept = classified.filter(F.col("_outcome").isNull())
    fact = kept.select(
        "order_item_id", "order_id", F.col("_order_date").alias("order_date"),
        F.col("_customer_id").alias("customer_id"), "customer_name", "customer_state", "customer_country",
        "product_id", F.col("_product_name").alias("product_name"), F.col("_category").alias("category"),
        F.col("_brand").alias("brand"), "quantity", "unit_price", "discount_amount", "line_total",
        F.col("_order_status").alias("order_status"),
        gross_line_amount(q, p).alias("gross_line_amount"),
        net_line_amount(q, p, d).alias("net_line_amount"),
        F.year("_order_date").alias("order_year"),
        F.month("_order_date").alias("order_month"),
        F.date_format("_order_date", "yyyyMMdd").cast("int").alias("order_date_key"),
        run_stamp(run_time).alias("_silver_processed_timestamp"),
    )
    return stamp_batch(fact, batch).select(*FACT_COLUMNS)


def sales_enriched(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                   batch: Batch, run_time: dt.datetime | None = None) -> DataFrame:
    """Order-line sales fact from the four valid inputs (keys assumed checked)."""
    return fact_from_classified(classify_lines(items, orders, customers, products),
                                batch, run_time)


def delivered_sales(fact: DataFrame) -> DataFrame:
    """Delivered fact rows with ``sales_date``, the calendar day of the order
    time as stored (timestamps carry no zone, so no shift)."""
    return (fact.filter(F.col("order_status") == F.lit(DELIVERED))
            .withColumn("sales_date", F.to_date("order_date")))


def daily_sales_summary(delivered: DataFrame, batch: Batch, run_time: dt.datetime | None = None) -> DataFrame:
    """Delivered sales per day, category, customer state and country.

    Exact distinct counts are planned by Spark as one expanded aggregate:
    (group, value) pairs are de-duplicated map-side before the shuffle, so a
    hot customer or product collapses early instead of landing whole on one
    reducer."""
    agg = delivered.groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_line_amount").alias("gross_sales"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("net_line_amount").alias("net_sales"),
    )
    out = agg.withColumns({
        "average_item_value": F.round(F.col("net_sales") / F.col("total_order_items"), 2),
        "_gold_processed_timestamp": run_stamp(run_time),
    })
    return stamp_batch(out, batch)
