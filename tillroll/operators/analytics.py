"""Sales, stock and staff reports over the fact and the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.times import wall_clock


def customer_lifetime_value(delivered: DataFrame) -> DataFrame:
    """Delivered orders, spend and first and last order time per customer."""
    return delivered.groupBy("customer_id").agg(
        F.first("customer_name", ignorenulls=True).alias("customer_name"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_line_amount").alias("net_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def rejected_sales_impact(classified: DataFrame) -> DataFrame:
    """Lines and line value that never reach the fact, by reason.

    ``classified`` holds every line, those that break a rule included, with its
    ``dq_errors`` and its ``_outcome``; a line has one reason, its rules first."""
    reason = F.when(F.size("dq_errors") > 0, F.lit("LINE_RULES")).otherwise(F.col("_outcome"))
    return (classified.filter(F.col("order_item_id").isNotNull() & reason.isNotNull()).groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast(T.DecimalType(22, 2)).alias("line_total")))


def basket_pairs(delivered: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` delivered orders.

    A pair can only reach the threshold if each of its products is in at least
    ``min_orders`` orders, so rarer products are dropped before the lines of an
    order are paired (product_a < product_b). Orders spread evenly over tasks,
    however many of them hold the same product."""
    lines = delivered.select("order_id", "product_id").distinct()
    frequent = (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
                .filter(F.col("_orders") >= F.lit(min_orders)).select("product_id"))
    lines = lines.join(frequent, "product_id", "left_semi")
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
            .filter(F.col("orders_together") >= F.lit(min_orders)))


def top_products_by_month(delivered: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest delivered net sales in each month.

    Ranks run over the per-(month, product) aggregate, whose size is bounded
    by months x products, not by the number of lines."""
    per = delivered.groupBy("order_year", "order_month", "product_id").agg(
        F.sum("net_line_amount").alias("net_sales"))
    w = Window.partitionBy("order_year", "order_month").orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("product_id").asc())
    return (per.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("order_year", "order_month", F.col("position").cast("int").alias("position"),
                    "product_id", "net_sales"))


def supplier_sales(delivered: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delivered sales per supplier.

    Lines are first reduced to one row per product, so the supplier lookup
    joins an aggregate bounded by the catalogue size, not the fact."""
    per_product = delivered.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("delivered_lines"), F.sum("quantity").alias("units_sold"),
        F.sum("net_line_amount").alias("net_sales"))
    prod = products.select("product_id", "supplier_id")
    supp = suppliers.select("supplier_id", "supplier_name").dropDuplicates(["supplier_id"])
    joined = per_product.join(prod, "product_id", "left")
    joined = joined.join(supp, "supplier_id", "left")
    return joined.groupBy("supplier_id").agg(
        F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
        F.sum("delivered_lines").alias("delivered_lines"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_sales").cast(T.DecimalType(33, 2)).alias("net_sales"))


def store_daily_sales(delivered: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered sales per store and day; the store comes from the valid order."""
    stores = orders.select("order_id", "store_id")
    lines = delivered.select("order_id", "order_date", "net_line_amount").join(stores, "order_id", "left")
    return lines.groupBy("store_id", F.to_date("order_date").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_items"),
        F.sum("net_line_amount").alias("net_sales"))


def stale_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their live lines."""
    live = items.filter(F.col("is_deleted") == F.lit(False))
    sums = live.groupBy("order_id").agg(F.sum("line_total").alias("line_sum"))
    joined = orders.select("order_id", "order_total").join(sums, "order_id", "inner")
    diff = F.col("order_total") - F.col("line_sum")
    return (joined.filter(F.col("order_total").isNull() | F.col("line_sum").isNull() | (diff != F.lit(0)))
            .select("order_id", "order_total", F.col("line_sum").cast(T.DecimalType(22, 2)).alias("line_sum"),
                    diff.cast(T.DecimalType(23, 2)).alias("difference")))


def refresh_order_totals(orders: DataFrame, items: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Orders with their total recomputed from live lines and stamped.

    Orders without a live line keep their total and update time; lines whose
    order is missing change nothing (left join from the orders)."""
    live = items.filter(F.col("is_deleted") == F.lit(False))
    sums = live.groupBy("order_id").agg(F.sum("line_total").alias("_line_sum"), F.lit(True).alias("_has"))
    joined = orders.join(sums, "order_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    out = joined.withColumns({
        "order_total": F.when(has, F.col("_line_sum").cast(T.DecimalType(12, 2))).otherwise(F.col("order_total")),
        "updated_timestamp": F.when(has, wall_clock(run_time)).otherwise(
            F.col("updated_timestamp")),
    })
    return out.select(*orders.columns)


def store_headcount_payroll(employees: DataFrame) -> DataFrame:
    """Active headcount and salary total per store."""
    active = employees.filter(F.col("is_deleted") == F.lit(False))
    return active.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").cast(T.DecimalType(22, 2)).alias("total_salary"))


def reorder_alerts(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Live stock rows at or below their reorder level, with names."""
    low = inventory.filter((F.col("is_deleted") == F.lit(False)) & F.col("quantity_on_hand").isNotNull()
                           & F.col("reorder_level").isNotNull()
                           & (F.col("quantity_on_hand") <= F.col("reorder_level")))
    st = stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    pr = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    out = low.join(st, "store_id", "left")
    out = out.join(pr, "product_id", "left")
    return out.select("inventory_id", "store_id", "product_id", "store_name", "product_name",
                      "quantity_on_hand", "reorder_level",
                      (F.col("reorder_level") - F.col("quantity_on_hand")).alias("shortfall"))


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per ``transaction_id``; re-sent copies are identical rows.

    ``dropDuplicates`` on the id keeps the first row of each id, and is
    partially applied map-side before the shuffle."""
    return transactions.dropDuplicates(["transaction_id"])


def standard_transaction_type(c: str = "transaction_type"):
    return F.upper(F.trim(F.col(c)))


def inventory_movement_summary(transactions: DataFrame) -> DataFrame:
    """Movements and units per store, product and movement type, counting a
    re-sent movement once."""
    moves = dedup_transactions(transactions).withColumn("transaction_type", standard_transaction_type())
    return moves.groupBy("store_id", "product_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantity").cast("long").alias("total_quantity"))


def approx_daily_unique_customers(delivered: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Estimated distinct buying customers per day from HLL sketches.

    Each task keeps one fixed-size sketch per day (2^k registers), so memory
    does not grow with the number of customers and no (day, customer) pairs
    are shuffled. Small counts stay in the sketch's exact list mode; with
    k = 13 the relative standard error of large counts is about 1.2 %."""
    return delivered.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"))


def approx_order_value_quantiles(delivered: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per store.

    Order values are one row per order; ``percentile_approx`` keeps a
    bounded-size summary per store (relative rank error 1/accuracy)."""
    values = delivered.groupBy("order_id").agg(F.sum("net_line_amount").alias("order_value"))
    with_store = values.join(orders.select("order_id", "store_id"), "order_id", "left")
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return with_store.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _average(amount: Column, count: Column) -> Column:
    """``amount`` (two decimals) per ``count``, rounded half up in whole cents."""
    cents = (F.abs(amount) * 100).cast(T.DecimalType(38, 0))
    rounded = F.call_function("div", cents * 2 + count, count * 2).cast(T.DecimalType(38, 2)) / 100
    return (F.signum(amount).cast("int") * rounded).cast(T.DecimalType(38, 2))


def monthly_sales_report(summary: DataFrame) -> DataFrame:
    """Sales per month and category and per month over all categories, beside
    those of the month and of the year before.

    ``summary`` is the daily summary. A month without sales has no row and
    leaves the comparison with it NULL, whatever came before it."""
    month = F.trunc("sales_date", "month")
    sales = summary.select(month.alias("sales_month"), "category", "total_order_items", "units_sold", "net_sales")
    sums = [F.sum("total_order_items").alias("total_order_items"), F.sum("units_sold").alias("units_sold"),
            F.sum("net_sales").cast(T.DecimalType(38, 2)).alias("net_sales")]
    months = sales.groupingSets([["sales_month", "category"], ["sales_month"]], "sales_month", "category").agg(
        (F.grouping("category") == 1).alias("is_total"), *sums)
    same = Window.partitionBy("is_total", "category").orderBy(F.year("sales_month") * 12 + F.month("sales_month"))
    return months.select(
        "sales_month", "category", "is_total", "total_order_items", "units_sold", "net_sales",
        _average(F.col("net_sales"), F.nullif("total_order_items", F.lit(0))).alias("average_item_value"),
        F.max("net_sales").over(same.rangeBetween(-1, -1)).alias("previous_month_net_sales"),
        F.max("net_sales").over(same.rangeBetween(-12, -12)).alias("previous_year_net_sales"))


def cohort_retention(delivered: DataFrame) -> DataFrame:
    """How many customers of each month's new ones buy again in the months after it.

    Sales are reduced to one row per customer and month first, so an account with
    very many orders weighs no more than any other."""
    month = F.trunc("order_date", "month")
    active = delivered.groupBy("customer_id", month.alias("month")).agg(F.sum("net_line_amount").alias("net_sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = active.withColumn("cohort_month", first)
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    counts = active.groupBy("cohort_month", number).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("net_sales").cast(T.DecimalType(38, 2)).alias("net_sales"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month_number"))  # all buy in month 0
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "net_sales")


def sales_by_month(delivered: DataFrame) -> DataFrame:
    """Orders and net sales per month of the order."""
    return delivered.groupBy(F.trunc("order_date", "month").alias("sales_month")).agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("net_line_amount").cast(T.DecimalType(33, 2)).alias("net_sales"))
