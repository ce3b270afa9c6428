"""Derived and conformed tables: surrogate keys, defaults, schema
conformance, contact labels, and repeatable stand-in draws (stock grid,
baskets, parent keys, statuses, pricing) that follow the operational data's rules.

Draws hash (seed, salt, row key) so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.context import shared_folder
from tillroll.functions.draws import uniform_int, unit_interval, weighted_choice
from tillroll.functions.times import wall_clock
from tillroll.operators.integrity import DataCheckError, union_all
from tillroll.specs import (DECLARED, DEFAULT_SOURCE_SYSTEM, ORDER_STATUSES, PRIMARY_KEYS, RAW_SCHEMAS,
                            TRANSACTION_TYPES, DeclaredColumn)

# Order status weights of the operational data (percent), in the order of ORDER_STATUSES.
STATUS_WEIGHTS = (3, 5, 8, 81, 3)
# Movement type weights (percent), in the order of TRANSACTION_TYPES.
MOVEMENT_WEIGHTS = (55, 25, 10, 10)
# Discount rates (percent) and their weights.
DISCOUNT_RATES = (0, 5, 10, 15)
DISCOUNT_WEIGHTS = (65, 20, 10, 5)

DEFAULT_SEED = 42


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str | Column], key_name: str = "new_key",
                          start: int = 1, nulls_last: bool = True) -> DataFrame:
    """Consecutive keys start, start+1, ... in the order of ``order_by``.

    Rows are range-partitioned on the order columns and sorted within each
    partition; per-partition row counts (one small row per partition) give
    each partition its offset, and a row's key is its offset plus its
    position. No window runs over the whole data in one task. The order must
    be total (end it with a unique column) for the result to be independent
    of how the input is split. Order items are column names (ascending) or
    sort expressions such as ``F.col("x").desc()``."""
    spark = df.sparkSession
    shared_folder(spark)
    sort_cols = [c if isinstance(c, Column) else
                 (F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()) for c in order_by]
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    keyed = ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    key = F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(start)
    return keyed.withColumn(key_name, key.cast("long")).drop("_pid", "_mono", "_offset", "_first")


def apply_defaults(df: DataFrame, run_time: dt.datetime, table: str = "products") -> DataFrame:
    """Supply declared defaults for columns the loader omitted.

    Present columns keep their values, explicit NULLs included. Timestamps
    default to ``run_time``, ``source_system`` to the source database name,
    ``is_deleted`` to false and ``is_active`` to true."""
    defaults = {
        "is_active": F.lit(True),
        "created_timestamp": wall_clock(run_time),
        "updated_timestamp": wall_clock(run_time),
        "last_updated": wall_clock(run_time),
        "source_system": F.lit(DEFAULT_SOURCE_SYSTEM),
        "is_deleted": F.lit(False),
        "discount_amount": F.lit(0).cast(T.DecimalType(10, 2)),
    }
    out = []
    for field in RAW_SCHEMAS[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            out.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            raise DataCheckError(f"{table}.{field.name} is missing and has no default")
    return df.select(*out)


def conform_report(df: DataFrame, table: str) -> DataFrame:
    """Per declared column: NOT NULL, length and type/precision violations.

    A value violates its type when it is not NULL but does not survive a
    ``try_cast`` to the declared type (too many digits, out of int range).
    All counts of one table come from one aggregate, written as SQL
    expressions so the whole projection is built in one call."""
    declared = DECLARED[table]
    exprs = ["count(1) AS _rows"]
    for i, col in enumerate(declared):
        name = f"`{col.name}`"
        exprs.append(f"count_if({name} IS NULL) AS _null{i}" if col.not_null else f"0L AS _null{i}")
        exprs.append(f"count_if(length({name}) > {col.max_length}) AS _len{i}" if col.max_length is not None
                     else f"0L AS _len{i}")
        exprs.append(f"count_if({name} IS NOT NULL AND try_cast({name} AS {col.type.simpleString()}) IS NULL)"
                     f" AS _cast{i}")
    wide = df.selectExpr(*exprs)
    structs = ", ".join(
        f"named_struct('column_name', '{col.name}', 'declared_type', '{col.type.simpleString()}', "
        f"'not_null', {str(col.not_null).lower()}, "
        f"'max_length', CAST({col.max_length if col.max_length is not None else 'NULL'} AS INT), "
        f"'null_violations', CAST(_null{i} AS BIGINT), 'length_violations', CAST(_len{i} AS BIGINT), "
        f"'type_violations', CAST(_cast{i} AS BIGINT))" for i, col in enumerate(declared))
    out = wide.selectExpr(f"'{table}' AS table_name", "_rows AS row_count", f"inline(array({structs}))")
    return out.withColumn("passed", (F.col("null_violations") + F.col("length_violations")
                                     + F.col("type_violations")) == 0)


def _fits(column: DeclaredColumn) -> Column:
    """True for values that the declared type and length can hold; NULL can be held."""
    value = F.col(column.name)
    fits = value.isNull() | value.try_cast(column.type).isNotNull()
    return fits if column.max_length is None else fits & (value.isNull() | (F.length(value) <= column.max_length))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a table to its declared types; values that don't fit become NULL."""
    return df.select(*[F.when(_fits(c), F.col(c.name).try_cast(c.type)).alias(c.name) for c in DECLARED[table]])


def unfit_values(df: DataFrame, table: str) -> DataFrame:
    """The values that ``conform`` makes NULL, as text, with the key of their row."""
    key = PRIMARY_KEYS[table]
    unfit = F.array_compact(F.array(*[
        F.when(~_fits(c), F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).cast("string").alias("value")))
        for c in DECLARED[table]]))
    df = df.filter(~reduce(and_, [_fits(c) for c in DECLARED[table]]))  # few rows have any, so arrays are built for few
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("key"), F.inline(unfit))


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([conform_report(df, name) for name, df in tables.items()])


def contact_labels(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Customer e-mail addresses from names and supplier e-mail domains.

    A NULL name part gives a NULL label."""
    cust = F.concat(F.col("first_name"), F.lit("."), F.col("last_name"), F.lit("."),
                    F.col("customer_id").cast("string"))
    cust = F.concat(F.regexp_replace(F.lower(cust), r"[ ']", ""), F.lit("@example.com"))
    supp = F.replace(F.regexp_replace(F.lower(F.col("supplier_name")), " ", ""), F.lit("&"), F.lit("and"))
    return customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"),
                            cust.alias("label")).unionByName(
        suppliers.select(F.lit("supplier").alias("entity"), F.col("supplier_id").alias("id"),
                         supp.alias("label")))


def weighted_status(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """An order status per order, drawn with the operational data's status mix."""
    return orders.select("order_id", weighted_choice(seed, "order_status", ORDER_STATUSES, STATUS_WEIGHTS,
                                                     "order_id").alias("drawn_status"))


#: Parts that the catalogue is dealt into for the stock grid; every store goes to each.
GRID_PARTS = 64


def stock_grid(stores: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One stock row per live store and live, active product.

    Products are dealt into parts by a hash and each store is repeated once per
    part, so every pair meets exactly once in a join on the part. Reorder level
    is 5-25 and stock 0 to 8 x that level, drawn from the (store, product) pair."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1))).alias("_part")
    live_stores = (stores.filter((F.col("is_deleted") == F.lit(False)) & F.col("store_id").isNotNull())
                   .select("store_id").distinct().select("store_id", parts))
    live_products = (products.filter((F.col("is_deleted") == F.lit(False)) & (F.col("is_active") == F.lit(True)))
                     .select("product_id").filter(F.col("product_id").isNotNull()).distinct()
                     .withColumn("_part", F.pmod(F.xxhash64("product_id"), F.lit(GRID_PARTS)).cast("int")))
    grid = live_products.join(live_stores, "_part").select("store_id", "product_id")
    level = uniform_int(seed, "reorder_level", 5, 25, "store_id", "product_id").cast("int")
    grid = grid.withColumn("reorder_level", level)
    stock = uniform_int(seed, "quantity_on_hand", F.lit(0), F.col("reorder_level") * F.lit(8), "store_id",
                        "product_id").cast("int")
    return grid.withColumn("quantity_on_hand", stock)


def _dense_index(df: DataFrame, key: str) -> DataFrame:
    """Distinct keys numbered 0..n-1 in key order."""
    return assign_surrogate_keys(df.select(key).filter(F.col(key).isNotNull()).distinct(), [key],
                                 key_name="_idx", start=0)


def expand_baskets(orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A basket of 1-5 distinct live, active products with quantities 1-4 for
    each live order.

    For an order with k lines a start position and k strictly increasing
    offsets below the catalogue size are drawn, so the k product positions
    are distinct; positions map to products through a dense index joined on
    equality. Everything but that join is a per-row projection."""
    live_orders = orders.filter(F.col("is_deleted") == F.lit(False)).select("order_id").filter(
        F.col("order_id").isNotNull()).distinct()
    live_products = products.filter((F.col("is_deleted") == F.lit(False)) & (F.col("is_active") == F.lit(True)))
    index = _dense_index(live_products, "product_id")
    n = index.count()
    if n == 0:
        raise DataCheckError("no live, active products to draw baskets from")
    k = F.least(uniform_int(seed, "basket_size", 1, 5, "order_id"), F.lit(n)).cast("int")
    gap_max = F.greatest(F.lit(1), F.floor((F.lit(n) - F.lit(1)) / k))
    gaps = F.array(*[uniform_int(seed, f"gap{i}", F.lit(0), gap_max - 1, "order_id") + F.lit(1 if i else 0)
                     for i in range(5)])
    start = uniform_int(seed, "basket_start", 0, n - 1, "order_id")
    with_k = live_orders.select("order_id", k.alias("_k"), gaps.alias("_gaps"), start.alias("_start"))
    lines = with_k.select("order_id", "_start", F.posexplode(F.slice("_gaps", 1, F.col("_k"))).alias("_j", "_gap"),
                          "_gaps")
    offset = F.aggregate(F.slice("_gaps", 1, F.col("_j") + 1), F.lit(0).cast("long"),
                         lambda acc, x: acc + x.cast("long"))
    lines = lines.select("order_id", "_j", F.pmod(F.col("_start") + offset, F.lit(n)).alias("_idx"))
    baskets = lines.join(index, "_idx", "inner")
    quantity = uniform_int(seed, "quantity", 1, 4, "order_id", "_j")
    return baskets.select("order_id", "product_id", quantity.cast("int").alias("quantity"))


def assign_parent_keys(transactions: DataFrame, inventory: DataFrame, orders: DataFrame,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw a live stock (store, product) pair for each movement, and a live
    order for sale movements, uniformly and repeatably per transaction id."""
    moves = transactions.select("transaction_id", "transaction_type").dropDuplicates(["transaction_id"])
    live_inv = inventory.filter(F.col("is_deleted") == F.lit(False))
    inv_index = assign_surrogate_keys(live_inv.select("inventory_id", "store_id", "product_id"),
                                      ["inventory_id"], key_name="_pair", start=0)
    n_pairs = inv_index.count()
    live_orders = orders.filter(F.col("is_deleted") == F.lit(False))
    ord_index = _dense_index(live_orders, "order_id")
    n_orders = ord_index.count()
    if n_pairs == 0:
        raise DataCheckError("no live stock rows to draw store-product pairs from")
    is_sale = F.upper(F.trim(F.col("transaction_type"))) == F.lit("SALE")
    if n_orders == 0 and moves.filter(is_sale).limit(1).count() > 0:
        raise DataCheckError("no live orders to draw sale references from")
    drawn = moves.select(
        "transaction_id",
        uniform_int(seed, "pair", 0, n_pairs - 1, "transaction_id").cast("long").alias("_pair"),
        F.when(is_sale, uniform_int(seed, "order", 0, max(n_orders - 1, 0), "transaction_id").cast("long"))
        .alias("_idx"))
    pairs = inv_index.select("_pair", "store_id", "product_id")
    out = drawn.join(pairs, "_pair", "inner")
    # Only sales look for an order; the other movements have no key to join on.
    references = ord_index.select("_idx", F.col("order_id").alias("reference_id"))
    sales = out.filter(F.col("_idx").isNotNull()).join(references, "_idx", "left")
    others = out.filter(F.col("_idx").isNull()).withColumn("reference_id", F.lit(None).cast("long"))
    return sales.unionByName(others).select("transaction_id", "store_id", "product_id", "reference_id")


def price_order_lines(items: DataFrame, products: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Catalogue pricing of existing lines with a drawn discount rate.

    Lines whose order or product does not exist are dropped (inner joins).
    A cancelled order's line total is 0.00 while its discount stays."""
    prod = products.select("product_id", F.col("unit_price").alias("_price")).dropDuplicates(["product_id"])
    ords = orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    lines = items.select("order_item_id", "order_id", "product_id", "quantity")
    lines = lines.join(prod, "product_id", "inner")
    lines = lines.join(ords, "order_id", "inner")
    rate = weighted_choice(seed, "discount_rate", [r / 100 for r in DISCOUNT_RATES], DISCOUNT_WEIGHTS,
                           "order_item_id")
    rate = rate.cast(T.DecimalType(3, 2))
    gross = F.col("quantity") * F.col("_price")
    discount = F.round(gross * rate, 2).try_cast(T.DecimalType(10, 2))
    total = F.when(F.col("order_status") == F.lit("CANCELLED"), F.lit(0).cast(T.DecimalType(12, 2))).otherwise(
        (gross - discount).try_cast(T.DecimalType(12, 2)))
    total = F.when(gross.isNull(), F.lit(None).cast(T.DecimalType(12, 2))).otherwise(total)
    return lines.select("order_item_id", F.col("_price").alias("unit_price"),
                        discount.alias("discount_amount"), total.alias("line_total"))


def master_labels(employees: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Employee e-mail addresses, numbered store names and product names, composed from
    their parts; a NULL part gives a NULL label."""
    def numbered(key: str, digits: int) -> Column:
        text = F.col(key).cast("string")
        return F.when(F.length(text) < digits, F.lpad(text, digits, "0")).otherwise(text)

    def joined(separator: str, *parts: Column | str) -> Column:
        spread = [item for part in parts for item in (F.lit(separator), part)][1:]
        return F.concat(*spread)

    email = F.concat(joined(".", "first_name", "last_name", F.col("employee_id").cast("string")), F.lit("@example.com"))
    store = joined(" ", F.lit("Store"), "city", numbered("store_id", 3))
    product = joined(" ", "brand", "subcategory", "category", F.lit("Model"), numbered("product_id", 5))
    return union_all([df.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), label.alias("label"))
                      for df, entity, key, label in (
                          (employees, "employee", "employee_id", F.replace(F.lower(email), F.lit(" "), F.lit(""))),
                          (stores, "store", "store_id", store), (products, "product", "product_id", product))])


def customer_faults(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers with known fault rates: 5 % have lost their phone, 1 % are soft-deleted."""
    return customers.select("customer_id", "phone", (unit_interval(seed, "phone_removed", "customer_id") < 0.05).alias("phone_removed"),
                            (unit_interval(seed, "is_deleted", "customer_id") < 0.01).alias("is_deleted")).select(
        "customer_id", F.when(~F.col("phone_removed"), F.col("phone")).alias("phone"), "phone_removed", "is_deleted")


def stock_movements(inventory: DataFrame, orders: DataFrame, run_time: dt.datetime, rows: int | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in movement feed of ``rows`` rows, four per live stock row unless given.

    Each movement is drawn from its number: a live stock row, a type with the
    usual mix, 1 to 20 units, a time in the two years before ``run_time`` and, for
    sales, a live order if there is any."""
    if rows is None:
        rows = 4 * inventory.filter(F.col("is_deleted") == F.lit(False)).count()
    numbers = inventory.sparkSession.range(1, rows + 1).withColumnRenamed("id", "transaction_id")
    kind = weighted_choice(seed, "transaction_type", TRANSACTION_TYPES, MOVEMENT_WEIGHTS, "transaction_id")
    moves = numbers.withColumn("transaction_type", kind)
    if orders.filter(F.col("is_deleted") == F.lit(False)).limit(1).count():
        drawn = assign_parent_keys(moves, inventory, orders, seed)
    else:
        drawn = assign_parent_keys(moves.withColumn("transaction_type", F.lit(None).cast("string")), inventory, orders, seed)
    span = int((run_time - run_time.replace(year=run_time.year - 2)).total_seconds())
    ago = F.make_dt_interval(secs=uniform_int(seed, "seconds_ago", 1, span, "transaction_id"))
    now = wall_clock(run_time)
    return drawn.select(
        "transaction_id", "store_id", "product_id", kind.alias("transaction_type"),
        uniform_int(seed, "quantity", 1, 20, "transaction_id").cast("int").alias("quantity"),
        (now - ago).alias("transaction_timestamp"), "reference_id", now.alias("created_timestamp"), now.alias("updated_timestamp"),
        F.lit(DEFAULT_SOURCE_SYSTEM).alias("source_system"), F.lit(False).alias("is_deleted"))
