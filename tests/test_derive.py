"""Repeatable draws and derived tables: laws that hold whatever the split."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import table
from tillroll import jobs
from tillroll.operators import analytics, derive, sales


def test_surrogate_keys_are_dense_and_split_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("customer_id"),
                                     F.when(F.col("id") % 10 == 0, None).otherwise(
                                         F.col("id") % 97).alias("created"))
    a = derive.assign_surrogate_keys(df, ["created", "customer_id"])
    b = derive.assign_surrogate_keys(df.repartition(13), ["created", "customer_id"])
    ka = {r.customer_id: r.new_key for r in a.collect()}
    kb = {r.customer_id: r.new_key for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, 5001))
    ordered = sorted(((r.created is None, r.created or 0, r.customer_id), r.new_key) for r in a.collect())
    assert [k for _, k in ordered] == list(range(1, 5001))


def test_weighted_status_shares(spark):
    orders = spark.range(1, 20001).select(F.col("id").alias("order_id"))
    shares = Counter(r.drawn_status for r in derive.weighted_status(orders).collect())
    for status, weight in zip(derive.ORDER_STATUSES, derive.STATUS_WEIGHTS):
        assert abs(shares[status] / 20000 * 100 - weight) <= 1.0


def test_stock_grid_laws(spark):
    stores = spark.read.parquet(data_dir("sf0.01") + "/stores.parquet")
    products = spark.read.parquet(data_dir("sf0.01") + "/products.parquet")
    grid = derive.stock_grid(stores, products)
    again = derive.stock_grid(stores.repartition(3), products.repartition(5))
    assert sorted(grid.collect()) == sorted(again.collect())
    live_s = stores.filter("is_deleted = false").count()
    live_p = products.filter("is_deleted = false and is_active = true").count()
    assert grid.count() == live_s * live_p == grid.select("store_id", "product_id").distinct().count()
    bad = grid.filter("reorder_level < 5 or reorder_level > 25 or quantity_on_hand < 0 "
                      "or quantity_on_hand > 8 * reorder_level").count()
    assert bad == 0


def test_expand_baskets_laws(spark):
    orders = spark.read.parquet(data_dir("sf0.01") + "/sales_orders.parquet")
    products = spark.read.parquet(data_dir("sf0.01") + "/products.parquet")
    baskets = derive.expand_baskets(orders, products)
    per_order = baskets.groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"))
    assert per_order.filter("n < 1 or n > 5 or n != d").count() == 0
    assert per_order.count() == orders.filter("is_deleted = false").select("order_id").distinct().count()
    live = products.filter("is_deleted = false and is_active = true").select("product_id")
    assert baskets.join(live, "product_id", "left_anti").count() == 0
    assert baskets.filter("quantity < 1 or quantity > 4").count() == 0


def test_expand_baskets_refuses_an_empty_catalogue(spark):
    orders = table(spark, "sales_orders", [{}])
    products = table(spark, "products", [{"is_active": False}])
    with pytest.raises(ValueError):
        derive.expand_baskets(orders, products).count()


def test_parent_keys_laws(spark):
    d = data_dir("sf0.01")
    moves = spark.read.parquet(d + "/inventory_transactions.parquet")
    inv = spark.read.parquet(d + "/inventory.parquet")
    orders = spark.read.parquet(d + "/sales_orders.parquet")
    out = derive.assign_parent_keys(moves, inv, orders)
    assert out.count() == moves.select("transaction_id").distinct().count()
    pairs = inv.filter("is_deleted = false").select("store_id", "product_id")
    assert out.join(pairs, ["store_id", "product_id"], "left_anti").count() == 0
    typed = out.join(moves.dropDuplicates(["transaction_id"]).select("transaction_id", "transaction_type"),
                     "transaction_id")
    sale = F.upper(F.trim("transaction_type")) == "SALE"
    assert typed.filter(sale & F.col("reference_id").isNull()).count() == 0
    assert typed.filter(~sale & F.col("reference_id").isNotNull()).count() == 0


def priced_right(lines):
    """True if rates, totals and cancelled orders of priced lines (with quantity, catalogue price and status) are right."""
    cent = Decimal("0.01")
    shares = Counter()
    for line in lines:
        gross = None if None in (line["quantity"], line["catalogue"]) else line["quantity"] * line["catalogue"]
        if line["unit_price"] != line["catalogue"] or (gross is None) != (line["line_total"] is None):
            return False
        if gross is None:
            continue
        rates = [rate for rate in (0, 5, 10, 15)
                 if (gross * rate / 100).quantize(cent, ROUND_HALF_UP) == line["discount_amount"]]
        total = 0 if line["order_status"] == "CANCELLED" else gross - line["discount_amount"]
        if not rates or line["line_total"] != total:
            return False
        shares[rates[0]] += len(rates) == 1
    return all(abs(shares[rate] / shares.total() - share) < 0.02 for rate, share in ((0, .65), (5, .2), (10, .1), (15, .05)))


def test_price_order_lines(spark):
    items, products, orders = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
                               for name in ("order_items", "products", "sales_orders"))
    priced = derive.price_order_lines(items, products, orders)
    rows = (priced.join(items.select("order_item_id", "quantity", "order_id", "product_id"), "order_item_id")
            .join(products.select("product_id", F.col("unit_price").alias("catalogue")), "product_id")
            .join(orders.select("order_id", "order_status"), "order_id"))
    lines = [row.asDict() for row in rows.collect()]
    assert priced_right(lines) and len(lines) == priced.count()
    known = items.join(orders, "order_id", "left_semi").join(products, "product_id", "left_semi")
    assert len(lines) == known.select("order_item_id").distinct().count()

    # The check itself notices a flat discount, a wrong total and a cancelled order that still costs something.
    sold = next(i for i, line in enumerate(lines) if line["line_total"])
    cancelled = next(i for i, line in enumerate(lines) if line["order_status"] == "CANCELLED" and line["line_total"] == 0)
    flat = [line | {"discount_amount": line["discount_amount"] and (line["quantity"] * line["unit_price"] * 7 / 100)
                    .quantize(Decimal("0.01"), ROUND_HALF_UP)} for line in lines]
    assert not priced_right(flat)
    for at in (sold, cancelled):
        assert not priced_right([*lines[:at], lines[at] | {"line_total": lines[at]["line_total"] + 1}, *lines[at + 1:]])


def test_approx_unique_customers_within_tolerance(spark):
    delivered = jobs._delivered(spark, data_dir("sf0.01"))
    approx = analytics.approx_daily_unique_customers(delivered)
    exact = delivered.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = approx.join(exact, "sales_date").collect()
    assert len(rows) == exact.count()
    errs = [abs(r.approx_customers - r.exact) / r.exact for r in rows]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r.approx_customers == r.exact for r in rows if r.exact < 10)


def test_approx_quantiles_rank_error(spark):
    s = jobs._Silver(spark, data_dir("sf0.01"))
    delivered = sales.delivered_sales(s.fact())
    q = {r.store_id: r for r in analytics.approx_order_value_quantiles(delivered, s.orders).collect()}
    values = (delivered.groupBy("order_id").agg(F.sum("net_line_amount").alias("v"))
              .join(s.orders.select("order_id", "store_id"), "order_id").collect())
    by_store = {}
    for r in values:
        by_store.setdefault(r.store_id, []).append(float(r.v))
    for store, vals in by_store.items():
        vals.sort()
        n = len(vals)
        assert q[store].n == n
        for p, got in ((0.5, q[store].p50), (0.9, q[store].p90), (0.99, q[store].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= max(1, 0.01 * n)


def _brute_pairs(baskets, min_orders):
    from itertools import combinations
    counts = Counter()
    for products in baskets.values():
        for a, b in combinations(sorted(set(products)), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("large_orders", [1, 3])
def test_basket_pairs_with_large_orders(spark, large_orders):
    import random
    rng = random.Random(7)
    baskets = {o: rng.sample(range(1, 30), rng.randint(1, 5)) for o in range(1, 400)}
    for k in range(large_orders):
        baskets[1000 + k] = list(range(1, 200))      # far more products than usual
    rows = [(o, p) for o, ps in baskets.items() for p in ps]
    delivered = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): r.orders_together
           for r in analytics.basket_pairs(delivered, min_orders=3).collect()}
    assert got == _brute_pairs(baskets, 3)


def test_customer_faults_have_the_stated_rates(spark):
    customers = spark.range(20_000).select(F.col("id").alias("customer_id"), F.lit("1").alias("phone"))
    rows = derive.customer_faults(customers).collect()
    assert sorted(rows) == sorted(derive.customer_faults(customers.repartition(7)).collect())
    assert all((row.phone is None) == row.phone_removed for row in rows)
    removed, deleted = sum(row.phone_removed for row in rows), sum(row.is_deleted for row in rows)
    assert abs(removed / 20_000 - 0.05) < 0.01 and abs(deleted / 20_000 - 0.01) < 0.005


def test_stock_movements_follow_their_weights(spark):
    inventory = spark.range(50).selectExpr("id AS inventory_id", "id % 7 AS store_id", "id AS product_id", "id = 3 AS is_deleted")
    orders = table(spark, "sales_orders", [{"order_id": 5}, {"order_id": 6}, {"order_id": 7, "is_deleted": True}])
    run_time = dt.datetime(2025, 1, 1)
    rows = derive.stock_movements(inventory, orders, run_time, 12_000).collect()
    assert sorted(row.transaction_id for row in rows) == list(range(1, 12_001))
    shares = Counter(row.transaction_type for row in rows)
    assert all(abs(shares[kind] / 12_000 - share) < 0.02
               for kind, share in (("SALE", .55), ("PURCHASE", .25), ("RETURN", .1), ("ADJUSTMENT", .1)))
    assert {row.reference_id for row in rows if row.transaction_type == "SALE"} == {5, 6}
    assert {row.reference_id for row in rows if row.transaction_type != "SALE"} == {None}
    assert abs(sum(row.quantity for row in rows) / 12_000 - 10.5) < 0.3
    assert {row.quantity for row in rows} == set(range(1, 21)) and 3 not in {row.product_id for row in rows}
    assert dt.datetime(2023, 1, 1) <= min(row.transaction_timestamp for row in rows) < max(
        row.transaction_timestamp for row in rows) < run_time
    none = derive.stock_movements(inventory, orders.limit(0), run_time)
    assert none.count() == 4 * 49 and none.filter("reference_id IS NOT NULL").count() == 0
