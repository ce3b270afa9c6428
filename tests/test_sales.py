"""The fact, the cascade, the summary and the checks on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import table
from tillroll.context import Batch
from tillroll.operators import integrity, reconcile, sales

BATCH = Batch.of("b1", "2024-01-31")


def _silver(spark):
    customers = table(spark, "customers", [{}, {}])
    products = table(spark, "products", [{}, {}])
    orders = table(spark, "sales_orders", [{"customer_id": 1}, {"customer_id": 99}, {"customer_id": 2}])
    items = table(spark, "order_items", [
        {"order_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal("1.005"),
         "discount_amount": None},
        {"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": Decimal("0.00"),
         "discount_amount": Decimal("0.00")},
        {"order_id": 2, "product_id": 1},     # order's customer is missing
        {"order_id": 77, "product_id": 55},   # lacks both its order and its product
        {"order_id": 3, "product_id": 55},    # lacks its product
    ])
    return customers, products, orders, items


def test_cascade_gives_each_orphan_one_reason(spark):
    customers, products, orders, items = _silver(spark)
    classified = sales.classify_lines(items, orders, customers, products)
    outcomes = {r.order_item_id: r._outcome for r in classified.collect()}
    assert outcomes == {1: None, 2: None, 3: "VALID_ORDER_NOT_FOUND", 4: "VALID_ORDER_NOT_FOUND",
                        5: "PRODUCT_NOT_FOUND"}
    orphans = integrity.orders_without_customer(orders, customers, BATCH)
    assert [r.order_id for r in orphans.collect()] == [2]
    assert orphans.first()._relationship_error == "CUSTOMER NOT FOUND"


def test_fact_columns_and_amounts(spark):
    customers, products, orders, items = _silver(spark)
    fact = sales.sales_enriched(items, orders, customers, products, BATCH)
    assert fact.columns == list(sales.FACT_COLUMNS)
    rows = {r.order_item_id: r for r in fact.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].customer_name == "Ann Lee"
    assert rows[1].order_date_key == 20240102
    assert rows[1].batch_date == dt.date(2024, 1, 31)


def test_average_item_value_is_per_line_half_up(spark):
    delivered = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2024, 1, 1), "c", "s", "n", 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),
         (2, 1, 1, 1, dt.date(2024, 1, 1), "c", "s", "n", 1, Decimal("1.01"), None, Decimal("1.01"))],
        "order_item_id long, order_id long, customer_id long, product_id long, sales_date date, category string, "
        "customer_state string, customer_country string, quantity int, gross_line_amount decimal(22,2), "
        "discount_amount decimal(10,2), net_line_amount decimal(23,2)")
    row = sales.daily_sales_summary(delivered, BATCH).first()
    assert row.average_item_value == Decimal("1.01")
    assert row.total_discount == Decimal("0.00")
    assert row.total_orders == 1 and row.total_order_items == 2


def test_summary_discount_is_null_when_all_discounts_are(spark):
    delivered = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2024, 1, 1), None, "s", "n", 1, Decimal("1.00"), None, Decimal("1.00"))],
        "order_item_id long, order_id long, customer_id long, product_id long, sales_date date, category string, "
        "customer_state string, customer_country string, quantity int, gross_line_amount decimal(22,2), "
        "discount_amount decimal(10,2), net_line_amount decimal(23,2)")
    row = sales.daily_sales_summary(delivered, BATCH).first()
    assert row.total_discount is None and row.category is None


@pytest.mark.parametrize("keys, error", [([1, 1, None], "DUPLICATE_KEY"), ([1, 2, None], "NULL_KEY"),
                                         ([1, 2, 3], None)])
def test_key_check(spark, keys, error):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    assert integrity.key_check(df, "k", "t").first().error == error


@pytest.mark.parametrize("gap, passed", [("0.02", True), ("0.03", False)])
def test_measure_tolerance(spark, gap, passed):
    delivered = spark.createDataFrame([(1, Decimal("10.00"), Decimal("10.00"))],
                                      "quantity int, gross_line_amount decimal(22,2), net_line_amount decimal(23,2)")
    summary = spark.createDataFrame([(1, Decimal("10.00") + Decimal(gap), Decimal("10.00"))],
                                    "units_sold long, gross_sales decimal(32,2), net_sales decimal(33,2)")
    assert reconcile.reconcile_measures(delivered, summary).first().passed is passed


def test_measure_check_treats_two_nulls_as_equal(spark):
    delivered = spark.createDataFrame([(1, None, None)],
                                      "quantity int, gross_line_amount decimal(22,2), net_line_amount decimal(23,2)")
    summary = spark.createDataFrame([(1, None, None)],
                                    "units_sold long, gross_sales decimal(32,2), net_sales decimal(33,2)")
    assert reconcile.reconcile_measures(delivered, summary).first().passed is True


def test_no_delivered_row_fails_before_writing(spark, tmp_path):
    from tillroll.plans import layers
    from tillroll.sources.lake import Lake
    customers, products, orders, items = _silver(spark)
    fact = sales.sales_enriched(items, orders.withColumn("order_status", orders.order_status.substr(0, 0)),
                                customers, products, BATCH)
    with pytest.raises(integrity.DataCheckError):
        layers.build_daily_summary(spark, fact, Lake(str(tmp_path)), BATCH)
    assert not (tmp_path / "gold").exists()


def test_batch_label_must_be_a_date():
    with pytest.raises(ValueError):
        Batch.of("b", "2024-13-01")
    with pytest.raises(ValueError):
        Batch.of("", "2024-01-01")


def test_stepwise_cascade_agrees_with_the_fused_one(spark):
    customers, products, orders, items = _silver(spark)
    kept_orders = integrity.orders_with_customer(orders, customers)
    no_order = integrity.items_without_order(items, kept_orders, BATCH)
    with_order = integrity.items_with_order(items, kept_orders)
    no_product = integrity.items_without_product(with_order, products, BATCH)
    classified = sales.classify_lines(items, orders, customers, products)
    fused = {r.order_item_id: r._outcome for r in classified.collect()}
    assert {r.order_item_id for r in no_order.collect()} == {k for k, v in fused.items()
                                                             if v == "VALID_ORDER_NOT_FOUND"}
    assert {r.order_item_id for r in no_product.collect()} == {k for k, v in fused.items()
                                                               if v == "PRODUCT_NOT_FOUND"}
    assert no_order.columns[-4:] == ["_relationship_error", "_rejected_timestamp", "batch_id", "batch_date"]
