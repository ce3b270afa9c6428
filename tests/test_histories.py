"""Order versions, merged customers, monthly comparison and table comparison on odd rows."""

import datetime as dt
from decimal import Decimal

from tests.rows import table
from tillroll.operators import analytics, history, reconcile, survivors
from tillroll.specs import CHANGE_SCHEMAS

JAN, FEB, MAR = (dt.datetime(2025, month, 1) for month in (1, 2, 3))


def _changes(spark, rows):
    """Changes as (change_id, operation, changed_at, order_id, status)."""
    schema = CHANGE_SCHEMAS["order_changes"]
    full = [dict(change_id=n, operation=op, changed_at=at, order_id=order, order_status=status)
            for n, op, at, order, status in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in full], schema)


def test_versions_follow_change_ids_and_ignore_copies(spark):
    orders = table(spark, "sales_orders", [{"order_id": 1, "order_status": "PENDING"}, {"order_id": 2}])
    changes = _changes(spark, [
        (7, "UPDATE", MAR, 1, None), (3, "UPDATE", JAN, 1, "SHIPPED"), (5, "DELETE", FEB, 1, None),  # landed late
        (3, "UPDATE", JAN, 1, "SHIPPED"), (4, "INSERT", JAN, 9, " new "), (6, "UPDATE", FEB, 9, " new ")])
    got = sorted((r.order_id, r.version, r.order_status, r.valid_from, r.valid_to, r.is_current)
                 for r in history.order_history(orders, changes).collect())
    assert got == [
        (1, 1, "PENDING", None, JAN, False), (1, 2, "SHIPPED", JAN, FEB, False), (1, 3, None, MAR, None, True),
        (2, 1, "DELIVERED", None, None, True), (9, 1, " new ", JAN, FEB, False), (9, 2, " new ", FEB, None, True)]
    now = {r.order_id: r.order_status for r in history.current_rows(orders, changes, "order_id").collect()}
    assert now == {order: status for order, _, status, *_, current in got if current}
    assert history.current_rows(orders, _changes(spark, [(8, "DELETE", MAR, 2, None)]), "order_id").count() == 1


def test_merged_customers_take_each_column_from_the_latest_filled_row(spark):
    # Made-up people: 1, 2 and 3 are linked through an email and a phone number.
    customers = table(spark, "customers", [
        {"customer_id": 3, "email": "x@example.com", "phone": "1", "city": " ", "updated_timestamp": FEB, "gender": None},
        {"customer_id": 2, "email": "X@example.com ", "phone": "555 123 4567", "city": "Bonn", "updated_timestamp": None},
        {"customer_id": 1, "email": "y@example.com", "phone": "5551234567", "city": "Kiel", "updated_timestamp": JAN,
         "gender": None},
        {"customer_id": 4, "email": None, "phone": None, "date_of_birth": None}])
    orders = table(spark, "sales_orders", [{"customer_id": c} for c in (1, 3, 3, 4, 99, None)])
    found = {r.customer_id: r for r in survivors.merge_customers(customers, orders, survivors.merge_map(customers)).collect()}
    assert {key: (r.merged_records, r.orders, r.city, r.gender, r.email) for key, r in found.items()} == {
        1: (3, 3, "Kiel", "F", "x@example.com"), 4: (1, 1, "Oslo", "F", None)}


def test_a_month_without_sales_is_not_skipped_in_the_comparison(spark):
    def day(year, month, category, net, items=3):
        return dt.date(year, month, 5), category, items, items, Decimal(net)

    rows = [day(2023, 3, "a", "1.00"), day(2024, 1, "a", "10.00"), day(2024, 3, "a", "0.05", 2), day(2024, 3, None, "-0.05", 2),
            day(2024, 4, "a", "5.00"), day(2024, 4, "a", "2.00")]
    summary = spark.createDataFrame(rows, "sales_date date, category string, total_order_items long, units_sold long, "
                                          "net_sales decimal(33,2)")
    got = {(r.sales_month.isoformat()[:7], r.category, r.is_total): (r.net_sales, r.average_item_value,
                                                                     r.previous_month_net_sales, r.previous_year_net_sales)
           for r in analytics.monthly_sales_report(summary).collect()}
    cents = Decimal("0.01")
    assert got["2024-03", "a", False] == (5 * cents, 3 * cents, None, 1)  # 2.5 cents go up; February had no sales
    assert got["2024-03", None, False] == (-5 * cents, -3 * cents, None, None)
    assert got["2024-03", None, True] == (0, 0, None, 1)
    assert got["2024-04", "a", False][2:] == (5 * cents, None)
    assert got["2024-04", None, True][0] == 7


def test_compared_tables_tell_null_from_empty(spark):
    source = table(spark, "customers", [{"customer_id": 1, "city": None}, {"customer_id": 2, "city": ""}, {"customer_id": 3}])
    cleaned = table(spark, "customers", [{"customer_id": 1, "city": ""}, {"customer_id": 2, "city": ""}, {"customer_id": 4}])
    rows = {r.column_name: tuple(r)[2:] for r in reconcile.compare_tables(source, cleaned, "customer_id", "customers").collect()}
    assert rows["city"] == (2, 1, 1, 1) and rows["email"] == (2, 0, 1, 1)
    assert rows["created_timestamp"] == (2, 0, 1, 1)
