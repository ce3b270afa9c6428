"""Incremental merge of cleaned orders: newer rows win, re-runs change nothing."""

import datetime as dt
from decimal import Decimal

from tests.rows import table
from tillroll.plans.incremental import IncrementalOrders
from tillroll.sources.lake import Lake

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def test_loads_merge_by_key_and_rerun_is_a_no_op(spark, tmp_path):
    target = IncrementalOrders(spark, Lake(str(tmp_path)))
    first = table(spark, "sales_orders", [
        {"order_id": 1, "updated_timestamp": T1, "order_total": Decimal("1.00")},
        {"order_id": 2, "updated_timestamp": T1, "order_status": "delivered"},
        {"order_id": 3, "updated_timestamp": None},
    ])
    r1 = target.load(first)
    assert (r1.version, r1.rows_loaded, r1.watermark) == (1, 3, T1)
    later = table(spark, "sales_orders", [
        {"order_id": 1, "updated_timestamp": T2, "order_total": Decimal("2.00")},
        {"order_id": 2, "updated_timestamp": T2, "order_status": "DELIVERED"},
        {"order_id": 3, "updated_timestamp": None},
        {"order_id": 4, "updated_timestamp": T3},
    ])
    r2 = target.load(later)
    assert (r2.version, r2.rows_loaded, r2.watermark) == (2, 3, T3)
    r3 = target.load(later)
    assert (r3.version, r3.rows_loaded) == (2, 0)
    valid, rejected = ({r.order_id: r for r in rows.collect()} for rows in (target.valid(), target.rejected()))
    assert sorted(valid) == [1, 2, 4]
    assert valid[1].order_total == Decimal("2.00")
    assert [(key, list(r.dq_errors)) for key, r in rejected.items()] == [(3, ["updated_timestamp_MISSING"])]


def test_parts_without_a_changed_order_keep_their_files(spark, tmp_path):
    def files():
        return {path for path in (tmp_path / "silver").rglob("part-*.parquet")}

    target = IncrementalOrders(spark, Lake(str(tmp_path)), orders_per_part=10)
    rows = [{"order_id": i, "updated_timestamp": T1} for i in range(40)] + [{"order_id": None, "updated_timestamp": T1}]
    target.load(table(spark, "sales_orders", rows))
    before = files()
    rows[25] |= {"updated_timestamp": T2, "order_status": "SHIPPED"}
    assert target.load(table(spark, "sales_orders", rows)).rows_loaded == 1
    gone = before - files()
    assert gone and {path.parent.name for path in gone} == {"key_range=2"}
    assert {r.order_id for r in target.valid().filter("order_status = 'SHIPPED'").collect()} == {25}
    assert target.valid().count() == 40 and target.rejected().count() == 1
    assert target.load(table(spark, "sales_orders", rows)).rows_loaded == 0


def test_older_change_does_not_overwrite_newer_row(spark, tmp_path):
    from tillroll.plans.incremental import merge_newer
    current = table(spark, "sales_orders", [{"order_id": 1, "updated_timestamp": T3, "payment_method": "UPI"}])
    incoming = table(spark, "sales_orders", [{"order_id": 1, "updated_timestamp": T2, "payment_method": "CASH"},
                                             {"order_id": 2, "updated_timestamp": T2}])
    merged = {r.order_id: r.payment_method for r in merge_newer(current, incoming, "order_id").collect()}
    assert merged == {1: "UPI", 2: "CASH"}
