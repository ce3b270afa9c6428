"""The streamed sales summary: any cut of the feeds gives the same figures, and deleted rows are forgotten."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import RUN_STAMPS
from tests.conftest import data_dir
from tests.rows import table
from tillroll.context import DEFAULT_BATCH
from tillroll.operators import quality
from tillroll.operators.lineage import stamp_lineage
from tillroll.sources.lake import Lake
from tillroll.sources.raw import read_raw
from tillroll.specs import CHANGE_SCHEMAS
from tillroll.streaming.sales import FEEDS, DeliveredSales, read_changes


def _valid(spark, folder, spec):
    return quality.split_valid(quality.clean_and_tag(stamp_lineage(read_raw(spark, folder, spec.raw_table), spec.source_table), spec))


def _target(spark, root, folder, **options):
    target = DeliveredSales(spark, Lake(str(root)), _valid(spark, folder, quality.CUSTOMERS),
                            _valid(spark, folder, quality.PRODUCTS), DEFAULT_BATCH, keys_per_part=200, **options)
    target.start_from(read_raw(spark, folder, "sales_orders"), read_raw(spark, folder, "order_items"))
    return target


def _figures(summary):
    return sorted(map(repr, summary.select([name for name in summary.columns if name not in RUN_STAMPS]).collect()))


@pytest.mark.parametrize("parts", [1, 3])
def test_any_cut_of_the_feeds_gives_the_same_summary(spark, tmp_path, parts):
    folder = data_dir("sf0.001")
    feeds = {feed: str(tmp_path / feed) for feed in FEEDS}
    for feed, path in feeds.items():
        rows = pq.read_table(f"{folder}/{feed}.parquet")
        (tmp_path / feed).mkdir()
        size = -(-len(rows) // parts)
        for part in range(parts):
            pq.write_table(rows.slice(part * size, size), f"{path}/part-{part}.parquet")
    target = _target(spark, tmp_path / "lake", folder)
    target.follow(read_changes(spark, feeds, 1), str(tmp_path / "checkpoint")).awaitTermination()
    got = _figures(target.summary())
    assert got == _figures(_at_once(spark, tmp_path / "other", folder).summary())
    assert spark.read.parquet(str(tmp_path / "lake" / "state" / "sales_changes")).filter("step = 'published'").count() == parts


def _at_once(spark, root, folder):
    """The same state from the changed tables themselves, without a stream."""
    from tillroll.operators.history import current_rows
    target = DeliveredSales(spark, Lake(str(root)), _valid(spark, folder, quality.CUSTOMERS),
                            _valid(spark, folder, quality.PRODUCTS), DEFAULT_BATCH)
    target.start_from(*(current_rows(read_raw(spark, folder, stored), read_raw(spark, folder, feed), key)
                        for stored, feed, key in (("sales_orders", "order_changes", "order_id"),
                                                  ("order_items", "order_item_changes", "order_item_id"))))
    return target


def _changes(spark, rows):
    """Order changes as (change_id, operation, changed_at, order_id), as the stream delivers them."""
    schema = CHANGE_SCHEMAS["order_changes"]
    full = spark.createDataFrame([tuple(dict(zip(("change_id", "operation", "changed_at", "order_id"), row)).get(name)
                                        for name in schema.fieldNames()) for row in rows], schema)
    return full.selectExpr("'order_changes' AS feed", f"struct({', '.join(schema.fieldNames())}) AS order_changes",
                           f"CAST(NULL AS {CHANGE_SCHEMAS['order_item_changes'].simpleString()}) AS order_item_changes")


def test_deleted_orders_leave_the_summary_and_are_forgotten(spark, tmp_path):
    def silver(name, spec):
        return quality.split_valid(quality.clean_and_tag(stamp_lineage(table(spark, name, [{}]), spec.source_table), spec))

    target = DeliveredSales(spark, Lake(str(tmp_path)), silver("customers", quality.CUSTOMERS),
                            silver("products", quality.PRODUCTS), DEFAULT_BATCH, late_by="10 days")
    target.start_from(table(spark, "sales_orders", [{"order_id": 1}, {"order_id": 2}]),
                      table(spark, "order_items", [{"order_id": 1}, {"order_id": 2}]))
    orders = target.tables["sales_orders"]
    assert [row.total_orders for row in target.summary().collect()] == [2]

    day = dt.datetime(2025, 1, 1)
    target.apply(_changes(spark, [(5, "DELETE", day, 1), (6, "DELETE", day, 2)]), 0)
    assert target.summary().count() == 0
    assert {row.operation for row in orders.rows().collect()} == {"DELETE"}
    target.apply(_changes(spark, [(4, "UPDATE", day, 1)]), 1)  # older than the deletion
    assert {row.operation for row in orders.rows().collect()} == {"DELETE"}
    target.apply(_changes(spark, [(7, "UPDATE", day + dt.timedelta(days=30), 3)]), 2)
    assert [(row.order_id, row.operation) for row in orders.rows().collect()] == [(3, "UPDATE")]
