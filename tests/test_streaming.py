"""Streaming aggregates do not depend on how the feed is cut into batches."""

import datetime as dt

from tests.rows import table
from tillroll.streaming import movements, sinks

T0 = dt.datetime(2024, 3, 1, 10, 15)


def _feed_rows():
    # Made-up movements: repeats of one id in different files, a late row, odd types.
    day = dt.timedelta(days=1)
    return [
        [{"transaction_id": 1, "transaction_type": "SALE", "quantity": 2, "transaction_timestamp": T0,
          "created_timestamp": T0 + day},
         {"transaction_id": 2, "transaction_type": " purchase", "quantity": 5, "transaction_timestamp": T0,
          "created_timestamp": T0 + day}],
        [{"transaction_id": 1, "transaction_type": "SALE", "quantity": 2, "transaction_timestamp": T0,
          "created_timestamp": T0 + day},
         {"transaction_id": 3, "transaction_type": "TRANSFER", "quantity": 7, "transaction_timestamp": T0,
          "created_timestamp": None}],
        [{"transaction_id": 4, "transaction_type": "RETURN", "quantity": 1, "store_id": 2,
          "transaction_timestamp": T0 - 40 * day, "created_timestamp": T0 + 2 * day},
         {"transaction_id": 5, "transaction_type": None, "quantity": 3, "transaction_timestamp": T0,
          "created_timestamp": T0 + 3 * day}],
    ]


def _write_feed(spark, folder):
    for i, rows in enumerate(_feed_rows()):
        table(spark, "inventory_transactions", rows).coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def _run(spark, tmp_path, name, build, keys, files_per_trigger):
    feed = movements.read_feed(spark, _write_feed(spark, tmp_path / f"feed_{name}"), files_per_trigger)
    stream = build(feed)
    q = sinks.start_upsert(stream, str(tmp_path / f"sink_{name}"), str(tmp_path / f"ckpt_{name}"))
    q.awaitTermination()
    return sorted(sinks.read_latest(spark, str(tmp_path / f"sink_{name}"), stream.schema, keys).collect())


def test_positions_ignore_resent_rows_and_batching(spark, tmp_path):
    one = _run(spark, tmp_path, "p1", movements.inventory_positions, ["store_id", "product_id"], None)
    many = _run(spark, tmp_path, "p2", movements.inventory_positions, ["store_id", "product_id"], 1)
    assert one == many
    by_store = {r.store_id: r for r in one}
    assert (by_store[1].movements, by_store[1].sold, by_store[1].purchased) == (4, 2, 5)
    assert (by_store[2].movements, by_store[2].returned) == (1, 1)


def test_hourly_drops_rows_later_than_thirty_days(spark, tmp_path):
    one = _run(spark, tmp_path, "h1", movements.hourly_movements, ["store_id", "window_start"], None)
    many = _run(spark, tmp_path, "h2", movements.hourly_movements, ["store_id", "window_start"], 1)
    assert one == many
    assert [(r.store_id, r.window_start, r.movements, r.units) for r in one] == [
        (1, dt.datetime(2024, 3, 1, 10), 4, 17)]


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    rows = _feed_rows()
    table(spark, "inventory_transactions", rows[0]).coalesce(1).write.parquet(f"{feed_dir}/part0")
    stream = movements.inventory_positions(movements.read_feed(spark, f"{feed_dir}/part*"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    sinks.start_upsert(stream, sink, ckpt).awaitTermination()
    for i in (1, 2):
        table(spark, "inventory_transactions", rows[i]).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    stream = movements.inventory_positions(movements.read_feed(spark, f"{feed_dir}/part*"))
    sinks.start_upsert(stream, sink, ckpt).awaitTermination()
    got = {r.store_id: r.movements for r in sinks.read_latest(spark, sink, stream.schema,
                                                               ["store_id", "product_id"]).collect()}
    assert got == {1: 4, 2: 1}


def test_feed_may_be_a_file_or_a_folder(spark, tmp_path):
    from tests.conftest import data_dir
    from tillroll import jobs
    folder = tmp_path / "tables"
    (spark.read.parquet(data_dir("sf0.001") + "/inventory_transactions.parquet").repartition(3)
     .write.parquet(str(folder / "inventory_transactions.parquet")))
    as_folder = sorted(jobs.stream_inventory_positions(spark, str(folder)).collect())
    as_file = sorted(jobs.stream_inventory_positions(spark, data_dir("sf0.001")).collect())
    assert as_folder == as_file
