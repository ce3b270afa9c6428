"""Models on made-up sales whose pattern is known, and on sample tables."""

import datetime as dt
import random

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.models import cancellation, demand, segments

DAY = dt.datetime(2024, 3, 1)


def test_segments_are_found_and_repeatable(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, DAY - dt.timedelta(days=draw.randint(*days)), draw.randint(*orders), draw.uniform(*spend))
            for i, (days, orders, spend) in enumerate(
                [((200, 300), (1, 2), (10, 20))] * 60 + [((0, 5), (20, 30), (900, 1200))] * 40 + [((40, 60), (5, 6), (100, 130))] * 50)]
    schema = "customer_id long, last_order_date timestamp_ntz, orders long, net_sales double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "habits"))
    habits = spark.read.parquet(str(tmp_path / "habits"))
    found = {r.customer_id: r.segment for r in segments.segment_customers(habits).collect()}
    assert [{found[i] for i in part} for part in (range(60), range(60, 100), range(100, 150))] == [{1}, {3}, {2}]
    assert found == {r.customer_id: r.segment for r in segments.segment_customers(habits).collect()}
    assert {r.segment for r in segments.segment_customers(habits.limit(1)).collect()} == {1}
    assert segments.segment_customers(habits.limit(0)).count() == 0


def test_forecast_follows_level_and_weekday_and_beats_repetition(spark):
    start = dt.date(2024, 1, 1)  # a Monday
    rows = [(1, product, start + dt.timedelta(days=i), product * (3 if i % 7 == 5 else 1)) for i in range(84) for product in (1, 2)]
    units = spark.createDataFrame(rows, "store_id long, product_id long, day date, units long")
    found = {(r.product_id, r.forecast_date.weekday()): round(r.expected_units, 6)
             for r in demand.demand_forecast(units).collect()}
    assert found == {(product, day): product * (3 if day == 5 else 1) for product in (1, 2) for day in range(7)}
    assert demand.demand_forecast(units.limit(0)).count() == 0
    real = jobs.product_demand_forecast(spark, data_dir("sf0.01")).first()
    assert real.backtest_error < real.naive_error


def test_cancellation_risk_learns_from_earlier_orders_only(spark):
    draw = random.Random(2)
    rows = []
    for i in range(1500):
        cash = draw.random() < 0.4
        cancelled = draw.random() < (0.5 if cash else 0.05)
        rows.append((i, DAY + dt.timedelta(hours=i), int(cancelled), "1", "CASH" if cash else "UPI", "x", "1", "1", "1", 1.0, 1.0, 1.0, 3.0))
    names = ["order_id", "placed_at", "cancelled", *cancellation.CATEGORIES, *cancellation.NUMBERS]
    features = spark.createDataFrame(rows, names)
    found = cancellation.cancellation_risk(features).collect()
    assert len(found) == 300 and min(r.placed_at for r in found) > DAY + dt.timedelta(hours=1190)
    assert found[0].model_auc > 0.7 and found[0].constant_auc == 0.5
    same = cancellation.cancellation_risk(features.filter("cancelled = 0"))
    assert {(r.risk, r.model_auc) for r in same.collect()} == {(0.0, 0.5)}
    assert cancellation.cancellation_risk(features.limit(0)).count() == 0
