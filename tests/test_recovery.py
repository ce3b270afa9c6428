"""Checks that must be able to fail, and runs that are taken up again."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.rows import table
from tillroll.context import Batch
from tillroll.operators import quality
from tillroll.operators.graphs import connected_components
from tillroll.operators.integrity import DataCheckError
from tillroll.operators.lineage import stamp_lineage
from tillroll.plans import layers
from tillroll.plans.batch import BatchFailed, run_daily_batch
from tillroll.plans.incremental import IncrementalOrders
from tillroll.sources.lake import Lake

T1 = dt.datetime(2024, 1, 1)


def test_a_cleaner_that_loses_rows_is_stopped_before_writing(spark, tmp_path, monkeypatch):
    bronze = stamp_lineage(table(spark, "customers", [{"customer_id": 1}, {"customer_id": 2}]), "c")
    tag = quality.clean_and_tag
    monkeypatch.setattr(quality, "clean_and_tag", lambda df, spec: tag(df, spec).filter("customer_id = 1"))
    with pytest.raises(DataCheckError):
        layers.silver_refine(spark, bronze, quality.CUSTOMERS, Lake(str(tmp_path)))
    assert not (tmp_path / "silver").exists()


def test_resuming_redoes_what_an_earlier_run_of_the_batch_had_done(spark, tmp_path):
    lake, batch, source = Lake(str(tmp_path)), Batch.of("b", "2024-12-31"), data_dir("sf0.001")
    run_daily_batch(spark, source, lake, batch)

    def stop(task, attempt):
        if task == "silver_customers":
            raise RuntimeError("stopped for the test")

    changed = data_dir("odd")
    with pytest.raises(BatchFailed):
        run_daily_batch(spark, changed, lake, batch, before_task=stop)
    resumed = run_daily_batch(spark, changed, lake, batch, resume=True)
    whole = run_daily_batch(spark, changed, Lake(str(tmp_path / "other")), batch)
    assert resumed.collect() == whole.collect()


def test_equal_update_times_and_an_empty_first_load(spark, tmp_path):
    target = IncrementalOrders(spark, Lake(str(tmp_path)))
    target.load(table(spark, "sales_orders", []))
    first, second = {"order_id": 1, "updated_timestamp": T1}, {"order_id": 2, "updated_timestamp": T1}
    assert target.load(table(spark, "sales_orders", [first])).rows_loaded == 1
    assert target.load(table(spark, "sales_orders", [first, second])).rows_loaded == 1
    assert target.load(table(spark, "sales_orders", [first, second])).rows_loaded == 0


def test_a_long_chain_is_one_component(spark):
    n = 300
    chain = spark.range(1, n).selectExpr("id as a", f"if(id = {n - 1}, 0, id + 1) as b")
    assert {tuple(row) for row in connected_components(chain).collect()} == {(i, 0) for i in range(n)}
