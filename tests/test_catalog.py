"""Publishing written tables in the session catalog."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.sources.lake import Lake, publish_table, table_scan, write_replace


def test_publish_replaces_partitions(spark, tmp_path):
    lake = Lake(str(tmp_path))
    path = lake.path("gold", "daily")
    first = spark.range(6).withColumn("day", F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")))
    write_replace(first, path, ["day"])
    publish_table(spark, "gold.daily", path, first.schema, ["day"])
    assert table_scan(spark, "gold.daily").count() == 6
    second = spark.range(2).withColumn("day", F.lit(dt.date(2024, 2, 1)))
    write_replace(second, path, ["day"])
    publish_table(spark, "gold.daily", path, second.schema, ["day"])
    back = table_scan(spark, "gold.daily")
    assert back.count() == 2
    assert [r.day for r in back.select("day").distinct().collect()] == [dt.date(2024, 2, 1)]


def test_batch_publishes_fact_and_summary(spark, tmp_path):
    from tests.conftest import data_dir
    from tillroll.context import DEFAULT_BATCH
    from tillroll.plans.batch import run_daily_batch
    result = {r.task_name: r for r in run_daily_batch(spark, data_dir("sf0.001"), Lake(str(tmp_path)),
                                                      DEFAULT_BATCH, publish=True).collect()}
    assert table_scan(spark, "gold.daily_sales_summary").count() == result["gold_daily_sales_summary"].rows_written
    assert table_scan(spark, "silver.sales_enriched").count() == result["silver_sales_enriched"].rows_written
