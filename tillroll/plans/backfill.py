"""Late orders: added to published tables by rebuilding only the days they touch.

A load takes orders that arrived after the daily batch. Their lines wait in the
quarantine of lines without an order; they leave it, become fact rows, and the
order days they fall on are written anew, whole, in fact and summary. All other
days keep their data files.

Everything a load writes is first put beside the tables. Only then are the
tables changed, by steps that may be repeated, so a load that was stopped at any
point is finished by starting it again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.context import Batch
from tillroll.operators import quality, reconcile, sales
from tillroll.operators.integrity import DataCheckError, orders_without_customer
from tillroll.operators.lineage import run_stamp, stamp_batch, stamp_lineage
from tillroll.plans.concurrent import run_all
from tillroll.plans.layers import FACT_PARTITION, SUMMARY_PARTITION
from tillroll.plans.steps import TwoSteps
from tillroll.sources.lake import Lake, replace_partitions, write_replace

#: Tables that a load adds rows to, with the key by which it knows those already there.
GROWING = {("silver", "orders"): "order_id", ("reject", "orders"): "order_id",
           ("reject", "orders_without_customer"): "order_id", ("reject", "items_without_product"): "order_item_id"}
WAITING_LINES = ("reject", "items_without_order")
FACT, SUMMARY = ("silver", "sales_enriched"), ("gold", "daily_sales_summary")


@dataclass(frozen=True)
class LateLoad:
    """Order days written anew, and the fact rows that were added to them."""

    days: int
    rows_added: int


class LateOrders:
    """Loads of late orders into the tables that a daily batch left in ``lake``."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake
        self._steps = TwoSteps(spark, lake, "late_orders")

    def _table(self, table: tuple[str, str]) -> DataFrame:
        return self.spark.read.parquet(self.lake.path(*table))

    def _prepared(self, table: tuple[str, str]) -> str:
        return f"{self._steps.folder}/{'_'.join(table)}"

    def load(self, raw_orders: DataFrame, batch: Batch, run_time: dt.datetime | None = None) -> LateLoad:
        """Add the ``raw_orders`` that are not on file yet, labelled ``batch``.

        Orders already loaded, valid or not, are left alone, so a repeated load
        changes nothing. Orders without an id are quarantined each time they come."""
        return self._steps.run(batch.batch_id, lambda: self._prepare(raw_orders, batch, run_time),
                               self._publish)

    def _prepare(self, raw_orders: DataFrame, batch: Batch, run_time: dt.datetime | None) -> None:
        def prepare(table: tuple[str, str], rows: DataFrame) -> DataFrame:
            path = self._prepared(table)
            write_replace(rows, path)
            return self.spark.read.parquet(path)

        known = self._table(("silver", "orders")).select("order_id").unionByName(
            self._table(("reject", "orders")).select("order_id"))
        arrived = raw_orders.join(known, "order_id", "left_anti").select(raw_orders.columns)
        tagged = quality.clean_and_tag(stamp_lineage(arrived, quality.ORDERS.source_table, run_time), quality.ORDERS)
        orders = prepare(("silver", "orders"), quality.split_valid(tagged, run_time))
        rejected = prepare(("reject", "orders"), quality.split_rejected(tagged, run_time))
        if arrived.count() != orders.count() + rejected.count():
            raise DataCheckError("late orders: valid and rejected rows don't add up to those that arrived")

        customers, products = self._table(("silver", "customers")), self._table(("silver", "products"))
        prepare(("reject", "orders_without_customer"), orders_without_customer(orders, customers, batch, run_time))
        waiting = self._table(WAITING_LINES)
        line_columns = [name for name in waiting.columns
                        if name not in ("_relationship_error", "_rejected_timestamp", "batch_id", "batch_date")]
        lines = sales.classify_lines(waiting, orders, customers, products)
        outcome = F.col("_outcome")
        still = prepare(WAITING_LINES, lines.filter(outcome == sales.VALID_ORDER_NOT_FOUND).select(waiting.columns))
        unsold = prepare(("reject", "items_without_product"), sales.line_rejects(
            lines.select(*line_columns, "_outcome"), line_columns, sales.PRODUCT_NOT_FOUND, batch, run_time))
        added = sales.fact_from_classified(lines.select([name for name in lines.columns if name not in ("batch_id", "batch_date")]),
                                           batch, run_time)
        self._prepare_days(added, batch, run_time)
        new = self.spark.read.parquet(self._prepared(FACT)).filter("_added").count()
        if waiting.count() != still.count() + unsold.count() + new:
            raise DataCheckError("late orders: lines that waited, that still wait and that were released don't add up")

    def _prepare_days(self, added: DataFrame, batch: Batch, run_time: dt.datetime | None) -> None:
        """Fact and summary of the touched days: rows already there and ``added`` ones, under the new label."""
        day = F.to_date("order_date")
        days = [row.day for row in added.select(day.alias("day")).distinct().collect()]  # one per calendar day at most
        there = self._table(FACT).filter(F.col(FACT_PARTITION).isin(days) if days else F.lit(False)).select(added.columns)
        there = stamp_batch(there.withColumn("_silver_processed_timestamp", run_stamp(run_time)), batch)
        rows = there.withColumn("_added", F.lit(False)).unionByName(added.withColumn("_added", F.lit(True)))
        write_replace(rows.withColumn(FACT_PARTITION, day), self._prepared(FACT))
        fact = self.spark.read.parquet(self._prepared(FACT))
        delivered = sales.delivered_sales(fact)
        write_replace(sales.daily_sales_summary(delivered, batch, run_time), self._prepared(SUMMARY))
        summary = self.spark.read.parquet(self._prepared(SUMMARY))
        reconcile.require_passed(reconcile.reconcile_measures(delivered, summary), "measures of the days written anew")

    def _publish(self) -> LateLoad:
        fact = self.spark.read.parquet(self._prepared(FACT))
        summary = self.spark.read.parquet(self._prepared(SUMMARY))

        def grow(table: tuple[str, str], key: str) -> None:
            there = self._table(table).select(key)
            new = self.spark.read.parquet(self._prepared(table)).join(there, key, "left_anti")
            new.select(self._table(table).columns).write.mode("append").parquet(self.lake.path(*table))

        run_all({
            "fact": lambda: replace_partitions(fact.drop("_added"), self.lake.path(*FACT), [FACT_PARTITION]),
            "summary": lambda: replace_partitions(summary, self.lake.path(*SUMMARY), [SUMMARY_PARTITION]),
            "waiting": lambda: write_replace(self.spark.read.parquet(self._prepared(WAITING_LINES)),
                                             self.lake.path(*WAITING_LINES)),
        } | {"/".join(table): (lambda table=table, key=key: grow(table, key)) for table, key in GROWING.items()})
        self._check_totals(fact, summary)
        size = fact.agg(F.count_distinct(FACT_PARTITION), F.count_if("_added")).first()
        return LateLoad(*size)

    def _check_totals(self, fact: DataFrame, summary: DataFrame) -> None:
        """The published days hold as many rows as were prepared for them."""
        for table, part, rows in ((FACT, FACT_PARTITION, fact), (SUMMARY, SUMMARY_PARTITION, summary)):
            days = [row[0] for row in rows.select(part).distinct().collect()]
            if days and self._table(table).filter(F.col(part).isin(days)).count() != rows.count():
                raise DataCheckError(f"late orders: {'.'.join(table)} doesn't hold the rows prepared for its days")
