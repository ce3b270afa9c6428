"""The daily delivered sales summary, kept current from streams of changes.

Orders and order lines are held as tables of their latest rows. Each batch of
changes is merged into them, and the days of all orders that it touches, where
they were and where they are now, are summed up anew. Old figures so disappear
by themselves when an order is cancelled, moved or deleted. The stream keeps
no state in memory, and the result doesn't depend on how the feeds are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.context import Batch
from tillroll.operators import quality, sales
from tillroll.operators.lineage import stamp_lineage
from tillroll.plans.concurrent import run_all
from tillroll.plans.layers import SUMMARY_PARTITION
from tillroll.plans.steps import TwoSteps
from tillroll.sources.keyed import KeyedTable, newest_rows
from tillroll.sources.lake import Lake, replace_partitions, write_replace
from tillroll.specs import CHANGE_SCHEMAS, RAW_SCHEMAS

#: Each feed with the table it changes.
FEEDS = {"order_changes": "sales_orders", "order_item_changes": "order_items"}
_KEYS = {"sales_orders": "order_id", "order_items": "order_item_id"}


def read_changes(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream: ``feed`` names a row's feed, the column of that name holds the row."""
    streams = []
    for feed, path in paths.items():
        reader = spark.readStream.schema(CHANGE_SCHEMAS[feed])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        row = F.struct(*CHANGE_SCHEMAS[feed].fieldNames())
        streams.append(reader.parquet(path).select(F.lit(feed).alias("feed"), *[
            (row if other == feed else F.lit(None).cast(CHANGE_SCHEMAS[other])).alias(other) for other in FEEDS]))
    return streams[0].unionByName(streams[1])


class DeliveredSales:
    """The summary of one lake and the tables it is made from.

    ``customers`` and ``products`` are the cleaned ones. A deleted row is
    remembered for ``late_by`` after its deletion, as an older change of it may
    still land, and then forgotten."""

    def __init__(self, spark: SparkSession, lake: Lake, customers: DataFrame, products: DataFrame, batch: Batch,
                 late_by: str = "60 days", keys_per_part: int = 1_000_000):
        self._spark, self._lake, self._batch, self._late_by = spark, lake, batch, late_by
        self._customers, self._products = customers, products
        change = [T.StructField("change_id", T.LongType()), T.StructField("operation", T.StringType()),
                  T.StructField("changed_at", T.TimestampNTZType())]
        self.tables = {table: KeyedTable(spark, lake.path("state", table), key, T.StructType(RAW_SCHEMAS[table].fields + change),
                                         keys_per_part) for table, key in _KEYS.items()}
        self._summary = lake.path("gold", "daily_sales_summary")
        self._steps = TwoSteps(spark, lake, "sales_changes")

    def start_from(self, orders: DataFrame, items: DataFrame) -> None:
        """Take over the extracted tables, which all changes come after."""
        unchanged = {"change_id": F.lit(-1).cast("long"), "operation": F.lit("EXTRACT"),
                     "changed_at": F.lit(None).cast("timestamp_ntz")}
        rows = {"sales_orders": orders.withColumns(unchanged), "order_items": items.withColumns(unchanged)}
        run_all({table: (lambda table=table: self.tables[table].create(rows[table])) for table in rows})
        write_replace(self._summed_up(*(self.tables[table].rows() for table in _KEYS)), self._summary, [SUMMARY_PARTITION])

    def _summed_up(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        def valid(rows: DataFrame, spec: quality.EntitySpec) -> DataFrame:
            there = rows.filter(F.col("operation") != "DELETE").select(RAW_SCHEMAS[spec.raw_table].fieldNames())
            return quality.split_valid(quality.clean_and_tag(stamp_lineage(there, spec.source_table), spec))

        fact = sales.sales_enriched(valid(items, quality.ORDER_ITEMS), valid(orders, quality.ORDERS), self._customers,
                                    self._products, self._batch)
        return sales.daily_sales_summary(sales.delivered_sales(fact), self._batch)

    def _prepare(self, changes: DataFrame, folder: str) -> None:
        changed = {}
        for feed, table in FEEDS.items():
            rows = changes.filter(F.col("feed") == feed).select(f"{feed}.*")
            newest = rows.agg(F.max("changed_at")).first()[0]
            forgotten = F.lit(False) if newest is None else (
                (F.col("operation") == "DELETE") & (F.col("changed_at") < F.lit(newest) - F.expr(f"INTERVAL {self._late_by}")))
            merged = newest_rows(self.tables[table].touched(rows), rows, _KEYS[table], "change_id")
            self.tables[table].prepare(merged.filter(~F.coalesce(forgotten, F.lit(False))), f"{folder}/{table}")
            changed[table] = rows.select(_KEYS[table]).distinct()
        before = {table: self.tables[table].rows() for table in _KEYS}
        after = {table: self.tables[table].after(f"{folder}/{table}") for table in _KEYS}

        touched = changed["sales_orders"]
        for state in (before, after):
            lines = state["order_items"].join(changed["order_items"], "order_item_id", "left_semi")
            touched = touched.unionByName(lines.select("order_id"))
        touched = touched.distinct()
        day = F.to_date("order_date").alias("day")
        days = before["sales_orders"].join(touched, "order_id", "left_semi").select(day).unionByName(
            after["sales_orders"].join(touched, "order_id", "left_semi").select(day))
        days = [row.day for row in days.filter("day IS NOT NULL").distinct().collect()]  # one per calendar day at most

        orders = after["sales_orders"].filter(F.to_date("order_date").isin(days) if days else F.lit(False))
        summary = self._summed_up(orders, after["order_items"])
        # A day left without sales needs a row to replace its old ones; readers pass over it.
        none = self._spark.createDataFrame([(day, 0) for day in days], "sales_date date, total_orders long")
        write_replace(summary.unionByName(none, allowMissingColumns=True), f"{folder}/summary")

    def _publish(self, folder: str) -> None:
        summary = self._spark.read.parquet(f"{folder}/summary")
        run_all({"summary": lambda: replace_partitions(summary, self._summary, [SUMMARY_PARTITION])} | {
            table: (lambda table=table: self.tables[table].publish(f"{folder}/{table}")) for table in _KEYS})

    def apply(self, changes: DataFrame, batch_number: int) -> None:
        """Bring tables and summary up to date; a batch that is applied again changes nothing."""
        folder = self._steps.folder
        changes.persist()
        try:
            self._steps.run(str(batch_number), lambda: self._prepare(changes, folder), lambda: self._publish(folder))
        finally:
            changes.unpersist()

    def follow(self, changes: DataFrame, checkpoint: str) -> StreamingQuery:
        """Apply all changes that are there now, batch by batch."""
        return (changes.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def summary(self) -> DataFrame:
        """The daily summary as of the last batch."""
        empty = self._summed_up(*(self._spark.createDataFrame([], self.tables[table].schema) for table in _KEYS))
        return self._spark.read.schema(empty.schema).parquet(self._summary).filter("total_orders > 0").select(empty.columns)
