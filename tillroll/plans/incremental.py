"""Incremental maintenance of the cleaned orders table.

Each load takes only the source rows updated at or after the stored watermark
that differ from the stored ones, cleans and validates them, and merges them by
``order_id`` into one table of valid and quarantined rows, told apart by
``dq_errors``: a new key is inserted, a changed key replaced, and when both sides
carry an update time the newer one wins. The table is split by ranges of
order_id, and only ranges with a changed order are rewritten.

The state row (version, watermark) is appended last, so a load interrupted before
it is simply redone, and re-running a finished load finds no changed rows and
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.times import wall_clock
from tillroll.operators import quality
from tillroll.operators.lineage import stamp_lineage
from tillroll.plans.steps import TwoSteps
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.lake import Lake, read_table
from tillroll.specs import RAW_SCHEMAS

STATE_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("watermark", T.TimestampNTZType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])


@dataclass(frozen=True)
class LoadResult:
    version: int
    rows_loaded: int
    watermark: dt.datetime | None


class IncrementalOrders:
    """The incrementally maintained cleaned orders of one lake."""

    spec = quality.ORDERS

    def __init__(self, spark: SparkSession, lake: Lake, orders_per_part: int = 1_000_000):
        self.spark = spark
        self.state_path = lake.path("state", "silver_orders_loads")
        spark.createDataFrame([], STATE_SCHEMA).write.mode("append").parquet(self.state_path)
        schema = self._tagged(spark.createDataFrame([], RAW_SCHEMAS[self.spec.raw_table])).schema
        self._table = KeyedTable(spark, lake.path("silver", "orders_tagged"), "order_id", schema, orders_per_part)
        self._steps = TwoSteps(spark, lake, "silver_orders_merges")

    def _tagged(self, source: DataFrame) -> DataFrame:
        return quality.clean_and_tag(stamp_lineage(source, self.spec.source_table), self.spec)

    def _state(self):
        rows = (read_table(self.spark, self.state_path, STATE_SCHEMA)
                .orderBy(F.col("version").desc()).limit(1).collect())
        return rows[0] if rows else None

    def load(self, source: DataFrame) -> LoadResult:
        state = self._state()
        if state is None:
            incoming = self._tagged(source)
            self._table.create(incoming)
            return self._loaded(1, None, _size(incoming))
        self._steps.finish(self._publish)
        watermark = state["watermark"]
        changed = source if watermark is None else source.filter(F.col("updated_timestamp") >= wall_clock(watermark))
        incoming = self._tagged(changed)
        incoming = without_stored(incoming, self._table.touched(incoming)).persist()
        try:
            size = _size(incoming)
            if size["n"] == 0:
                return LoadResult(state["version"], 0, watermark)
            self._steps.run("merge", lambda: self._table.prepare(
                merge_newer(self._table.touched(incoming), incoming, "order_id"), self._steps.folder), self._publish)
            return self._loaded(state["version"] + 1, watermark, size)
        finally:
            incoming.unpersist()

    def _publish(self) -> None:
        self._table.publish(self._steps.folder)

    def _loaded(self, version: int, watermark: dt.datetime | None, counts: Row) -> LoadResult:
        new_mark = max([t for t in (watermark, counts["top"]) if t is not None], default=None)
        self.spark.createDataFrame([(version, new_mark, counts["n"], dt.datetime.now(dt.timezone.utc))],
                                   STATE_SCHEMA).write.mode("append").parquet(self.state_path)
        return LoadResult(version, counts["n"], new_mark)

    def valid(self) -> DataFrame:
        """The cleaned orders."""
        return quality.split_valid(self._table.rows())

    def rejected(self) -> DataFrame:
        """The quarantined orders with their rule codes."""
        return quality.split_rejected(self._table.rows())


def _size(incoming: DataFrame) -> Row:
    return incoming.agg(F.count(F.lit(1)).alias("n"), F.max("updated_timestamp").alias("top")).first()


def without_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows that differ from the stored row of their order in more than the time of ingestion."""
    names = [name for name in incoming.columns if name not in ("ingestion_timestamp", "dq_errors")]
    old = stored.select([F.col(name).alias(f"_{name}") for name in names])
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names])
    return incoming.join(old, same, "left_anti")


def merge_newer(current: DataFrame, incoming: DataFrame, key: str, ts: str = "updated_timestamp") -> DataFrame:
    """Merge by key: incoming rows win unless the current row is strictly newer.

    One full outer join on the key; each key yields exactly one row."""
    cols = current.columns
    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in cols])
    inc = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in cols])
    joined = cur.join(inc, F.col(f"_c_{key}") == F.col(f"_i_{key}"), "full_outer")
    take_current = F.col(f"_i_{key}").isNull() | (
        F.col(f"_c_{ts}").isNotNull() & F.col(f"_i_{ts}").isNotNull() & (F.col(f"_c_{ts}") > F.col(f"_i_{ts}")))
    return joined.select(*[F.when(take_current, F.col(f"_c_{c}")).otherwise(F.col(f"_i_{c}")).alias(c)
                           for c in cols])
