"""Streaming aggregates of the stock movement feed.

The feed is a folder of Parquet files landing in order. Re-sent movements
(rows repeating a transaction id) are dropped with streaming deduplication,
whose state holds the ids seen so far; with ``dedup_horizon`` set, the state
only keeps ids within that event-time horizon of the newest landing time.
Aggregations run in update mode into the idempotent upsert sink, and all
state lives in the checkpoint, so a restarted query resumes where it stopped
and the result does not depend on how the feed is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.specs import RAW_SCHEMAS

MOVEMENT_TYPES = ("PURCHASE", "SALE", "RETURN", "ADJUSTMENT")


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The movement feed as a stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["inventory_transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _dedup(feed: DataFrame, dedup_horizon: str | None) -> DataFrame:
    if dedup_horizon:
        landed = feed.withColumn("_landed", F.col("created_timestamp").cast("timestamp"))
        return landed.withWatermark("_landed", dedup_horizon).dropDuplicatesWithinWatermark(["transaction_id"])
    return feed.dropDuplicates(["transaction_id"])


def inventory_positions(feed: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Running movement count and units bought, sold, returned and adjusted
    per store and product. Other or NULL types count as movements only."""
    moves = _dedup(feed, dedup_horizon).withColumn("_type", F.upper(F.trim("transaction_type")))
    sums = [F.coalesce(F.sum(F.when(F.col("_type") == t, F.col("quantity"))), F.lit(0)).cast("long").alias(a)
            for t, a in zip(MOVEMENT_TYPES, ("purchased", "sold", "returned", "adjusted"))]
    return moves.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("movements"), *sums)


def hourly_movements(feed: DataFrame, lateness_days: int = 30, dedup_horizon: str | None = None) -> DataFrame:
    """Movements and units per store and hour of the movement time.

    A row landing more than ``lateness_days`` after its movement time is
    dropped; a row without landing time counts."""
    late = F.col("created_timestamp") > F.col("transaction_timestamp") + F.make_dt_interval(F.lit(lateness_days))
    kept = feed.filter(F.col("created_timestamp").isNull() | ~late | F.col("transaction_timestamp").isNull())
    moves = _dedup(kept, dedup_horizon).filter(F.col("transaction_timestamp").isNotNull())
    hours = moves.groupBy("store_id", F.window("transaction_timestamp", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").cast("long").alias("units"))
    return hours.select("store_id", F.col("_w.start").alias("window_start"), "movements", "units")
