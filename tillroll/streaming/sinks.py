"""An idempotent upsert sink for aggregations in update mode.

Each micro-batch's updated rows are written with ``foreachBatch`` into a
folder named after the batch id, replacing it, so a batch replayed after a
failure rewrites the same folder instead of appending twice. Readers take,
for every key, the row of the newest batch that holds it (one aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch_id"


def start_upsert(stream: DataFrame, path: str, checkpoint: str, query_name: str | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start writing an update-mode aggregation into the versioned sink at ``path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}"))

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, path: str, schema, keys: Sequence[str]) -> DataFrame:
    """Current contents of the sink: per key, the row of the newest batch."""
    full = schema.add(BATCH_COLUMN, "long")
    rows = spark.read.schema(full).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
