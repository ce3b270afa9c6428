"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("recency_days", "orders", "net_sales")


def purchase_habits(delivered: DataFrame) -> DataFrame:
    """Time of the last order, number of orders and spend per customer."""
    return delivered.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("net_line_amount"), F.lit(0)).cast("double").alias("net_sales"))


def segment_customers(habits: DataFrame, most_segments: int = 6, seed: int = 42) -> DataFrame:
    """Each customer of ``habits`` with ``recency_days``, from its last order to the
    newest of all, its ``segment``, from 1 for the lowest mean spend, and the
    ``silhouette`` of the clustering.

    Measures are put on a log scale, as a few accounts buy very much, and given
    the same spread. The number of segments, from two up to ``most_segments``, is
    the one with the best silhouette. With fewer than three different customers
    all are one segment. ``habits`` should be a stored table: the same rows in the
    same files give the same segments for the same ``seed``."""
    newest = habits.agg(F.max("last_order_date")).first()[0]
    recency = F.date_diff(F.lit(newest).cast("timestamp_ntz"), "last_order_date")
    habits = habits.select("customer_id", recency.alias("recency_days"), "orders", "net_sales")
    logs = habits.select("*", *[F.log1p(F.greatest(name, F.lit(0))).alias(f"_{name}") for name in MEASURES])
    different = logs.select([f"_{name}" for name in MEASURES]).distinct().limit(most_segments + 1).count()
    if different < 3:
        return habits.withColumns({"segment": F.lit(1), "silhouette": F.lit(None).cast("double")})
    scaled = Pipeline(stages=[VectorAssembler(inputCols=[f"_{name}" for name in MEASURES], outputCol="_raw"),
                              StandardScaler(withMean=True, inputCol="_raw", outputCol="_scaled")]).fit(logs).transform(logs)
    scaled = scaled.select("customer_id", *MEASURES, "_scaled").persist()
    try:
        judge = ClusteringEvaluator(featuresCol="_scaled", predictionCol="_cluster")
        models = [KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="_cluster").fit(scaled)
                  for k in range(2, min(most_segments, different - 1) + 1)]
        scores = [judge.evaluate(model.transform(scaled)) for model in models]
    finally:
        scaled.unpersist()
    best = max(range(len(models)), key=scores.__getitem__)
    found = models[best].transform(scaled)
    order = Window.orderBy("spend", "_cluster")  # one row per segment
    numbers = found.groupBy("_cluster").agg(F.avg("net_sales").alias("spend")).select(
        "_cluster", F.row_number().over(order).alias("segment"))
    return found.join(F.broadcast(numbers), "_cluster").select(
        "customer_id", *MEASURES, "segment", F.lit(float(scores[best])).alias("silhouette"))
