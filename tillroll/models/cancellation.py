"""Risk that an order will be cancelled, from what is known when it is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the time between the first and the last order that the model learns from.
LEARNING_SHARE = 0.8
CATEGORIES = ("store", "payment_method", "state", "weekday", "month", "hour")
NUMBERS = ("lines", "units", "value", "age")


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per finished order: features, ``placed_at`` and whether it was ``cancelled``.

    Line totals are left out, since they become 0 when an order is cancelled."""
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    people = customers.select("customer_id", "state", "date_of_birth")
    rows = orders.filter(F.col("order_status").isin("DELIVERED", "CANCELLED")).join(basket, "order_id", "left").join(
        people, "customer_id", "left")
    texts = {"store": F.col("store_id"), "payment_method": F.col("payment_method"), "state": F.col("state"),
             "weekday": F.weekday("order_date"), "month": F.month("order_date"), "hour": F.hour("order_date")}
    numbers = {"lines": F.col("lines"), "units": F.log1p(F.greatest("units", F.lit(0))), "value": F.log1p(F.greatest("value", F.lit(0))),
               "age": F.date_diff("order_date", "date_of_birth") / 3652.5}
    return rows.select(
        "order_id", F.col("order_date").alias("placed_at"), (F.col("order_status") == "CANCELLED").cast("int").alias("cancelled"),
        *[F.coalesce(value.cast("string"), F.lit("none")).alias(name) for name, value in texts.items()],
        *[F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in numbers.items()])


def cancellation_risk(features: DataFrame) -> DataFrame:
    """``risk`` of each of the later orders by a model of the earlier ones.

    ``model_auc`` is the area under the curve over these later orders, to be held
    against ``constant_auc``, the 0.5 of a guess that is the same for all. Without
    both outcomes among the earlier orders, every order gets their mean."""
    times = F.unix_micros(F.col("placed_at").cast("timestamp"))
    first, last = features.agg(F.min(times), F.max(times)).first()
    split = F.lit(0 if first is None else int(first + (last - first) * LEARNING_SHARE))
    early, late = features.filter(times <= split), features.filter(times > split)
    mean = early.agg(F.avg("cancelled")).first()[0]
    if mean in (None, 0.0, 1.0):
        scored, area = late.withColumn("risk", F.lit(mean).cast("double")), 0.5
    else:
        model = Pipeline(stages=[
            FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=1 << 12),
            LogisticRegression(labelCol="cancelled", regParam=0.01, maxIter=50)]).fit(early)
        scored = model.transform(late)
        area = BinaryClassificationEvaluator(labelCol="cancelled").evaluate(scored)
        scored = scored.withColumn("risk", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("order_id", "placed_at", "cancelled", "risk", F.lit(float(area)).alias("model_auc"),
                         F.lit(0.5).alias("constant_auc"))
