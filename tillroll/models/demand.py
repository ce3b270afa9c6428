"""Daily demand per product and store for the coming weeks.

Most products sell on few days in any one store, so a series of its own has
little to learn from. A forecast is the series' recent level times the weekday
profile of its store, all series at once in a few aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["store_id", "product_id"]
#: Weeks that the level of a series and the profile of a store are taken from.
LEVEL_WEEKS = 8
HORIZON_DAYS = 28


def daily_units(delivered: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered units per store, product and day with any; the store comes from the order."""
    stores = orders.select("order_id", "store_id")
    return (delivered.select("order_id", "product_id", "quantity", F.to_date("order_date").alias("day"))
            .join(stores, "order_id").groupBy(*SERIES, "day").agg(F.sum("quantity").alias("units")))


def forecast(units: DataFrame, last_day: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """``expected_units`` of each series for each of the ``days`` after ``last_day``, from sales up to it."""
    first = last_day - dt.timedelta(weeks=LEVEL_WEEKS)
    recent = units.filter((F.col("day") > F.lit(first)) & (F.col("day") <= F.lit(last_day)))
    level = recent.groupBy(*SERIES).agg((F.sum("units") / (7 * LEVEL_WEEKS)).alias("level"))
    by_weekday = recent.groupBy("store_id").agg(*[
        F.coalesce(F.sum(F.when(F.weekday("day") == day, F.col("units"))), F.lit(0)).alias(f"_{day}") for day in range(7)])
    total = sum((F.col(f"_{day}") for day in range(7)), F.lit(0))
    share = F.array(*[F.coalesce(F.try_divide(F.col(f"_{day}") * 7, total), F.lit(1.0)) for day in range(7)])
    coming = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=days)))
    rows = level.join(by_weekday.select("store_id", share.alias("profile")), "store_id")
    rows = rows.select(*SERIES, "level", "profile", F.explode(coming).alias("forecast_date"))
    return rows.select(*SERIES, "forecast_date",
                       (F.col("level") * F.get("profile", F.weekday("forecast_date"))).alias("expected_units"))


def backtest(units: DataFrame, last_day: dt.date, days: int = HORIZON_DAYS) -> tuple[float, float]:
    """Root mean square errors over the ``days`` up to ``last_day``: of the forecast
    made before them, and of repeating the same weekday of the last week before them.

    Days without sales count as zero for every series that either side names."""
    start = last_day - dt.timedelta(days=days)
    held_out = units.filter((F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(last_day)))
    week = units.filter((F.col("day") > F.lit(start - dt.timedelta(days=7))) & (F.col("day") <= F.lit(start)))
    weeks = F.explode(F.sequence(F.lit(1), F.lit(-(-days // 7))))
    repeated = week.select(*SERIES, "units", "day", weeks.alias("week")).select(
        *SERIES, F.date_add("day", F.col("week") * 7).alias("day"), F.col("units").alias("naive"))
    none = F.lit(None).cast("double")
    rows = held_out.select(*SERIES, "day", F.col("units").cast("double").alias("units"), none.alias("expected"), none.alias("naive"))
    rows = rows.unionByName(forecast(units, start, days).select(
        *SERIES, F.col("forecast_date").alias("day"), none.alias("units"), F.col("expected_units").cast("double").alias("expected"),
        none.alias("naive")))
    rows = rows.unionByName(repeated.filter(F.col("day") <= F.lit(last_day)).select(
        *SERIES, "day", none.alias("units"), none.alias("expected"), F.col("naive").cast("double").alias("naive")))
    each = rows.groupBy(*SERIES, "day").agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                                              for name in ("units", "expected", "naive")])
    series = each.select(*SERIES).distinct().count()
    sums = each.agg(*[F.sum((F.col(name) - F.col("units")) ** 2) for name in ("expected", "naive")]).first()
    return tuple(((found or 0.0) / max(1, series * days)) ** 0.5 for found in sums)


def demand_forecast(units: DataFrame) -> DataFrame:
    """Forecast for the weeks after the last sale, with both errors of the last weeks held out.

    An empty table gives an empty forecast."""
    last_day = units.agg(F.max("day")).first()[0]
    if last_day is None:
        return forecast(units, dt.date(2000, 1, 1)).withColumns({"backtest_error": F.lit(0.0), "naive_error": F.lit(0.0)})
    error, naive = backtest(units, last_day)
    return forecast(units, last_day).withColumns({"backtest_error": F.lit(error), "naive_error": F.lit(naive)})
