"""Joins that hold up when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy with more than this share of the rows, so at most 1 / HEAVY_SHARE keys are.
HEAVY_SHARE = 0.001


def lookup(rows: DataFrame, table: DataFrame, key: str, total: int, weight: str = "n") -> DataFrame:
    """Left join of ``rows`` with a ``table`` of one row per non-NULL ``key``.

    ``weight`` is the table's column with the number of rows that carry the
    key, ``total`` the number of all rows; the column is dropped. Heavy keys,
    of which there can be a thousand at most, are broadcast, so their rows stay
    where they are; all others are joined by a shuffle."""
    heavy = table.filter(F.col(weight) > total * HEAVY_SHARE).drop(weight)
    light = table.filter(F.col(weight) <= total * HEAVY_SHARE).drop(weight)
    of_heavy = rows.join(F.broadcast(heavy), key)
    of_light = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key, "left")
    return of_heavy.unionByName(of_light)
