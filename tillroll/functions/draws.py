"""Repeatable pseudo-random draws keyed by row content.

A draw is a 64-bit hash of (seed, salt, key columns). It depends only on the
row, never on partitioning or task order, so re-running a job or losing an
executor mid-stage reproduces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """A non-negative long hash of the seed, a salt naming the draw, and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.abs(F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols) % F.lit(1 << 62))


def uniform_int(seed: int, salt: str, low: int | Column, high: int | Column, *keys: Column | str) -> Column:
    """A long drawn uniformly from [low, high] (inclusive)."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    span = (hi - lo + F.lit(1)).cast("long")
    return (lo + F.pmod(draw(seed, salt, *keys), span)).cast("long")


def unit_interval(seed: int, salt: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) on a grid of one millionth."""
    return F.pmod(draw(seed, salt, *keys), F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def weighted_choice(seed: int, salt: str, values: Sequence, weights: Sequence[float], *keys: Column | str) -> Column:
    """One of ``values`` drawn with the given relative weights."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    total = float(sum(weights))
    u = unit_interval(seed, salt, *keys)
    cumulative = 0.0
    expr = None
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
