"""Tables of the latest row per key, changed in place part by part."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.lake import replace_partitions, write_replace

PART = "key_range"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table split by ranges of its whole-number ``key``.

    A row never moves to another part, and keys given out in order keep recent
    rows together, so a merge of recent changes rewrites few parts. Rows without
    a key share one part."""

    spark: SparkSession
    path: str
    key: str
    schema: T.StructType
    keys_per_part: int = 1_000_000

    def _parted(self, rows: DataFrame) -> DataFrame:
        part = F.floor(F.col(self.key) / self.keys_per_part).cast("long")
        return rows.select(*self.schema.fieldNames(), F.coalesce(part, F.lit(-1).cast("long")).alias(PART))

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(PART, T.LongType())])).parquet(path)

    def create(self, rows: DataFrame) -> None:
        write_replace(self._parted(rows), self.path, [PART])

    def rows(self) -> DataFrame:
        return self._read(self.path).select(self.schema.fieldNames())

    def touched(self, changes: DataFrame) -> DataFrame:
        """The rows of all parts that ``changes`` fall into."""
        parts = [row[0] for row in self._parted(changes).select(PART).distinct().collect()]
        return self._read(self.path).filter(F.col(PART).isin(parts) if parts else F.lit(False)).select(self.schema.fieldNames())

    def prepare(self, merged: DataFrame, folder: str) -> None:
        """Write new contents of whole parts to ``folder``."""
        write_replace(self._parted(merged), folder)

    def after(self, folder: str) -> DataFrame:
        """The table's rows as they will be once what ``prepare`` wrote is published."""
        prepared = self._read(folder)
        parts = [row[0] for row in prepared.select(PART).distinct().collect()]
        return self._read(self.path).filter(~F.col(PART).isin(parts) if parts else F.lit(True)).unionByName(prepared).select(
            self.schema.fieldNames())

    def publish(self, folder: str) -> None:
        replace_partitions(self._read(folder), self.path, [PART])


def newest_rows(stored: DataFrame, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Of all rows with the same ``key``, the one with the highest ``order``; rows without a key all stay."""
    both = stored.unionByName(changes)
    names = [name for name in both.columns if name != key]
    latest = both.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*names), order).alias("row"))
    return latest.select(key, "row.*").unionByName(both.filter(F.col(key).isNull()).select(key, *names).distinct())
