"""Layered Parquet lake: replace-style writes, read-back and file inspection.

A table is a Parquet dataset at ``<root>/<layer>/<name>``. Writes replace the
whole table, so re-running a task never appends twice. A written table is
read back with its schema (an empty partitioned directory cannot be read
without one), which also cuts the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lake:
    """Root folder of the raw, cleaned, quarantine and reporting layers."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"


def write_replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``.

    With partition columns, rows are brought together by them and adaptive
    execution sizes the writing tasks by the data: small partition values share
    a task and a heavy one is split over several, whatever the number of
    shuffle partitions."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for;
    all others keep their data files."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table back with its known schema, columns in order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def file_stats(spark: SparkSession, path: str, schema) -> DataFrame:
    """One row per data file of a table: path, format, rows and size in bytes."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"),
                  F.col("_metadata.file_size").alias("file_size_bytes"))
        .groupBy("file_path", "file_size_bytes")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select("file_path", F.lit("PARQUET").alias("file_format"), "record_count", "file_size_bytes")
    )


def partition_stats(spark: SparkSession, path: str, schema, partition_column: str) -> DataFrame:
    """Rows and data files per partition value of a partitioned table."""
    df = spark.read.schema(schema).parquet(path)
    return (
        df.groupBy(F.col(partition_column))
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.count_distinct(F.col("_metadata.file_path")).alias("file_count"))
    )


def publish_table(spark: SparkSession, name: str, path: str, schema, partition_by: Sequence[str] = ()) -> None:
    """Create or replace the catalog entry ``<layer>.<table>`` over a written
    table, creating the layer's namespace at the lake folder if needed.

    The entry is external: dropping it never deletes data, and re-publishing
    after a replace-write points it at exactly the partitions on disk."""
    layer, _, table = name.rpartition(".")
    if layer:
        namespace_path = path.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}` LOCATION '{namespace_path}'")
    ident = ".".join(f"`{part}`" for part in name.split("."))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {ident} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table by its qualified name."""
    return spark.table(name)
