"""Scans of the delivered operational tables.

Each table is one Parquet dataset named after the table. Tables are read with
their declared schema so that a missing file footer or a drifted type fails
early, and so that Catalyst can push filters and prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.specs import CHANGE_SCHEMAS, RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table or change feed with its declared schema."""
    schema = RAW_SCHEMAS.get(name) or CHANGE_SCHEMAS.get(name)
    if schema is None:
        raise ValueError(f"unknown source table {name!r}")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
