"""Lineage and batch stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import Batch
from tillroll.specs import DEFAULT_SOURCE_SYSTEM


def stamp_lineage(df: DataFrame, source_table: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Raw-layer copy: overwrite ``source_system`` with the source database's
    name and add ``ingestion_timestamp`` and ``source_table``."""
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return df.withColumns({
        "source_system": F.lit(DEFAULT_SOURCE_SYSTEM),
        "ingestion_timestamp": stamp,
        "source_table": F.lit(source_table),
    })


def stamp_batch(df: DataFrame, batch: Batch) -> DataFrame:
    """Add ``batch_id`` and ``batch_date`` columns."""
    return df.withColumns({
        "batch_id": F.lit(batch.batch_id).cast("string"),
        "batch_date": F.lit(batch.batch_date).cast("date"),
    })


def run_stamp(run_time: dt.datetime | None = None):
    """A processing timestamp column: the given time, or the query's time."""
    return F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
