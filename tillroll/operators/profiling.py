"""Profiling of raw tables and reports over the batch run log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.derive import assign_surrogate_keys
from tillroll.operators.integrity import union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table (repeated rows count each time)."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table, with the table's row count.

    One aggregate per table computes all of its column counts in one scan;
    the wide row is then turned into one row per column."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.selectExpr("count(1) AS _rows",
                             *[f"count_if(`{c}` IS NULL) AS _n{i}" for i, c in enumerate(cols)])
        pairs = ", ".join(f"named_struct('column_name', '{c}', 'null_count', _n{i})" for i, c in enumerate(cols))
        frames.append(wide.selectExpr(f"'{name}' AS table_name", f"inline(array({pairs}))", "_rows AS row_count"))
    return union_all(frames)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value of each column as stored, NULL included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).distinct()


def blank_rows(df: DataFrame, column: str, key: str) -> DataFrame:
    """Rows whose column is NULL or the empty string (spaces are not blank)."""
    c = F.col(column)
    return df.filter(c.isNull() | (c == F.lit(""))).select(key, column)


def preview(df: DataFrame, columns: list[str], key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``key`` with the chosen columns: a top-n, so
    each task sends at most n rows to the final sort."""
    return df.select(*columns).orderBy(key).limit(n)


def live_rows(df: DataFrame, active_only: bool = False) -> DataFrame:
    """Rows that are not soft-deleted (and active, for products).

    A NULL flag excludes the row. The filter reaches the Parquet scan."""
    cond = F.col("is_deleted") == F.lit(False)
    if active_only:
        cond = cond & (F.col("is_active") == F.lit(True))
    return df.filter(cond)


SUCCESS = "SUCCESS"
FAILED = "FAILED"


def load_history(run_log: DataFrame) -> DataFrame:
    """Successful loads per target table, newest first, with predecessor.

    Loads get consecutive keys in (target, newest first) order from range
    partitions, so a target with a long history is spread over many tasks;
    a load's position is its key less the first key of its target, and its
    predecessor is the load holding the next key, found by an equi-join."""
    ok = run_log.filter(F.col("status") == F.lit(SUCCESS)).select(
        "target_table", "run_id", "batch_id", "start_timestamp", F.col("load_type").alias("operation"))
    order = [F.col("target_table").asc_nulls_last(), F.col("start_timestamp").desc_nulls_last(),
             F.col("run_id").desc_nulls_last()]
    keyed = assign_surrogate_keys(ok, order, key_name="_k")
    first = keyed.groupBy("target_table").agg(F.min("_k").alias("_first"))
    nxt = keyed.select((F.col("_k") - 1).alias("_k"), F.col("run_id").alias("_next_run"),
                       F.col("target_table").alias("_next_target"))
    out = keyed.join(first, "target_table").join(nxt, "_k", "left")
    same = F.col("_next_target").eqNullSafe(F.col("target_table"))
    return out.select(
        "target_table", "run_id", "batch_id", "start_timestamp", "operation",
        (F.col("_k") - F.col("_first") + 1).cast("int").alias("load_seq"),
        F.when(same, F.col("_next_run")).alias("previous_run_id"))


def error_tail(message: F.Column) -> F.Column:
    """Last non-blank line of a multi-line message, with surrounding
    whitespace removed; NULL when there is none."""
    lines = F.split(message, r"\r\n|\r|\n")
    kept = F.filter(lines, lambda x: F.length(F.regexp_replace(x, r"\s", "")) > 0)
    last = F.when(F.size(kept) > 0, F.element_at(kept, -1))
    return F.regexp_replace(last, r"^\s+|\s+$", "")


def failed_task_report(run_log: DataFrame) -> DataFrame:
    """Failed attempts per batch and target, whether a later success
    recovered them, and the headline of the latest failure.

    One aggregate per (batch, target): no join back to the log."""
    status = F.col("status")
    failed, success = status == F.lit(FAILED), status == F.lit(SUCCESS)
    logs = run_log.filter(failed | success)
    agg = logs.groupBy("batch_id", "target_table").agg(
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("start_timestamp"))).alias("last_failed_at"),
        F.max(F.when(success, F.col("start_timestamp"))).alias("_last_success"),
        F.max_by(F.when(failed, F.col("error_message")),
                 F.when(failed, F.struct("start_timestamp", "run_id"))).alias("_latest_error"),
    )
    return agg.filter(F.col("failures") > 0).select(
        "batch_id", "target_table", "failures", "last_failed_at",
        F.coalesce(F.col("_last_success") > F.col("last_failed_at"), F.lit(False)).alias("recovered"),
        error_tail(F.col("_latest_error")).cast(T.StringType()).alias("error_tail"))
