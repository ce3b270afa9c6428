"""The daily batch: ten tasks run one at a time under one batch label.

Every attempt of a task appends one row to the run log (the audit table's
schema). A failed task is retried; if it fails again the run stops and later
tasks do not run. Because every task replaces its outputs, a run restarted
with ``resume=True`` skips the tasks that already succeeded for this batch
and redoes the rest, ending with the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.context import Batch
from tillroll.operators import quality
from tillroll.operators.lineage import stamp_lineage
from tillroll.plans import layers
from tillroll.sources.lake import Lake, read_table
from tillroll.specs import MANIFEST, MANIFEST_SOURCE_FILE, RAW_SCHEMAS

PIPELINE_NAME = "daily_sales_batch"
RUN_LOG = ("audit", "etl_run_history")

# Task name and the table it replaces, in run order.
TASKS: tuple[tuple[str, str], ...] = (
    ("bronze_customers", "bronze.customers"),
    ("bronze_products", "bronze.products"),
    ("bronze_orders", "bronze.orders"),
    ("bronze_order_items", "bronze.order_items"),
    ("silver_customers", "silver.customers"),
    ("silver_products", "silver.products"),
    ("silver_orders", "silver.orders"),
    ("silver_order_items", "silver.order_items"),
    ("silver_sales_enriched", "silver.sales_enriched"),
    ("gold_daily_sales_summary", "gold.daily_sales_summary"),
)

_SPECS = {spec.entity: spec for spec in quality.ENTITIES}

RESULT_SCHEMA = T.StructType([
    T.StructField("task_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()),
])


class BatchFailed(RuntimeError):
    """A task failed after its retries; later tasks did not run."""


@dataclass
class RunLog:
    """Append-only run log stored in the lake."""

    spark: SparkSession
    lake: Lake

    @property
    def path(self) -> str:
        return self.lake.path(*RUN_LOG)

    def ensure(self) -> "RunLog":
        """Create the log as an empty table if it does not exist yet."""
        self.spark.createDataFrame([], RAW_SCHEMAS["etl_run_history"]).write.mode("append").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, RAW_SCHEMAS["etl_run_history"])

    def next_run_id(self) -> int:
        top = self.read().agg(F.max("run_id")).first()[0]
        return int(top or 0) + 1

    def append(self, row: dict) -> None:
        df = self.spark.createDataFrame([row], RAW_SCHEMAS["etl_run_history"])
        df.coalesce(1).write.mode("append").parquet(self.path)


PROGRESS_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), *RESULT_SCHEMA.fields])


@dataclass
class Progress:
    """Finished tasks of the run in progress; a fresh start empties it.

    Unlike the run log it says nothing of earlier runs, so a resumed run never
    takes their tables for its own."""

    spark: SparkSession
    lake: Lake

    @property
    def path(self) -> str:
        return self.lake.path("state", "daily_batch_progress")

    def start(self, resume: bool) -> None:
        self.spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append" if resume else "overwrite").parquet(self.path)

    def append(self, batch: Batch, result: tuple) -> None:
        row = self.spark.createDataFrame([(batch.batch_id, *result)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def finished(self, batch: Batch) -> dict[str, tuple]:
        rows = read_table(self.spark, self.path, PROGRESS_SCHEMA).filter(F.col("batch_id") == batch.batch_id).collect()
        return {row["task_name"]: tuple(row)[1:] for row in rows}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _silver_input(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    return read_table(spark, lake.path("bronze", entity), _silver_input_schema(spark, entity))


def _valid_schema(spark: SparkSession, entity: str):
    bronze = _silver_input_schema(spark, entity)
    spec = _SPECS[entity]
    return quality.split_valid(quality.clean_and_tag(spark.createDataFrame([], bronze), spec)).schema


def _silver_input_schema(spark: SparkSession, entity: str):
    source = MANIFEST_SOURCE_FILE[entity]
    return stamp_lineage(spark.createDataFrame([], RAW_SCHEMAS[source]), MANIFEST[entity]).schema


def _run_task(spark: SparkSession, data_dir: str, lake: Lake, batch: Batch, task: str,
              publish: bool = False) -> layers.TaskResult:
    kind, _, name = task.partition("_")
    if kind == "bronze":
        return layers.bronze_ingest(spark, data_dir, lake, name)
    if task == "silver_sales_enriched":
        valid = {e: read_table(spark, lake.path("silver", e), _valid_schema(spark, e)) for e in _SPECS}
        return layers.build_sales_fact(spark, valid["customers"], valid["orders"], valid["order_items"],
                                       valid["products"], lake, batch, publish=publish)
    if task == "gold_daily_sales_summary":
        fact_schema = _fact_schema(spark, batch)
        fact = layers.read_fact(spark, lake.path("silver", "sales_enriched"), fact_schema)
        return layers.build_daily_summary(spark, fact, lake, batch, publish=publish)
    return layers.silver_refine(spark, _silver_input(spark, lake, name), _SPECS[name], lake)


def _fact_schema(spark: SparkSession, batch: Batch):
    from tillroll.operators import sales
    empty = {e: spark.createDataFrame([], _valid_schema(spark, e)) for e in _SPECS}
    return sales.sales_enriched(empty["order_items"], empty["orders"], empty["customers"], empty["products"],
                                batch).schema


def run_daily_batch(spark: SparkSession, data_dir: str, lake: Lake, batch: Batch, resume: bool = False,
                    retries: int = 1, retry_delay_seconds: float = 0.0,
                    before_task: Callable[[str, int], None] | None = None,
                    after_task: Callable[[str, int], None] | None = None, publish: bool = False) -> DataFrame:
    """Run the ten tasks in order; return one result row per task.

    ``before_task`` and ``after_task`` are called with the task name and the
    attempt number around each attempt (monitoring, fault drills); an error
    they raise counts as a failure of that attempt. With ``publish`` the fact
    and the summary are also (re)registered in the session catalog as
    ``silver.sales_enriched`` and ``gold.daily_sales_summary``."""
    log = RunLog(spark, lake).ensure()
    progress = Progress(spark, lake)
    progress.start(resume)
    done = progress.finished(batch)
    results = []
    resuming = resume
    for task, target in TASKS:
        if resuming and task in done:
            results.append(done[task])
            continue
        resuming = False
        attempt = 0
        while True:
            attempt += 1
            start = _now()
            try:
                if before_task:
                    before_task(task, attempt)
                res = _run_task(spark, data_dir, lake, batch, task, publish)
                if after_task:
                    after_task(task, attempt)
            except Exception as exc:
                log.append(_log_row(log.next_run_id(), task, target, batch, start, None, "FAILED",
                                    "".join(traceback.format_exception(exc))))
                if attempt > retries:
                    raise BatchFailed(f"task {task} failed after {attempt} attempts: {exc}") from exc
                time.sleep(retry_delay_seconds)
                continue
            log.append(_log_row(log.next_run_id(), task, target, batch, start, res, "SUCCESS", None))
            results.append((task, res.rows_read, res.rows_written, res.rows_rejected, "SUCCESS"))
            progress.append(batch, results[-1])
            break
    return spark.createDataFrame(results, RESULT_SCHEMA)


def _log_row(run_id: int, task: str, target: str, batch: Batch, start: dt.datetime,
             res: layers.TaskResult | None, status: str, error: str | None) -> dict:
    kind, _, name = task.partition("_")
    source = MANIFEST.get(name, "") if kind == "bronze" else task.replace("_", ".", 1)
    return {
        "run_id": run_id, "pipeline_name": PIPELINE_NAME, "source_system": "SQLSERVER",
        "source_table": source, "target_table": target, "load_type": "FULL", "batch_id": batch.batch_id,
        "rows_read": res.rows_read if res else 0, "rows_written": res.rows_written if res else None,
        "rows_rejected": res.rows_rejected if res else None, "start_timestamp": start,
        "end_timestamp": _now() if res else None, "status": status, "error_message": error,
        "created_timestamp": _now(),
    }
