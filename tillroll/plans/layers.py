"""Raw, cleaned, fact and summary jobs over a lake.

Each job checks before it writes, replaces its outputs (never appends), reads
them back and compares row counts, so a re-run after a failure leaves the
same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.context import Batch
from tillroll.operators import derive, quality, reconcile, sales
from tillroll.operators.integrity import DataCheckError, key_check, orders_without_customer, union_all
from tillroll.operators.lineage import stamp_lineage
from tillroll.plans.concurrent import run_all
from tillroll.sources.lake import Lake, publish_table, read_table, write_replace
from tillroll.sources.raw import read_raw
from tillroll.specs import MANIFEST, MANIFEST_SOURCE_FILE


log = logging.getLogger(__name__)


@dataclass
class TaskResult:
    """What one task read, wrote and rejected."""

    task_name: str
    rows_read: int
    rows_written: int
    rows_rejected: int | None
    outputs: dict


def bronze_ingest(spark: SparkSession, data_dir: str, lake: Lake, target_name: str,
                  run_time: dt.datetime | None = None) -> TaskResult:
    """Copy one manifest table whole into the raw layer with lineage columns.

    The source is counted while it is written (an observed metric), so the
    copy is read once; the written copy is then counted and must match."""
    if target_name not in MANIFEST:
        raise ValueError(f"unknown raw-layer target {target_name!r}; known: {sorted(MANIFEST)}")
    source_table = MANIFEST[target_name]
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    raw = read_raw(spark, data_dir, MANIFEST_SOURCE_FILE[target_name])
    stamped = stamp_lineage(raw, source_table, run_time)
    seen = Observation(f"bronze_{target_name}")
    path = lake.path("bronze", target_name)
    write_replace(stamped.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    rows_read = int(seen.get["rows"])
    written = read_table(spark, path, stamped.schema)
    rows_written = written.count()
    if rows_read != rows_written:
        raise DataCheckError(f"raw copy of {target_name}: read {rows_read}, wrote {rows_written}")
    return TaskResult(f"bronze_{target_name}", rows_read, rows_written, None, {"bronze": written})


def write_conformed(tables: dict[str, DataFrame], lake: Lake) -> None:
    """Each table cast to its declared schema, and the values lost by that, with
    table, key and column, in ``conformed/unfit_values``."""
    run_all({name: (lambda name=name, df=df: write_replace(derive.conform(df, name), lake.path("conformed", name)))
             for name, df in tables.items()})
    write_replace(union_all([derive.unfit_values(df, name) for name, df in tables.items()]),
                  lake.path("conformed", "unfit_values"))


def silver_refine(spark: SparkSession, bronze: DataFrame, spec: quality.EntitySpec, lake: Lake,
                  run_time: dt.datetime | None = None) -> TaskResult:
    """Clean and validate one entity, check the split, write both outputs.

    One aggregate over the tagged rows gives the split check and the rows
    per rule code (reported in the log). The tagged frame is persisted so
    that aggregate and both writes share one scan; persisted blocks lost
    with an executor are recomputed."""
    tagged = quality.clean_and_tag(bronze, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        codes = [code for code, _ in spec.rules()]
        counts = reconcile.reconcile_split([reconcile.split_counts(tagged, spec.entity, codes, bronze.count())])
        row = reconcile.require_passed(counts, f"split check of {spec.entity}")[0]
        report_errors(spec.entity, {c: row[f"code_{i}"] for i, c in enumerate(codes)})
        valid = quality.split_valid(tagged, run_time)
        rejected = quality.split_rejected(tagged, run_time)
        valid_path, reject_path = lake.path("silver", spec.entity), lake.path("reject", spec.entity)
        run_all({"valid": lambda: write_replace(valid, valid_path),
                 "rejected": lambda: write_replace(rejected, reject_path)})
    finally:
        tagged.unpersist()
    valid_back = read_table(spark, valid_path, valid.schema)
    rejected_back = read_table(spark, reject_path, rejected.schema)
    errors = quality.error_summary(rejected_back, spec.entity)
    return TaskResult(f"silver_{spec.entity}", int(row["source_rows"]), int(row["valid_rows"]),
                      int(row["rejected_rows"]), {"valid": valid_back, "rejected": rejected_back, "errors": errors})


def report_errors(entity: str, code_counts: dict[str, int], n: int = 20) -> list[tuple[str, int]]:
    """Log the most frequent rule codes of a cleansing run, ties by code."""
    top = sorted(((c, k) for c, k in code_counts.items() if k), key=lambda x: (-x[1], x[0]))[:n]
    for code, count in top:
        log.info("%s rejects: %s x %d", entity, code, count)
    return top


def check_keys(frames: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Primary-key report of the fact's inputs; raises on any failure."""
    report = union_all([key_check(df, key, name) for name, (df, key) in frames.items()])
    reconcile.require_passed(report, "key check of the sales fact inputs")
    return report


def build_sales_fact(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame,
                     products: DataFrame, lake: Lake, batch: Batch, run_time: dt.datetime | None = None,
                     publish: bool = False) -> TaskResult:
    """Sales fact job: key checks, orphan cascade, fan-out check, writes.

    The outcome-labelled lines are persisted once; the fact, both line
    quarantines and every count come from them. The fact is written
    partitioned by order day."""
    orphan_orders = orders_without_customer(orders, customers, batch, run_time)
    classified = sales.classify_lines(items, orders, customers, products).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        item_cols = list(items.columns)
        no_order = sales.line_rejects(classified, item_cols, sales.VALID_ORDER_NOT_FOUND, batch, run_time)
        no_product = sales.line_rejects(classified, item_cols, sales.PRODUCT_NOT_FOUND, batch, run_time)
        fact = sales.fact_from_classified(classified, batch, run_time)
        # The three checks are independent; all must pass before anything is written.
        checks = run_all({
            "keys": lambda: check_keys({
                "silver.customers": (customers, "customer_id"), "silver.orders": (orders, "order_id"),
                "silver.order_items": (items, "order_item_id"), "silver.products": (products, "product_id")}),
            "cascade": lambda: reconcile.require_passed(reconcile.cascade_counts(orders, customers, items, classified),
                                                        "orphan cascade reconciliation"),
            "fanout": lambda: reconcile.require_passed(reconcile.check_join_fanout(classified, fact),
                                                       "join fan-out check"),
        })
        casc = {r["entity"]: r for r in checks["cascade"]}
        fan = checks["fanout"][0]
        paths = {
            "orders_without_customer": lake.path("reject", "orders_without_customer"),
            "items_without_order": lake.path("reject", "items_without_order"),
            "items_without_product": lake.path("reject", "items_without_product"),
        }
        fact_path = lake.path("silver", "sales_enriched")
        run_all({
            "orders_without_customer": lambda: write_replace(orphan_orders, paths["orders_without_customer"]),
            "items_without_order": lambda: write_replace(no_order, paths["items_without_order"]),
            "items_without_product": lambda: write_replace(no_product, paths["items_without_product"]),
            "fact": lambda: write_fact(fact, fact_path),
        })
    finally:
        classified.unpersist()
    fact_back = read_fact(spark, fact_path, fact.schema)
    written = fact_back.count()
    if publish:
        publish_table(spark, "silver.sales_enriched", fact_path,
                      T.StructType(list(fact.schema.fields) + [T.StructField(FACT_PARTITION, T.DateType())]),
                      [FACT_PARTITION])
    if written != fan["fact_rows"]:
        raise DataCheckError(f"sales fact: built {fan['fact_rows']} rows, read back {written}")
    rejects = {k: read_table(spark, p, s) for (k, p), s in zip(
        paths.items(), (orphan_orders.schema, no_order.schema, no_product.schema))}
    rejected_rows = int(casc["orders"]["rejected_rows"]) + int(casc["order_items"]["rejected_rows"])
    return TaskResult("silver_sales_enriched", int(casc["order_items"]["input_rows"]), written, rejected_rows,
                      {"fact": fact_back, **rejects})


FACT_PARTITION = "order_day"


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by the day of ``order_date``."""
    write_replace(fact.withColumn(FACT_PARTITION, F.to_date("order_date")), path, [FACT_PARTITION])


def read_fact(spark: SparkSession, path: str, schema) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(FACT_PARTITION, T.DateType(), True)])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])


SUMMARY_PARTITION = "sales_date"


def build_daily_summary(spark: SparkSession, fact: DataFrame, lake: Lake, batch: Batch,
                        run_time: dt.datetime | None = None, publish: bool = False) -> TaskResult:
    """Daily summary job: refuse an empty delivered set, reconcile measures,
    replace the summary partitioned by ``sales_date``, compare read-back rows."""
    delivered = sales.delivered_sales(fact)
    summary = sales.daily_sales_summary(delivered, batch, run_time).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Every delivered line is in one group, so the summary tells their number without another scan.
        expected, delivered_rows = summary.agg(F.count(F.lit(1)), F.sum("total_order_items")).first()
        if not delivered_rows:
            raise DataCheckError("delivered rows guard failed: the fact holds no delivered line")
        reconcile.require_passed(reconcile.reconcile_measures(delivered, summary), "measure reconciliation")
        path = lake.path("gold", "daily_sales_summary")
        write_replace(summary, path, [SUMMARY_PARTITION])
    finally:
        summary.unpersist()
    back = read_table(spark, path, summary.schema)
    written = back.count()
    if written != expected:
        raise DataCheckError(f"daily summary: built {expected} rows, read back {written}")
    if publish:
        publish_table(spark, "gold.daily_sales_summary", path, summary.schema, [SUMMARY_PARTITION])
    return TaskResult("gold_daily_sales_summary", delivered_rows, written, None,
                      {"summary": back})
