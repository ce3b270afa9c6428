"""Reconciliation checks returning small report frames.

Each check is one aggregate that yields a one-row (or one-row-per-entity)
report with a ``passed`` column; :func:`require_passed` turns a failing
report into an error before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.integrity import DataCheckError, union_all
from tillroll.operators.sales import DELIVERED

MEASURE_TOLERANCE = "0.02"


def require_passed(report: DataFrame, what: str) -> list:
    """Collect a small report and raise when any of its rows failed."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise DataCheckError(f"{what} failed: {failed}")
    return rows


def split_counts(tagged: DataFrame, entity: str, codes: list[str], source_rows: int) -> DataFrame:
    """Valid and rejected row counts of one tagged entity in one pass, beside
    ``source_rows``, the count taken before cleaning, plus, for each given rule
    code, the rows carrying it (``code_<i>``)."""
    n = F.size("dq_errors")
    per_code = [F.count_if(F.array_contains("dq_errors", F.lit(c))).alias(f"code_{i}") for i, c in enumerate(codes)]
    return tagged.agg(
        F.lit(source_rows).cast("long").alias("source_rows"),
        F.count_if(n == 0).alias("valid_rows"),
        F.count_if(n > 0).alias("rejected_rows"),
        *per_code,
    ).select(F.lit(entity).alias("entity"), "source_rows", "valid_rows", "rejected_rows",
             *[f"code_{i}" for i in range(len(codes))])


def reconcile_split(counts: list[DataFrame]) -> DataFrame:
    """source_rows = valid_rows + rejected_rows for each cleansing job."""
    return union_all(counts).withColumn(
        "passed", F.col("source_rows") == F.col("valid_rows") + F.col("rejected_rows"))


def cascade_counts(orders: DataFrame, customers: DataFrame, items: DataFrame, classified: DataFrame) -> DataFrame:
    """Input, rejected and kept counts of the orphan cascade for orders and lines.

    ``classified`` is the outcome-labelled line frame of the fact job. Inputs are
    counted in ``orders`` and ``items`` themselves, before any join."""
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    flagged = orders.select("customer_id").join(cust, "customer_id", "left")
    order_row = flagged.agg(
        F.lit(orders.count()).cast("long").alias("input_rows"),
        F.count_if(F.col("_c").isNull()).alias("rejected_rows"),
        F.count_if(F.col("_c").isNotNull()).alias("kept_rows"),
    ).select(F.lit("orders").alias("entity"), "input_rows", "rejected_rows", "kept_rows")
    line_row = classified.agg(
        F.lit(items.count()).cast("long").alias("input_rows"),
        F.count_if(F.col("_outcome").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("_outcome").isNull()).alias("kept_rows"),
    ).select(F.lit("order_items").alias("entity"), "input_rows", "rejected_rows", "kept_rows")
    return order_row.unionByName(line_row).withColumn(
        "passed", F.col("input_rows") == F.col("rejected_rows") + F.col("kept_rows"))


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("_part"))


def reconcile_relationships(valid_orders: DataFrame, orders_rejected: DataFrame, kept_orders: DataFrame,
                            valid_items: DataFrame, items_rejected: list[DataFrame],
                            kept_items: DataFrame) -> DataFrame:
    """Orders = orphan orders + kept orders; lines = both orphan kinds + kept
    lines, from the row counts of the actual outputs.

    All parts are stacked with a label and counted in one aggregate."""
    parts = [
        _labelled(valid_orders, "o_in"), _labelled(orders_rejected, "o_rej"), _labelled(kept_orders, "o_kept"),
        _labelled(valid_items, "i_in"), *[_labelled(r, "i_rej") for r in items_rejected],
        _labelled(kept_items, "i_kept"),
    ]
    part = F.col("_part")
    counts = union_all(parts).agg(*[F.count_if(part == F.lit(x)).alias(x) for x in
                                    ("o_in", "o_rej", "o_kept", "i_in", "i_rej", "i_kept")])
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("orders").alias("entity"), F.col("o_in").alias("input_rows"),
                 F.col("o_rej").alias("rejected_rows"), F.col("o_kept").alias("kept_rows")),
        F.struct(F.lit("order_items").alias("entity"), F.col("i_in").alias("input_rows"),
                 F.col("i_rej").alias("rejected_rows"), F.col("i_kept").alias("kept_rows")),
    )))
    return rows.withColumn("passed", F.col("input_rows") == F.col("rejected_rows") + F.col("kept_rows"))


def check_join_fanout(classified: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows equal kept lines, and ``order_item_id`` stays unique."""
    kept = classified.filter(F.col("_outcome").isNull()).select(
        F.lit(True).alias("_kept"), F.lit(None).cast("long").alias("_id"))
    facts = fact.select(F.lit(False).alias("_kept"), F.col("order_item_id").alias("_id"))
    out = kept.unionByName(facts).agg(
        F.count_if(F.col("_kept")).alias("kept_lines"),
        F.count_if(~F.col("_kept")).alias("fact_rows"),
        F.count_distinct(F.when(~F.col("_kept"), F.col("_id"))).alias("distinct_item_ids"),
    )
    return out.withColumn(
        "passed", (F.col("fact_rows") == F.col("kept_lines")) & (F.col("distinct_item_ids") == F.col("fact_rows")))


def _within(a: str, b: str) -> F.Column:
    both_null = F.col(a).isNull() & F.col(b).isNull()
    close = F.abs(F.col(a) - F.col(b)) <= F.lit(MEASURE_TOLERANCE).cast(T.DecimalType(4, 2))
    return both_null | F.coalesce(close, F.lit(False))


def reconcile_measures(delivered: DataFrame, summary: DataFrame) -> DataFrame:
    """Units equal; gross and net within 0.02 between detail and summary.

    Both sides are stacked into one frame and summed with conditional
    aggregates, so the check is one pass and one tiny shuffle."""
    detail = delivered.select(
        F.lit(True).alias("_detail"), F.col("quantity").cast("long").alias("_u"),
        F.col("gross_line_amount").cast(T.DecimalType(32, 2)).alias("_g"),
        F.col("net_line_amount").cast(T.DecimalType(33, 2)).alias("_n"))
    summ = summary.select(
        F.lit(False).alias("_detail"), F.col("units_sold").alias("_u"),
        F.col("gross_sales").alias("_g"), F.col("net_sales").alias("_n"))
    stacked = detail.unionByName(summ)
    d, s = F.col("_detail"), ~F.col("_detail")
    out = stacked.agg(
        F.sum(F.when(d, F.col("_u"))).alias("detail_units"),
        F.sum(F.when(s, F.col("_u"))).alias("summary_units"),
        F.sum(F.when(d, F.col("_g"))).cast(T.DecimalType(32, 2)).alias("detail_gross"),
        F.sum(F.when(s, F.col("_g"))).cast(T.DecimalType(38, 2)).alias("summary_gross"),
        F.sum(F.when(d, F.col("_n"))).cast(T.DecimalType(33, 2)).alias("detail_net"),
        F.sum(F.when(s, F.col("_n"))).cast(T.DecimalType(38, 2)).alias("summary_net"),
    )
    units_ok = F.coalesce(F.col("detail_units") == F.col("summary_units"),
                          F.col("detail_units").isNull() & F.col("summary_units").isNull())
    return out.withColumn("passed", units_ok & _within("detail_gross", "summary_gross")
                          & _within("detail_net", "summary_net"))


def require_delivered_rows(fact: DataFrame) -> DataFrame:
    """One row: delivered fact rows and whether there is at least one."""
    return fact.agg(F.count_if(F.col("order_status") == F.lit(DELIVERED)).alias("delivered_rows")).withColumn(
        "passed", F.col("delivered_rows") > 0)


def compare_tables(source: DataFrame, cleaned: DataFrame, key: str, entity: str) -> DataFrame:
    """How ``cleaned`` differs from ``source``, one row per source column except the key.

    Rows are matched by ``key`` in one full join. NULL equals NULL and nothing
    else; text is compared as it is. Keys are expected to be unique."""
    columns = [name for name in source.columns if name != key]
    left = source.select(F.col(key).alias("_key"), F.struct(*columns).alias("_source"))
    right = cleaned.select(F.col(key).alias("_key"), F.struct(*columns).alias("_cleaned"))
    both = F.col("_source").isNotNull() & F.col("_cleaned").isNotNull()
    counts = left.join(right, "_key", "full_outer").agg(
        F.count_if(both).alias("matched"), F.count_if(F.col("_cleaned").isNull()).alias("source_only"),
        F.count_if(F.col("_source").isNull()).alias("cleaned_only"),
        *[F.count_if(both & ~F.col(f"_source.{name}").eqNullSafe(F.col(f"_cleaned.{name}"))).alias(f"changed_{name}")
          for name in columns])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(entity).alias("entity"), F.lit(name).alias("column_name"), F.col("matched").alias("matched_rows"),
        F.col(f"changed_{name}").alias("changed_rows"), F.col("source_only").alias("source_only_rows"),
        F.col("cleaned_only").alias("silver_only_rows")) for name in columns])))
