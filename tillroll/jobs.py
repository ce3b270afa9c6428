"""Runnable jobs over a folder of raw tables.

Every function here takes a Spark session and the folder holding the raw
Parquet tables, and returns the job's result as a DataFrame. Jobs whose work
includes writing (raw copies, cleaned tables, quarantine, fact, summary) write
into a fresh run folder under the session's shared checkpoint folder and
return what they read back; the others return a lazy DataFrame over the raw
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.context import DEFAULT_BATCH, Batch, new_run_folder
from tillroll.functions.times import wall_clock
from tillroll.models import cancellation, demand, segments
from tillroll.operators import (analytics, cleansing, derive, graphs, history, integrity, profiling, quality, sales,
                               survivors)
from tillroll.operators.lineage import stamp_lineage
from tillroll.operators.reconcile import (
    check_join_fanout as _check_join_fanout,
    compare_tables,
    reconcile_measures as _reconcile_measures,
    reconcile_relationships as _reconcile_relationships,
    reconcile_split as _reconcile_split,
    require_delivered_rows as _require_delivered_rows,
    split_counts,
)
from tillroll.plans import batch as batch_plan
from tillroll.plans import layers
from tillroll.plans.concurrent import run_all
from tillroll.sources.lake import Lake, file_stats, partition_stats, table_scan, write_replace
from tillroll.sources.raw import read_raw
from tillroll.specs import MANIFEST, SOURCE_TABLES
from tillroll.streaming import movements as stream_movements
from tillroll.streaming import sales as stream_sales
from tillroll.streaming import sinks as stream_sinks


def _tables(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}


def _bronze(spark: SparkSession, data_dir: str, spec: quality.EntitySpec) -> DataFrame:
    return stamp_lineage(read_raw(spark, data_dir, spec.raw_table), spec.source_table)


def _tagged(spark: SparkSession, data_dir: str, spec: quality.EntitySpec) -> DataFrame:
    return quality.clean_and_tag(_bronze(spark, data_dir, spec), spec)


def _valid(spark: SparkSession, data_dir: str, spec: quality.EntitySpec) -> DataFrame:
    return quality.split_valid(_tagged(spark, data_dir, spec))


def _rejected(spark: SparkSession, data_dir: str, spec: quality.EntitySpec) -> DataFrame:
    return quality.split_rejected(_tagged(spark, data_dir, spec))


class _Silver:
    """Valid inputs of the fact, derived lazily from the raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.customers = _valid(spark, data_dir, quality.CUSTOMERS)
        self.products = _valid(spark, data_dir, quality.PRODUCTS)
        self.orders = _valid(spark, data_dir, quality.ORDERS)
        self.items = _valid(spark, data_dir, quality.ORDER_ITEMS)

    def classified(self) -> DataFrame:
        return sales.classify_lines(self.items, self.orders, self.customers, self.products)

    def fact(self, batch: Batch = DEFAULT_BATCH) -> DataFrame:
        return sales.fact_from_classified(self.classified(), batch)


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivered_sales(_Silver(spark, data_dir).fact())


# Cleansing without validation.

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized customers: names and places title-cased, email lowered, phone digits, gender words."""
    return cleansing.clean_customers(read_raw(spark, data_dir, "customers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with name, category, subcategory, brand and source system title-cased."""
    return cleansing.clean_products(read_raw(spark, data_dir, "products"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with status and payment trimmed and the source system title-cased."""
    return cleansing.clean_orders(read_raw(spark, data_dir, "sales_orders"))


# Cleansing jobs: validate, split, check, write both outputs.

def _silver_job(spark: SparkSession, data_dir: str, spec: quality.EntitySpec) -> DataFrame:
    lake = Lake(new_run_folder(spark, f"silver_{spec.entity}"))
    result = layers.silver_refine(spark, _bronze(spark, data_dir, spec), spec, lake)
    return result.outputs["valid"]


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing job for customers: validate, check the split, write both outputs."""
    return _silver_job(spark, data_dir, quality.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing job for products: validate, check the split, write both outputs."""
    return _silver_job(spark, data_dir, quality.PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing job for orders: validate, check the split, write both outputs."""
    return _silver_job(spark, data_dir, quality.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing job for order lines: validate, check the split, write both outputs."""
    return _silver_job(spark, data_dir, quality.ORDER_ITEMS)


def silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing job for employees: validate, check the split, write both outputs."""
    return _silver_job(spark, data_dir, quality.EMPLOYEES)


def silver_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid customers under the profiling rule set, where a phone only has to be present."""
    return _valid(spark, data_dir, quality.CUSTOMERS_LENIENT)


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers that break at least one rule, with every broken rule code."""
    return _rejected(spark, data_dir, quality.CUSTOMERS)


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned products that break at least one rule, with every broken rule code."""
    return _rejected(spark, data_dir, quality.PRODUCTS)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders that break at least one rule, with every broken rule code."""
    return _rejected(spark, data_dir, quality.ORDERS)


def order_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that break at least one rule, with every broken rule code."""
    return _rejected(spark, data_dir, quality.ORDER_ITEMS)


def dq_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per rule code for each validated entity."""
    return integrity.union_all([quality.error_summary(_rejected(spark, data_dir, spec), spec.entity)
                                for spec in quality.ENTITIES])


def top_dq_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent rule codes per validated entity."""
    return quality.top_errors(dq_error_summary(spark, data_dir), 20)


def reconcile_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cleansing job's valid and rejected rows add up to its input."""
    return _reconcile_split([split_counts(_tagged(spark, data_dir, spec), spec.entity, [],
                                          read_raw(spark, data_dir, spec.raw_table).count())
                             for spec in quality.ENTITIES])


# Orphan cascade and the sales fact.

def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders whose customer is not a valid customer."""
    s = _Silver(spark, data_dir)
    return integrity.orders_without_customer(s.orders, s.customers, DEFAULT_BATCH)


def items_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose order was rejected, orphaned or never existed."""
    s = _Silver(spark, data_dir)
    return sales.line_rejects(s.classified(), s.items.columns, sales.VALID_ORDER_NOT_FOUND, DEFAULT_BATCH)


def items_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with a surviving order but no valid product."""
    s = _Silver(spark, data_dir)
    return sales.line_rejects(s.classified(), s.items.columns, sales.PRODUCT_NOT_FOUND, DEFAULT_BATCH)


def silver_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key report of the four cleaned inputs of the sales fact."""
    s = _Silver(spark, data_dir)
    return integrity.union_all([
        integrity.key_check(s.customers, "customer_id", "customers"),
        integrity.key_check(s.orders, "order_id", "orders"),
        integrity.key_check(s.items, "order_item_id", "order_items"),
        integrity.key_check(s.products, "product_id", "products"),
    ])


def reconcile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the orphan cascade neither loses nor duplicates orders and lines."""
    s = _Silver(spark, data_dir)
    classified = s.classified()
    orphan_orders = integrity.orders_without_customer(s.orders, s.customers, DEFAULT_BATCH)
    kept_orders = integrity.orders_with_customer(s.orders, s.customers)
    no_order = sales.line_rejects(classified, s.items.columns, sales.VALID_ORDER_NOT_FOUND, DEFAULT_BATCH)
    no_product = sales.line_rejects(classified, s.items.columns, sales.PRODUCT_NOT_FOUND, DEFAULT_BATCH)
    kept_lines = classified.filter(F.col("_outcome").isNull())
    return _reconcile_relationships(s.orders, orphan_orders, kept_orders, s.items, [no_order, no_product],
                                    kept_lines)


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact has exactly one row per kept line."""
    s = _Silver(spark, data_dir)
    classified = s.classified()
    return _check_join_fanout(classified, sales.fact_from_classified(classified, DEFAULT_BATCH))


def _fact_job(spark: SparkSession, data_dir: str, lake: Lake, batch: Batch, orders: DataFrame | None = None,
              publish: bool = False) -> layers.TaskResult:
    """The four independent cleansing jobs side by side, then the fact job.

    Raw ``orders`` take the place of those in ``data_dir``."""
    raw = {spec.entity: _bronze(spark, data_dir, spec) for spec in quality.ENTITIES}
    if orders is not None:
        raw["orders"] = stamp_lineage(orders, quality.ORDERS.source_table)
    silver = run_all({spec.entity: (lambda spec=spec: layers.silver_refine(spark, raw[spec.entity], spec, lake))
                      for spec in quality.ENTITIES})
    return layers.build_sales_fact(
        spark, silver["customers"].outputs["valid"], silver["orders"].outputs["valid"],
        silver["order_items"].outputs["valid"], silver["products"].outputs["valid"], lake, batch, publish=publish)


def build_fact_and_summary(spark: SparkSession, data_dir: str, lake: Lake, batch: Batch,
                           orders: DataFrame | None = None, publish: bool = False) -> DataFrame:
    """Cleansing, fact and summary jobs into ``lake``; returns the written summary.

    Raw ``orders`` take the place of those in ``data_dir``. With ``publish``, fact
    and summary are registered as ``silver.sales_enriched`` and ``gold.daily_sales_summary``."""
    fact = _fact_job(spark, data_dir, lake, batch, orders, publish).outputs["fact"]
    return layers.build_daily_summary(spark, fact, lake, batch, publish=publish).outputs["summary"]


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing jobs, then the fact job (checks, quarantines, partitioned write)."""
    lake = Lake(new_run_folder(spark, "sales_enriched"))
    return _fact_job(spark, data_dir, lake, DEFAULT_BATCH).outputs["fact"]


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing, fact and summary jobs; returns the written summary."""
    return build_fact_and_summary(spark, data_dir, Lake(new_run_folder(spark, "daily_sales_summary")), DEFAULT_BATCH)


def daily_sales_summary_unwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary computed lazily from the raw tables, without writes."""
    return sales.daily_sales_summary(_delivered(spark, data_dir), DEFAULT_BATCH)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category beside the month and the year before, from the published summary table."""
    build_fact_and_summary(spark, data_dir, Lake(new_run_folder(spark, "monthly_sales_report")), DEFAULT_BATCH, publish=True)
    return analytics.monthly_sales_report(table_scan(spark, "gold.daily_sales_summary"))


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the summary carries the fact's delivered units, gross and net sales."""
    delivered = _delivered(spark, data_dir)
    return _reconcile_measures(delivered, sales.daily_sales_summary(delivered, DEFAULT_BATCH))


def require_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guard report: the number of delivered fact rows and whether there is any."""
    return _require_delivered_rows(_Silver(spark, data_dir).fact())


def fact_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows by key with the columns the fact job prints."""
    cols = ["order_item_id", "order_id", "customer_name", "product_name", "category", "quantity",
            "gross_line_amount", "net_line_amount"]
    return profiling.preview(_Silver(spark, data_dir).fact(), cols, "order_item_id", n)


# Reports over the fact.

def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, net spend and first and last order time per customer."""
    return analytics.customer_lifetime_value(_delivered(spark, data_dir))


def rejected_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and raw line value that never reach the fact, by reason."""
    s = _Silver(spark, data_dir)
    lines = _tagged(spark, data_dir, quality.ORDER_ITEMS)
    return analytics.rejected_sales_impact(sales.classify_lines(lines, s.orders, s.customers, s.products))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together in at least five delivered orders."""
    return analytics.basket_pairs(_delivered(spark, data_dir), 5)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest delivered net sales in each month."""
    return analytics.top_products_by_month(_delivered(spark, data_dir), 10)


def supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines, units and net sales per supplier."""
    return analytics.supplier_sales(_delivered(spark, data_dir), read_raw(spark, data_dir, "products"),
                                    read_raw(spark, data_dir, "suppliers"))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, lines and net sales per store and day."""
    s = _Silver(spark, data_dir)
    return analytics.store_daily_sales(sales.delivered_sales(s.fact()), s.orders)


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with delivered purchases per day, from HLL sketches."""
    return analytics.approx_daily_unique_customers(_delivered(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered order value per store."""
    s = _Silver(spark, data_dir)
    return analytics.approx_order_value_quantiles(sales.delivered_sales(s.fact()), s.orders)


# Models.

def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once, for jobs that read them many times."""
    path = new_run_folder(spark, name)
    write_replace(rows, path)
    return spark.read.parquet(path)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend of their delivered orders."""
    habits = segments.purchase_habits(_delivered(spark, data_dir))
    return segments.segment_customers(_stored(spark, habits, "purchase_habits"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product and store for four weeks, with the error of a backtest."""
    s = _Silver(spark, data_dir)
    return demand.demand_forecast(_stored(spark, demand.daily_units(sales.delivered_sales(s.fact()), s.orders), "daily_units"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation risk of the later orders by a model trained on the earlier ones."""
    s = _Silver(spark, data_dir)
    return cancellation.cancellation_risk(_stored(spark, cancellation.order_features(s.orders, s.items, s.customers), "order_features"))


# Reports over the raw tables.

def stale_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their live lines."""
    return analytics.stale_order_totals(read_raw(spark, data_dir, "sales_orders"),
                                        read_raw(spark, data_dir, "order_items"))


REFRESH_RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def refresh_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with totals recomputed from their live lines and stamped."""
    return analytics.refresh_order_totals(read_raw(spark, data_dir, "sales_orders"),
                                          read_raw(spark, data_dir, "order_items"), REFRESH_RUN_TIME)


def store_headcount_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount and salary total per store."""
    return analytics.store_headcount_payroll(read_raw(spark, data_dir, "employees"))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live stock rows at or below their reorder level, with store and product names."""
    return analytics.reorder_alerts(read_raw(spark, data_dir, "inventory"), read_raw(spark, data_dir, "stores"),
                                    read_raw(spark, data_dir, "products"))


def dedup_inventory_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock movement feed with re-sent copies collapsed to one row per movement."""
    return analytics.dedup_transactions(read_raw(spark, data_dir, "inventory_transactions"))


def inventory_movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements and units per store, product and movement type, re-sent rows once."""
    return analytics.inventory_movement_summary(read_raw(spark, data_dir, "inventory_transactions"))


def employee_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, top manager and OK / DANGLING / CYCLE status of each management chain."""
    return graphs.employee_reporting_chain(read_raw(spark, data_dir, "employees"))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers linked by shared emails or phones, directly or in a chain."""
    return graphs.duplicate_customer_groups(read_raw(spark, data_dir, "customers"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving record per person with the orders of all merged ones; writes the map from old to surviving ids."""
    customers = read_raw(spark, data_dir, "customers")
    path = Lake(new_run_folder(spark, "merge_duplicate_customers")).path("silver", "customer_merge_map")
    write_replace(survivors.merge_map(customers), path)
    return survivors.merge_customers(customers, read_raw(spark, data_dir, "sales_orders"), spark.read.parquet(path))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the period in which it held."""
    return history.order_history(read_raw(spark, data_dir, "sales_orders"), read_raw(spark, data_dir, "order_changes"))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders take to reach each status and how long they stay in it, per store."""
    return history.fulfilment_times(read_raw(spark, data_dir, "order_changes"))


#: Moments at which the monthly figures were reported.
REPORTED_AT = tuple(dt.datetime(2025, month, 1) for month in (1, 2, 3, 4))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's delivered sales as known at several moments, beside the figure reported before."""
    s = _Silver(spark, data_dir)
    reports = []
    for moment in REPORTED_AT:
        def known(spec: quality.EntitySpec, feed: str) -> DataFrame:
            changes = read_raw(spark, data_dir, feed).filter(F.col("changed_at") < wall_clock(moment))
            rows = history.current_rows(read_raw(spark, data_dir, spec.raw_table), changes, spec.key)
            return quality.split_valid(quality.clean_and_tag(stamp_lineage(rows, spec.source_table), spec))

        fact = sales.sales_enriched(known(quality.ORDER_ITEMS, "order_item_changes"), known(quality.ORDERS, "order_changes"),
                                    s.customers, s.products, DEFAULT_BATCH)
        months = analytics.sales_by_month(sales.delivered_sales(fact))
        reports.append(months.select(wall_clock(moment).alias("known_at"), "*"))
    moments = F.array(*[wall_clock(moment) for moment in REPORTED_AT])
    rows = integrity.union_all(reports).withColumn("_number", F.array_position(moments, F.col("known_at")))
    before = Window.partitionBy("sales_month").orderBy("_number").rangeBetween(-1, -1)
    return rows.withColumn("previous_net_sales", F.max("net_sales").over(before)).drop("_number")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in the months after."""
    return analytics.cohort_retention(_delivered(spark, data_dir))


def derive_master_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee e-mail addresses, numbered store names and product names from their parts."""
    return derive.master_labels(*(read_raw(spark, data_dir, name) for name in ("employees", "stores", "products")))


def seed_customer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with known rates of missing phones and soft deletes."""
    return derive.customer_faults(read_raw(spark, data_dir, "customers"))


def seed_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in stock movement feed drawn from live stock rows and orders."""
    return derive.stock_movements(read_raw(spark, data_dir, "inventory"), read_raw(spark, data_dir, "sales_orders"), REFRESH_RUN_TIME)


def compare_source_with_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed, dropped or added by cleansing, per column of the four source tables."""
    return integrity.union_all([compare_tables(read_raw(spark, data_dir, spec.raw_table), _valid(spark, data_dir, spec),
                                               spec.key, spec.entity) for spec in quality.ENTITIES])


# Profiling and audits of the raw tables.

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return profiling.row_counts(_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of every raw table."""
    return profiling.null_profile(_tables(spark, data_dir))


def customer_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw values of customer gender, country and state."""
    return profiling.distinct_values(read_raw(spark, data_dir, "customers"), ["gender", "country", "state"])


def blank_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose raw phone is NULL or empty."""
    return profiling.blank_rows(read_raw(spark, data_dir, "customers"), "phone", "customer_id")


def live_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products neither soft-deleted nor inactive."""
    return profiling.live_rows(read_raw(spark, data_dir, "products"), active_only=True)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and NULL primary keys in every raw table."""
    return integrity.audit_primary_keys(_tables(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key, per declared reference."""
    return integrity.audit_foreign_keys(_tables(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value combinations held by more than one row, per declared unique constraint."""
    return integrity.audit_unique(_tables(spark, data_dir, ("customers", "products", "stores", "suppliers")))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values outside the declared gender, status, payment and movement-type lists."""
    return integrity.audit_domains(_tables(spark, data_dir, ("customers", "sales_orders", "inventory_transactions")))


def audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values breaking each declared numeric bound."""
    return integrity.audit_ranges(_tables(spark, data_dir, ("order_items", "products", "sales_orders",
                                                            "inventory", "employees")))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw table cast to its declared schema, and the values that don't fit beside them.

    Returns the NOT NULL, length and type violations of each declared column."""
    tables = _tables(spark, data_dir)
    layers.write_conformed(tables, Lake(new_run_folder(spark, "conform_schema")))
    return derive.conform_schema(tables)


def assign_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive surrogate keys for customers in order of creation (NULL times last)."""
    customers = read_raw(spark, data_dir, "customers").select("customer_id", "created_timestamp")
    return derive.assign_surrogate_keys(customers, ["created_timestamp", "customer_id"], "new_key")


def derive_contact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer e-mail addresses from names and supplier e-mail domains from names."""
    return derive.contact_labels(read_raw(spark, data_dir, "customers"), read_raw(spark, data_dir, "suppliers"))


def assign_weighted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order status drawn per order with the operational data's status mix."""
    return derive.weighted_status(read_raw(spark, data_dir, "sales_orders"))


def stock_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One drawn stock row per live store and live, active product."""
    return derive.stock_grid(read_raw(spark, data_dir, "stores"), read_raw(spark, data_dir, "products"))


def expand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A drawn basket of one to five distinct live products for each live order."""
    return derive.expand_baskets(read_raw(spark, data_dir, "sales_orders"), read_raw(spark, data_dir, "products"))


def assign_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn store-product pairs and, for sales, drawn live orders for each stock movement."""
    return derive.assign_parent_keys(read_raw(spark, data_dir, "inventory_transactions"),
                                     read_raw(spark, data_dir, "inventory"),
                                     read_raw(spark, data_dir, "sales_orders"))


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue pricing of existing lines with a drawn discount rate."""
    return derive.price_order_lines(read_raw(spark, data_dir, "order_items"),
                                    read_raw(spark, data_dir, "products"),
                                    read_raw(spark, data_dir, "sales_orders"))


# Run log reports.

def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful loads per target table, newest first, with each load's predecessor."""
    return profiling.load_history(read_raw(spark, data_dir, "etl_run_history"))


def failed_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed batch task attempts with recovery and the headline of the latest error."""
    return profiling.failed_task_report(read_raw(spark, data_dir, "etl_run_history"))




# Writing jobs: raw copies, the daily batch and inspection of written tables.

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nine manifest tables into a fresh raw layer, side by side; one report row each."""
    lake = Lake(new_run_folder(spark, "bronze_ingest"))
    copies = run_all({target: (lambda target=target: layers.bronze_ingest(spark, data_dir, lake, target))
                      for target in MANIFEST})
    rows = [(target, MANIFEST[target], res.rows_read, res.rows_written, res.rows_read == res.rows_written)
            for target, res in copies.items()]
    schema = "target_name string, source_table string, rows_read bigint, rows_written bigint, passed boolean"
    return spark.createDataFrame(rows, schema)


def daily_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-task daily batch into a fresh lake; one result row per task."""
    lake = Lake(new_run_folder(spark, "daily_sales_batch"))
    return batch_plan.run_daily_batch(spark, data_dir, lake, DEFAULT_BATCH)


def _written_fact(spark: SparkSession, data_dir: str) -> tuple[Lake, DataFrame]:
    lake = Lake(new_run_folder(spark, "sales_fact"))
    return lake, _fact_job(spark, data_dir, lake, DEFAULT_BATCH).outputs["fact"]


def fact_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the written, day-partitioned sales fact."""
    lake, fact = _written_fact(spark, data_dir)
    return file_stats(spark, lake.path("silver", "sales_enriched"), fact.schema)


def fact_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per day partition of the written sales fact."""
    lake, fact = _written_fact(spark, data_dir)
    schema = fact.schema.add(layers.FACT_PARTITION, "date")
    stats = partition_stats(spark, lake.path("silver", "sales_enriched"), schema, layers.FACT_PARTITION)
    return stats.select(F.col(layers.FACT_PARTITION).alias("partition_date"), "row_count", "file_count")


def batches_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch labels found in the written fact and daily summary after one run."""
    lake = Lake(new_run_folder(spark, "batches_present"))
    fact = _fact_job(spark, data_dir, lake, DEFAULT_BATCH).outputs["fact"]
    summary = layers.build_daily_summary(spark, fact, lake, DEFAULT_BATCH).outputs["summary"]
    return (fact.select(F.lit("sales_enriched").alias("table_name"), "batch_id", "batch_date").distinct()
            .unionByName(summary.select(F.lit("daily_sales_summary").alias("table_name"), "batch_id",
                                        "batch_date").distinct()))


# Streaming jobs over the movement feed.

def feed_path(data_dir: str, table: str) -> str:
    """A path the file stream source accepts for a table delivered either as
    a folder or as one file: a glob matching exactly that name."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _run_stream(spark: SparkSession, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
    folder = new_run_folder(spark, name)
    query = stream_sinks.start_upsert(stream, f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_sinks.read_latest(spark, f"{folder}/sink", stream.schema, keys)


def stream_inventory_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running stock movement totals per store and product, from the feed read as a stream."""
    feed = stream_movements.read_feed(spark, feed_path(data_dir, "inventory_transactions"))
    return _run_stream(spark, "stream_inventory_positions", stream_movements.inventory_positions(feed),
                       ["store_id", "product_id"])


def stream_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly movements per store, tolerating rows up to thirty days late."""
    feed = stream_movements.read_feed(spark, feed_path(data_dir, "inventory_transactions"))
    return _run_stream(spark, "stream_hourly_movements", stream_movements.hourly_movements(feed, 30),
                       ["store_id", "window_start"])


def stream_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after all changes of orders and lines that came after the extract, read as streams."""
    lake = Lake(new_run_folder(spark, "stream_delivered_sales"))
    cleaned = {spec.entity: layers.silver_refine(spark, _bronze(spark, data_dir, spec), spec, lake).outputs["valid"]
               for spec in (quality.CUSTOMERS, quality.PRODUCTS)}
    target = stream_sales.DeliveredSales(spark, lake, cleaned["customers"], cleaned["products"], DEFAULT_BATCH)
    target.start_from(read_raw(spark, data_dir, "sales_orders"), read_raw(spark, data_dir, "order_items"))
    feeds = {feed: feed_path(data_dir, feed) for feed in stream_sales.FEEDS}
    query = target.follow(stream_sales.read_changes(spark, feeds), lake.path("state", "checkpoint"))
    query.awaitTermination()
    return target.summary()
