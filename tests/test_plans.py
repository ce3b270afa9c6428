"""Physical plans: filters reach the scan, columns are pruned, no Python runs."""

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tillroll import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summary_plan_is_jvm_only_and_pruned(spark):
    plan = _plan(jobs.daily_sales_summary_unwritten(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # order lines are read without columns the fact does not need
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,product_id:bigint,quantity:int," in plan


def test_live_products_filter_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.live_active_products(spark, data_dir("sf0.01")))
    pushed = ("PushedFilters: [IsNotNull(is_deleted), IsNotNull(is_active), Not(EqualTo(is_deleted,true)), "
              "EqualTo(is_active,true)]")
    assert pushed in plan


def test_supplier_report_joins_aggregates_not_lines(spark):
    plan = _plan(jobs.supplier_sales(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.top_products_by_month(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


LAZY_JOBS = [
    "clean_customers", "clean_products", "clean_orders", "customer_rejects", "product_rejects", "order_rejects",
    "order_item_rejects", "silver_customers_lenient", "dq_error_summary", "top_dq_errors", "reconcile_split",
    "orders_without_customer", "items_without_order", "items_without_product", "silver_key_check",
    "reconcile_relationships", "check_join_fanout", "reconcile_measures", "require_delivered_rows",
    "fact_preview", "customer_lifetime_value", "rejected_sales_impact", "top_products_by_month",
    "supplier_sales", "store_daily_sales", "approx_daily_unique_customers", "approx_order_value_quantiles",
    "stale_order_totals", "refresh_order_totals", "store_headcount_payroll", "reorder_alerts",
    "dedup_inventory_transactions", "inventory_movement_summary", "table_row_counts", "null_profile",
    "customer_value_domains", "blank_customer_phones", "live_active_products", "audit_primary_keys",
    "audit_foreign_keys", "audit_unique", "audit_domains", "audit_ranges", "conform_schema",
    "derive_contact_labels", "assign_weighted_status", "price_order_lines", "failed_task_report",
]


def test_no_pairs_loops_or_python_in_any_plan(spark):
    for name in LAZY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["audit_ranges", "rejected_sales_impact"])
def test_order_lines_are_scanned_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/order_items\.parquet", plan)
    assert len(scans) == 1
