"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tillroll import jobs, jobs_sql

# job name -> reference SQL constant
CASES = {
    "clean_customers": jobs_sql.CLEAN_CUSTOMERS_SQL,
    "clean_products": jobs_sql.CLEAN_PRODUCTS_SQL,
    "clean_orders": jobs_sql.CLEAN_ORDERS_SQL,
    "silver_customers": jobs_sql.SILVER_CUSTOMERS_SQL,
    "silver_customers_lenient": jobs_sql.SILVER_CUSTOMERS_LENIENT_SQL,
    "silver_products": jobs_sql.SILVER_PRODUCTS_SQL,
    "silver_orders": jobs_sql.SILVER_ORDERS_SQL,
    "silver_order_items": jobs_sql.SILVER_ORDER_ITEMS_SQL,
    "customer_rejects": jobs_sql.CUSTOMER_REJECTS_SQL,
    "product_rejects": jobs_sql.PRODUCT_REJECTS_SQL,
    "order_rejects": jobs_sql.ORDER_REJECTS_SQL,
    "order_item_rejects": jobs_sql.ORDER_ITEM_REJECTS_SQL,
    "dq_error_summary": jobs_sql.DQ_ERROR_SUMMARY_SQL,
    "top_dq_errors": jobs_sql.TOP_DQ_ERRORS_SQL,
    "reconcile_split": jobs_sql.RECONCILE_SPLIT_SQL,
    "orders_without_customer": jobs_sql.ORDERS_WITHOUT_CUSTOMER_SQL,
    "items_without_order": jobs_sql.ITEMS_WITHOUT_ORDER_SQL,
    "items_without_product": jobs_sql.ITEMS_WITHOUT_PRODUCT_SQL,
    "sales_enriched": jobs_sql.SALES_ENRICHED_SQL,
    "daily_sales_summary": jobs_sql.DAILY_SALES_SUMMARY_SQL,
    "silver_key_check": jobs_sql.SILVER_KEY_CHECK_SQL,
    "reconcile_relationships": jobs_sql.RECONCILE_RELATIONSHIPS_SQL,
    "check_join_fanout": jobs_sql.CHECK_JOIN_FANOUT_SQL,
    "reconcile_measures": jobs_sql.RECONCILE_MEASURES_SQL,
    "require_delivered_rows": jobs_sql.REQUIRE_DELIVERED_ROWS_SQL,
    "fact_preview": jobs_sql.FACT_PREVIEW_SQL,
    "customer_lifetime_value": jobs_sql.CUSTOMER_LIFETIME_VALUE_SQL,
    "rejected_sales_impact": jobs_sql.REJECTED_SALES_IMPACT_SQL,
    "basket_pairs": jobs_sql.BASKET_PAIRS_SQL,
    "top_products_by_month": jobs_sql.TOP_PRODUCTS_BY_MONTH_SQL,
    "supplier_sales": jobs_sql.SUPPLIER_SALES_SQL,
    "store_daily_sales": jobs_sql.STORE_DAILY_SALES_SQL,
    "stale_order_totals": jobs_sql.STALE_ORDER_TOTALS_SQL,
    "refresh_order_totals": jobs_sql.REFRESH_ORDER_TOTALS_SQL,
    "store_headcount_payroll": jobs_sql.STORE_HEADCOUNT_PAYROLL_SQL,
    "reorder_alerts": jobs_sql.REORDER_ALERTS_SQL,
    "dedup_inventory_transactions": jobs_sql.DEDUP_INVENTORY_TRANSACTIONS_SQL,
    "inventory_movement_summary": jobs_sql.INVENTORY_MOVEMENT_SUMMARY_SQL,
    "table_row_counts": jobs_sql.TABLE_ROW_COUNTS_SQL,
    "null_profile": jobs_sql.NULL_PROFILE_SQL,
    "customer_value_domains": jobs_sql.CUSTOMER_VALUE_DOMAINS_SQL,
    "blank_customer_phones": jobs_sql.BLANK_CUSTOMER_PHONES_SQL,
    "live_active_products": jobs_sql.LIVE_ACTIVE_PRODUCTS_SQL,
    "audit_primary_keys": jobs_sql.AUDIT_PRIMARY_KEYS_SQL,
    "audit_foreign_keys": jobs_sql.AUDIT_FOREIGN_KEYS_SQL,
    "audit_unique": jobs_sql.AUDIT_UNIQUE_SQL,
    "audit_domains": jobs_sql.AUDIT_DOMAINS_SQL,
    "audit_ranges": jobs_sql.AUDIT_RANGES_SQL,
    "load_history": jobs_sql.LOAD_HISTORY_SQL,
    "failed_task_report": jobs_sql.FAILED_TASK_REPORT_SQL,
    "assign_customer_keys": jobs_sql.ASSIGN_CUSTOMER_KEYS_SQL,
    "derive_contact_labels": jobs_sql.DERIVE_CONTACT_LABELS_SQL,
    "employee_reporting_chain": jobs_sql.EMPLOYEE_REPORTING_CHAIN_SQL,
    "duplicate_customer_groups": jobs_sql.DUPLICATE_CUSTOMER_GROUPS_SQL,
    "bronze_ingest": jobs_sql.BRONZE_INGEST_SQL,
    "daily_sales_batch": jobs_sql.DAILY_SALES_BATCH_SQL,
    "batches_present": jobs_sql.BATCHES_PRESENT_SQL,
    "merge_duplicate_customers": jobs_sql.MERGE_DUPLICATE_CUSTOMERS_SQL,
    "order_history": jobs_sql.ORDER_HISTORY_SQL,
    "monthly_sales_report": jobs_sql.MONTHLY_SALES_REPORT_SQL,
    "compare_source_with_silver": jobs_sql.COMPARE_SOURCE_WITH_SILVER_SQL,
    "silver_employees": jobs_sql.SILVER_EMPLOYEES_SQL,
    "order_fulfilment_times": jobs_sql.ORDER_FULFILMENT_TIMES_SQL,
    "sales_restatements": jobs_sql.SALES_RESTATEMENTS_SQL,
    "customer_cohort_retention": jobs_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "derive_master_labels": jobs_sql.DERIVE_MASTER_LABELS_SQL,
    "stream_delivered_sales": jobs_sql.STREAM_DELIVERED_SALES_SQL,
    "stream_inventory_positions": jobs_sql.STREAM_INVENTORY_POSITIONS_SQL,
    "stream_hourly_movements": jobs_sql.STREAM_HOURLY_MOVEMENTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck_factory, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same(df, duck_factory(folder), CASES[name])
