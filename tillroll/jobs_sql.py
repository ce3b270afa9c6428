"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tillroll.jobs`.

Each constant states, over views named after the raw tables, what the job of
the same name returns. Tests run both and compare. Processing stamps, which
carry the run time, are NULL here. Spark's ``initcap`` has no DuckDB twin, so
title case is spelled out word by word; money sums use whole cents where
DuckDB would divide decimals as doubles.
"""

from __future__ import annotations

from tillroll.specs import RAW_SCHEMAS


def _title(col: str) -> str:
    words = f"string_split(lower({col}), ' ')"
    cased = f"list_transform({words}, lambda w: upper(left(w, 1)) || substr(w, 2))"
    return f"trim(array_to_string({cased}, ' '), ' ')"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR {col} = '')"


_NO_TS = "CAST(NULL AS TIMESTAMP)"
_BATCH_ID = "'daily_2024-12-31'"
_BATCH_DATE = "DATE '2024-12-31'"

# Java's '$' also matches before one final line terminator.
_EMAIL_RE = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

_AUDIT_CODES = ", ".join(
    f"CASE WHEN {_blank(c) if c in ('source_system', 'source_table') else c + ' IS NULL'} "
    f"THEN '{c}_MISSING' END"
    for c in ("created_timestamp", "updated_timestamp", "source_system", "is_deleted",
              "ingestion_timestamp", "source_table"))

_CUSTOMER_COLS = ("customer_id, first_name, last_name, email, phone, date_of_birth, gender, city, state, "
                  "country, created_timestamp, updated_timestamp, source_system, is_deleted")
_PRODUCT_COLS = ("product_id, supplier_id, product_name, category, subcategory, brand, unit_price, cost_price, "
                 "is_active, created_timestamp, updated_timestamp, source_system, is_deleted")
_ORDER_COLS = ("order_id, customer_id, store_id, order_date, order_status, payment_method, order_total, "
               "created_timestamp, updated_timestamp, source_system, is_deleted")
_ITEM_COLS = ("order_item_id, order_id, product_id, quantity, unit_price, discount_amount, line_total, "
              "created_timestamp, updated_timestamp, source_system, is_deleted")


def _clean_customers(source: str) -> str:
    return f"""SELECT customer_id, {_title('first_name')} AS first_name, {_title('last_name')} AS last_name,
    lower(trim(email, ' ')) AS email, regexp_replace(trim(phone, ' '), '[^0-9]', '', 'g') AS phone,
    date_of_birth,
    CASE lower(trim(gender, ' ')) WHEN 'm' THEN 'MALE' WHEN 'f' THEN 'FEMALE' WHEN 'o' THEN 'OTHER'
         ELSE upper(trim(gender, ' ')) END AS gender,
    {_title('city')} AS city, {_title('state')} AS state, {_title('country')} AS country,
    created_timestamp, updated_timestamp, {_title('source_system')} AS source_system, is_deleted
    FROM {source}"""


def _clean_products(source: str) -> str:
    return f"""SELECT product_id, supplier_id, {_title('product_name')} AS product_name,
    {_title('category')} AS category, {_title('subcategory')} AS subcategory, {_title('brand')} AS brand,
    unit_price, cost_price, is_active, created_timestamp, updated_timestamp,
    {_title('source_system')} AS source_system, is_deleted FROM {source}"""


def _clean_orders(source: str) -> str:
    return f"""SELECT order_id, customer_id, store_id, order_date, trim(order_status, ' ') AS order_status,
    trim(payment_method, ' ') AS payment_method, order_total, created_timestamp, updated_timestamp,
    {_title('source_system')} AS source_system, is_deleted FROM {source}"""


def _bronze(table: str, source_table: str, cols: str) -> str:
    return (f"SELECT {cols.replace('source_system', chr(39) + 'SQLSERVER' + chr(39) + ' AS source_system')}, "
            f"TIMESTAMP '2000-01-01' AS ingestion_timestamp, '{source_table}' AS source_table FROM {table}")


def _tagged_customers(lenient: bool = False) -> str:
    phone = ("CASE WHEN phone IS NULL OR phone = '' THEN 'phone_MISSING' END" if lenient else
             "CASE WHEN phone IS NULL OR phone = '' OR length(phone) < 10 OR length(phone) > 15 "
             "THEN 'INVALID_PHONE' END")
    bronze = _bronze("customers", "master_data.customers", _CUSTOMER_COLS)
    clean = _clean_customers(f"({bronze})")
    return f"""SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'CUSTOMER_ID_MISSING' END,
    CASE WHEN {_blank('first_name')} THEN 'FNAME_MISSING' END,
    CASE WHEN {_blank('last_name')} THEN 'LNAME_MISSING' END,
    CASE WHEN email IS NOT NULL AND email <> '' AND NOT regexp_matches(email, '{_EMAIL_RE}')
         THEN 'INVALID_EMAIL' END,
    {phone},
    CASE WHEN date_of_birth IS NULL THEN 'date_of_birth_MISSING' END,
    CASE WHEN {_blank('gender')} THEN 'gender_MISSING' END,
    CASE WHEN {_blank('city')} THEN 'city_MISSING' END,
    CASE WHEN {_blank('state')} THEN 'state_MISSING' END,
    CASE WHEN {_blank('country')} THEN 'country_MISSING' END,
    {_AUDIT_CODES}], lambda x: x IS NOT NULL) AS dq_errors
    FROM ({clean.replace('is_deleted' + chr(10) + '    FROM', 'is_deleted, ingestion_timestamp, source_table FROM')})"""


def _tagged_products() -> str:
    bronze = _bronze("products", "master_data.products", _PRODUCT_COLS)
    clean = _clean_products(f"({bronze})").replace(" is_deleted FROM", " is_deleted, ingestion_timestamp, "
                                                                         "source_table FROM")
    return f"""SELECT *, list_filter([
    CASE WHEN product_id IS NULL THEN 'PRODUCT_ID_MISSING' END,
    CASE WHEN supplier_id IS NULL THEN 'SUPPLIER_ID_MISSING' END,
    CASE WHEN {_blank('product_name')} THEN 'PRODUCT_NAME_MISSING' END,
    CASE WHEN {_blank('category')} THEN 'CATEGORY_MISSING' END,
    CASE WHEN {_blank('subcategory')} THEN 'SUBCATEGORY_MISSING' END,
    CASE WHEN {_blank('brand')} THEN 'BRAND_MISSING' END,
    CASE WHEN unit_price IS NULL THEN 'UNIT_PRICE_MISSING' END,
    CASE WHEN unit_price <= 0 THEN 'UNIT_PRICE_<=0' END,
    CASE WHEN cost_price IS NULL THEN 'COST_PRICE_MISSING' END,
    CASE WHEN cost_price > unit_price THEN 'UNIT_PRICE_LESS_THAN_COST_PRICE' END,
    {_AUDIT_CODES}], lambda x: x IS NOT NULL) AS dq_errors FROM ({clean})"""


def _tagged_orders() -> str:
    bronze = _bronze("sales_orders", "sales.orders", _ORDER_COLS)
    clean = _clean_orders(f"({bronze})").replace(" is_deleted FROM", " is_deleted, ingestion_timestamp, "
                                                                       "source_table FROM")
    return f"""SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'ORDER_ID_MISSING' END,
    CASE WHEN customer_id IS NULL THEN 'CUSTOMER_ID_MISSING' END,
    CASE WHEN store_id IS NULL THEN 'STORE_ID_MISSING' END,
    CASE WHEN order_date IS NULL THEN 'ORDER_DATE_MISSING' END,
    CASE WHEN {_blank('order_status')} THEN 'ORDER_STATUS_MISSING' END,
    CASE WHEN order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
         THEN 'INVALID_ORDER_STATUS' END,
    CASE WHEN {_blank('payment_method')} THEN 'PAYMENT_METHOD_MISSING' END,
    CASE WHEN payment_method NOT IN ('CASH', 'CREDIT_CARD', 'DEBIT_CARD', 'UPI', 'NET_BANKING')
         THEN 'INVALID_PAYMENT_METHOD' END,
    CASE WHEN order_total IS NULL THEN 'ORDER_TOTAL_MISSING' END,
    CASE WHEN order_total < 0 THEN 'ORDER_TOTAL < 0' END,
    {_AUDIT_CODES}], lambda x: x IS NOT NULL) AS dq_errors FROM ({clean})"""


def _tagged_items() -> str:
    bronze = _bronze("order_items", "sales.order_items", _ITEM_COLS)
    return f"""SELECT *, list_filter([
    CASE WHEN order_item_id IS NULL THEN 'ORDER_ITEM_ID_MISSING' END,
    CASE WHEN order_id IS NULL THEN 'ORDER_ID_MISSING' END,
    CASE WHEN product_id IS NULL THEN 'PRODUCT_ID_MISSING' END,
    CASE WHEN quantity < 0 THEN 'QUANTITY < 0' END,
    CASE WHEN unit_price < 0 THEN 'UNIT_PRICE < 0' END,
    CASE WHEN discount_amount < 0 THEN 'DISCOUNT_AMOUNT < 0' END,
    CASE WHEN line_total < 0 THEN 'LINE_TOTAL < 0' END,
    {_AUDIT_CODES}], lambda x: x IS NOT NULL) AS dq_errors FROM ({bronze})"""


def _valid(tagged: str, cols: str) -> str:
    return (f"SELECT {cols}, {_NO_TS} AS ingestion_timestamp, source_table, "
            f"{_NO_TS} AS _silver_processed_timestamp FROM ({tagged}) WHERE len(dq_errors) = 0")


def _rejected(tagged: str, cols: str) -> str:
    return (f"SELECT {cols}, {_NO_TS} AS ingestion_timestamp, source_table, dq_errors, "
            f"{_NO_TS} AS _rejected_timestamp FROM ({tagged}) WHERE len(dq_errors) > 0")


CLEAN_CUSTOMERS_SQL = _clean_customers("customers")
CLEAN_PRODUCTS_SQL = _clean_products("products")
CLEAN_ORDERS_SQL = _clean_orders("sales_orders")

SILVER_CUSTOMERS_SQL = _valid(_tagged_customers(), _CUSTOMER_COLS)
SILVER_CUSTOMERS_LENIENT_SQL = _valid(_tagged_customers(lenient=True), _CUSTOMER_COLS)
SILVER_PRODUCTS_SQL = _valid(_tagged_products(), _PRODUCT_COLS)
SILVER_ORDERS_SQL = _valid(_tagged_orders(), _ORDER_COLS)
SILVER_ORDER_ITEMS_SQL = _valid(_tagged_items(), _ITEM_COLS)

CUSTOMER_REJECTS_SQL = _rejected(_tagged_customers(), _CUSTOMER_COLS)
PRODUCT_REJECTS_SQL = _rejected(_tagged_products(), _PRODUCT_COLS)
ORDER_REJECTS_SQL = _rejected(_tagged_orders(), _ORDER_COLS)
ORDER_ITEM_REJECTS_SQL = _rejected(_tagged_items(), _ITEM_COLS)

_TAGGED = {
    "customers": _tagged_customers(), "products": _tagged_products(),
    "orders": _tagged_orders(), "order_items": _tagged_items(),
}

DQ_ERROR_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, e AS dq_error, count(*)::BIGINT AS row_count "
    f"FROM (SELECT unnest(dq_errors) AS e FROM ({t})) GROUP BY e" for e, t in _TAGGED.items())

TOP_DQ_ERRORS_SQL = f"""SELECT entity, position::INT AS position, dq_error, row_count FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY row_count DESC, dq_error ASC) AS position
    FROM ({DQ_ERROR_SUMMARY_SQL})) WHERE position <= 20"""

RECONCILE_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*)::BIGINT AS source_rows, "
    f"count(*) FILTER (WHERE len(dq_errors) = 0)::BIGINT AS valid_rows, "
    f"count(*) FILTER (WHERE len(dq_errors) > 0)::BIGINT AS rejected_rows, "
    f"count(*) = count(*) FILTER (WHERE len(dq_errors) = 0) + count(*) FILTER (WHERE len(dq_errors) > 0) "
    f"AS passed FROM ({t})" for e, t in _TAGGED.items())

# The four valid inputs of the fact and the orphan cascade, as CTEs.
_SILVER_CTES = f"""sc AS ({SILVER_CUSTOMERS_SQL}),
    sp AS ({SILVER_PRODUCTS_SQL}),
    so AS ({SILVER_ORDERS_SQL}),
    si AS ({SILVER_ORDER_ITEMS_SQL}),
    kept_orders AS (SELECT * FROM so WHERE customer_id IN (SELECT customer_id FROM sc)),
    with_order AS (SELECT * FROM si WHERE order_id IN (SELECT order_id FROM kept_orders)),
    kept_items AS (SELECT * FROM with_order WHERE product_id IN (SELECT product_id FROM sp))"""

_ORPHAN_STAMPS = f"{_NO_TS} AS _rejected_timestamp, {_BATCH_ID} AS batch_id, {_BATCH_DATE} AS batch_date"

ORDERS_WITHOUT_CUSTOMER_SQL = f"""WITH {_SILVER_CTES}
SELECT *, 'CUSTOMER NOT FOUND' AS _relationship_error, {_ORPHAN_STAMPS}
FROM so WHERE customer_id NOT IN (SELECT customer_id FROM sc)"""

ITEMS_WITHOUT_ORDER_SQL = f"""WITH {_SILVER_CTES}
SELECT *, 'VALID_ORDER_NOT_FOUND' AS _relationship_error, {_ORPHAN_STAMPS}
FROM si WHERE order_id NOT IN (SELECT order_id FROM kept_orders)"""

ITEMS_WITHOUT_PRODUCT_SQL = f"""WITH {_SILVER_CTES}
SELECT *, 'PRODUCT_NOT_FOUND' AS _relationship_error, {_ORPHAN_STAMPS}
FROM with_order WHERE product_id NOT IN (SELECT product_id FROM sp)"""

_FACT_SELECT = f"""SELECT i.order_item_id, o.order_id, o.order_date, o.customer_id,
    concat_ws(' ', c.first_name, c.last_name) AS customer_name,
    c.state AS customer_state, c.country AS customer_country, i.product_id, p.product_name, p.category,
    p.brand, i.quantity, i.unit_price, i.discount_amount, i.line_total, o.order_status,
    round(CAST(i.quantity AS DECIMAL(38, 2)) * i.unit_price, 2)::DECIMAL(22, 2) AS gross_line_amount,
    round(CAST(i.quantity AS DECIMAL(38, 2)) * i.unit_price - coalesce(i.discount_amount, 0), 2)
        ::DECIMAL(23, 2) AS net_line_amount,
    year(o.order_date)::INT AS order_year, month(o.order_date)::INT AS order_month,
    strftime(o.order_date, '%Y%m%d')::INT AS order_date_key,
    {_NO_TS} AS _silver_processed_timestamp, {_BATCH_ID} AS batch_id, {_BATCH_DATE} AS batch_date
    FROM kept_items i JOIN so o ON i.order_id = o.order_id JOIN sc c ON o.customer_id = c.customer_id
    JOIN sp p ON i.product_id = p.product_id"""

SALES_ENRICHED_SQL = f"WITH {_SILVER_CTES} {_FACT_SELECT}"

_FACT_CTES = f"{_SILVER_CTES}, fact AS ({_FACT_SELECT})"
_DELIVERED_CTES = (f"{_FACT_CTES}, delivered AS (SELECT *, CAST(order_date AS DATE) AS sales_date "
                   f"FROM fact WHERE order_status = 'DELIVERED')")

_SUMMARY_CTES = f"""{_DELIVERED_CTES},
agg AS (SELECT sales_date, category, customer_state, customer_country,
    count(DISTINCT order_id)::BIGINT AS total_orders, count(order_item_id)::BIGINT AS total_order_items,
    count(DISTINCT customer_id)::BIGINT AS unique_customers, count(DISTINCT product_id)::BIGINT AS unique_products,
    sum(quantity)::BIGINT AS units_sold, sum(gross_line_amount)::DECIMAL(32, 2) AS gross_sales,
    sum(discount_amount)::DECIMAL(20, 2) AS total_discount, sum(net_line_amount)::DECIMAL(33, 2) AS net_sales
    FROM delivered GROUP BY ALL),
summary AS (SELECT *, (CAST(sign(CAST(net_sales * 100 AS HUGEINT))
           * ((2 * abs(CAST(net_sales * 100 AS HUGEINT)) + total_order_items) // (2 * total_order_items))
           AS DECIMAL(36, 0)) * 0.01)::DECIMAL(34, 2) AS average_item_value,
    {_NO_TS} AS _gold_processed_timestamp, {_BATCH_ID} AS batch_id, {_BATCH_DATE} AS batch_date
    FROM agg)"""

DAILY_SALES_SUMMARY_SQL = f"WITH {_SUMMARY_CTES} SELECT * FROM summary"

SILVER_KEY_CHECK_SQL = f"""WITH {_SILVER_CTES}, k AS (
    SELECT 'customers' AS table_name, 'customer_id' AS key_column, count(*) AS r, count(customer_id) AS nn,
           count(DISTINCT customer_id) AS d FROM sc
    UNION ALL SELECT 'orders', 'order_id', count(*), count(order_id), count(DISTINCT order_id) FROM so
    UNION ALL SELECT 'order_items', 'order_item_id', count(*), count(order_item_id), count(DISTINCT order_item_id)
        FROM si
    UNION ALL SELECT 'products', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM sp)
SELECT table_name, key_column, r::BIGINT AS row_count, nn::BIGINT AS non_null_count, d::BIGINT AS distinct_count,
    CASE WHEN nn <> d THEN 'DUPLICATE_KEY' WHEN nn <> r THEN 'NULL_KEY' END AS error,
    (nn = d AND nn = r) AS passed FROM k"""

RECONCILE_RELATIONSHIPS_SQL = f"""WITH {_SILVER_CTES}, c AS (
    SELECT 'orders' AS entity, (SELECT count(*) FROM so) AS input_rows,
        (SELECT count(*) FROM so WHERE customer_id NOT IN (SELECT customer_id FROM sc)) AS rejected_rows,
        (SELECT count(*) FROM kept_orders) AS kept_rows
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM si),
        (SELECT count(*) FROM si) - (SELECT count(*) FROM kept_items), (SELECT count(*) FROM kept_items))
SELECT entity, input_rows::BIGINT AS input_rows, rejected_rows::BIGINT AS rejected_rows,
    kept_rows::BIGINT AS kept_rows, input_rows = rejected_rows + kept_rows AS passed FROM c"""

CHECK_JOIN_FANOUT_SQL = f"""WITH {_FACT_CTES}
SELECT (SELECT count(*) FROM kept_items)::BIGINT AS kept_lines, count(*)::BIGINT AS fact_rows,
    count(DISTINCT order_item_id)::BIGINT AS distinct_item_ids,
    count(*) = (SELECT count(*) FROM kept_items) AND count(DISTINCT order_item_id) = count(*) AS passed
FROM fact"""

RECONCILE_MEASURES_SQL = f"""WITH {_SUMMARY_CTES},
d AS (SELECT sum(quantity) AS u, sum(gross_line_amount) AS g, sum(net_line_amount) AS n FROM delivered),
s AS (SELECT sum(units_sold) AS u, sum(gross_sales) AS g, sum(net_sales) AS n FROM summary)
SELECT d.u::BIGINT AS detail_units, s.u::BIGINT AS summary_units, d.g::DECIMAL(32, 2) AS detail_gross,
    s.g::DECIMAL(38, 2) AS summary_gross, d.n::DECIMAL(33, 2) AS detail_net, s.n::DECIMAL(38, 2) AS summary_net,
    coalesce(d.u = s.u, d.u IS NULL AND s.u IS NULL)
    AND coalesce(abs(d.g - s.g) <= 0.02, d.g IS NULL AND s.g IS NULL)
    AND coalesce(abs(d.n - s.n) <= 0.02, d.n IS NULL AND s.n IS NULL) AS passed
FROM d, s"""

REQUIRE_DELIVERED_ROWS_SQL = f"""WITH {_FACT_CTES}
SELECT count(*) FILTER (WHERE order_status = 'DELIVERED')::BIGINT AS delivered_rows,
    count(*) FILTER (WHERE order_status = 'DELIVERED') > 0 AS passed FROM fact"""

FACT_PREVIEW_SQL = f"""WITH {_FACT_CTES}
SELECT order_item_id, order_id, customer_name, product_name, category, quantity, gross_line_amount,
    net_line_amount FROM fact ORDER BY order_item_id LIMIT 20"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_DELIVERED_CTES}
SELECT customer_id, any_value(customer_name) AS customer_name, count(DISTINCT order_id)::BIGINT AS orders,
    sum(net_line_amount)::DECIMAL(33, 2) AS net_sales, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date FROM delivered GROUP BY customer_id"""

REJECTED_SALES_IMPACT_SQL = f"""WITH {_SILVER_CTES},
    rule_rejects AS ({ORDER_ITEM_REJECTS_SQL}),
    reasons AS (
        SELECT order_item_id, 'LINE_RULES' AS reason FROM rule_rejects
        UNION ALL SELECT order_item_id, 'VALID_ORDER_NOT_FOUND' FROM si
            WHERE order_id NOT IN (SELECT order_id FROM kept_orders)
        UNION ALL SELECT order_item_id, 'PRODUCT_NOT_FOUND' FROM with_order
            WHERE product_id NOT IN (SELECT product_id FROM sp))
SELECT reason, count(*)::BIGINT AS lines, sum(o.line_total)::DECIMAL(22, 2) AS line_total
FROM reasons r JOIN order_items o USING (order_item_id) GROUP BY reason"""

BASKET_PAIRS_SQL = f"""WITH {_DELIVERED_CTES}, lines AS (SELECT DISTINCT order_id, product_id FROM delivered)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_together
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 5"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""WITH {_DELIVERED_CTES},
per AS (SELECT order_year, order_month, product_id, sum(net_line_amount)::DECIMAL(33, 2) AS net_sales
        FROM delivered GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_year, order_month
                                        ORDER BY net_sales DESC NULLS LAST, product_id ASC) AS position FROM per)
SELECT order_year, order_month, position::INT AS position, product_id, net_sales FROM ranked WHERE position <= 10"""

SUPPLIER_SALES_SQL = f"""WITH {_DELIVERED_CTES}
SELECT p.supplier_id, any_value(s.supplier_name) AS supplier_name, count(*)::BIGINT AS delivered_lines,
    sum(d.quantity)::BIGINT AS units_sold, sum(d.net_line_amount)::DECIMAL(33, 2) AS net_sales
FROM delivered d LEFT JOIN products p ON d.product_id = p.product_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id GROUP BY p.supplier_id"""

STORE_DAILY_SALES_SQL = f"""WITH {_DELIVERED_CTES}
SELECT o.store_id, d.sales_date, count(DISTINCT d.order_id)::BIGINT AS total_orders,
    count(*)::BIGINT AS total_order_items, sum(d.net_line_amount)::DECIMAL(33, 2) AS net_sales
FROM delivered d LEFT JOIN so o ON d.order_id = o.order_id GROUP BY ALL"""

STALE_ORDER_TOTALS_SQL = """WITH sums AS (
    SELECT order_id, sum(line_total) AS line_sum FROM order_items WHERE is_deleted = false GROUP BY order_id)
SELECT o.order_id, o.order_total, s.line_sum::DECIMAL(22, 2) AS line_sum,
    (o.order_total - s.line_sum)::DECIMAL(23, 2) AS difference
FROM sales_orders o JOIN sums s ON o.order_id = s.order_id
WHERE o.order_total IS NULL OR s.line_sum IS NULL OR o.order_total <> s.line_sum"""

REFRESH_ORDER_TOTALS_SQL = """WITH sums AS (
    SELECT order_id, sum(line_total) AS line_sum FROM order_items WHERE is_deleted = false GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.store_id, o.order_date, o.order_status, o.payment_method,
    CASE WHEN s.order_id IS NOT NULL THEN s.line_sum::DECIMAL(12, 2) ELSE o.order_total END AS order_total,
    o.created_timestamp,
    CASE WHEN s.order_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE o.updated_timestamp END
        AS updated_timestamp,
    o.source_system, o.is_deleted
FROM sales_orders o LEFT JOIN sums s ON o.order_id = s.order_id"""

STORE_HEADCOUNT_PAYROLL_SQL = """SELECT store_id, count(*)::BIGINT AS headcount,
    sum(salary)::DECIMAL(22, 2) AS total_salary FROM employees WHERE is_deleted = false GROUP BY store_id"""

REORDER_ALERTS_SQL = """SELECT i.inventory_id, i.store_id, i.product_id, s.store_name, p.product_name,
    i.quantity_on_hand, i.reorder_level, (i.reorder_level - i.quantity_on_hand)::INT AS shortfall
FROM inventory i LEFT JOIN stores s ON i.store_id = s.store_id LEFT JOIN products p ON i.product_id = p.product_id
WHERE i.is_deleted = false AND i.quantity_on_hand IS NOT NULL AND i.reorder_level IS NOT NULL
  AND i.quantity_on_hand <= i.reorder_level"""

DEDUP_INVENTORY_TRANSACTIONS_SQL = """SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions"""

INVENTORY_MOVEMENT_SUMMARY_SQL = """WITH m AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions)
SELECT store_id, product_id, upper(trim(transaction_type, ' ')) AS transaction_type,
    count(*)::BIGINT AS movements, sum(quantity)::BIGINT AS total_quantity FROM m GROUP BY ALL"""

_RAW_TABLES = ("customers", "suppliers", "products", "stores", "sales_orders", "order_items", "inventory",
               "inventory_transactions", "employees", "etl_run_history")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in _RAW_TABLES)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*)::BIGINT AS row_count FROM {t}" for t in _RAW_TABLES for c in RAW_SCHEMAS[t].names)

CUSTOMER_VALUE_DOMAINS_SQL = """SELECT DISTINCT 'gender' AS column_name, gender AS value FROM customers
UNION SELECT DISTINCT 'country', country FROM customers
UNION SELECT DISTINCT 'state', state FROM customers"""

BLANK_CUSTOMER_PHONES_SQL = "SELECT customer_id, phone FROM customers WHERE phone IS NULL OR phone = ''"

LIVE_ACTIVE_PRODUCTS_SQL = "SELECT * FROM products WHERE is_deleted = false AND is_active = true"

_PK = (("customers", "customer_id"), ("suppliers", "supplier_id"), ("products", "product_id"),
       ("stores", "store_id"), ("sales_orders", "order_id"), ("order_items", "order_item_id"),
       ("inventory", "inventory_id"), ("inventory_transactions", "transaction_id"),
       ("employees", "employee_id"), ("etl_run_history", "run_id"))

AUDIT_PRIMARY_KEYS_SQL = "SELECT table_name, key_column, r AS row_count, nn AS non_null_count, " \
    "d AS distinct_count, CASE WHEN nn <> d THEN 'DUPLICATE_KEY' WHEN nn <> r THEN 'NULL_KEY' END AS error, " \
    "(nn = d AND nn = r) AS passed FROM (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*)::BIGINT AS r, count({k})::BIGINT AS nn, "
        f"count(DISTINCT {k})::BIGINT AS d FROM {t}" for t, k in _PK) + ")"

_FK = (("products", "supplier_id", "suppliers", "supplier_id"),
       ("sales_orders", "customer_id", "customers", "customer_id"),
       ("sales_orders", "store_id", "stores", "store_id"),
       ("order_items", "order_id", "sales_orders", "order_id"),
       ("order_items", "product_id", "products", "product_id"),
       ("inventory", "store_id", "stores", "store_id"),
       ("inventory", "product_id", "products", "product_id"),
       ("inventory_transactions", "store_id", "stores", "store_id"),
       ("inventory_transactions", "product_id", "products", "product_id"),
       ("employees", "store_id", "stores", "store_id"),
       ("employees", "manager_id", "employees", "employee_id"))

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"count(*)::BIGINT AS violating_rows, count(*) = 0 AS passed FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in _FK)

AUDIT_UNIQUE_SQL = """SELECT 'customers' AS table_name, 'email' AS key_columns, [email] AS key_values,
    count(*)::BIGINT AS row_count FROM customers GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_name,brand', [product_name, brand], count(*)::BIGINT
    FROM products GROUP BY product_name, brand HAVING count(*) > 1
UNION ALL SELECT 'stores', 'store_name', [store_name], count(*)::BIGINT FROM stores GROUP BY store_name
    HAVING count(*) > 1
UNION ALL SELECT 'suppliers', 'email', [email], count(*)::BIGINT FROM suppliers GROUP BY email
    HAVING count(*) > 1"""

_DOMAINS = (("customers", "gender", "'M', 'F', 'O'"),
            ("sales_orders", "order_status", "'PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED'"),
            ("sales_orders", "payment_method", "'CASH', 'CREDIT_CARD', 'DEBIT_CARD', 'UPI', 'NET_BANKING'"),
            ("inventory_transactions", "transaction_type", "'SALE', 'PURCHASE', 'RETURN', 'ADJUSTMENT'"))

AUDIT_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} NOT IN ({v}))::BIGINT AS violating_rows, "
    f"count(*) FILTER (WHERE {c} NOT IN ({v})) = 0 AS passed FROM {t}" for t, c, v in _DOMAINS)

_RANGES = (("order_items", "quantity", "> 0"), ("products", "unit_price", ">= 0"),
           ("products", "cost_price", ">= 0"), ("sales_orders", "order_total", ">= 0"),
           ("order_items", "unit_price", ">= 0"), ("order_items", "discount_amount", ">= 0"),
           ("order_items", "line_total", ">= 0"), ("inventory", "quantity_on_hand", ">= 0"),
           ("inventory", "reorder_level", ">= 0"), ("employees", "salary", ">= 0"))

AUDIT_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{b}' AS bound, "
    f"count(*) FILTER (WHERE NOT ({c} {b[:-2]} 0))::BIGINT AS violating_rows, "
    f"count(*) FILTER (WHERE NOT ({c} {b[:-2]} 0)) = 0 AS passed FROM {t}" for t, c, b in _RANGES)

LOAD_HISTORY_SQL = """SELECT target_table, run_id, batch_id, start_timestamp, load_type AS operation,
    CAST(row_number() OVER w AS INT) AS load_seq, lead(run_id) OVER w AS previous_run_id
FROM etl_run_history WHERE status = 'SUCCESS'
WINDOW w AS (PARTITION BY target_table ORDER BY start_timestamp DESC, run_id DESC)"""

FAILED_TASK_REPORT_SQL = r"""WITH f AS (SELECT * FROM etl_run_history WHERE status = 'FAILED'),
g AS (SELECT batch_id, target_table, count(*)::BIGINT AS failures, max(start_timestamp) AS last_failed_at,
        arg_max(error_message, (start_timestamp, run_id)) AS msg FROM f GROUP BY ALL),
tail AS (SELECT g.*, list_filter(regexp_split_to_array(msg, '\r\n|\r|\n'),
                                 lambda x: length(regexp_replace(x, '\s', '', 'g')) > 0) AS lines FROM g)
SELECT batch_id, target_table, failures, last_failed_at,
    EXISTS (SELECT 1 FROM etl_run_history s WHERE s.status = 'SUCCESS' AND s.batch_id = tail.batch_id
            AND s.target_table = tail.target_table AND s.start_timestamp > tail.last_failed_at) AS recovered,
    CASE WHEN len(lines) > 0 THEN regexp_replace(lines[-1], '^\s+|\s+$', '', 'g') END AS error_tail
FROM tail"""

ASSIGN_CUSTOMER_KEYS_SQL = """SELECT customer_id, created_timestamp,
    row_number() OVER (ORDER BY created_timestamp ASC NULLS LAST, customer_id ASC)::BIGINT AS new_key
FROM customers"""

DERIVE_CONTACT_LABELS_SQL = r"""SELECT 'customer' AS entity, customer_id AS id,
    regexp_replace(lower(first_name || '.' || last_name || '.' || customer_id::VARCHAR), '[ '']', '', 'g')
        || '@example.com' AS label FROM customers
UNION ALL SELECT 'supplier', supplier_id, replace(replace(lower(supplier_name), ' ', ''), '&', 'and') FROM suppliers"""

EMPLOYEE_REPORTING_CHAIN_SQL = """WITH RECURSIVE walk(start_id, cur_id, depth, path) AS (
    SELECT employee_id, employee_id, 0, [employee_id] FROM employees
    UNION ALL
    SELECT w.start_id, e.manager_id, w.depth + 1, list_append(w.path, e.manager_id)
    FROM walk w JOIN employees e ON e.employee_id = w.cur_id
    WHERE e.manager_id IS NOT NULL AND e.manager_id IN (SELECT employee_id FROM employees)
      AND NOT list_contains(w.path, e.manager_id)),
last AS (SELECT start_id, arg_max(cur_id, depth) AS cur_id, max(depth) AS depth FROM walk GROUP BY start_id)
SELECT l.start_id AS employee_id,
    CASE WHEN e.manager_id IS NOT NULL AND e.manager_id IN (SELECT employee_id FROM employees) THEN NULL
         ELSE l.depth END::INT AS depth,
    CASE WHEN e.manager_id IS NULL THEN l.cur_id END AS top_manager_id,
    CASE WHEN e.manager_id IS NULL THEN 'OK'
         WHEN e.manager_id NOT IN (SELECT employee_id FROM employees) THEN 'DANGLING'
         ELSE 'CYCLE' END AS status
FROM last l JOIN employees e ON e.employee_id = l.cur_id"""

DUPLICATE_CUSTOMER_GROUPS_SQL = """WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, link FROM (
        SELECT customer_id, 'e:' || lower(trim(email, ' ')) AS link FROM customers
            WHERE email IS NOT NULL AND trim(email, ' ') <> ''
        UNION ALL SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
            WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10)),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b USING (link)),
reach(src, dst) AS (SELECT src, dst FROM edges
    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
grp AS (SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM grp
QUALIFY group_size >= 2"""

_MANIFEST = (("orders", "sales.orders", "sales_orders"), ("order_items", "sales.order_items", "order_items"),
             ("customers", "master_data.customers", "customers"), ("products", "master_data.products", "products"),
             ("stores", "master_data.stores", "stores"), ("suppliers", "master_data.suppliers", "suppliers"),
             ("inventory", "inventory.inventory", "inventory"),
             ("inventory_transactions", "inventory.inventory_transactions", "inventory_transactions"),
             ("employees", "hr.employees", "employees"))

BRONZE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS target_name, '{q}' AS source_table, count(*)::BIGINT AS rows_read, "
    f"count(*)::BIGINT AS rows_written, true AS passed FROM {f}" for t, q, f in _MANIFEST)

DAILY_SALES_BATCH_SQL = f"""WITH {_SUMMARY_CTES},
    tc AS ({_tagged_customers()}), tp AS ({_tagged_products()}), tor AS ({_tagged_orders()}),
    ti AS ({_tagged_items()})
SELECT 'bronze_customers' AS task_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written,
    NULL::BIGINT AS rows_rejected, 'SUCCESS' AS status FROM customers
UNION ALL SELECT 'bronze_products', count(*), count(*), NULL, 'SUCCESS' FROM products
UNION ALL SELECT 'bronze_orders', count(*), count(*), NULL, 'SUCCESS' FROM sales_orders
UNION ALL SELECT 'bronze_order_items', count(*), count(*), NULL, 'SUCCESS' FROM order_items
UNION ALL SELECT 'silver_customers', count(*), count(*) FILTER (WHERE len(dq_errors) = 0),
    count(*) FILTER (WHERE len(dq_errors) > 0), 'SUCCESS' FROM tc
UNION ALL SELECT 'silver_products', count(*), count(*) FILTER (WHERE len(dq_errors) = 0),
    count(*) FILTER (WHERE len(dq_errors) > 0), 'SUCCESS' FROM tp
UNION ALL SELECT 'silver_orders', count(*), count(*) FILTER (WHERE len(dq_errors) = 0),
    count(*) FILTER (WHERE len(dq_errors) > 0), 'SUCCESS' FROM tor
UNION ALL SELECT 'silver_order_items', count(*), count(*) FILTER (WHERE len(dq_errors) = 0),
    count(*) FILTER (WHERE len(dq_errors) > 0), 'SUCCESS' FROM ti
UNION ALL SELECT 'silver_sales_enriched', (SELECT count(*) FROM si), (SELECT count(*) FROM fact),
    (SELECT count(*) FROM so WHERE customer_id NOT IN (SELECT customer_id FROM sc))
    + (SELECT count(*) FROM si) - (SELECT count(*) FROM kept_items), 'SUCCESS'
UNION ALL SELECT 'gold_daily_sales_summary', (SELECT count(*) FROM delivered), (SELECT count(*) FROM summary),
    NULL, 'SUCCESS'"""

BATCHES_PRESENT_SQL = f"""SELECT 'sales_enriched' AS table_name, {_BATCH_ID} AS batch_id, {_BATCH_DATE} AS batch_date
UNION ALL SELECT 'daily_sales_summary', {_BATCH_ID}, {_BATCH_DATE}"""


STREAM_INVENTORY_POSITIONS_SQL = """WITH m AS (SELECT DISTINCT ON (transaction_id) *,
        upper(trim(transaction_type, ' ')) AS t FROM inventory_transactions)
SELECT store_id, product_id, count(*)::BIGINT AS movements,
    coalesce(sum(quantity) FILTER (WHERE t = 'PURCHASE'), 0)::BIGINT AS purchased,
    coalesce(sum(quantity) FILTER (WHERE t = 'SALE'), 0)::BIGINT AS sold,
    coalesce(sum(quantity) FILTER (WHERE t = 'RETURN'), 0)::BIGINT AS returned,
    coalesce(sum(quantity) FILTER (WHERE t = 'ADJUSTMENT'), 0)::BIGINT AS adjusted
FROM m GROUP BY ALL"""

STREAM_HOURLY_MOVEMENTS_SQL = """WITH m AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions
    WHERE created_timestamp IS NULL OR created_timestamp <= transaction_timestamp + INTERVAL 30 DAY)
SELECT store_id, date_trunc('hour', transaction_timestamp) AS window_start, count(*)::BIGINT AS movements,
    sum(quantity)::BIGINT AS units FROM m GROUP BY ALL"""

_MERGED = ("first_name", "last_name", "email", "phone", "date_of_birth", "gender", "city", "state", "country")
_SURVIVING = ", ".join(
    f"first(c.{name} ORDER BY updated_timestamp DESC NULLS LAST, c.customer_id) "
    f"FILTER (trim(c.{name}::VARCHAR, ' ') <> '') AS {name}" for name in _MERGED)
MERGE_DUPLICATE_CUSTOMERS_SQL = f"""SELECT coalesce(g.group_id, c.customer_id) AS customer_id,
    count(*) AS merged_records, {_SURVIVING}, coalesce(sum(o.orders), 0)::BIGINT AS orders
FROM customers c LEFT JOIN ({DUPLICATE_CUSTOMER_GROUPS_SQL}) g USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS orders FROM sales_orders GROUP BY ALL) o USING (customer_id)
GROUP BY coalesce(g.group_id, c.customer_id)"""

ORDER_HISTORY_SQL = """WITH versions AS (
    SELECT order_id, NULL AS change_id, 'EXTRACT' AS operation, NULL::TIMESTAMP AS valid_from, customer_id, store_id,
        order_date, order_status, payment_method, order_total, is_deleted FROM sales_orders
    UNION ALL SELECT DISTINCT order_id, change_id, operation, changed_at, customer_id, store_id,
        order_date, order_status, payment_method, order_total, is_deleted FROM order_changes),
periods AS (SELECT *, lead(valid_from) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
    FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST))
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST))::INTEGER AS version,
    customer_id, store_id, order_date, order_status, payment_method, order_total, is_deleted, valid_from, valid_to,
    is_current FROM periods WHERE operation <> 'DELETE'"""

MONTHLY_SALES_REPORT_SQL = f"""WITH months AS (
    SELECT date_trunc('month', sales_date)::DATE AS sales_month, category, grouping(category) = 1 AS is_total,
        sum(total_order_items)::BIGINT AS total_order_items, sum(units_sold)::BIGINT AS units_sold,
        sum(net_sales)::DECIMAL(38, 2) AS net_sales
    FROM ({DAILY_SALES_SUMMARY_SQL}) GROUP BY GROUPING SETS ((sales_month, category), (sales_month)))
SELECT m.*, (sign(m.net_sales)::BIGINT * ((2 * abs((m.net_sales * 100)::BIGINT) + m.total_order_items)
        // (2 * m.total_order_items)))::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2) AS average_item_value,
    p.net_sales AS previous_month_net_sales, y.net_sales AS previous_year_net_sales
FROM months m
LEFT JOIN months p ON p.sales_month = m.sales_month - INTERVAL 1 MONTH AND p.is_total = m.is_total
    AND p.category IS NOT DISTINCT FROM m.category
LEFT JOIN months y ON y.sales_month = m.sales_month - INTERVAL 12 MONTH AND y.is_total = m.is_total
    AND y.category IS NOT DISTINCT FROM m.category"""


def _compared(entity: str, table: str, key: str, silver: str) -> str:
    columns = [field.name for field in RAW_SCHEMAS[table].fields if field.name != key]
    return " UNION ALL ".join(f"""SELECT '{entity}' AS entity, '{name}' AS column_name,
        count(*) FILTER (s.{key} IS NOT NULL AND c.{key} IS NOT NULL) AS matched_rows,
        count(*) FILTER (s.{key} IS NOT NULL AND c.{key} IS NOT NULL AND s.{name} IS DISTINCT FROM c.{name}) AS changed_rows,
        count(*) FILTER (c.{key} IS NULL) AS source_only_rows, count(*) FILTER (s.{key} IS NULL) AS silver_only_rows
        FROM {table} s FULL JOIN ({silver}) c ON s.{key} = c.{key}""" for name in columns)


COMPARE_SOURCE_WITH_SILVER_SQL = " UNION ALL ".join([
    _compared("customers", "customers", "customer_id", SILVER_CUSTOMERS_SQL),
    _compared("products", "products", "product_id", SILVER_PRODUCTS_SQL),
    _compared("orders", "sales_orders", "order_id", SILVER_ORDERS_SQL),
    _compared("order_items", "order_items", "order_item_id", SILVER_ORDER_ITEMS_SQL)])


def _now(table: str, feed: str, key: str, until: str = "9999-01-01") -> str:
    """The table after all changes made before ``until``: per key, the one with the highest change_id decides."""
    columns = ", ".join(RAW_SCHEMAS[table].fieldNames())
    return f"""SELECT {columns} FROM (
        SELECT {columns}, -1 AS change_id, 'EXTRACT' AS operation FROM {table}
        UNION ALL SELECT DISTINCT {columns}, change_id, operation FROM {feed}
            WHERE changed_at < TIMESTAMP '{until}')
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_id DESC) = 1 AND operation <> 'DELETE'"""


def _after_changes(sql: str, until: str = "9999-01-01") -> str:
    """``sql``, which starts with its WITH, over orders and lines as they stood at ``until``."""
    return (f"WITH orders_now AS ({_now('sales_orders', 'order_changes', 'order_id', until)}), "
            f"items_now AS ({_now('order_items', 'order_item_changes', 'order_item_id', until)}), "
            + sql.removeprefix("WITH ").replace("FROM sales_orders", "FROM orders_now")
            .replace("FROM order_items", "FROM items_now"))


STREAM_DELIVERED_SALES_SQL = _after_changes(DAILY_SALES_SUMMARY_SQL)

_MONTHLY = f"""WITH {_DELIVERED_CTES} SELECT date_trunc('month', order_date)::DATE AS sales_month,
    count(DISTINCT order_id) AS total_orders, sum(net_line_amount)::DECIMAL(33, 2) AS net_sales FROM delivered GROUP BY ALL"""
_REPORTED = " UNION ALL ".join(
    f"SELECT {month} AS number, TIMESTAMP '2025-0{month}-01' AS known_at, * FROM ({_after_changes(_MONTHLY, f'2025-0{month}-01')})"
    for month in (1, 2, 3, 4))
SALES_RESTATEMENTS_SQL = f"""WITH reported AS MATERIALIZED ({_REPORTED})
SELECT r.known_at, r.sales_month, r.total_orders, r.net_sales, p.net_sales AS previous_net_sales
FROM reported r LEFT JOIN reported p ON p.number = r.number - 1 AND p.sales_month = r.sales_month"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_DELIVERED_CTES},
    first AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM delivered GROUP BY ALL),
    sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, order_date)::INTEGER AS month_number, any_value(cohort_size) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
    sum(net_line_amount)::DECIMAL(38, 2) AS net_sales
FROM delivered JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL"""

ORDER_FULFILMENT_TIMES_SQL = """WITH feed AS (
    SELECT DISTINCT order_id, change_id, operation, changed_at, store_id, upper(trim(order_status, ' ')) AS order_status
    FROM order_changes),
marked AS (SELECT *, first(operation) OVER w AS first_operation, first(changed_at) OVER w AS placed_at,
        operation = 'DELETE' OR lag(operation) OVER w IS NULL OR lag(operation) OVER w = 'DELETE'
            OR lag(order_status) OVER w IS DISTINCT FROM order_status AS turns
    FROM feed WINDOW w AS (PARTITION BY order_id ORDER BY change_id)),
phases AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY change_id) AS ended_at
    FROM marked WHERE turns AND first_operation = 'INSERT'),
times AS (SELECT store_id, order_status, (epoch_us(changed_at) - epoch_us(placed_at)) // 1000000 AS lead,
        (epoch_us(ended_at) - epoch_us(changed_at)) // 1000000 AS stay FROM phases WHERE operation <> 'DELETE')
SELECT store_id, order_status, count(*) AS phases, count(*) - count(stay) AS open_phases,
    list_sort(list(lead))[ceil(0.5 * count(*))::INT] AS median_lead_seconds,
    list_sort(list(lead))[ceil(0.9 * count(*))::INT] AS p90_lead_seconds,
    list_sort(list(stay) FILTER (stay IS NOT NULL))[ceil(0.5 * count(stay))::INT] AS median_stay_seconds
FROM times GROUP BY store_id, order_status"""

DERIVE_MASTER_LABELS_SQL = """SELECT 'employee' AS entity, employee_id AS id,
    replace(lower(first_name || '.' || last_name || '.' || employee_id || '@example.com'), ' ', '') AS label FROM employees
UNION ALL SELECT 'store', store_id, 'Store ' || city || ' ' ||
    repeat('0', greatest(0, 3 - length(store_id::VARCHAR))) || store_id FROM stores
UNION ALL SELECT 'product', product_id, brand || ' ' || subcategory || ' ' || category || ' Model ' ||
    repeat('0', greatest(0, 5 - length(product_id::VARCHAR))) || product_id FROM products"""

SILVER_EMPLOYEES_SQL = f"""SELECT * REPLACE (
    {', '.join(f"{_title(name)} AS {name}" for name in ('first_name', 'last_name', 'job_title'))},
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, 'Sqlserver' AS source_system),
    {_NO_TS} AS ingestion_timestamp, 'hr.employees' AS source_table, {_NO_TS} AS _silver_processed_timestamp
FROM employees WHERE store_id IS NOT NULL AND hire_date IS NOT NULL AND NOT coalesce(salary < 0, false)
    AND {_title('first_name')} <> '' AND {_title('last_name')} <> '' AND employee_id IS NOT NULL
    AND created_timestamp IS NOT NULL AND updated_timestamp IS NOT NULL AND is_deleted IS NOT NULL"""
