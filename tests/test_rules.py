"""Cleaning and rule behaviour on single-difference rows."""

from decimal import Decimal

import pytest

from tests.rows import table
from tillroll.operators import cleansing, quality
from tillroll.operators.lineage import stamp_lineage


def _errors(spark, name, spec, rows):
    df = stamp_lineage(table(spark, name, rows), spec.source_table)
    tagged = quality.clean_and_tag(df, spec)
    return [r["dq_errors"] for r in tagged.orderBy(spec.key).collect()]


def test_title_case_trims_after_capitalising(spark):
    df = cleansing.clean_customers(table(spark, "customers", [
        {"first_name": "  aNN marie "}, {"first_name": "\taNN"}, {"first_name": None}]))
    assert [r.first_name for r in df.orderBy("customer_id").collect()] == ["Ann Marie", "\tann", None]


def test_product_title_case_splits_on_spaces_only(spark):
    df = cleansing.clean_products(table(spark, "products", [{"brand": "HP", "product_name": "Wi-Fi plug"}]))
    row = df.first()
    assert (row.brand, row.product_name) == ("Hp", "Wi-fi Plug")


@pytest.mark.parametrize("email, errors", [
    (None, []), ("", []), ("a@b", ["INVALID_EMAIL"]), (" A@B.COM ", []), ("a@b.com\n", []),
    ("no-at.example.com", ["INVALID_EMAIL"]),
])
def test_email_rule(spark, email, errors):
    assert _errors(spark, "customers", quality.CUSTOMERS, [{"email": email}]) == [errors]


@pytest.mark.parametrize("phone, errors", [
    ("123456789", ["INVALID_PHONE"]), ("1234567890", []), ("123456789012345", []),
    ("1234567890123456", ["INVALID_PHONE"]), ("n/a", ["INVALID_PHONE"]), (None, ["INVALID_PHONE"]),
    ("+91 (987) 654-3210", []),
])
def test_phone_rule(spark, phone, errors):
    assert _errors(spark, "customers", quality.CUSTOMERS, [{"phone": phone}]) == [errors]


def test_lenient_phone_rule_only_needs_digits(spark):
    rows = [{"phone": "1234567"}, {"phone": "n/a"}, {"phone": "123456789012345678"}]
    assert _errors(spark, "customers", quality.CUSTOMERS_LENIENT, rows) == [[], ["phone_MISSING"], []]


@pytest.mark.parametrize("gender, cleaned, errors", [
    ("f", "FEMALE", []), (" M ", "MALE", []), ("x", "X", []), (None, None, ["gender_MISSING"]),
    ("", "", ["gender_MISSING"]), ("Female", "FEMALE", []),
])
def test_gender(spark, gender, cleaned, errors):
    df = cleansing.clean_customers(table(spark, "customers", [{"gender": gender}]))
    assert df.first().gender == cleaned
    assert _errors(spark, "customers", quality.CUSTOMERS, [{"gender": gender}]) == [errors]


def test_customer_codes_keep_rule_order(spark):
    rows = [{"first_name": " ", "email": "bad", "phone": None, "city": ""}]
    assert _errors(spark, "customers", quality.CUSTOMERS, rows) == [
        ["FNAME_MISSING", "INVALID_EMAIL", "INVALID_PHONE", "city_MISSING"]]


@pytest.mark.parametrize("price, cost, errors", [
    ("0", "5", ["UNIT_PRICE_<=0", "UNIT_PRICE_LESS_THAN_COST_PRICE"]),
    (None, "5", ["UNIT_PRICE_MISSING"]), ("5", "5", []), ("5", "-1", []),
    ("5", None, ["COST_PRICE_MISSING"]),
])
def test_price_rules(spark, price, cost, errors):
    row = {"unit_price": Decimal(price) if price else None, "cost_price": Decimal(cost) if cost else None}
    assert _errors(spark, "products", quality.PRODUCTS, [row]) == [errors]


@pytest.mark.parametrize("status, errors", [
    (None, ["ORDER_STATUS_MISSING"]), ("", ["ORDER_STATUS_MISSING", "INVALID_ORDER_STATUS"]),
    ("delivered", ["INVALID_ORDER_STATUS"]), ("  SHIPPED ", []), ("RETURNED", ["INVALID_ORDER_STATUS"]),
])
def test_status_rules(spark, status, errors):
    assert _errors(spark, "sales_orders", quality.ORDERS, [{"order_status": status}]) == [errors]


def test_payment_and_total_rules(spark):
    rows = [{"payment_method": ""}, {"payment_method": "credit card"}, {"order_total": Decimal("-1.00")},
            {"order_total": None}]
    assert _errors(spark, "sales_orders", quality.ORDERS, rows) == [
        ["PAYMENT_METHOD_MISSING", "INVALID_PAYMENT_METHOD"], ["INVALID_PAYMENT_METHOD"], ["ORDER_TOTAL < 0"],
        ["ORDER_TOTAL_MISSING"]]


@pytest.mark.parametrize("quantity, errors", [(0, []), (None, []), (-1, ["QUANTITY < 0"])])
def test_item_quantity(spark, quantity, errors):
    assert _errors(spark, "order_items", quality.ORDER_ITEMS, [{"quantity": quantity}]) == [errors]


def test_audit_columns_are_checked_but_lineage_is_always_filled(spark):
    rows = [{"created_timestamp": None, "is_deleted": None, "source_system": None}]
    assert _errors(spark, "order_items", quality.ORDER_ITEMS, rows) == [
        ["created_timestamp_MISSING", "is_deleted_MISSING"]]


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    rows = [{"first_name": "  dOUBLE  space ", "email": " X@Y.Com ", "phone": "+1 (555) 123-4567",
             "gender": " o "}, {"first_name": None, "gender": None}]
    once = cleansing.clean_customers(table(spark, "customers", rows))
    twice = cleansing.clean_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def test_split_conserves_rows(spark):
    rows = [{"phone": None}, {}, {"email": "bad"}, {"customer_id": None}]
    tagged = quality.clean_and_tag(stamp_lineage(table(spark, "customers", rows), "c"), quality.CUSTOMERS)
    valid, rejected = quality.split_valid(tagged), quality.split_rejected(tagged)
    assert valid.count() + rejected.count() == 4
    assert valid.count() == 1
    assert "dq_errors" not in valid.columns


def test_per_code_counts_match_the_error_summary(spark):
    from tillroll.operators import reconcile
    from tillroll.plans.layers import report_errors
    rows = [{"phone": None}, {"email": "bad", "phone": None}, {}, {"city": ""}]
    tagged = quality.clean_and_tag(stamp_lineage(table(spark, "customers", rows), "c"), quality.CUSTOMERS)
    codes = [c for c, _ in quality.CUSTOMERS.rules()]
    row = reconcile.split_counts(tagged, "customers", codes, len(rows)).first()
    by_code = {c: row[f"code_{i}"] for i, c in enumerate(codes)}
    summary = {r.dq_error: r.row_count for r in quality.error_summary(quality.split_rejected(tagged)).collect()}
    assert {c: n for c, n in by_code.items() if n} == summary
    assert report_errors("customers", by_code) == [("INVALID_PHONE", 2), ("INVALID_EMAIL", 1), ("city_MISSING", 1)]
