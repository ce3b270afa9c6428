"""Standardization of the four pipeline entities (no validation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import digits_only, standard_gender, title_case, trim_spaces


def clean_customers(df: DataFrame) -> DataFrame:
    """Title-case names and places, trim and lower-case email, reduce phone to
    digits, map gender codes to words. One projection, no row added or dropped."""
    return df.withColumns({
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "email": F.lower(trim_spaces("email")),
        "phone": digits_only("phone"),
        "gender": standard_gender("gender"),
        "city": title_case("city"),
        "state": title_case("state"),
        "country": title_case("country"),
        "source_system": title_case("source_system"),
    })


def clean_products(df: DataFrame) -> DataFrame:
    """Title-case product name, category, subcategory, brand and source system."""
    return df.withColumns({
        c: title_case(c) for c in ("product_name", "category", "subcategory", "brand", "source_system")
    })


def clean_orders(df: DataFrame) -> DataFrame:
    """Trim status and payment method (case kept); title-case source system."""
    return df.withColumns({
        "order_status": trim_spaces("order_status"),
        "payment_method": trim_spaces("payment_method"),
        "source_system": title_case("source_system"),
    })


def clean_order_items(df: DataFrame) -> DataFrame:
    """Order lines are validated as they arrive; cleaning is the identity."""
    return df


def clean_employees(df: DataFrame) -> DataFrame:
    """Title-case names, job title and source system, trim and lower-case email, reduce phone to digits."""
    return df.withColumns({name: title_case(name) for name in ("first_name", "last_name", "job_title", "source_system")} | {
        "email": F.lower(trim_spaces("email")), "phone": digits_only("phone")})
