"""Text standardization expressions.

All of them are JVM-side built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Col = Column | str


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Col) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the
    rest, then trim spaces. Tabs and punctuation do not start a word, so
    ``'HP'`` becomes ``'Hp'`` and ``'Wi-Fi'`` becomes ``'Wi-fi'``."""
    return F.trim(F.initcap(_c(c)))


def trim_spaces(c: Col) -> Column:
    """Remove leading and trailing spaces only; tabs and newlines stay."""
    return F.trim(_c(c))


def digits_only(c: Col) -> Column:
    """Keep the ASCII digits of a string; a string without digits gives ''."""
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def standard_gender(c: Col) -> Column:
    """m, f, o in either case become MALE, FEMALE, OTHER; any other value is
    trimmed and upper-cased."""
    g = F.lower(F.trim(_c(c)))
    return (
        F.when(g == "m", F.lit("MALE"))
        .when(g == "f", F.lit("FEMALE"))
        .when(g == "o", F.lit("OTHER"))
        .otherwise(F.upper(F.trim(_c(c))))
    )


def is_blank(c: Col, dtype: T.DataType) -> Column:
    """NULL or '' for strings; NULL for any other type.

    Comparing a date or decimal with '' would raise under ANSI mode, so the
    empty-string test is applied to string columns only.
    """
    col = _c(c)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()
