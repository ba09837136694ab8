"""Small text helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(value: Column) -> Column:
    """A dimension label: surrounding white space trimmed, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(value, F.lit(" \t\n\x0b\f\r")))


def non_empty(value: Column) -> Column:
    """True when the text is present and not ''. Never NULL."""
    return F.coalesce(value != F.lit(""), F.lit(False))


def decimal_amount(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """Amount text as a decimal; NULL when empty or not a number."""
    return text.try_cast(f"decimal({precision},{scale})")


def starts_with_hour(text: Column) -> Column:
    """True when the text starts with a 'yyyy-MM-dd HH' digit pattern. Never NULL."""
    return F.coalesce(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"), F.lit(False))


def id_text(value: Column) -> Column:
    """A numeric id as decimal text, for comparison with ids sent as text."""
    return value.cast("string")
