"""Masks for personal data in stored orders.

They are applied once, to the values as the shop sent them: masking a masked value
may hide more of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ten consecutive ASCII digits: three kept, four hidden, three kept.
PHONE_RUN = r"([0-9]{3})([0-9]{4})([0-9]{3})"
PHONE_REPLACEMENT = "$1****$3"


def mask_name(name: Column) -> Column:
    """First character (code point) followed by '**'; '' gives '**'; NULL stays NULL."""
    return F.concat(F.substring(name, 1, 1), F.lit("**"))


def mask_phone(tel: Column) -> Column:
    """Hide the middle four digits of every run of ten digits, left to right.

    '13812345678' -> '138****5678', '+8613812345678' -> '+861****345678';
    text without ten consecutive digits ('138-1234-5678') is unchanged.
    """
    return F.regexp_replace(tel, PHONE_RUN, PHONE_REPLACEMENT)
