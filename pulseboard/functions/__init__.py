"""Column expressions: log body fields, UTC time buckets, masks, text helpers."""

from pulseboard.functions.json_fields import (
    has_user,
    is_object,
    parse_int_fields,
    parse_text_fields,
)
from pulseboard.functions.masking import mask_name, mask_phone
from pulseboard.functions.text import decimal_amount, id_text, label, non_empty, starts_with_hour
from pulseboard.functions.time import clock_seconds, utc_date, utc_day, utc_hour, whole_years

__all__ = [
    "has_user", "is_object", "parse_int_fields", "parse_text_fields",
    "mask_name", "mask_phone",
    "decimal_amount", "id_text", "label", "non_empty", "starts_with_hour",
    "clock_seconds", "utc_date", "utc_day", "utc_hour", "whole_years",
]
