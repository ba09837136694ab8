"""Order operators: from change-feed inserts to the stored, masked order table.

Orders come from INSERT rows of ``shop_online.order_info``. An insert is
valid when its id is non-empty and its create_time starts with a
'yyyy-MM-dd HH' pattern; the others are rejects. An order inserted more
than once keeps its latest insert, by (executed_ms, entry_id, row_index).
"Latest" is a ``max`` aggregate over a struct, which Spark combines
map-side and which also collapses redelivered copies of an entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import (
    decimal_amount,
    mask_name,
    mask_phone,
    non_empty,
    starts_with_hour,
)
from pulseboard.operators.cdc import changed_rows, image_value
from pulseboard.schemas import ORDER_COLUMNS, ORDER_TEXT_FIELDS

SHOP_SCHEMA = "shop_online"
ORDER_TABLE = "order_info"


def order_inserts(entries: DataFrame) -> DataFrame:
    """Every order insert row with its after-image fields as text.

    Columns: entry_id, executed_ms, row_index, then the order fields.
    """
    rows = changed_rows(entries, SHOP_SCHEMA, ORDER_TABLE, ["INSERT"])
    return rows.select(
        "entry_id",
        "executed_ms",
        "row_index",
        *[image_value(F.col("after"), f).alias(f) for f in ORDER_TEXT_FIELDS],
    )


def is_valid_order() -> F.Column:
    return non_empty(F.col("id")) & starts_with_hour(F.col("create_time"))


def reject_reason() -> F.Column:
    """'no_id' or 'bad_time' for an invalid insert; NULL for a valid one."""
    return F.when(~non_empty(F.col("id")), F.lit("no_id")).when(
        ~starts_with_hour(F.col("create_time")), F.lit("bad_time")
    )


def latest_by_key(rows: DataFrame, key: str, order_cols: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in order_cols + keep])).alias("_best")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in order_cols + keep if c != key]
    )


def latest_valid_orders(entries: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per valid order id: its latest valid insert, fields as text.

    Columns: id, executed_ms, entry_id, row_index and ``fields``, by default all
    other order fields. Only those are shuffled, so ask for few.
    """
    valid = order_inserts(entries).where(is_valid_order())
    fields = fields or [f for f in ORDER_TEXT_FIELDS if f != "id"]
    return latest_by_key(valid, "id", ["executed_ms", "entry_id", "row_index"], fields)


def with_order_buckets(orders: DataFrame) -> DataFrame:
    """Add create_date and create_hour (characters 1-10 and 12-13 of create_time)
    and the typed amount."""
    return orders.withColumns(
        {
            "create_date": F.substring("create_time", 1, 10),
            "create_hour": F.substring("create_time", 12, 2),
            "amount": decimal_amount(F.col("total_amount")),
        }
    )


def orders_for_reports(entries: DataFrame, *fields: str) -> DataFrame:
    """Latest valid orders with create_date, create_hour, a decimal ``amount`` and ``fields``."""
    return with_order_buckets(latest_valid_orders(entries, ["create_time", "total_amount", *fields]))


def store_format(orders: DataFrame) -> DataFrame:
    """Rows of the order table: contact masked, amount as decimal, day and hour,
    and the keys that order an id's inserts."""
    masked = orders.withColumns(
        {
            "consignee": mask_name(F.col("consignee")),
            "consignee_tel": mask_phone(F.col("consignee_tel")),
            "total_amount": decimal_amount(F.col("total_amount")),
            "create_date": F.substring("create_time", 1, 10),
            "create_hour": F.substring("create_time", 12, 2),
        }
    )
    return masked.select(*ORDER_COLUMNS, "executed_ms", "entry_id", "row_index")
