"""Database change feed operators.

An entry is one statement; ``row_data`` lists the rows it changed, each
with a before and an after image of name/value text pairs. Redelivered
entries are identical rows sharing an ``entry_id``. A changed row is
identified by ``(entry_id, row_index)``, its 0-based position in the entry.

Filters on the entry columns (schema, table, statement type) are applied
before the explode, so they reach the Parquet scan and only the wanted
entries are unpacked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import utc_day

ROWDATA = "ROWDATA"


def changed_rows(
    entries: DataFrame,
    schema_name: str | None = None,
    table_name: str | None = None,
    event_types: Iterable[str] | None = None,
    rowdata_only: bool = True,
) -> DataFrame:
    """One row per element of ``row_data`` (copies of an entry not removed).

    Columns: entry_id, executed_ms, change_date, entry_type, schema_name,
    table_name, event_type, row_index, before, after.
    """
    cond = F.lit(True)
    if rowdata_only:
        cond = cond & (F.col("entry_type") == ROWDATA)
    if schema_name is not None:
        cond = cond & (F.col("schema_name") == schema_name)
    if table_name is not None:
        cond = cond & (F.col("table_name") == table_name)
    if event_types is not None:
        cond = cond & F.col("event_type").isin(list(event_types))
    return (
        entries.where(cond)
        .select(
            "entry_id", "executed_ms", "entry_type", "schema_name", "table_name", "event_type",
            F.posexplode("row_data").alias("row_index", "row"),
        )
        .select(
            "entry_id",
            "executed_ms",
            utc_day(F.col("executed_ms")).alias("change_date"),
            "entry_type", "schema_name", "table_name", "event_type",
            F.col("row_index").cast("int").alias("row_index"),
            F.col("row.before").alias("before"),
            F.col("row.after").alias("after"),
        )
    )


def image_value(image: Column, name: str) -> Column:
    """Value text of a column in an image; NULL when absent. First match wins."""
    return F.get(F.filter(image, lambda c: c["name"] == F.lit(name)), 0)["value"]


def image_map(image: Column) -> Column:
    """An image as a map from column name to value text (NULL values kept).

    A name listed twice keeps its first value; unnamed entries are dropped.
    """
    first_of_name = F.filter(
        image,
        lambda c, i: c["name"].isNotNull()
        & ~F.exists(F.slice(image, 1, i), lambda p: p["name"] == c["name"]),
    )
    return F.map_from_entries(first_of_name)
