"""The order table, kept from the database change feed.

Stream: each batch takes the order inserts of ``shop_online.order_info``,
quarantines the rows without an id or a usable create_time, keeps the
latest insert per id and masks the contact fields. The table is
merge-on-read in (create_date, batch_id) partitions: a batch appends only
the orders that are new or carry a later insert than the ones stored, and
readers take the latest (executed_ms, entry_id, row_index) per day and id, so
a replayed batch rewrites its own partitions and changes nothing. When a later
insert moves an order to another day, a removal is appended to the old one.

Backfill: rebuild the orders of a range of creation days from the whole
feed and replace only those days. An order that moved into the range leaves
its old day.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions import utc_day
from pulseboard.operators.orders import (
    is_valid_order,
    latest_valid_orders,
    order_inserts,
    reject_reason,
    store_format,
)
from pulseboard.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from pulseboard.sources import read_stream, read_table
from pulseboard.sources.sinks import overwrite_partitions, read_partitioned
from pulseboard.sources.versions import replace_days
from pulseboard.streaming.common import (
    BATCH_COL,
    batch_key,
    job_paths,
    rows_with_keys,
    run_until_done,
    start_batches,
    unseen_rows,
    with_batch_col,
    write_batch,
)

ORDER_KEYS = ["executed_ms", "entry_id", "row_index"]
TABLE_COLUMNS = ORDER_SCHEMA.fieldNames()
#: ``removed`` marks that a later insert moved the order to another day.
STORED_SCHEMA = with_batch_col(
    T.StructType([*ORDER_SCHEMA.fields, T.StructField("removed", T.BooleanType())])
)

REJECT_SCHEMA = with_batch_col(
    T.StructType(
        [
            T.StructField("reject_key", T.StringType()),
            T.StructField("entry_id", T.LongType()),
            T.StructField("row_index", T.IntegerType()),
            T.StructField("executed_ms", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("create_time", T.StringType()),
            T.StructField("change_date", T.StringType()),
        ]
    )
)


def order_rows(entries: DataFrame) -> DataFrame:
    """Latest valid insert per id of a set of entries, in table layout."""
    return store_format(latest_valid_orders(entries)).select(*TABLE_COLUMNS)


def reject_rows(entries: DataFrame) -> DataFrame:
    inserts = order_inserts(entries)
    return (
        inserts.where(~is_valid_order())
        .select(
            F.concat_ws(":", F.col("entry_id").cast("string"), F.col("row_index").cast("string")).alias(
                "reject_key"
            ),
            "entry_id",
            "row_index",
            "executed_ms",
            reject_reason().alias("reason"),
            "id",
            "create_time",
            utc_day(F.col("executed_ms")).alias("change_date"),
        )
        .dropDuplicates(["reject_key"])
    )


def merge_orders(batch: DataFrame, table_path: str, rejects_path: str, epoch_id: int) -> list[str]:
    """Merge one batch of change entries into the order table; returns touched days."""
    rejects = unseen_rows(
        reject_rows(batch), rejects_path, REJECT_SCHEMA, "reject_key", "change_date", epoch_id,
        time_col="executed_ms",
    )
    write_batch(rejects, rejects_path, "change_date", epoch_id)
    rows = with_moves(order_rows(batch), table_path, epoch_id).persist()
    days = sorted(r[0] for r in rows.select("create_date").distinct().collect())
    if days:
        write_batch(rows, table_path, "create_date", epoch_id, indexed="id")
    rows.unpersist()
    return days


def with_moves(
    rows: DataFrame,
    table_path: str,
    epoch_id: int,
    schema: T.StructType = STORED_SCHEMA,
    key: str = "id",
) -> DataFrame:
    """The rows that come from a later insert than the stored row of their key, and for
    each that thereby changes its day a row that removes it from the old one.

    Only keys, insert order and days of the stored rows are read for that, and only
    those of the given keys are grouped.
    """
    rows = rows.withColumn("removed", F.lit(False))
    stored = read_partitioned(rows.sparkSession, table_path, schema, "create_date")
    if stored is None:
        return rows
    return move_rows(rows, stored.where(F.col(BATCH_COL) != epoch_id), key)


def move_rows(rows: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """As ``with_moves``, against the given stored rows."""
    kept = ~F.coalesce(F.col("removed"), F.lit(False))
    last = (
        rows_with_keys(stored.where(kept), rows, key)
        .groupBy(key)
        .agg(F.max(F.struct(insert_rank().alias("rank"), F.col("create_date").alias("day"))).alias("old"))
    )
    later = F.col("old").isNull() | (insert_rank() > F.col("old.rank"))
    new = rows.join(last, key, "left").where(later)
    moved = new.where(F.col("old.day") != F.col("create_date"))
    others = [c for c in rows.columns if c not in (key, "create_date", "removed", *ORDER_KEYS)]
    removals = moved.withColumns(
        {
            **{c: F.lit(None).cast(stored.schema[c].dataType) for c in others},
            "create_date": F.col("old.day"),
            "removed": F.lit(True),
        }
    )
    return new.unionByName(removals).drop("old")


def insert_rank():
    """Order of inserts of one order id: the latest (executed_ms, entry_id, row_index) wins."""
    return F.struct(*ORDER_KEYS)


def latest_stored(table: DataFrame, key: str) -> DataFrame:
    """One row per key of a table written with ``with_moves``.

    Each day is complete in itself, so a filter on create_date reads that day alone.
    """
    first = ("create_date", key, *ORDER_KEYS, "removed", BATCH_COL)
    rest = [c for c in table.columns if c not in first]
    last = F.max(F.struct(*ORDER_KEYS, F.coalesce("removed", F.lit(False)).alias("removed"), *rest))
    return (
        table.groupBy("create_date", key)
        .agg(last.alias("last"))
        .where(~F.col("last.removed"))
        .select("create_date", key, "last.*")
    )


def read_order_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored orders, one row per id; a filter on create_date reads that day alone."""
    table = read_partitioned(spark, table_path, STORED_SCHEMA, "create_date")
    if table is None:
        return spark.createDataFrame([], ORDER_SCHEMA).select(*ORDER_COLUMNS)
    return latest_stored(table, "id").select(*ORDER_COLUMNS)


def start_order_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    rejects_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_days=None,
    source: DataFrame | None = None,
):
    stream = source if source is not None else read_stream(
        spark, data_dir, "change_entries", max_files_per_trigger
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = merge_orders(batch, table_path, rejects_path, epoch_id)
        if on_days is not None and days:
            on_days(days)

    return start_batches(stream, handle, checkpoint_path, trigger)


def order_cdc_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream the change feed into the masked, day-partitioned order table; return it.

    The entries stream from the data folder unless a streaming ``source``
    shaped like ``change_entries`` is given (``read_change_topic``).
    """
    base, checkpoint_path = job_paths(spark, "orders", table_path, checkpoint_path)
    q = start_order_stream(
        spark, data_dir, f"{base}/orders", f"{base}/rejects", checkpoint_path, trigger,
        max_files_per_trigger, source=source,
    )
    run_until_done([q])
    return read_order_table(spark, f"{base}/orders")


def order_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Rebuild the orders created on days [first_day, last_day] from the whole
    change feed and replace only those days of the order table.

    Rejected inserts go to a quarantine table next to it. Without a range
    every creation day is rebuilt.
    """
    base, _ = job_paths(spark, "orders", table_path, "")
    entries = read_table(spark, data_dir, "change_entries")
    # Checkpointed once: the day range, the rewrite of each day and the
    # rewrite's own reads all use these rows.
    rows = order_rows(entries).checkpoint(eager=True)
    if first_day is None or last_day is None:
        span = rows.agg(F.min("create_date").alias("lo"), F.max("create_date").alias("hi")).first()
        first_day, last_day = first_day or span["lo"], last_day or span["hi"]
    if first_day is None:
        return spark.createDataFrame([], ORDER_SCHEMA).select(*ORDER_COLUMNS)
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    in_range = F.col("create_date").between(first_day, last_day)
    chosen = rows.where(in_range).withColumn("removed", F.lit(False))
    stored = read_partitioned(spark, f"{base}/orders", STORED_SCHEMA, "create_date")
    days = chosen.select("create_date")
    if stored is not None:
        days = days.union(stored.where(in_range).select("create_date"))
        # Orders that the table still has on a day outside the range leave that day.
        chosen = move_rows(chosen, stored.where(~in_range)).checkpoint(eager=True)
    days = sorted(r[0] for r in days.distinct().collect())
    replace_days(chosen, f"{base}/orders", "create_date", days, stored)
    if stored is not None:
        write_batch(chosen.where(~in_range), f"{base}/orders", "create_date", batch_key(uuid4().hex, 0))
    overwrite_partitions(reject_rows(entries), f"{base}/rejects_backfill", "change_date")
    return read_order_table(spark, f"{base}/orders").where(
        F.col("create_date").between(first_day, last_day)
    )
