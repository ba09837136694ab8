"""Compaction of the tables that the launch, event and order streams keep.

Every batch leaves files of its own in each day that it touches. Once a day is closed,
compaction writes its rows again into as few files as their size needs, as a new version
of the day. The streams may go on at any time, also with late rows for such a day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources import read_table
from pulseboard.sources.sinks import read_partitioned
from pulseboard.sources.versions import constant_map, replace_days
from pulseboard.streaming import dau, events, orders
from pulseboard.streaming.common import job_paths, run_concurrently

#: Size of the files that compaction aims at.
FILE_BYTES = 128 << 20

RESULT = "table_name string, day string, rows long, files_before long, files_after long"


@dataclass
class DayTable:
    """A table with one folder for each day and batch."""

    name: str
    path: str
    day_col: str
    key: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]  # what a day's rows come down to
    rows: Callable[[DataFrame], DataFrame]  # those of them that readers get


def latest_inserts(stored: DataFrame) -> DataFrame:
    """The last row of each order and day, also one that removes the order from the day."""
    rest = [c for c in stored.columns if c not in ("create_date", "id", "batch_id", *orders.ORDER_KEYS)]
    last = F.max(F.struct(*orders.ORDER_KEYS, *rest)).alias("last")
    return stored.groupBy("create_date", "id").agg(last).select("create_date", "id", "last.*")


def day_tables(dau_path: str, event_path: str, order_path: str) -> list[DayTable]:
    def same(rows: DataFrame) -> DataFrame:
        return rows

    def once(stored: DataFrame) -> DataFrame:
        return stored.drop("batch_id").dropDuplicates(["msg_id"])

    def kept(merged: DataFrame) -> DataFrame:
        return merged.where(~F.coalesce("removed", F.lit(False)))

    def first(stored: DataFrame) -> DataFrame:
        return dau.keep_first_launch(stored.drop("batch_id"))

    return [
        DayTable("dau", dau_path, "log_date", "uid", dau.STORED_SCHEMA, first, same),
        DayTable("event", event_path, "log_date", "msg_id", events.STORED_EVENTS, once, same),
        DayTable("order", order_path, "create_date", "id", orders.STORED_SCHEMA, latest_inserts, kept),
    ]


def files_per_day(stored: DataFrame, day_col: str) -> dict[str, tuple[int, int]]:
    """Number and total size of the files that hold each day's rows."""
    files = stored.select(F.col(day_col).alias("day"), "_metadata.file_path", "_metadata.file_size").distinct()
    found = files.groupBy("day").agg(F.count(F.lit(1)), F.sum("file_size"))
    return {day: (count, size) for day, count, size in found.collect()}


def compact_table(spark: SparkSession, table: DayTable, last_day: str | None = None) -> DataFrame:
    """Merge the files of each day up to ``last_day``; returns one row per day with rows.

    A day is left alone if it has no more files than its size needs.
    """
    def read() -> DataFrame | None:
        stored = read_partitioned(spark, table.path, table.schema, table.day_col)
        return stored if stored is None or last_day is None else stored.where(F.col(table.day_col) <= last_day)

    stored = read()
    if stored is None:
        return spark.createDataFrame([], RESULT)
    before = files_per_day(stored, table.day_col)
    aim = {day: -(-size // FILE_BYTES) for day, (_, size) in before.items()}
    days = sorted(day for day, (count, _) in before.items() if aim[day] < count)
    if days:
        merged = table.merge(stored.where(F.col(table.day_col).isin(days)))
        files = constant_map({day: aim[day] for day in days})[F.col(table.day_col)]
        # All rows of one file meet in one task. Ranges, unlike hashes, keep large files apart.
        rows = merged.repartitionByRange(F.col(table.day_col), F.pmod(F.xxhash64(table.key), files))
        replace_days(rows, table.path, table.day_col, days, stored, spread=False)
        stored = read()
    after = files_per_day(stored, table.day_col)
    counts = table.rows(table.merge(stored)).groupBy(F.col(table.day_col).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    count = [constant_map({day: n for day, (n, _) in found.items()})[F.col("day")] for found in (before, after)]
    return counts.select(
        F.lit(table.name).alias("table_name"),
        "day",
        "rows",
        count[0].alias("files_before"),
        count[1].alias("files_after"),
    )


def land_in_batches(spark: SparkSession, data_dir: str, folder: str, batches: int = 3) -> dict[str, int]:
    """Copy the stream tables into files as collectors would land them.

    Returns each table's number of files per batch. It follows the table's size, so that
    files, and the tasks that write them, stay small.
    """
    per_batch = {}
    for name in ("app_logs", "change_entries"):
        rows = read_table(spark, data_dir, name)
        per_batch[name] = max(1, -(-rows.rdd.getNumPartitions() // batches))
        rows.repartition(batches * per_batch[name]).write.parquet(f"{folder}/{name}.parquet")
    return per_batch


def compact_day_tables(
    spark: SparkSession, data_dir: str, last_day: str | None = None, base_path: str | None = None
) -> DataFrame:
    """Compact the launch, event and order tables; returns for each table and day its rows and
    its number of files before and after.

    Days after ``last_day``, compared as text, are still open and stay as they are; by default
    every day is closed. ``base_path`` is a folder with the tables ``dau``, ``events`` and
    ``orders``. Without one, the stream jobs first build them in three batches each from the
    logs and change entries of the data folder.
    """
    if base_path is None:
        base_path, checkpoint = job_paths(spark, "day_tables", None, None)
        landed = f"{base_path}/landed"
        per_batch = land_in_batches(spark, data_dir, landed)
        jobs = [
            (dau.dau_stream, "dau", "app_logs"),
            (events.event_log_stream, "events", "app_logs"),
            (orders.order_cdc_stream, "", "change_entries"),
        ]
        run_concurrently(
            [
                lambda job=job, name=name, source=source: job(
                    spark,
                    landed,
                    table_path=f"{base_path}/{name}".rstrip("/"),
                    checkpoint_path=f"{checkpoint}/{name or 'orders'}",
                    max_files_per_trigger=per_batch[source],
                )
                for job, name, source in jobs
            ]
        )
    tables = day_tables(*(f"{base_path}/{name}" for name in ("dau", "events", "orders")))
    found = spark.createDataFrame([], RESULT)
    for table in tables:
        found = found.unionByName(compact_table(spark, table, last_day))
    return found
