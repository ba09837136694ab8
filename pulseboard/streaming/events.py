"""Event jobs: the typed event table and live hourly event counts.

The event table is append-only: each batch's new events go into their own
(log_date, batch_id) partitions; copies already stored by an earlier batch
are dropped first. Late events land in their own day.

The hourly counts need distinct users and devices, which cannot be added up
across batches, so each batch recomputes the (day, hour) cells it touched
from the event table (reading only the touched days) and rewrites those
days with the other hours kept as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions import has_user
from pulseboard.operators.logs import decode_events
from pulseboard.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import overwrite_partitions, read_partitioned
from pulseboard.streaming.common import (
    job_paths,
    run_until_done,
    start_batches,
    unseen_rows,
    with_batch_col,
    write_batch,
)

STORED_EVENTS = with_batch_col(EVENT_SCHEMA)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("log_date", T.StringType()),
        T.StructField("log_hour", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("devices", T.LongType()),
    ]
)


def append_events(batch: DataFrame, table_path: str, epoch_id: int) -> DataFrame:
    """Store the batch's new events; returns them."""
    rows = decode_events(batch).select(*EVENT_COLUMNS).persist()
    new = unseen_rows(
        rows, table_path, STORED_EVENTS, "msg_id", "log_date", epoch_id, time_col="ts"
    ).persist()
    write_batch(new, table_path, "log_date", epoch_id)
    rows.unpersist()
    return new


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    table = read_partitioned(spark, table_path, STORED_EVENTS, "log_date")
    if table is None:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return table.select(*EVENT_COLUMNS)


def event_log_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream app logs into the day-partitioned table of typed events; return it."""
    table_path, checkpoint_path = job_paths(spark, "events", table_path, checkpoint_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_events(batch, table_path, epoch_id).unpersist()

    stream = source if source is not None else read_stream(
        spark, data_dir, "app_logs", max_files_per_trigger
    )
    run_until_done([start_batches(stream, handle, checkpoint_path, trigger)])
    return read_event_table(spark, table_path)


def hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("log_date", "log_hour", "event_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(has_user(F.col("uid")), F.col("uid"))).alias("users"),
        F.countDistinct("mid").alias("devices"),
    )


def refresh_hours(spark: SparkSession, events_path: str, counts_path: str, touched: DataFrame) -> None:
    """Recompute the touched (log_date, log_hour) cells and rewrite their days.

    The cells become a predicate on the stored events (day partition and
    hour column), so only the touched hours are read.
    """
    cells = [(r[0], r[1]) for r in touched.select("log_date", "log_hour").distinct().collect()]
    if not cells:
        return
    by_day: dict[str, list[str]] = {}
    for day, hour in cells:
        by_day.setdefault(day, []).append(hour)
    in_cells = F.lit(False)
    for day, hours in by_day.items():
        in_cells = in_cells | ((F.col("log_date") == day) & F.col("log_hour").isin(hours))
    fresh = hourly_counts(read_event_table(spark, events_path).where(in_cells))
    merged = fresh
    old = read_partitioned(spark, counts_path, HOURLY_SCHEMA, "log_date")
    if old is not None:
        kept = old.where(F.col("log_date").isin(list(by_day)) & ~in_cells)
        merged = kept.unionByName(fresh)
    merged = merged.select(*HOURLY_SCHEMA.fieldNames()).checkpoint(eager=True)
    overwrite_partitions(merged, counts_path, "log_date")


def event_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Keep per (day, hour, event type) counts of events, users and devices
    current as logs stream in; return the counts table."""
    base, checkpoint_path = job_paths(spark, "event_hourly", table_path, checkpoint_path)
    events_path, counts_path = f"{base}/events", f"{base}/hourly"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = append_events(batch, events_path, epoch_id)
        refresh_hours(spark, events_path, counts_path, new)
        new.unpersist()

    stream = source if source is not None else read_stream(
        spark, data_dir, "app_logs", max_files_per_trigger
    )
    run_until_done([start_batches(stream, handle, checkpoint_path, trigger)])
    counts = read_partitioned(spark, counts_path, HOURLY_SCHEMA, "log_date")
    if counts is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return counts.select(*HOURLY_SCHEMA.fieldNames())
