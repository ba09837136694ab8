"""The daily active user table: each user's earliest launch of each UTC day.

The table is merge-on-read, in (log_date, batch_id) partitions. Every
micro-batch reduces its launches to one row per (log_date, uid) and appends
only the rows that beat what earlier batches stored for that key: users new
that day, or an earlier launch arriving late, whatever its lateness. Readers
take the smallest (ts, mid NULL last, msg_id) per key, so the table never
depends on how the stream was cut into batches, and a replayed batch
rewrites its own partitions and changes nothing. The stored rows of a day
are the job's state; closed days are never read again unless a late launch
for them arrives.

Backfill and compaction write new versions of whole days, with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.activity import first_launch_per_day, on_days
from pulseboard.operators.logs import parse_logs, startup_logs
from pulseboard.plans.common import launches
from pulseboard.schemas import DAU_COLUMNS, DAU_SCHEMA
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import read_partitioned
from pulseboard.sources.versions import replace_days
from pulseboard.streaming.common import (
    append_improvements,
    calendar_days,
    job_paths,
    run_until_done,
    start_batches,
    with_batch_col,
)

TABLE_COLUMNS = [f.name for f in DAU_SCHEMA.fields]
STORED_SCHEMA = with_batch_col(DAU_SCHEMA)


def keep_first_launch(rows: DataFrame) -> DataFrame:
    """One row per (log_date, uid): smallest ts, then mid (NULL last), then msg_id."""
    rest = [c for c in TABLE_COLUMNS if c not in ("log_date", "uid", "ts", "mid", "msg_id")]
    best = F.min(
        F.struct(
            "ts", F.col("mid").isNull().alias("_mid_missing"), "mid", "msg_id", *rest
        )
    ).alias("_b")
    return rows.groupBy("log_date", "uid").agg(best).select(
        "log_date", "uid", *[F.col(f"_b.{c}").alias(c) for c in ["ts", "mid", "msg_id", *rest]]
    ).select(*TABLE_COLUMNS)


def launch_rows(app_logs: DataFrame) -> DataFrame:
    """First launch per (log_date, uid) of a set of raw logs, in table layout."""
    firsts = first_launch_per_day(startup_logs(parse_logs(app_logs), require_user=True))
    return firsts.select(*TABLE_COLUMNS)


def launch_rank():
    """Order of launches of one (day, user): ts, then mid with NULL last, then msg_id."""
    return F.struct("ts", F.col("mid").isNull().alias("mid_missing"), "mid", "msg_id")


def merge_launches(batch: DataFrame, table_path: str, epoch_id: int) -> list[str]:
    """Merge a batch of raw logs into the table; returns the days it touched."""
    rows = launch_rows(batch).persist()
    days = sorted(r[0] for r in rows.select("log_date").distinct().collect())
    if days:
        append_improvements(
            rows, table_path, STORED_SCHEMA, ["log_date", "uid"], launch_rank,
            "log_date", days, epoch_id, smallest_wins=True,
        )
    rows.unpersist()
    return days


def read_dau_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per (log_date, uid): the earliest launch over all stored batches."""
    table = read_partitioned(spark, table_path, STORED_SCHEMA, "log_date")
    if table is None:
        return spark.createDataFrame([], DAU_SCHEMA).select(*DAU_COLUMNS)
    return keep_first_launch(table.drop("batch_id")).select(*DAU_COLUMNS)


def start_dau_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
):
    stream = source if source is not None else read_stream(
        spark, data_dir, "app_logs", max_files_per_trigger
    )
    return start_batches(
        stream, lambda batch, epoch: merge_launches(batch, table_path, epoch), checkpoint_path, trigger
    )


def dau_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream the app logs into the daily active user table and return the table.

    The logs stream from ``<data_dir>/app_logs.parquet`` unless a streaming
    ``source`` shaped like ``app_logs`` is given (``read_log_topic`` for a
    Kafka topic). With the default trigger the job processes what has landed
    and stops; with ``{"processingTime": "5 seconds"}`` it keeps running
    (and this call blocks).
    """
    table_path, checkpoint_path = job_paths(spark, "dau", table_path, checkpoint_path)
    q = start_dau_stream(
        spark, data_dir, table_path, checkpoint_path, trigger, max_files_per_trigger, source
    )
    run_until_done([q])
    return read_dau_table(spark, table_path)


def _log_day_range(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    from pulseboard.functions import utc_day
    from pulseboard.sources import read_table

    row = read_table(spark, data_dir, "app_logs").agg(
        utc_day(F.min("received_ms")).alias("lo"), utc_day(F.max("received_ms")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        raise ValueError("the log table is empty")
    return row["lo"], row["hi"]


def dau_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Recompute the daily active user rows of days [first_day, last_day] from
    the raw logs and replace only those days of the table.

    Without a range every day of the log table is rebuilt.
    """
    if first_day is None or last_day is None:
        lo, hi = _log_day_range(spark, data_dir)
        first_day, last_day = first_day or lo, last_day or hi
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    table_path, _ = job_paths(spark, "dau", table_path, "")
    days = calendar_days(first_day, last_day)
    stored = read_partitioned(spark, table_path, STORED_SCHEMA, "log_date", days)
    rows = first_launch_per_day(launches(spark, data_dir).where(on_days(first_day, last_day)))
    replace_days(rows.select(*TABLE_COLUMNS), table_path, "log_date", days, stored)
    return read_dau_table(spark, table_path).where(
        F.col("log_date").between(first_day, last_day)
    )
