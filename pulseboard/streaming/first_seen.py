"""When every user and device first launched the app, kept as a table.

The table has hash buckets of ids instead of days. A batch appends the ids that it sees
for the first time, or earlier than any batch before it, and readers take the earliest
launch of each id. Reports of new users and devices read this table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions import has_user, utc_day
from pulseboard.operators.activity import day_bounds_ms
from pulseboard.operators.logs import parse_logs, startup_logs
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import read_partitioned
from pulseboard.streaming.common import (
    append_improvements,
    job_paths,
    run_until_done,
    start_batches,
    with_batch_col,
)

#: Folders that ids are dealt into. Each batch lists those that its ids fall into.
BUCKETS = 64

STORED_SCHEMA = with_batch_col(
    T.StructType()
    .add("kind", "string")
    .add("id", "string")
    .add("first_ts", "long")
    .add("msg_id", "long")
    .add("channel", "string")
    .add("bucket", "string")
)


def launch_order() -> F.Column:
    """Order of launches of one id: the smallest receive time, then the smallest msg_id."""
    return F.struct("first_ts", "msg_id")


def earliest(rows: DataFrame) -> DataFrame:
    """One row per kind and id."""
    first = F.min(F.struct("first_ts", "msg_id", "channel")).alias("first")
    return rows.groupBy("bucket", "kind", "id").agg(first).select("bucket", "kind", "id", "first.*")


def first_launches(app_logs: DataFrame) -> DataFrame:
    """The first launch of every user and device in a set of raw logs."""
    user, device = F.when(has_user(F.col("uid")), F.col("uid")), F.col("mid")
    ids = F.array(
        F.struct(F.lit("user").alias("kind"), user.alias("id")),
        F.struct(F.lit("device").alias("kind"), device.alias("id")),
    )
    rows = startup_logs(parse_logs(app_logs)).select(
        F.col("received_ms").alias("first_ts"), "msg_id", "channel", F.inline(ids)
    )
    bucket = F.pmod(F.xxhash64("kind", "id"), F.lit(BUCKETS)).cast("string")
    return earliest(rows.where(F.col("id").isNotNull()).withColumn("bucket", bucket))


def merge_first_launches(batch: DataFrame, table_path: str, epoch_id: int) -> None:
    """Append what a batch of raw logs adds to the table; a replayed batch changes nothing."""
    rows = first_launches(batch).persist()
    buckets = sorted(r[0] for r in rows.select("bucket").distinct().collect())
    if buckets:
        append_improvements(
            rows, table_path, STORED_SCHEMA, ["bucket", "kind", "id"], launch_order,
            "bucket", buckets, epoch_id, smallest_wins=True,
        )
    rows.unpersist()


def read_first_seen(spark: SparkSession, table_path: str, last_day: str | None = None) -> DataFrame:
    """Each user's and device's first launch. With ``last_day`` later ones are not read, which
    changes no first launch up to that day."""
    table = read_partitioned(spark, table_path, STORED_SCHEMA, "bucket")
    if table is None:
        table = spark.createDataFrame([], STORED_SCHEMA)
    if last_day is not None:
        table = table.where(F.col("first_ts") < day_bounds_ms(last_day)[1])
    return earliest(table).select(
        "kind", "id", "first_ts", utc_day(F.col("first_ts")).alias("first_day"), "channel"
    )


def count_new(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """The users and devices whose first launch falls on a day: one row, from the table alone."""
    new = read_first_seen(spark, table_path, day).where(F.col("first_day") == day)
    return new.agg(
        F.count_if(F.col("kind") == "user").alias("new_users"),
        F.count_if(F.col("kind") == "device").alias("new_devices"),
    ).select(F.lit(day).alias("log_date"), "new_users", "new_devices")


def first_seen_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream the app logs into the table of first launches and return it."""
    table_path, checkpoint_path = job_paths(spark, "first_seen", table_path, checkpoint_path)
    logs = source if source is not None else read_stream(spark, data_dir, "app_logs", max_files_per_trigger)
    query = start_batches(
        logs, lambda batch, epoch: merge_first_launches(batch, table_path, epoch), checkpoint_path, trigger
    )
    run_until_done([query])
    return read_first_seen(spark, table_path)
