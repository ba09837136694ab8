"""Distinct active users of any span of days, from a small sketch for each day.

Sketches can be merged, so a batch of launches only adds its own sketch to the days that
it touches, and a span's users are estimated from the sketches of its days. A user active
on several days counts once. No launch is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.activity import user_sketch
from pulseboard.operators.logs import parse_logs, startup_logs
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import read_partitioned
from pulseboard.streaming.common import job_paths, run_until_done, start_batches, with_batch_col, write_batch

STORED_SCHEMA = with_batch_col(T.StructType().add("users", "binary").add("log_date", "string"))


def add_sketches(batch: DataFrame, table_path: str, epoch_id: int) -> None:
    """Store a sketch of the batch's users for each of its days; a replay writes the same."""
    launches = startup_logs(parse_logs(batch), require_user=True)
    write_batch(launches.groupBy("log_date").agg(user_sketch().alias("users")), table_path, "log_date", epoch_id)


def day_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    """One sketch per day with launches: ``log_date`` and ``users``."""
    stored = read_partitioned(spark, table_path, STORED_SCHEMA, "log_date")
    if stored is None:
        stored = spark.createDataFrame([], STORED_SCHEMA)
    return stored.groupBy("log_date").agg(F.hll_union_agg("users").alias("users"))


def users_of_spans(sketches: DataFrame) -> DataFrame:
    """The estimated users of every span that begins and ends on a day with a sketch."""
    first = sketches.select(F.col("log_date").alias("first_day"))
    # Each further day adds its sketch to the span before it.
    so_far = Window.partitionBy("first_day").orderBy("log_date")
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return first.join(sketches, F.col("first_day") <= F.col("log_date")).select(
        "first_day", F.col("log_date").alias("last_day"), users.alias("active_users")
    )


def active_users_between(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Stream the app logs into daily sketches, and estimate the active users of all spans."""
    table_path, checkpoint_path = job_paths(spark, "active_sketches", table_path, checkpoint_path)
    logs = source if source is not None else read_stream(spark, data_dir, "app_logs", max_files_per_trigger)
    query = start_batches(
        logs, lambda batch, epoch: add_sketches(batch, table_path, epoch), checkpoint_path, trigger
    )
    run_until_done([query])
    return users_of_spans(day_sketches(spark, table_path))
