"""Live dashboard metrics and batch previews.

``live_metrics_stream`` runs two queries side by side: launch logs keep the
daily active user table current, change entries keep the order table
current, and after each batch the hourly metric of every day the batch
touched is recomputed from its table and that day is rewritten. A late
launch that becomes a user's first of the day moves the user to its hour,
because the hour is always read from the table's current first launch.

``batch_preview`` shows the first rows of each micro-batch of both streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.logs import decode_startups
from pulseboard.operators.orders import latest_valid_orders
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import empty_partitions, overwrite_partitions, read_partitioned
from pulseboard.streaming.common import (
    EPOCH_BITS,
    job_paths,
    run_until_done,
    start_batches,
    write_batch,
)
from pulseboard.streaming.dau import merge_launches, read_dau_table
from pulseboard.streaming.orders import read_order_table, start_order_stream

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def dau_hours(spark: SparkSession, dau_path: str, days: list[str]) -> DataFrame:
    table = read_dau_table(spark, dau_path).where(F.col("log_date").isin(days))
    return table.groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select(F.lit("dau").alias("metric"), "day", "hour", "value")


def amount_hours(spark: SparkSession, order_path: str, days: list[str]) -> DataFrame:
    table = read_order_table(spark, order_path).where(F.col("create_date").isin(days))
    return table.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("value")
    ).select(F.lit("order_amount").alias("metric"), "day", "hour", "value")


def _read_metrics(spark: SparkSession, path: str) -> DataFrame | None:
    return read_partitioned(spark, path, METRIC_SCHEMA, "day")


def live_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    log_source: DataFrame | None = None,
    entry_source: DataFrame | None = None,
) -> DataFrame:
    """Keep hourly 'dau' and 'order_amount' current from both streams; return
    the metrics (metric, day, hour, value).

    Logs and entries stream from the data folder unless streaming sources
    are given (``read_log_topic``, ``read_change_topic``).
    """
    base, checkpoint_path = job_paths(spark, "live_metrics", table_path, checkpoint_path)
    dau_path, order_path = f"{base}/dau", f"{base}/orders"
    metric_paths = {"dau": f"{base}/metrics/dau", "order_amount": f"{base}/metrics/order_amount"}

    def on_launches(batch: DataFrame, epoch_id: int) -> None:
        days = merge_launches(batch, dau_path, epoch_id)
        if days:
            rows = dau_hours(spark, dau_path, days).checkpoint(eager=True)
            overwrite_partitions(rows, metric_paths["dau"], "day")

    def on_order_days(days: list[str]) -> None:
        rows = amount_hours(spark, order_path, days).checkpoint(eager=True)
        left = {r.day for r in rows.select("day").distinct().collect()}
        empty_partitions(rows, metric_paths["order_amount"], "day", sorted(set(days) - left))
        overwrite_partitions(rows, metric_paths["order_amount"], "day")

    logs = log_source if log_source is not None else read_stream(
        spark, data_dir, "app_logs", max_files_per_trigger
    )
    q1 = start_batches(logs, on_launches, f"{checkpoint_path}/launches", trigger)
    q2 = start_order_stream(
        spark, data_dir, order_path, f"{base}/rejects", f"{checkpoint_path}/orders", trigger,
        max_files_per_trigger, on_days=on_order_days, source=entry_source,
    )
    run_until_done([q1, q2])
    parts = [m for m in (_read_metrics(spark, p) for p in metric_paths.values()) if m is not None]
    if not parts:
        return spark.createDataFrame([], METRIC_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*METRIC_SCHEMA.fieldNames())


#: Rows shown per micro-batch and stream.
PREVIEW_ROWS = 1000


def _preview(rows: DataFrame, stream: str, key: str, order: list[str], epoch_id: int) -> DataFrame:
    first = rows.orderBy(*order).limit(PREVIEW_ROWS)
    return first.select(
        F.lit(stream).alias("stream"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*rows.columns)).alias("row"),
    )


def batch_preview(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The first 1,000 rows (by key) of each micro-batch of the launch and
    order streams: stream, batch_id, key, row (JSON)."""
    base, checkpoint_path = job_paths(spark, "preview", table_path, checkpoint_path)

    def on_launches(batch: DataFrame, epoch_id: int) -> None:
        rows = decode_startups(batch)
        write_batch(_preview(rows, "launches", "msg_id", ["msg_id"], epoch_id), base, "stream", epoch_id)

    def on_orders(batch: DataFrame, epoch_id: int) -> None:
        rows = latest_valid_orders(batch)
        write_batch(_preview(rows, "orders", "id", ["id"], epoch_id), f"{base}_orders", "stream", epoch_id)

    q1 = start_batches(
        read_stream(spark, data_dir, "app_logs", max_files_per_trigger), on_launches,
        f"{checkpoint_path}/launches", trigger,
    )
    q2 = start_batches(
        read_stream(spark, data_dir, "change_entries", max_files_per_trigger), on_orders,
        f"{checkpoint_path}/orders", trigger,
    )
    run_until_done([q1, q2])
    schema = "key string, row string, stream string, batch_id long"
    parts = [spark.read.schema(schema).parquet(p) for p in (base, f"{base}_orders")]
    return parts[0].unionByName(parts[1]).select(
        "stream",
        F.col("batch_id").bitwiseAND(F.lit((1 << EPOCH_BITS) - 1)).alias("batch_id"),
        "key",
        "row",
    )
