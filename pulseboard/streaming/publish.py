"""Publish startup logs, event logs and new orders to their message topics.

Each batch's messages are first stored in an outbox and then sent. Copies that arrive
in a later batch are found there and not sent again. A batch that failed is stored
and sent again as a whole, so no message is lost, but some may be sent twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions import utc_day
from pulseboard.operators.cdc import changed_rows, image_map
from pulseboard.operators.logs import EVENT, STARTUP, stamp_and_route
from pulseboard.operators.orders import ORDER_TABLE, SHOP_SCHEMA
from pulseboard.sources import read_stream
from pulseboard.sources.sinks import read_partitioned, write_to_topic
from pulseboard.streaming.common import (
    job_paths,
    run_until_done,
    start_batches,
    unseen_rows,
    with_batch_col,
    write_batch,
)

LOG_TOPICS = {STARTUP: "topic_startup", EVENT: "topic_event"}
ORDER_TOPIC = "topic_order"

MESSAGE_COLUMNS = ["topic", "source_id", "row_index", "value"]

OUTBOX_SCHEMA = with_batch_col(
    T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("source_id", T.LongType()),
            T.StructField("row_index", T.IntegerType()),
            T.StructField("value", T.StringType()),
            T.StructField("at_ms", T.LongType()),
            T.StructField("day", T.StringType()),
        ]
    )
)


def log_messages(app_logs: DataFrame) -> DataFrame:
    """One message per startup or event log: the log itself, stamped with its receive time."""
    topic = F.lit(None).cast("string")
    for route, name in LOG_TOPICS.items():
        topic = F.when(F.col("route") == route, name).otherwise(topic)
    return (
        stamp_and_route(app_logs)
        .where(F.col("route").isNotNull())
        .dropDuplicates(["msg_id"])
        .select(
            topic.alias("topic"),
            F.col("msg_id").alias("source_id"),
            F.lit(0).alias("row_index"),
            F.col("stamped").alias("value"),
            F.col("received_ms").alias("at_ms"),
            F.col("log_date").alias("day"),
        )
    )


def order_messages(entries: DataFrame) -> DataFrame:
    """One message per inserted order row: its columns as a flat JSON object of texts.

    Of columns listed twice the last counts. Contact fields are not masked.
    """
    value = F.to_json(image_map(F.reverse("after")), {"ignoreNullFields": "false"})
    return (
        changed_rows(entries, SHOP_SCHEMA, ORDER_TABLE, ["INSERT"])
        .dropDuplicates(["entry_id", "row_index"])
        .select(
            F.lit(ORDER_TOPIC).alias("topic"),
            F.col("entry_id").alias("source_id"),
            "row_index",
            F.coalesce(value, F.lit("{}")).alias("value"),
            F.col("executed_ms").alias("at_ms"),
            utc_day(F.col("executed_ms")).alias("day"),
        )
    )


def publish_batch(
    messages: DataFrame, outbox: str, epoch_id: int, send: Callable[[DataFrame], None] | None
) -> None:
    """Store the messages that no earlier batch had, then send them."""
    new = unseen_rows(
        messages, outbox, OUTBOX_SCHEMA, "source_id", "day", epoch_id, time_col="at_ms"
    ).persist()
    write_batch(new, outbox, "day", epoch_id)
    if send is not None:
        send(new.select(*MESSAGE_COLUMNS))
    new.unpersist()


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    bootstrap_servers: str | None = None,
    send: Callable[[DataFrame], None] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream logs and order inserts to their topics; return every message of the outbox.

    Messages go to the Kafka brokers at ``bootstrap_servers``, or to ``send``, which gets
    a frame with ``topic`` and ``value``. Without either they stay in the outbox.
    """
    base, checkpoint_path = job_paths(spark, "publish", table_path, checkpoint_path)
    if bootstrap_servers:
        send = partial(write_to_topic, bootstrap_servers=bootstrap_servers)
    sources = {"app_logs": log_messages, "change_entries": order_messages}

    def start(name: str, to_messages: Callable[[DataFrame], DataFrame]):
        return start_batches(
            read_stream(spark, data_dir, name, max_files_per_trigger),
            lambda batch, epoch: publish_batch(to_messages(batch), f"{base}/{name}", epoch, send),
            f"{checkpoint_path}/{name}",
            trigger,
        )

    run_until_done([start(name, to_messages) for name, to_messages in sources.items()])
    out = spark.createDataFrame([], OUTBOX_SCHEMA)
    for name in sources:
        sent = read_partitioned(spark, f"{base}/{name}", OUTBOX_SCHEMA, "day")
        out = out if sent is None else out.unionByName(sent)
    return out.select(*MESSAGE_COLUMNS)
