"""Kafka record adapters, on records made up for the test (no broker needed)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from pulseboard.schemas import APP_LOGS, CHANGE_ENTRIES
from pulseboard.sources.streams import entries_from_topic_rows, logs_from_topic_rows

KAFKA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def test_log_records_become_app_log_rows(spark):
    ts = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    body = b'{"logType":"startup","uid":"1"}'
    raw = spark.createDataFrame(
        [("topic_startup", 0, 5, ts, body), ("topic_startup", 2, 5, ts, body)], KAFKA
    )
    rows = logs_from_topic_rows(raw).collect()
    assert logs_from_topic_rows(raw).schema.fieldNames() == APP_LOGS.fieldNames()
    assert rows[0]["msg_id"] == 5 and rows[1]["msg_id"] == (2 << 40) + 5
    assert rows[0]["received_ms"] == 1704103200000
    assert rows[0]["body"] == body.decode()


def test_change_records_become_entries(spark):
    entry = {
        "entry_id": 7, "executed_ms": 1000, "entry_type": "ROWDATA", "schema_name": "shop_online",
        "table_name": "order_info", "event_type": "INSERT",
        "row_data": [{"before": [], "after": [{"name": "id", "value": "1"}]}],
    }
    raw = spark.createDataFrame(
        [("topic_order", 0, 1, None, json.dumps(entry).encode())], KAFKA
    )
    out = entries_from_topic_rows(raw)
    assert out.schema.fieldNames() == CHANGE_ENTRIES.fieldNames()
    row = out.collect()[0]
    assert row["entry_id"] == 7 and row["row_data"][0]["after"][0]["value"] == "1"
