"""Published messages and the wide order lines do not depend on how the input arrives."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from pulseboard.plans.sql import load_sql
from pulseboard.streaming.publish import order_messages, topic_publish
from pulseboard.streaming.wide_orders import order_wide_stream

from tests.compare import assert_same
from tests.test_streaming import land_in_parts, write_files

SQL = load_sql()
STREAMED = ("app_logs", "change_entries", "order_lines")


@pytest.fixture
def landing(data_root, tmp_path):
    """A folder whose streamed tables land in four files, two at first and two later."""
    src, dst = f"{data_root}/sf0.001", str(tmp_path / "landing")
    parts = {n: land_in_parts(src, dst, n, 4) for n in STREAMED}
    parts["order_lines"].reverse()  # many lines arrive before their orders
    for name, files in parts.items():
        write_files(dst, name, files[:2], 0)
    for name in ("shop_users", "sku_info", "categories", "provinces"):
        write_files(dst, name, [pq.read_table(f"{src}/{name}.parquet")], 0)

    def land_rest():
        for name, files in parts.items():
            write_files(dst, name, files[2:], 2)

    return dst, land_rest


def test_lines_find_their_orders_across_batches_and_restarts(spark, landing, tmp_path):
    data_dir, land_rest = landing
    job = {"table_path": str(tmp_path / "out"), "checkpoint_path": str(tmp_path / "cp")}
    order_wide_stream(spark, data_dir, max_files_per_trigger=1, **job)
    land_rest()
    out = order_wide_stream(spark, data_dir, max_files_per_trigger=1, **job)
    assert_same(out, SQL["order_wide_stream"], data_dir)


def test_each_message_is_sent_once_across_restarts(spark, landing, tmp_path):
    data_dir, land_rest = landing
    sent = []
    job = {
        "table_path": str(tmp_path / "out"),
        "checkpoint_path": str(tmp_path / "cp"),
        "send": lambda messages: sent.extend((r.topic, r.source_id, r.row_index) for r in messages.collect()),
    }
    topic_publish(spark, data_dir, max_files_per_trigger=1, **job)
    land_rest()
    out = topic_publish(spark, data_dir, max_files_per_trigger=1, **job)
    assert_same(out, SQL["topic_publish"], data_dir, frozenset({"value"}))
    assert len(sent) == len(set(sent)) == out.count()


def test_a_failed_delivery_is_repeated(spark, landing, tmp_path):
    data_dir, _ = landing
    job = {"table_path": str(tmp_path / "out"), "checkpoint_path": str(tmp_path / "cp")}

    def broken(messages):
        raise ConnectionError("no broker")

    with pytest.raises(Exception, match="no broker"):
        topic_publish(spark, data_dir, send=broken, **job)
    sent = []
    out = topic_publish(spark, data_dir, send=lambda m: sent.append(m.count()), **job)
    assert sum(sent) == out.count() > 0


def test_order_message_keeps_every_column_and_the_last_of_equal_names(spark):
    from pulseboard.schemas import CHANGE_ENTRIES

    after = [("id", "1"), ("consignee_tel", "13812345678"), ("id", "2"), ("extra", None)]
    entry = (7, 0, "ROWDATA", "shop_online", "order_info", "INSERT", [([], after), ([], None)])
    rows = order_messages(spark.createDataFrame([entry, entry], CHANGE_ENTRIES)).collect()
    values = {r.row_index: json.loads(r.value) for r in rows}
    assert len(rows) == 2
    assert values == {0: {"id": "2", "consignee_tel": "13812345678", "extra": None}, 1: {}}
