"""Orders that change their day, rebuilt days and odd bodies, on rows made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.logs import parse_logs, stamp_and_route
from pulseboard.plans.sales import sale_detail_build
from pulseboard.schemas import RAW_TABLES
from pulseboard.streaming.live import amount_hours
from pulseboard.streaming.orders import merge_orders, order_backfill, read_order_table


def entry(n, order_id, create_time, amount="10.00"):
    image = [("id", order_id), ("create_time", create_time), ("total_amount", amount), ("user_id", "5")]
    row = {"before": [], "after": [{"name": k, "value": v} for k, v in image]}
    return (n, 1_772_000_000_000 + n, "ROWDATA", "shop_online", "order_info", "INSERT", [row])


@pytest.fixture
def feed(spark):
    return lambda *rows: spark.createDataFrame(list(rows), RAW_TABLES["change_entries"])


def stored(spark, path):
    return sorted((r.id, r.create_date) for r in read_order_table(spark, path).collect())


def test_an_order_counts_on_its_latest_day_only(spark, feed, work_dir):
    table, rejects = f"{work_dir}/orders", f"{work_dir}/rejects"
    merge_orders(feed(entry(1, "7", "2026-03-01 10:00:00")), table, rejects, 0)
    touched = merge_orders(feed(entry(5, "7", "2026-03-02 11:00:00")), table, rejects, 1)
    assert touched == ["2026-03-01", "2026-03-02"]
    assert stored(spark, table) == [("7", "2026-03-02")]
    hours = amount_hours(spark, table, touched).collect()
    assert [(r.day, r.value) for r in hours] == [("2026-03-02", 10.0)]
    # An older insert that arrives late changes nothing; a later one may move it back.
    assert merge_orders(feed(entry(3, "7", "2026-03-01 10:00:00")), table, rejects, 2) == []
    assert stored(spark, table) == [("7", "2026-03-02")]
    merge_orders(feed(entry(9, "7", "2026-03-01 12:00:00")), table, rejects, 3)
    assert stored(spark, table) == [("7", "2026-03-01")]


def test_one_day_of_orders_reads_one_partition(spark, feed, work_dir):
    table = f"{work_dir}/orders"
    merge_orders(feed(entry(1, "7", "2026-03-01 10:00:00")), table, f"{work_dir}/rejects", 0)
    day = read_order_table(spark, table).where(F.col("create_date") == "2026-03-01")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # filters are cut short otherwise
    plan = day._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "create_date" in filters and "2026-03-01" in filters


def test_backfill_takes_days_as_text(spark, feed, work_dir):
    rows = feed(entry(1, "7", "0000-00-00 00:00:00"), entry(2, "8", "2026-03-02 11:00:00"))
    rows.write.parquet(f"{work_dir}/change_entries.parquet")
    got = order_backfill(spark, work_dir, table_path=f"{work_dir}/out").collect()
    assert sorted((r.id, r.create_date) for r in got) == [("7", "0000-00-00"), ("8", "2026-03-02")]


def test_a_rebuilt_day_without_sales_becomes_empty(spark, data_root, feed, work_dir):
    from pulseboard.sources.tables import read_table

    small = f"{data_root}/sf0.001"
    for name in ("order_lines", "shop_users", "sku_info", "categories"):
        read_table(spark, small, name).write.parquet(f"{work_dir}/{name}.parquet")
    feed().write.parquet(f"{work_dir}/change_entries.parquet")
    before = sale_detail_build(spark, small, f"{work_dir}/sales").groupBy("dt").count().collect()
    day = before[0].dt
    assert sale_detail_build(spark, work_dir, f"{work_dir}/sales", day, day).count() == 0
    left = spark.read.parquet(f"{work_dir}/sales").groupBy("dt").count().collect()
    assert {str(r.dt) for r in left} == {r.dt for r in before} - {day}


def test_reports_and_ingestion_agree_on_bodies(spark):
    good = json.dumps({"logType": "startup", "mid": "m", "uid": "1"})
    bodies = {
        1: good,
        2: f" {good}\n",
        3: good + " x",
        4: good.replace('"', "'"),
        5: '{"logType": NaN}',
        6: f"[{good}]",
        7: f"{good}, {good}",
        8: good[:-3],
        9: "",
        10: "null",
        11: "{}",
    }
    logs = spark.createDataFrame([(i, "c", 0, b) for i, b in bodies.items()], RAW_TABLES["app_logs"])
    objects = {r.msg_id for r in parse_logs(logs).where("is_object").collect()}
    stamped = {r.msg_id for r in stamp_and_route(logs).where("stamped IS NOT NULL").collect()}
    assert objects == stamped == {1, 2, 11}


def test_a_backfilled_day_takes_orders_from_their_old_day(spark, feed, work_dir):
    """Order 7 is stored on its first day when its second one is rebuilt."""
    base = f"{work_dir}/out"
    first, second = entry(1, "7", "2026-03-01 10:00:00"), entry(5, "7", "2026-03-02 11:00:00")
    merge_orders(feed(first, entry(2, "8", "2026-03-01 10:00:00")), f"{base}/orders", f"{base}/rejects", 0)
    feed(first, second).write.parquet(f"{work_dir}/change_entries.parquet")
    order_backfill(spark, work_dir, "2026-03-02", "2026-03-02", table_path=base)
    want = [("7", "2026-03-02"), ("8", "2026-03-01")]
    assert stored(spark, f"{base}/orders") == want
    assert merge_orders(feed(second), f"{base}/orders", f"{base}/rejects", 1) == []
    assert stored(spark, f"{base}/orders") == want
    merge_orders(feed(entry(9, "7", "2026-03-01 12:00:00")), f"{base}/orders", f"{base}/rejects", 2)
    assert stored(spark, f"{base}/orders") == [("7", "2026-03-01"), ("8", "2026-03-01")]
