"""The table of first launches, daily user sketches, and batches that look up few keys."""

from __future__ import annotations

import json

import pytest

from pulseboard.plans import activity, logs
from pulseboard.schemas import RAW_TABLES
from pulseboard.sources.sinks import read_partitioned
from pulseboard.sources.tables import read_table
from pulseboard.streaming import active_sketches, first_seen
from pulseboard.streaming.common import rows_with_keys, write_batch

DAY = 86_400_000
START = 1_772_323_200_000  # 2026-03-01


@pytest.fixture
def launches(spark):
    """Made-up launches: (msg_id, day from 0, user, device)."""

    def make(*rows):
        full = [
            (n, "c", START + day * DAY + n, json.dumps({"logType": "startup", "uid": uid, "mid": mid, "channel": f"c{n}"}))
            for n, day, uid, mid in rows
        ]
        return spark.createDataFrame(full, RAW_TABLES["app_logs"])

    return make


def test_a_late_earlier_launch_replaces_the_first(spark, launches, work_dir):
    table = f"{work_dir}/first"
    read = lambda: {(r.kind, r.id): (r.first_day, r.channel) for r in first_seen.read_first_seen(spark, table).collect()}
    first_seen.merge_first_launches(launches((5, 3, "1", "a"), (6, 3, "", "b"), (7, 4, "2", None)), table, 0)
    want = {
        ("user", "1"): ("2026-03-04", "c5"), ("user", "2"): ("2026-03-05", "c7"),
        ("device", "a"): ("2026-03-04", "c5"), ("device", "b"): ("2026-03-04", "c6"),
    }
    assert read() == want
    late = launches((8, 1, "1", "b"), (9, 9, "2", "a"))
    first_seen.merge_first_launches(late, table, 1)
    want |= {("user", "1"): ("2026-03-02", "c8"), ("device", "b"): ("2026-03-02", "c8")}
    assert read() == want
    first_seen.merge_first_launches(late, table, 1)  # a replay
    assert read() == want


def test_new_users_and_devices_come_from_the_table(spark, data_root, work_dir):
    data_dir, table = f"{data_root}/sf0.01", f"{work_dir}/first"
    first_seen.merge_first_launches(read_table(spark, data_dir, "app_logs"), table, 0)
    for day in ("2026-03-01", "2026-03-06", "2026-03-14"):
        (row,) = first_seen.count_new(spark, table, day).collect()
        assert row.new_users == activity.new_users(spark, data_dir, day).first().new_users
        assert row.new_devices == activity.new_devices(spark, data_dir, day).first().new_devices


def test_users_of_all_spans(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    days = {}
    for row in activity.launches(spark, data_dir).select("log_date", "uid").distinct().collect():
        days.setdefault(row.log_date, set()).add(row.uid)
    found = {(r[0], r[1]): r[2] for r in active_sketches.active_users_between(spark, data_dir).collect()}
    assert set(found) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), users in found.items():
        exact = len(set().union(*(users for day, users in days.items() if first <= day <= last)))
        assert abs(users - exact) <= max(1, 0.03 * exact)


def test_launches_add_to_their_days_only(spark, launches, work_dir):
    table = f"{work_dir}/sketches"
    active_sketches.add_sketches(launches((1, 0, "1", "a"), (2, 2, "1", "a"), (3, 2, "2", "a")), table, 0)
    active_sketches.add_sketches(launches((4, 0, "3", "a"), (2, 2, "1", "a")), table, 1)
    found = active_sketches.users_of_spans(active_sketches.day_sketches(spark, table)).collect()
    assert {tuple(r) for r in found} == {
        ("2026-03-01", "2026-03-01", 2), ("2026-03-01", "2026-03-03", 3), ("2026-03-03", "2026-03-03", 2)
    }


def test_files_without_a_batch_s_keys_are_skipped(spark, work_dir):
    """Two files whose ranges of ids overlap: only the one with the id is read."""
    schema = first_seen.STORED_SCHEMA
    rows = lambda ids: spark.range(1).selectExpr(
        "'user' kind", f"explode(split('{','.join(map(str, ids))}', ',')) id",
        "1L first_ts", "1L msg_id", "'x' channel", "'0' bucket",
    )
    write_batch(rows(range(10_000, 30_000, 2)), f"{work_dir}/t", "bucket", 0, indexed="id")
    write_batch(rows(range(10_001, 30_000, 2)), f"{work_dir}/t", "bucket", 1, indexed="id")
    stored = read_partitioned(spark, f"{work_dir}/t", schema, "bucket")
    asked = range(10_001, 10_101, 2)
    found = rows_with_keys(stored, rows(asked), "id")
    assert len(found.collect()) == len(asked)
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().apply(0)
    assert scan.metrics().get("numOutputRows").get().value() <= 10_000


def test_a_client_time_must_be_a_number(spark, work_dir):
    bodies = ['{"logType":"startup","ts":"1771999999000"}', '{"logType":"startup","ts":1771999999000}', '{"ts":1e999}']
    rows = [(n, "c", START, body) for n, body in enumerate(bodies)]
    spark.createDataFrame(rows, RAW_TABLES["app_logs"]).write.parquet(f"{work_dir}/app_logs.parquet")
    assert [r.logs for r in logs.client_delay_profile(spark, work_dir).collect()] == [1]
