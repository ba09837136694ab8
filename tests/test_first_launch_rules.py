"""The daily active user table on hand-made launches: the earliest launch of
a (day, user) wins even when it arrives in a later batch, ties on ts go to
the smaller mid, and a launch just after midnight belongs to the next day."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pulseboard.plans import activity
from pulseboard.streaming import dau

# Launches made up for the test, in arrival order, one file per batch:
# (uid, mid, epoch ms). 1704067200000 is 2024-01-01 00:00 UTC.
H = 3_600_000
DAY0 = 1704067200000
BATCHES = [
    [("a", "m1", DAY0 + 10 * H), ("a", "m2", DAY0 + 9 * H)],
    [("b", "m3", DAY0 + 24 * H - 1000), ("b", "m3", DAY0 + 24 * H + 1000)],
    [("a", "m1", DAY0 + 8 * H), ("c", "m5", DAY0 + 33 * H), ("c", "m4", DAY0 + 33 * H)],
]


def land(folder: str) -> None:
    os.makedirs(f"{folder}/app_logs.parquet", exist_ok=True)
    msg_id = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for uid, mid, ms in batch:
            msg_id += 1
            body = json.dumps({"logType": "startup", "mid": mid, "uid": uid, "os": "ios"})
            rows.append({"msg_id": msg_id, "collector": "c1", "received_ms": ms, "body": body})
        # A copy of the batch's first message, redelivered in the same file.
        rows.append(dict(rows[0]))
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/app_logs.parquet/part-{i}.parquet")


def test_first_launch_rules(spark, tmp_path):
    data = str(tmp_path / "data")
    land(data)
    table = dau.dau_stream(
        spark, data, table_path=str(tmp_path / "dau"), checkpoint_path=str(tmp_path / "cp"),
        max_files_per_trigger=1,
    )
    got = {(r["log_date"], r["uid"]): (r["mid"], r["log_hour"]) for r in table.collect()}
    assert got == {
        ("2024-01-01", "a"): ("m1", "08"),
        ("2024-01-01", "b"): ("m3", "23"),
        ("2024-01-02", "b"): ("m3", "00"),
        ("2024-01-02", "c"): ("m4", "09"),
    }


def test_day_counts_on_hand_made_launches(spark, tmp_path):
    data = str(tmp_path / "data")
    land(data)

    def one(fn, day, col):
        return fn(spark, data, day).collect()[0][col]

    assert one(activity.dau_total, "2024-01-01", "dau") == 2
    assert one(activity.dau_total, "2024-01-02", "dau") == 2
    assert one(activity.new_devices, "2024-01-01", "new_devices") == 3
    assert one(activity.new_devices, "2024-01-02", "new_devices") == 2
    assert one(activity.new_users, "2024-01-01", "new_users") == 2
    assert one(activity.new_users, "2024-01-02", "new_users") == 1
    assert one(activity.launch_count, "2024-01-01", "launches") == 4
    hours = dict(activity.dau_by_hour(spark, data, "2024-01-02").collect())
    assert hours == {"00": 1, "09": 1}
    assert one(activity.dau_total, "2024-01-03", "dau") == 0
