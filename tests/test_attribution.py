"""Events find their device's latest launch, on logs made up for the test."""

from __future__ import annotations

import json

from pulseboard.plans.logs import event_launch_attribution
from pulseboard.schemas import APP_LOGS

MINUTE = 60_000
DAY = 86_400_000


def test_events_take_the_latest_launch_at_or_before_them(spark, tmp_path):
    def launch(i, at, channel, mid="a"):
        return i, "c", at, json.dumps({"logType": "startup", "mid": mid, "channel": channel})

    def event(i, at, mid="a", event_id="click"):
        return i, "c", at, json.dumps({"logType": "event", "mid": mid, "eventId": event_id})

    rows = [
        event(1, 0),  # before any launch
        launch(2, 5 * MINUTE, "web"),
        launch(3, 5 * MINUTE, " Store\t"),  # same moment: the larger id counts
        event(4, 5 * MINUTE),
        event(5, 4 * MINUTE),  # still before the launch of its slot
        event(6, DAY + MINUTE),  # finds the launch of the day before
        event(6, DAY + MINUTE),  # a copy
        event(7, DAY + MINUTE, event_id=None),
        launch(8, DAY + 2 * MINUTE, None),  # a launch without a channel
        event(9, DAY + 3 * MINUTE),
        event(10, DAY, mid="b"),
        event(11, DAY, mid=None),
    ]
    spark.createDataFrame(rows, APP_LOGS).write.parquet(f"{tmp_path}/app_logs.parquet")
    got = {tuple(r) for r in event_launch_attribution(spark, str(tmp_path)).collect()}
    assert got == {
        ("1970-01-01", None, "click", 2, 2),
        ("1970-01-01", "store", "click", 1, 0),
        ("1970-01-02", "store", "click", 1, 0),
        ("1970-01-02", "store", None, 1, 0),
        ("1970-01-02", None, "click", 2, 1),
    }
