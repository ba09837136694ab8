"""Sessions across hours and pauses, worked out by hand."""

from __future__ import annotations

from pulseboard.plans.sessions import with_sessions


def test_sessions_join_across_hours_and_split_at_pauses(spark):
    minute = 60_000
    times = {"a": [0, 29, 58, 62, 92, 300, 300, 329], "b": [59]}  # 92 - 62 is a full pause
    rows = [(m, t * minute) for m, all_times in times.items() for t in all_times]
    events = spark.createDataFrame(rows, "mid string, received_ms long")
    got = sorted((r.mid, r.received_ms // minute, r.session) for r in with_sessions(events).collect())
    assert got == [
        ("a", 0, 1), ("a", 29, 1), ("a", 58, 1), ("a", 62, 1), ("a", 92, 2),
        ("a", 300, 3), ("a", 300, 3), ("a", 329, 3), ("b", 59, 1),
    ]
