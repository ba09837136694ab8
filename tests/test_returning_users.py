"""Retention, weekly actives, funnel and conversion on a few made-up logs and orders,
with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from pulseboard.plans import activity, dashboard
from pulseboard.schemas import APP_LOGS, CHANGE_ENTRIES

DAY = 86_400_000


@pytest.fixture(scope="module")
def app(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("app"))
    launches = [(0, "a"), (0, "a"), (0, "b"), (0, ""), (1, "a"), (1, "c"), (1, None), (3, "b"), (9, "c")]
    events = [
        (0, "a", "clickItem"), (0, "a", "addCart"), (0, "b", "clickItem"), (0, "b", "clickItem"),
        (0, "", "clickItem"), (1, "c", "addCart"),
    ]
    bodies = [(d, {"logType": "startup", "uid": u}) for d, u in launches]
    bodies += [(d, {"logType": "event", "uid": u, "eventId": e}) for d, u, e in events]
    logs = [(i, "c", d * DAY + i, json.dumps(body)) for i, (d, body) in enumerate(bodies)]
    buyers = [("1970-01-01", "a"), ("1970-01-01", "x"), ("1970-01-02", "c"), ("1970-01-02", "")]
    entries = [
        (i, i, "ROWDATA", "shop_online", "order_info", "INSERT",
         [([], [("id", str(i)), ("create_time", f"{day} 10:00:00"), ("user_id", user)])])
        for i, (day, user) in enumerate(buyers)
    ]
    spark.createDataFrame([*logs, logs[0]], APP_LOGS).write.parquet(f"{folder}/app_logs.parquet")
    spark.createDataFrame([*entries, entries[0]], CHANGE_ENTRIES).write.parquet(f"{folder}/change_entries.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_next_day_retention_needs_launches_on_the_next_day(spark, app):
    got = rows(activity.next_day_retention(spark, app), "day", "dau", "retained", "rate")
    assert got == [("1970-01-01", 2, 1, 0.5)]


def test_weekly_actives_look_back_six_days(spark, app):
    assert rows(activity.weekly_active_users(spark, app), "day", "dau", "wau") == [
        ("1970-01-01", 2, 2), ("1970-01-02", 2, 3), ("1970-01-04", 1, 3), ("1970-01-10", 1, 2),
    ]


def test_cohorts_return_within_seven_days(spark, app):
    got = rows(activity.new_user_retention(spark, app), "cohort_day", "day_offset", "cohort_size", "retained")
    first = [("1970-01-01", k, 2, int(k in (1, 3))) for k in range(1, 8)]
    assert got == first + [("1970-01-02", k, 1, 0) for k in range(1, 8)]


def test_funnel_and_conversion(spark, app):
    funnel = rows(dashboard.daily_funnel(spark, app), "day", "clickers", "carters", "buyers", "complete")
    assert funnel == [("1970-01-01", 2, 1, 2, 1), ("1970-01-02", 0, 1, 1, 0)]
    bought = rows(dashboard.buyer_conversion(spark, app), "day", "dau", "buyers", "active_buyers", "conversion")
    assert bought == [
        ("1970-01-01", 2, 2, 1, 0.5), ("1970-01-02", 2, 1, 1, 0.5),
        ("1970-01-04", 1, 0, 0, 0.0), ("1970-01-10", 1, 0, 0, 0.0),
    ]
