"""Column functions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pulseboard.functions import (
    decimal_amount,
    label,
    mask_name,
    mask_phone,
    starts_with_hour,
    utc_day,
    utc_hour,
    whole_years,
)
from pulseboard.operators.logs import parse_logs, stamp_and_route


def test_mask_name(spark):
    df = spark.createDataFrame([("张三丰",), ("",), (None,), ("Alex",), ("张**",)], "c string")
    got = [r[0] for r in df.select(mask_name(F.col("c"))).collect()]
    assert got == ["张**", "**", None, "A**", "张**"]


def test_mask_phone(spark):
    cases = {
        "13812345678": "138****5678",
        "1381234567": "138****567",
        "+8613812345678": "+861****345678",
        "138123456": "138123456",
        "138-1234-5678": "138-1234-5678",
        "138****5678": "138****5678",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = dict(df.select("c", mask_phone(F.col("c")).alias("m")).collect())
    assert got.pop(None) is None
    assert got == cases
    # Masking again changes nothing.
    again = df.select(mask_phone(mask_phone(F.col("c"))).alias("m")).collect()
    assert [r[0] for r in again if r[0]] == list(cases.values())


def test_decimal_amount(spark):
    df = spark.createDataFrame([("12.50",), ("",), ("N/A",), (None,), ("131.85",)], "t string")
    got = [r[0] for r in df.select(decimal_amount(F.col("t"))).collect()]
    assert got == [Decimal("12.50"), None, None, None, Decimal("131.85")]


def test_starts_with_hour(spark):
    df = spark.createDataFrame(
        [("2026-03-01 07:05:00",), ("2026-03-01",), (None,), ("2026-03-01 7:05",), ("x2026-03-01 07",)],
        "t string",
    )
    assert [r[0] for r in df.select(starts_with_hour(F.col("t"))).collect()] == [
        True, False, False, False, False,
    ]


def test_utc_buckets_ignore_session_zone(spark):
    ms = [1704153599000, 1704153601000, 0, -1]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = df.select(utc_day(F.col("ms")), utc_hour(F.col("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in got] == [
        ("2024-01-01", "23"), ("2024-01-02", "00"), ("1970-01-01", "00"), ("1969-12-31", "23"),
    ]


def test_whole_years(spark):
    rows = [
        (dt.date(2006, 3, 1), dt.date(2026, 3, 1), 20),
        (dt.date(2006, 3, 2), dt.date(2026, 3, 1), 19),
        (dt.date(2008, 2, 29), dt.date(2026, 2, 28), 17),
        (dt.date(2008, 2, 29), dt.date(2026, 3, 1), 18),
        (None, dt.date(2026, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, "b date, d date, want int")
    for b, d, want, got in df.select("*", whole_years(F.col("b"), F.col("d"))).collect():
        assert got == want, (b, d)


def test_label_trims_spaces_and_lowercases(spark):
    df = spark.createDataFrame([(" Market_C ",), ("market_c",), (None,)], "c string")
    assert [r[0] for r in df.select(label(F.col("c"))).collect()] == ["market_c", "market_c", None]


# Bodies below are made up for the test: truncated, non-object and odd-typed logs.
ODD_BODIES = [
    (1, 1000, '{"logType":"startup","mid":"m1","uid":"42","ts":5,"ext":{"a":[1,2.5]}}'),
    (2, 2000, '{"logType":"Startup","mid":"m1","uid":"42"}'),
    (3, 3000, '{"logType": "startup", "mid": "mid_212", "uid": "349", "area'),
    (4, 4000, "[1, 2]"),
    (5, 5000, '"text"'),
    (6, 6000, '{"logType":"event","uid":null,"pageId":"5","nextPageId":7,"itemId":3.5}'),
    (7, 7000, '{"logType":"event","uid":7,"mid":"m2","pageId":5}'),
    (8, 8000, ""),
]


def test_parse_logs_on_odd_bodies(spark):
    raw = spark.createDataFrame(ODD_BODIES, "msg_id long, received_ms long, body string").withColumn(
        "collector", F.lit("c")
    )
    rows = {r["msg_id"]: r for r in parse_logs(raw, with_ints=True).collect()}
    assert [rows[i]["is_object"] for i in range(1, 9)] == [
        True, True, False, False, False, True, True, False,
    ]
    assert rows[1]["log_type"] == "startup" and rows[1]["client_ts"] == 5
    assert rows[2]["log_type"] == "Startup"
    assert rows[3]["log_type"] is None and rows[3]["uid"] is None
    # A string "5" is not an integer; 3.5 is not an integer; the others survive.
    assert (rows[6]["page_id"], rows[6]["next_page_id"], rows[6]["item_id"]) == (None, 7, None)
    assert rows[6]["uid"] is None
    # A number sent as uid keeps its JSON text.
    assert rows[7]["uid"] == "7" and rows[7]["page_id"] == 5


def test_stamp_and_route(spark):
    raw = spark.createDataFrame(ODD_BODIES, "msg_id long, received_ms long, body string")
    rows = {r["msg_id"]: r for r in stamp_and_route(raw).collect()}
    first = json.loads(rows[1]["stamped"])
    assert first == {
        "logType": "startup", "mid": "m1", "uid": "42", "ts": 1000, "ext": {"a": [1, 2.5]},
    }
    assert rows[1]["route"] == "startup"
    assert rows[2]["route"] is None and json.loads(rows[2]["stamped"])["ts"] == 2000
    for i in (3, 4, 5, 8):
        assert rows[i]["stamped"] is None and rows[i]["route"] is None
    assert rows[6]["route"] == "event"
    assert json.loads(rows[6]["stamped"])["uid"] is None
