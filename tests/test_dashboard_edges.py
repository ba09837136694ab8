"""Edge cases of the dashboard and the sales search page."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.activity import previous_day
from pulseboard.plans import activity, dashboard, orders, sales
from pulseboard.plans.sales import keyword_terms, search_rows


def test_previous_day_crosses_month_and_leap_day():
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2026-01-01") == "2025-12-31"


@pytest.mark.parametrize("report", [dashboard.realtime_hour, dashboard.hourly_series_map])
def test_unknown_metric_is_an_error(spark, data_root, report):
    with pytest.raises(ValueError):
        report(spark, f"{data_root}/sf0.001", "2026-03-05", metric="new_mid")


def test_day_without_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    day = "2031-01-01"
    assert activity.dau_total(spark, data_dir, day).collect()[0]["dau"] == 0
    total = orders.order_amount_total(spark, data_dir, day).collect()[0]
    assert (total["orders"], float(total["order_amount"])) == (0, 0.0)
    for metric in ("dau", "order_amount"):
        rows = dashboard.realtime_hour(spark, data_dir, day, metric=metric).collect()
        assert len(rows) == 24 and all(r["today"] == 0 and r["yesterday"] == 0 for r in rows)
    series = dict(
        (r["which"], r["series"])
        for r in dashboard.hourly_series_map(spark, data_dir, day).collect()
    )
    assert series == {"today": "{}", "yesterday": "{}"}
    tiles = {r["id"]: r["value"] for r in dashboard.realtime_totals(spark, data_dir, day).collect()}
    assert tiles == {"dau": 0.0, "new_mid": 0.0, "order_amount": 0.0}


def test_order_amount_series_sums_to_total(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    day = orders.order_amount_total(spark, data_dir).collect()[0]
    hours = dashboard.realtime_hour(spark, data_dir, day["create_date"], metric="order_amount")
    assert abs(sum(r["today"] for r in hours.collect()) - float(day["order_amount"])) < 1e-6


# Search hits made up for the test.
HITS = [
    ("2026-03-01", "1", "10", "M", 19, "Red Widget"),
    ("2026-03-01", "2", "11", "F", 20, "red gadget"),
    ("2026-03-01", "3", "12", "F", 30, "Blue widget"),
    ("2026-03-01", "4", "13", "f", 31, "WIDGET red"),
    ("2026-03-01", "5", "14", None, None, None),
]


def hits_frame(spark):
    df = spark.createDataFrame(
        HITS, "dt string, user_id string, sku_id string, user_gender string, user_age int, sku_name string"
    )
    return df.withColumns(
        {"sku_num": F.lit(1).cast("long"), "order_count": F.lit(1).cast("long"),
         "order_amount": F.lit(1).cast("decimal(26,2)")}
    )


def test_age_bands_include_both_ends(spark):
    got = {r["name"]: r["value"] for r in sales.age_shares(hits_frame(spark)).collect()}
    assert got == {"20岁以下": 1, "20-30岁": 2, "30岁以上": 1}


def test_gender_groups_and_shares(spark):
    rows = sales.gender_shares(hits_frame(spark)).collect()
    got = {r["name"]: r["value"] for r in rows}
    assert got == {"男": 1, "女": 2, None: 2}
    assert abs(sum(r["pct"] for r in rows) - 100.0) < 1e-9


def test_keyword_terms_case_and_order(spark):
    hits = hits_frame(spark)

    def users(keyword):
        return sorted(r["user_id"] for r in search_rows(hits, "2026-03-01", keyword).collect())

    assert keyword_terms("  red   WIDGET ") == ["red", "WIDGET"]
    assert users("red widget") == users("WIDGET Red") == ["1", "4"]
    assert users("") == users("   ") == ["1", "2", "3", "4", "5"]
    assert set(users("red widget blue")) <= set(users("red widget"))


def test_pages_partition_the_hits(spark):
    hits = hits_frame(spark)
    seen = []
    for offset in range(0, 10, 2):
        page = sales.page_of(hits, offset, 2).collect()
        assert all(r["total"] == 5 for r in page)
        seen += [r["user_id"] for r in page]
    assert seen == ["1", "2", "3", "4", "5"]
    assert sales.page_of(hits, 5, 10).collect() == []
