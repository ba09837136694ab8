"""Physical plans: built-in expressions only, filters in the scan, one parse
per log body, small dimensions broadcast, first launches as aggregates."""

from __future__ import annotations

import contextlib
import io

import pytest

from pulseboard.plans import activity, dashboard, logs, orders, sales
from pulseboard.streaming.dau import launch_rows
from pulseboard.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")

BATCH_REPORTS = [
    activity.dau_total, activity.dau_by_hour, activity.new_users, activity.dau_breakdown,
    activity.weekly_active_users, activity.next_day_retention, activity.user_activity_summary,
    activity.dau_by_gender_age, logs.event_decode, logs.log_quality_report,
    logs.event_launch_attribution, logs.item_engagement, orders.order_amount_total,
    orders.order_current_state, orders.cdc_flatten, orders.province_sales,
    dashboard.realtime_hour, dashboard.day_over_day, dashboard.sku_click_to_order,
    sales.sale_detail_search, sales.category_sales_rollup,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, data_root, report):
    text = plan_text(report(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_day_report_pushes_time_range_into_scan(spark, data_root):
    text = plan_text(activity.dau_total(spark, f"{data_root}/sf0.001", "2026-03-05"))
    scan = text[text.index("(1) Scan parquet"):]
    scan = scan[: scan.index("\n\n")]
    assert "PushedFilters" in scan and "received_ms" in scan.split("PushedFilters")[1]


def test_log_body_parsed_once(spark, data_root):
    text = plan_text(activity.dau_total(spark, f"{data_root}/sf0.001", "2026-03-05"))
    physical = text.split("\n\n")[0]
    assert "Generate" in physical
    details = text[text.index("(1)"):]
    assert details.count("from_json(") == 1


def test_catalog_is_broadcast(spark, data_root):
    text = plan_text(sales.sale_detail(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text


def test_first_launch_is_an_aggregate(spark, data_root):
    df = launch_rows(read_table(spark, f"{data_root}/sf0.001", "app_logs"))
    text = plan_text(df)
    assert "Window" not in text.split("\n\n")[0]
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
