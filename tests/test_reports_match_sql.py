"""Every report with SQL beside it returns what the SQL returns, on the
sf0.01 tables and on the small table copy with nulls, copies and repeated keys."""

from __future__ import annotations

import pytest

from pulseboard.plans import activity, baskets, dashboard, logs, orders, payments, sales, sessions
from pulseboard.plans.sql import load_sql
from pulseboard.streaming import dau, events, first_seen, ingest, live, publish, wide_orders
from pulseboard.streaming import orders as order_jobs

from tests.compare import JSON_COLUMNS, assert_same

REPORTS = {
    "app_sessions": sessions.app_sessions,
    "next_day_retention": activity.next_day_retention,
    "new_user_retention": activity.new_user_retention,
    "weekly_active_users": activity.weekly_active_users,
    "item_click_heavy_hitters": logs.item_click_heavy_hitters,
    "user_activity_summary": activity.user_activity_summary,
    "device_activity_summary": activity.device_activity_summary,
    "channel_new_users": activity.channel_new_users,
    "dau_total": activity.dau_total,
    "dau_by_hour": activity.dau_by_hour,
    "hourly_active_users": activity.hourly_active_users,
    "dau_cumulative": activity.dau_cumulative,
    "launch_count": activity.launch_count,
    "new_users": activity.new_users,
    "new_devices": activity.new_devices,
    "dau_breakdown": activity.dau_breakdown,
    "new_vs_returning": activity.new_vs_returning,
    "dau_by_gender_age": activity.dau_by_gender_age,
    "startup_decode": logs.startup_decode,
    "event_decode": logs.event_decode,
    "log_quality_report": logs.log_quality_report,
    "client_delay_profile": logs.client_delay_profile,
    "page_transitions": logs.page_transitions,
    "item_engagement": logs.item_engagement,
    "device_log_volume_top": logs.device_log_volume_top,
    "event_launch_attribution": logs.event_launch_attribution,
    "order_line_orphans": orders.order_line_orphans,
    "order_status_transitions": orders.order_status_transitions,
    "order_rejects": orders.order_rejects,
    "order_current_state": orders.order_current_state,
    "cdc_flatten": orders.cdc_flatten,
    "cdc_feed_stats": orders.cdc_feed_stats,
    "order_contact_mask": orders.order_contact_mask,
    "order_amount_total": orders.order_amount_total,
    "order_amount_by_hour": orders.order_amount_by_hour,
    "order_hourly_stats": orders.order_hourly_stats,
    "order_status_mix": orders.order_status_mix,
    "user_order_summary": orders.user_order_summary,
    "province_sales": orders.province_sales,
    "province_amount_daily": orders.province_amount_daily,
    "new_vs_returning_buyers": orders.new_vs_returning_buyers,
    "order_payment_lag": payments.order_payment_lag,
    "payment_reconciliation": payments.payment_reconciliation,
    "items_bought_together": baskets.items_bought_together,
    "realtime_totals": dashboard.realtime_totals,
    "realtime_hour": dashboard.realtime_hour,
    "hourly_series_map": dashboard.hourly_series_map,
    "day_over_day": dashboard.day_over_day,
    "buyer_conversion": dashboard.buyer_conversion,
    "daily_funnel": dashboard.daily_funnel,
    "sku_click_to_order": dashboard.sku_click_to_order,
    "hourly_amount_forecast": dashboard.hourly_amount_forecast,
    "sale_detail_build": sales.sale_detail_build,
    "sale_detail_search": sales.sale_detail_search,
    "sale_detail_page": sales.sale_detail_page,
    "sale_gender_ratio": sales.sale_gender_ratio,
    "sale_age_ratio": sales.sale_age_ratio,
    "category_sales_rollup": sales.category_sales_rollup,
    "sku_top_sellers": sales.sku_top_sellers,
    "dau_stream": dau.dau_stream,
    "dau_backfill": dau.dau_backfill,
    "event_log_stream": events.event_log_stream,
    "event_hourly_stream": events.event_hourly_stream,
    "log_ingest_stream": ingest.log_ingest_stream,
    "log_archive_replay": ingest.log_archive_replay,
    "order_cdc_stream": order_jobs.order_cdc_stream,
    "order_wide_stream": wide_orders.order_wide_stream,
    "topic_publish": publish.topic_publish,
    "order_backfill": order_jobs.order_backfill,
    "live_metrics_stream": live.live_metrics_stream,
    "first_seen_stream": first_seen.first_seen_stream,
}

SQL = load_sql()

#: Reports with further columns of JSON text.
JSON_IN = {"topic_publish": frozenset({"value"})}


def test_every_sql_file_has_a_report():
    assert set(SQL) <= set(REPORTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    json_columns = JSON_COLUMNS | JSON_IN.get(name, frozenset())
    assert_same(REPORTS[name](spark, data_dir), SQL[name], data_dir, json_columns)
