"""Dashboard reads over the serving tables equal the raw-log reports, and
read only the days they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from pulseboard.plans import activity, dashboard, orders, sales, serving
from pulseboard.streaming import dau
from pulseboard.streaming import orders as order_jobs


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    data_dir = f"{data_root}/sf0.01"
    base = tmp_path_factory.mktemp("serving")
    dau.dau_backfill(spark, data_dir, table_path=str(base / "dau"))
    order_jobs.order_backfill(spark, data_dir, table_path=str(base / "orders"))
    return data_dir, str(base / "dau"), str(base / "orders" / "orders")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("day", ["2026-03-05", "2026-03-14"])
def test_served_reports_equal_raw_reports(spark, tables, day):
    data_dir, dau_table, order_table = tables
    assert rows(serving.dau_total(spark, dau_table, day)) == rows(activity.dau_total(spark, data_dir, day))
    assert rows(serving.dau_by_hour(spark, dau_table, day)) == rows(activity.dau_by_hour(spark, data_dir, day))
    assert rows(serving.order_amount_total(spark, order_table, day)) == rows(
        orders.order_amount_total(spark, data_dir, day)
    )
    assert rows(serving.order_amount_by_hour(spark, order_table, day)) == rows(
        orders.order_amount_by_hour(spark, data_dir, day)
    )
    for metric in ("dau", "order_amount"):
        assert rows(serving.realtime_hour(spark, dau_table, order_table, day, metric)) == rows(
            dashboard.realtime_hour(spark, data_dir, day, metric)
        )


def test_served_day_reads_only_its_partition(spark, tables):
    _, dau_table, _ = tables
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        serving.dau_total(spark, dau_table, "2026-03-05").explain("formatted")
    scan = out.getvalue()
    assert "PartitionFilters" in scan and "2026-03-05" in scan.split("PartitionFilters")[1].split("\n")[0]


def test_search_of_the_stored_detail_equals_the_raw_one_and_reads_one_day(spark, data_root, tmp_path):
    data_dir, table = f"{data_root}/sf0.001", str(tmp_path / "detail")
    sales.sale_detail_build(spark, data_dir, table_path=table)
    reports = (sales.sale_detail_search, sales.sale_detail_page, sales.sale_gender_ratio, sales.sale_age_ratio)
    for report in reports:
        for day in (None, "2026-03-05"):
            assert rows(report(spark, data_dir, day, table_path=table)) == rows(report(spark, data_dir, day))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        sales.sale_detail_search(spark, data_dir, "2026-03-05", table_path=table).explain("formatted")
    assert "2026-03-05" in out.getvalue().split("PartitionFilters")[1].split("\n")[0]
