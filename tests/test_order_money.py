"""Payments and baskets on a few made-up orders, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pulseboard.plans.baskets import items_bought_together
from pulseboard.plans.payments import order_payment_lag, payment_reconciliation
from pulseboard.schemas import CHANGE_ENTRIES, ORDER_LINES, PAYMENTS


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    orders = [
        ("1", "2026-03-01 10:00:00", "10.00"),
        ("2", "2026-03-01 11:00:00", "20.00"),
        ("3", "2026-03-01 12:xx", None),  # valid by its hour, but no clock time
        ("4", "2026-03-02 00:00:00", "5.00"),
    ]
    entries = [
        (i, i, "ROWDATA", "shop_online", "order_info", "INSERT",
         [([], [("id", o), ("create_time", at), ("total_amount", amount)])])
        for i, (o, at, amount) in enumerate(orders)
    ]
    payments = [
        (1, 1, "paid ", "6.00", "2026-03-01 10:01:00"),
        (2, 1, "PAID", "4.00", "2026-03-01 10:00:30"),
        (3, 2, "PAID", "20.00", None),
        (4, 2, "PAID", "20.00", "2026-03-01 10:59:50"),
        (4, 2, "PAID", "20.00", "2026-03-01 10:59:50"),
        (5, 3, "PAID", "1.00", "2026-03-01 13:00:00"),
        (6, 4, "FAILED", "5.00", None),
        (7, 9, "PAID", "7.00", "2026-03-01 13:00:00"),
    ]
    lines = [(1, 1, 100), (2, 1, 200), (3, 1, 200), (4, 2, 100), (5, 2, 200), (6, 2, 300), (7, 4, 100), (8, 9, 300)]
    tables = {
        "change_entries": (entries, CHANGE_ENTRIES),
        "payments": ([(p, o, "1", s, Decimal(a), "", at) for p, o, s, a, at in payments], PAYMENTS),
        "order_lines": ([(d, o, s, "", "", Decimal(1), 1, "") for d, o, s in lines], ORDER_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_payment_lag(spark, shop):
    got = sorted(tuple(r) for r in order_payment_lag(spark, shop).collect())
    assert got == [
        ("2026-03-01", 3, 3, 1.0, 2, -10, 30, 30),
        ("2026-03-02", 1, 0, 0.0, 0, None, None, None),
    ]


def test_payments_that_disagree(spark, shop):
    got = {r.order_id: (r.payments, r.issue, r.difference) for r in payment_reconciliation(spark, shop).collect()}
    assert got == {
        2: (2, "overpaid", Decimal("20.00")), 3: (1, "no_amount", None), 9: (1, "no_order", None),
    }


def test_baskets(spark, shop):
    got = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in items_bought_together(spark, shop).collect()}
    assert got == {
        (100, 200): (2, 3, 2, 2 / 3, 2 / 3, 1.0, pytest.approx(1.0)),
        (100, 300): (1, 3, 1, 1 / 3, 1 / 3, 1.0, pytest.approx(1.0)),
        (200, 300): (1, 2, 1, 1 / 3, 1 / 2, 1.0, pytest.approx(1.5)),
    }
