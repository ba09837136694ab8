"""Top sellers and category subtotals on a few made-up order lines, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pulseboard.plans import sales
from pulseboard.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sales"))
    born, now = dt.date(1990, 1, 1), dt.datetime(2026, 1, 1)
    # SKU n costs 100 - n, but SKUs 10 and 11 cost the same; one line each by user 1.
    price = {n: Decimal(90 if n == 11 else 100 - n) for n in range(1, 13)}
    lines = [(n, 1, n, "", "", p, 1, "") for n, p in price.items()]
    lines += [(20, 2, 1, "", "", Decimal(99), 2, ""), (20, 2, 1, "", "", Decimal(99), 2, "")]  # a copy
    tables = {
        "change_entries": [
            (i, i, "ROWDATA", "shop_online", "order_info", "INSERT",
             [([], [("id", str(i)), ("create_time", "2026-03-01 10:00:00"), ("user_id", str(i))])])
            for i in (1, 2)
        ],
        "order_lines": lines,
        "shop_users": [(u, "u", None, None, None, None, "1", born, "M", now, None) for u in (1, 2)],
        "sku_info": [(n, n, p, f"sku {n}", "", 1.0, 1, 30 + n % 2, now) for n, p in price.items()],
        "categories": [(30, "c30", 20, "b", 10, "a"), (31, "c31", 20, "b", 10, "a")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_top_sellers_keep_ties(spark, shop):
    got = {int(r.sku_id): (r["rank"], r.order_amount, r.units) for r in sales.sku_top_sellers(spark, shop).collect()}
    assert set(got) == set(range(1, 12))  # SKUs 10 and 11 share the tenth place
    assert got[1] == (1, Decimal(297), 3)
    assert got[2] == (2, Decimal(98), 1)
    assert got[10] == got[11] == (10, Decimal(90), 1)


def test_categories_add_up(spark, shop):
    rows = sales.category_sales_rollup(spark, shop).collect()
    got = {(r.level, r.sku_category3_id): (int(r.order_amount), r.units, r.buyers) for r in rows}
    even = sum(100 - n for n in range(2, 13, 2))
    odd = sum(100 - n for n in range(1, 11, 2)) + 90 + 2 * 99
    assert got == {
        (1, None): (even + odd, 14, 2), (2, None): (even + odd, 14, 2),
        (3, "30"): (even, 6, 1), (3, "31"): (odd, 8, 2),
    }
