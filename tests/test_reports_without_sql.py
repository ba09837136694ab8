"""Reports whose output is approximate or open, checked against exact or
brute-force versions and against their stated laws."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.graph import connected_components
from pulseboard.plans import activity, orders

from tests.compare import duck_rows

SCALES = ["sf0.01", "odd"]


def test_dau_approx_ignores_repeated_rows(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    logs = spark.read.parquet(f"{data_dir}/app_logs.parquet")
    doubled = tmp_path / "doubled"
    logs.unionByName(logs).write.parquet(str(doubled / "app_logs.parquet"))
    once = dict(activity.dau_approx(spark, data_dir).collect())
    twice = dict(activity.dau_approx(spark, str(doubled)).collect())
    assert once == twice


@pytest.mark.parametrize("scale", SCALES)
def test_order_amount_quantiles_ranks(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r["create_date"]: r for r in orders.order_amount_quantiles(spark, data_dir).collect()}
    amounts = defaultdict(list)
    for r in orders.valid_orders(spark, data_dir).where(F.col("amount").isNotNull()).collect():
        amounts[r["create_date"]].append(float(r["amount"]))
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["orders"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, name, v)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_connected_components_small_graphs(spark):
    # A chain, a star, a separate pair and a self-loop.
    pairs = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"),
             ("h", "x1"), ("h", "x2"), ("h", "x3"), ("p", "q"), ("s", "s"), ("s", "t")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(edges).collect()}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("scale", SCALES)
def test_device_user_components_match_union_find(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = activity.device_user_components(spark, data_dir).collect()
    edges_sql = """
    WITH raw AS (SELECT msg_id, try_cast(body AS JSON) AS j FROM app_logs)
    SELECT DISTINCT 'mid:' || (j->>'mid'), 'uid:' || (j->>'uid') FROM raw
    WHERE json_type(j) = 'OBJECT' AND j->>'logType' IN ('startup', 'event')
      AND j->>'mid' IS NOT NULL AND coalesce(j->>'uid' <> '', false)
    """
    pairs = duck_rows(edges_sql, data_dir)[1]
    want = _union_find(pairs)
    have = {f"{r['node_type']}:{r['node_id']}": (r["component"], r["size"]) for r in got}
    assert have == want
