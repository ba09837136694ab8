"""Nearest vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string, list int"


def exact(rows, k):
    good = [
        (i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    good = list({i: (i, v) for i, v in good}.values())
    out = {}
    for i, q in good:
        if i % 10 == 0:
            others = [(-(q @ v) / np.sqrt((q @ q) * (v @ v)), j) for j, v in good if j != i]
            out[i] = [(j, -s) for s, j in sorted((round(s, 9), j) for s, j in others)[:k]]
    return out


def search(spark, rows, **more):
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    got = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, **more).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_odd_rows_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(60)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(100, 140)]  # one vector, many ids
    rows += [(200, None), (210, []), (220, [0.0] * 4), (230, [1.0, None, 0.0, 0.0])]
    rows += [(240, [float("nan")] * 4), (250, [float("inf"), 0.0, 0.0, 0.0]), (None, [1.0] * 4), rows[0]]
    got, want = search(spark, rows), exact(rows, 5)
    assert {q: [j for j, _ in found] for q, found in got.items()} == {
        q: [j for j, _ in found] for q, found in want.items()
    }
    assert all(abs(s - t) < 1e-8 for q in got for (_, s), (_, t) in zip(got[q], want[q], strict=True))


def test_recall_with_many_lists(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(6000, 16)).astype(np.float32).tolist())]
    got, want = search(spark, rows, list_size=30), exact(rows, 5)
    found = sum(len({j for j, _ in got.get(q, [])} & {j for j, _ in want[q]}) for q in want)
    assert found >= 0.9 * 5 * len(want)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_nothing_to_find(spark, rows):
    assert search(spark, rows) == {}


def test_ties_of_different_vectors_go_to_the_smaller_ids(spark):
    rows = [(i, [2.0 ** (i % 17), 0.0, 2.0 ** (i % 17)]) for i in range(17, 0, -1)]
    assert [j for j, _ in search(spark, rows)[10]] == [1, 2, 3, 4, 5]
