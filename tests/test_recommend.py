"""Recommendations are new to their user, stay among similar users and beat half of
what the most popular items would reach."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import numpy as np

from pulseboard.operators.logs import decode_events
from pulseboard.plans.recommend import Catalog, item_recommendations
from pulseboard.schemas import APP_LOGS
from pulseboard.sources import read_table

DAY = 86_400_000


def by_user(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.rank):
        found[r.uid].append(r)
    return found


def test_groups_without_shared_items_get_their_own(spark, tmp_path):
    # Made-up users of two groups, with 40 items each.
    rng = random.Random(3)
    rows = []
    for user in range(60):
        for item in rng.sample(range(40), 12):
            body = {"logType": "event", "uid": f"u{user}", "itemId": item + 1000 * (user % 2)}
            rows.append((len(rows), "c", 5, json.dumps(body)))
    rows.append((len(rows), "c", DAY, json.dumps({"logType": "event", "uid": "late", "itemId": 1})))
    spark.createDataFrame(rows, APP_LOGS).write.parquet(f"{tmp_path}/app_logs.parquet")
    found = by_user(item_recommendations(spark, str(tmp_path)).collect())
    assert set(found) == {f"u{user}" for user in range(60)}
    own = [(r.item_id >= 1000) == (int(uid[1:]) % 2 == 1) for uid, rows in found.items() for r in rows]
    assert len(own) == 600 and sum(own) >= 0.95 * len(own)


def test_hits_on_the_last_day(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    events = [
        r for r in decode_events(read_table(spark, data_dir, "app_logs")).select("uid", "item_id", "log_date").collect()
        if r.uid and r.item_id is not None
    ]
    last = max(r.log_date for r in events)
    seen, later = defaultdict(set), defaultdict(set)
    for r in events:
        (seen if r.log_date < last else later)[r.uid].add(r.item_id)
    popular = [i for i, _ in Counter(r.item_id for r in events if r.log_date < last).most_common()]
    reached = 0
    for uid, items in seen.items():
        new = (i for i in popular if i not in items)
        reached += len({i for i, _ in zip(new, range(10))} & later[uid])
    found = by_user(item_recommendations(spark, data_dir).collect())
    assert set(found) == set(seen)
    hits = 0
    for uid, rows in found.items():
        items = {r.item_id for r in rows}
        assert [r.rank for r in rows] == list(range(1, 11)) and len(items) == 10
        assert not items & seen[uid]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += len(items & later[uid])
    assert hits >= reached / 2


def test_best_items_are_exact_and_far_cells_are_passed_over():
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(3000, 4)).round(1)  # rounded, so that scores tie
    history = [rng.choice(3000, n, replace=False) for n in (1, 3, 40, 2995, 3000, 7)]
    user, item = np.repeat(np.arange(6), [len(x) for x in history]), np.concatenate(history)
    found = list(zip(*(x.tolist() for x in Catalog(factors).best(user, item, 10))))
    for n, items in enumerate(history):
        score = factors @ factors[items].mean(0)
        left = np.setdiff1d(np.arange(3000), items)
        own = [r for r in found if r[0] == n]
        assert [r[1] for r in own] == list(range(min(10, len(left))))
        assert np.allclose([r[3] for r in own], np.sort(score[left])[::-1][:10])
        assert not {r[2] for r in own} & {*items.tolist()}

    # Items of a far cell that are changed behind its limits are never looked at.
    catalog = Catalog(factors)
    one = [x.tolist() for x in catalog.best(np.array([0]), np.array([8]), 10)]
    far = catalog.limits(factors[8:9])[0].argsort()[: len(catalog.low) // 2]
    for cell in far:
        catalog.factors[catalog.start[cell] : catalog.start[cell + 1]] = 1e6
    assert [x.tolist() for x in catalog.best(np.array([0]), np.array([8]), 10)] == one
