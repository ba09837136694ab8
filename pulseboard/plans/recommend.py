"""Items that app users may like, from the items that they and similar users dealt with.

Alternating least squares learns a few numbers for each item, so that items with the
same users get alike ones. An item suits a user as far as it is like the items of
their history. Items nobody knows yet are not recommended, and no item twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators.logs import event_logs
from pulseboard.plans.common import logs
from pulseboard.session import checkpoint_dir

#: Users scored at once; each takes one number per cell of the catalog and per item of a cell.
USERS_AT_ONCE = 2048


def learn_items(history: DataFrame, rank: int = 8) -> np.ndarray:
    """A row of ``rank`` numbers for each item, from distinct (uid, item) rows.

    Items are numbered from 0. Users are told apart by a hash here, so a few may be
    learned from as one; that changes no user's own history.
    """
    als = ALS(
        rank=rank, maxIter=8, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=1,
        userCol="user", itemCol="item", ratingCol="liked",
    )
    user = F.xxhash64("uid").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    model = als.fit(history.select(user.alias("user"), "item", F.lit(1.0).alias("liked")))
    found = model.itemFactors.orderBy("id").toArrow()
    return np.array(found.column("features").to_pylist(), np.float64)


class Catalog:
    """The items' numbers in cells of alike items.

    A cell's least and greatest numbers limit how well any of its items can suit a user,
    so most cells can be passed over and the best items are still found exactly.
    """

    def __init__(self, factors: np.ndarray):
        # About as many cells as items in each: both grow with the root of the catalog.
        size = max(64, math.isqrt(len(factors)))
        cells, parts = [], [np.arange(len(factors))]
        while parts:
            part = parts.pop()
            if len(part) <= size:
                cells.append(part)
                continue
            numbers = factors[part]
            half = len(part) // 2
            order = np.argpartition(numbers[:, np.ptp(numbers, axis=0).argmax()], half)
            parts += [part[order[:half]], part[order[half:]]]
        self.item = np.concatenate(cells)
        self.place = np.argsort(self.item)
        self.factors = factors[self.item]
        self.start = np.cumsum([0, *map(len, cells)])
        self.low = np.minimum.reduceat(self.factors, self.start[:-1])
        self.high = np.maximum.reduceat(self.factors, self.start[:-1])

    def limits(self, taste: np.ndarray) -> np.ndarray:
        """For each user and cell a score that no item of the cell exceeds."""
        rounding = 1e-12 * np.abs(taste) @ np.maximum(np.abs(self.low), np.abs(self.high)).max(0)
        return np.maximum(taste, 0) @ self.high.T + np.minimum(taste, 0) @ self.low.T + rounding[:, None]

    def best(self, user: np.ndarray, item: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The best ``k`` items outside each user's history, which is given as pairs in
        order of users, numbered from 0.

        Returns users, ranks from 0, items and scores; ties go to the smaller item.
        """
        length = np.bincount(user)
        place = self.place[item]
        taste = np.add.reduceat(self.factors[place], np.cumsum(length) - length) / length[:, None]
        limit = self.limits(taste)
        by_place = np.argsort(place)
        seen, seen_by = place[by_place], user[by_place]
        ends = np.searchsorted(seen, self.start)
        top = np.full((len(length), k), -np.inf)  # each user's best scores so far, the least first
        row = np.empty(len(length), np.int64)
        found = []
        for cell in np.argsort(-limit.mean(0)):
            start, end = self.start[cell], self.start[cell + 1]
            users = np.flatnonzero(limit[:, cell] >= top[:, 0])
            if not len(users):
                continue
            score = taste[users] @ self.factors[start:end].T
            row[:] = -1
            row[users] = np.arange(len(users))
            own = slice(ends[cell], ends[cell + 1])
            asked = row[seen_by[own]] >= 0
            score[row[seen_by[own]][asked], seen[own][asked] - start] = -np.inf
            better = score.max(1) >= top[users, 0]
            users, score = users[better], score[better]
            most = np.partition(score, -k, axis=1)[:, -k:] if end - start > k else score
            top[users] = np.sort(np.hstack([top[users], most]), axis=1)[:, -k:]
            at, column = np.nonzero((score >= top[users, :1]) & (score > -np.inf))
            found.append((users[at], self.item[start + column], score[at, column]))
        user, item, score = map(np.concatenate, zip(*found))
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        return tuple(x[rank < k] for x in (user, rank, item, score))


def best_unseen(history: DataFrame, factors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` items per user that are most like their history and not in it.

    Returns ``uid``, ``rank`` from 1, ``item`` and ``score``; ties go to the smaller number.
    """
    catalog = Catalog(factors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, USERS_AT_ONCE):
                batch = whole.slice(start, USERS_AT_ONCE)
                seen = batch.column("items")
                length = seen.value_lengths().to_numpy()
                user, rank, item, score = catalog.best(
                    np.repeat(np.arange(len(length)), length), seen.flatten().to_numpy(), k
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("uid").take(pa.array(user)),
                        pa.array(rank + 1, pa.int32()),
                        pa.array(item, pa.int32()),
                        pa.array(score),
                    ],
                    ["uid", "rank", "item", "score"],
                )

    users = history.groupBy("uid").agg(F.collect_list("item").alias("items"))
    return users.mapInArrow(run, "uid string, rank int, item int, score double")


def item_recommendations(
    spark: SparkSession, data_dir: str, day: str | None = None, k: int = 10
) -> DataFrame:
    """``k`` new items for every user with events before ``day`` (UTC), best first.

    Without a day the last one with events is taken. The driver and each task hold the
    items' numbers, 80 bytes an item, which grow with the catalog but not with the logs.
    """
    checkpoint_dir(spark)
    events = (
        event_logs(logs(spark, data_dir, with_ints=True), require_user=True)
        .where(F.col("item_id").isNotNull())
        .select("uid", "item_id", "log_date")
        .distinct()
        .checkpoint()
    )
    day = day or events.agg(F.max("log_date")).first()[0]
    liked = events.where(F.col("log_date") < day).select("uid", "item_id").distinct()
    # One row per item of the catalog, the most popular first.
    by_users = Window.orderBy(F.desc("users"), "item_id")
    items = (
        liked.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("item_id", (F.row_number().over(by_users) - 1).alias("item"))
        .checkpoint()
    )
    history = liked.join(items, "item_id").select("uid", "item").checkpoint()
    if history.isEmpty():
        return spark.createDataFrame([], "uid string, rank int, item_id long, score double")
    found = best_unseen(history, learn_items(history), k)
    return found.join(items, "item").select("uid", "rank", "item_id", "score")
