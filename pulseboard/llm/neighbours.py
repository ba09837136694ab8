"""Nearest vectors by cosine, from balanced posting lists.

Vectors are kept in lists around centroids that split a sample into equal parts.
Vectors near a boundary stand in several lists. A search walks a graph of the
centroids, which every task holds in memory, and reads the lists whose centroids
aren't much farther than the nearest one. Within lists, cosines are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.session import checkpoint_dir

#: Vectors of one list, and queries to it, that a task compares at once.
BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stacked(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Packed doubles as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and the vector as packed doubles, for all that have a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            good, packed = [], []
            for i, one in enumerate(lists):
                if one.is_valid and one.values.null_count == 0 and len(one.values):
                    row = one.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(row).all() and row.any():
                        good.append(i)
                        packed.append((row + 0.0).tobytes())  # -0.0 becomes 0.0
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(good, pa.int64())), pa.array(packed, pa.binary())],
                ["vec_id", "vector"],
            )

    own = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    return own.where("vec_id IS NOT NULL").mapInArrow(run, "vec_id long, vector binary")


@dataclass(frozen=True)
class Centroids:
    """Unit centroids, and for each the others that a walk can go to from it."""

    places: np.ndarray
    links: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each unit query and their distances, nearest first.

        A best-first walk that keeps ``width`` centroids and ends when it has left
        from each of them. Missing ones have an infinite distance.
        """
        rows = np.arange(len(queries))
        met = np.zeros((len(queries), len(self.places)), bool)
        start = np.linspace(0, len(self.places) - 1, min(width, len(self.places))).astype(int)
        at = np.broadcast_to(np.unique(start), (len(queries), len(np.unique(start)))).copy()
        met[:, at[0]] = True
        far = np.sqrt(np.maximum(2 - 2 * queries @ self.places[at[0]].T, 0)) if len(queries) else np.empty(at.shape)
        left = np.zeros(at.shape, bool)
        while len(queries):
            open_far = np.where(left, np.inf, far)
            best = open_far.argmin(axis=1)
            if np.isinf(open_far[rows, best]).all():
                break
            left[rows, best] = True
            new = self.links[at[rows, best]]
            cosine = np.einsum("qd,qnd->qn", queries, self.places[new])
            new_far = np.where(met[rows[:, None], new], np.inf, np.sqrt(np.maximum(2 - 2 * cosine, 0)))
            met[rows[:, None], new] = True
            at, far = np.hstack([at, new]), np.hstack([far, new_far])
            left = np.hstack([left, np.isinf(new_far)])
            keep = np.argsort(far, axis=1, kind="stable")[:, :width]
            at, far, left = (np.take_along_axis(x, keep, 1) for x in (at, far, left))
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(at, order, 1), np.take_along_axis(far, order, 1)


def fit_centroids(sample: np.ndarray, list_size: int, links: int = 24) -> Centroids:
    """Halve the sample along its main direction until parts are small enough."""
    rng = np.random.default_rng(0)
    parts, done = [sample], []
    while parts:
        part = parts.pop()
        if len(part) <= list_size:
            done.append(part.mean(axis=0) + 1e-12)
            continue
        centred = part - part.mean(axis=0)
        direction = rng.normal(size=part.shape[1])
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) + 1e-300
        order = np.argsort(centred @ direction, kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    places = unit(np.array(done))
    near = np.argsort(-places @ places.T, axis=1, kind="stable")[:, 1 : links + 1]
    chance = rng.integers(0, len(places), (len(places), 4))  # far links keep the graph whole
    return Centroids(places, np.hstack([near, chance]))


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    sample_rows: int = 20_000,
    list_size: int = 100,
    copies: int = 4,
    copy_ratio: float = 1.1,
    probes: int = 48,
    probe_ratio: float = 1.5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` holds.

    ``queries`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller
    id. Every usable row is indexed; only the centroids come from a sample, of
    ``sample_rows`` rows at most. The search is approximate: lists farther than
    ``probe_ratio`` times the nearest, or beyond ``probes`` of them, aren't read.

    Equal vectors stand in the lists once, with their ``k + 1`` smallest ids, which are
    all that can be among the nearest. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part, nor do null ids, nor vectors of other
    lengths than most of the sample. Rows that repeat an id and a vector count once.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors, id_col, vector_col).distinct().checkpoint()
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    sizes = pc.mode(pc.binary_length(chosen.column("vector")))
    if not len(sizes):
        empty = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], empty)
    length = sizes[0]["mode"].as_py()
    size = length // 8
    sampled = chosen.filter(pc.equal(pc.binary_length(chosen.column("vector")), length))
    centroids = fit_centroids(np.unique(unit(stacked(sampled.column("vector"), size)), axis=0), list_size)

    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        usable.where(F.octet_length("vector") == length)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    asked = usable.where(queries & (F.octet_length("vector") == length))

    def in_lists(width: int, most: int, ratio: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1024):
                    batch = whole.slice(at, 1024)
                    lists, far = centroids.search(unit(stacked(batch.column("vector"), size)), width)
                    lists, far = lists[:, :most], far[:, :most]
                    row, place = np.nonzero((far <= ratio * far[:, :1] + 1e-9) & np.isfinite(far))
                    rows = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(lists[row, place], pa.int64())],
                        [*rows.schema.names, "list"],
                    )

        return run

    postings = distinct.mapInArrow(
        in_lists(16, copies, copy_ratio), "vector binary, ids array<long>, list long"
    ).checkpoint()
    searches = (
        asked.select("vector")
        .distinct()
        .mapInArrow(in_lists(probes, probes, probe_ratio), "vector binary, list long")
        .checkpoint()
    )

    def blocked(rows: DataFrame, others: DataFrame, own: str, other: str) -> DataFrame:
        """Deal each list's rows into blocks, and copy them to every block of the other side."""

        def blocks(side: DataFrame, name: str) -> DataFrame:
            size = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
            return side.groupBy("list").agg(size.alias(name))

        return (
            rows.join(blocks(rows, "mine"), "list")
            .join(blocks(others, "theirs"), "list")
            .withColumn(own, F.pmod(F.xxhash64("vector"), F.col("mine")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col("theirs") - 1)))
            .drop("mine", "theirs")
        )

    def compare(found: pa.Table, wanted: pa.Table) -> pa.Table:
        none = pa.table(
            {
                "query": pa.array([], pa.binary()),
                "ids": pa.array([], pa.list_(pa.int64())),
                "score": pa.array([], pa.float64()),
            }
        )
        if not found.num_rows or not wanted.num_rows:
            return none
        v, q = stacked(found.column("vector"), size), stacked(wanted.column("vector"), size)
        rough = unit(q) @ unit(v).T
        last = max(len(v) - k - 1, 0)
        least = np.partition(rough, last, axis=1)[:, last, None]
        row, at = np.nonzero(rough >= least - 1e-9)  # ties with the last one too
        norms = np.sqrt((q * q).sum(axis=1))[row] * np.sqrt((v * v).sum(axis=1))[at]
        score = (q[row] * v[at]).sum(axis=1) / norms
        smallest = pc.list_element(found.column("ids"), 0).to_numpy()
        order = np.lexsort((smallest[at], -score, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) <= k]
        row, at, score = row[order], at[order], score[order]
        return pa.table(
            {
                "query": wanted.column("vector").take(pa.array(row)),
                "ids": found.column("ids").take(pa.array(at)),
                "score": pa.array(score),
            }
        )

    keys = ("list", "block", "query_block")
    hits = (
        blocked(postings, searches, "block", "query_block")
        .groupBy(*keys)
        .cogroup(blocked(searches, postings, "query_block", "block").groupBy(*keys))
        .applyInArrow(compare, "query binary, ids array<long>, score double")
    )
    # The nearest k + 1 of a vector hold the nearest k of each row that has it.
    by_vector = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (
        hits.select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(by_vector))
        .where(F.col("place") <= k + 1)
    )
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        .join(best, "query")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
