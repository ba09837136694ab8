"""Shared pieces of the streaming jobs: running a query, idempotent batch writes.

Append-only outputs are written into ``<day>/batch_id=<epoch>`` partitions
with dynamic partition overwrite, so a batch that is replayed after a
failure rewrites its own folders and adds nothing. Redelivered messages
that arrive in a later batch are dropped by an anti-join against the keys
already stored for the days the batch touches (earlier batches only).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.session import checkpoint_dir, work_path
from pulseboard.sources.sinks import read_partitioned
from pulseboard.sources.versions import BATCH_COL, EPOCH_BITS


def job_paths(spark: SparkSession, name: str, table_path: str | None, checkpoint_path: str | None):
    """Table and checkpoint folders of a job; new ones under the shared folder by default."""
    checkpoint_dir(spark)
    base = None
    if table_path is None or checkpoint_path is None:
        base = work_path(spark, name)
    return table_path or f"{base}/table", checkpoint_path or f"{base}/checkpoint"


def batch_key(query_id: str, epoch_id: int) -> int:
    """The batch partition of a query's batch: the same when a batch is replayed,
    another for a query with a new checkpoint, whose numbers start at 0 again."""
    return int(query_id.replace("-", "")[:8], 16) << EPOCH_BITS | epoch_id


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a micro-batch query calling ``handle(batch, batch_key)`` per batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    ``{"availableNow": True}`` processes what is there and stops (backfills,
    tests), ``{"processingTime": "5 seconds"}`` keeps running.
    """
    def keyed(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        handle(batch, batch_key(query_id, epoch_id))

    writer = stream.writeStream.foreachBatch(keyed).option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an availableNow trigger; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def unseen_rows(
    batch: DataFrame,
    path: str,
    schema: T.StructType,
    key: str,
    day_col: str,
    epoch_id: int,
    time_col: str | None = None,
) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet by an earlier batch.

    Reads only the key column of the days the batch touches. With
    ``time_col`` (a time every copy of a row shares, such as the receive
    time) it reads only stored rows inside the batch's time range of each
    day; the range reaches the Parquet scan, so files of other times are
    skipped by their statistics.
    """
    ends = [F.min(time_col), F.max(time_col)] if time_col else [F.lit(None), F.lit(None)]
    spans = batch.groupBy(day_col).agg(*ends).collect()
    stored = read_partitioned(batch.sparkSession, path, schema, day_col, [r[0] for r in spans])
    if stored is None or not spans:
        return batch
    scope = F.lit(True)
    if time_col:
        scope = F.lit(False)
        for day, lo, hi in spans:
            scope = scope | (
                (F.col(day_col) == day) & F.col(time_col).between(F.lit(lo), F.lit(hi))
            )
    earlier = stored.where(scope & (F.col(BATCH_COL) != F.lit(epoch_id))).select(key)
    return batch.join(earlier, key, "left_anti")


#: Keys of a batch that are looked up by value, at most; more keys are joined.
LOOKED_UP = 10_000


def rows_with_keys(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The stored rows that have a key of ``rows``.

    The few keys of a common batch become a filter in the scan. Files written with
    ``indexed`` are skipped by it when their Bloom filter has none of the keys.
    """
    some = [r[0] for r in rows.select(key).distinct().limit(LOOKED_UP + 1).collect()]
    if len(some) <= LOOKED_UP:
        return stored.where(F.col(key).isin(some))
    return stored.join(rows.select(key), key, "left_semi")


def write_batch(
    df: DataFrame,
    path: str,
    day_col: str,
    epoch_id: int,
    fmt: str = "parquet",
    indexed: str | None = None,
    spread: bool = True,
) -> None:
    """Write a batch's rows into its own (day, batch_id) partitions, replacing them.

    ``indexed`` names a column whose values get a Bloom filter in each file. ``spread``
    sizes the files; without it each task writes one for each of its days. Text is
    written in gzip files.
    """
    options = {f"parquet.bloom.filter.enabled#{indexed}": True, "parquet.bloom.filter.adaptive.enabled": True}
    rows = df.withColumn(BATCH_COL, F.lit(epoch_id).cast("long"))
    if spread:
        rows = rows.hint("rebalance", day_col)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, BATCH_COL)
        .options(**(options if indexed else {}), **({"compression": "gzip"} if fmt == "text" else {}))
        .format(fmt)
        .save(path)
    )


def with_batch_col(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])


#: Spark jobs a batch may run at the same time for independent outputs.
PARALLEL_WRITES = 8


def run_concurrently(tasks: list[Callable[[], None]]) -> None:
    """Run independent Spark actions from threads, so small jobs overlap;
    re-raise the first failure."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(tasks))) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def append_improvements(
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    keys: list[str],
    rank: Callable[[], F.Column],
    day_col: str,
    days: list[str],
    epoch_id: int,
    smallest_wins: bool,
) -> None:
    """Append only the rows that would change a merge-on-read table.

    The table keeps every batch's rows in its own (day, batch_id) partitions
    and readers take, per key, the row with the smallest (or largest)
    ``rank()`` struct. A row of this batch is written when its key is new in
    ``days`` or it beats the best stored row of earlier batches; the stored
    side reads only the key and rank columns of those days, and by the last of
    ``keys`` only files that may have one of the batch's. So a batch costs
    what it brings and what its days hold, and a replayed batch rewrites its
    own partitions.
    """
    stored = read_partitioned(rows.sparkSession, path, schema, day_col, days)
    if stored is not None:
        pick = F.min if smallest_wins else F.max
        best = (
            rows_with_keys(stored.where(F.col(BATCH_COL) != F.lit(epoch_id)), rows, keys[-1])
            .groupBy(*keys)
            .agg(pick(rank()).alias("_best"))
        )
        beats = rank() < F.col("_best") if smallest_wins else rank() > F.col("_best")
        rows = rows.join(best, keys, "left").where(F.col("_best").isNull() | beats).drop("_best")
    write_batch(rows, path, day_col, epoch_id, indexed=keys[-1])


def calendar_days(first_day: str, last_day: str) -> list[str]:
    """Every 'yyyy-MM-dd' day from first_day to last_day inclusive."""
    day, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    out = []
    while day <= end:
        out.append(day.isoformat())
        day += dt.timedelta(days=1)
    return out
