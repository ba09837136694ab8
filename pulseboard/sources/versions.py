"""Versions of a stored table's days.

A streamed table has one folder for each day and batch. A job that rewrites whole days
adds a folder with their new rows, and then a small pointer file beside the table that
names the current version of each day and the batches it stands for. Readers take the
current version and the batches that came after it.

Nothing is removed: a run that stops before its pointer is written leaves rows that no
reader takes, and old versions can be deleted at any later time by whoever owns the table.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"

#: Low bits of a batch key that hold the batch's number within its query.
EPOCH_BITS = 30
EPOCHS = 1 << EPOCH_BITS

#: Versions have keys below those of all batches.
NO_VERSION = -1

#: ``covered`` has the last batch that a day's version stands for, by query.
POINTERS = "commit long, day string, version long, covered map<bigint, bigint>"


def missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


def day_folders(path: str, day_col: str, days: list[str] | None) -> str:
    """The folders of some days, or of all if one of them is no plain date."""
    if not days or not all(re.fullmatch("[0-9-]+", day or "") for day in days):
        return path
    return f"{path}/{day_col}={{{','.join(days)}}}"


def pointers(spark: SparkSession, path: str) -> list[T.Row]:
    """The pointers of the last commit, one for each day that has a version."""
    try:
        every = spark.read.schema(POINTERS).parquet(f"{path}_versions")
    except AnalysisException as error:
        if missing(error):
            return []
        raise
    return every.where(F.col("commit") == every.select(F.max("commit")).scalar()).collect()


def constant_map(values: dict[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "map<string, bigint>")


def is_live(current: list[T.Row], day_col: str) -> Column:
    """Whether a partition counts: the current version of its day, or a batch not in it.

    Only partition columns are asked, so that other files are never opened.
    """
    if not current:
        return F.col(BATCH_COL) >= NO_VERSION
    versions = constant_map({r.day: r.version for r in current})
    covered = constant_map({f"{r.day}/{query}": last for r in current for query, last in r.covered.items()})
    query = F.concat_ws("/", day_col, F.shiftright(BATCH_COL, EPOCH_BITS))
    later = F.coalesce(F.pmod(BATCH_COL, F.lit(EPOCHS)) > covered[query], F.lit(True))
    version = F.coalesce(F.col(BATCH_COL) == versions[F.col(day_col)], F.lit(False))
    return F.when(F.col(BATCH_COL) < NO_VERSION, version).otherwise(later)


def replace_days(
    rows: DataFrame, path: str, day_col: str, days: list[str], stored: DataFrame | None, spread: bool = True
) -> None:
    """Make ``rows`` all that a table holds of ``days``, in one write.

    ``stored`` is the table as it was read before ``rows`` were made, None if there was
    none. Batches that arrive in the meantime stay. Days without rows become empty.
    ``spread`` sizes the files; without it each task writes one for each of its days.
    """
    spark = rows.sparkSession
    version = -2 - (uuid.uuid4().int >> 66)
    batches = []
    if stored is not None:
        batches = (
            stored.where(F.col(day_col).isin(days) & (F.col(BATCH_COL) >= NO_VERSION))
            .groupBy(F.col(day_col).alias("day"), F.shiftright(BATCH_COL, EPOCH_BITS).alias("query"))
            .agg(F.max(F.pmod(BATCH_COL, F.lit(EPOCHS))).alias("last"))
            .collect()
        )
    rows = rows.where(F.col(day_col).isin(days)).withColumn(BATCH_COL, F.lit(version))
    if spread:
        rows = rows.hint("rebalance", day_col)
    rows.write.mode("append").partitionBy(day_col, BATCH_COL).parquet(path)

    old = pointers(spark, path)
    commit = max((r.commit for r in old), default=0) + 1
    covered = {day: {} for day in days} | {r.day: dict(r.covered) for r in old}
    for r in batches:
        covered[r.day][r.query] = max(r.last, covered[r.day].get(r.query, -1))
    versions = {r.day: r.version for r in old} | dict.fromkeys(days, version)
    current = [(commit, day, versions[day], covered[day]) for day in versions]
    spark.createDataFrame(current, POINTERS).coalesce(1).write.mode("append").parquet(f"{path}_versions")
