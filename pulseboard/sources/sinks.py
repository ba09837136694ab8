"""Writers for the day-partitioned output tables.

Tables are Parquet folders partitioned by a day column. A write replaces
only the partitions present in the written rows (dynamic partition
overwrite) and leaves all other days untouched. The streaming jobs build
their merge-on-read tables on these (see ``pulseboard.streaming.common``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.sources.versions import BATCH_COL, day_folders, is_live, missing, pointers


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` into the table, replacing only the partitions it holds.

    The rows are rebalanced on the partition column first: adaptive
    execution merges small output partitions and splits large ones, so a
    day gets a few files of sensible size whatever the input's partitioning.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, partition_col: str, days: list[str]) -> None:
    """Overwrite the partitions of ``days`` with no rows; ``df`` gives the columns."""
    for day in days:
        df.where(F.lit(False)).drop(partition_col).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(f"{path}/{partition_col}={day}")


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    days: list[str] | None = None,
) -> DataFrame | None:
    """Read a partitioned table with a fixed schema; None if it does not exist.

    The schema keeps day partitions as text instead of inferred dates. With ``days`` only
    their folders are listed. Of days that were rewritten, the current version is read.
    """
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(day_folders(path, partition_col, days))
        df.schema  # resolves the path
    except AnalysisException as err:
        if missing(err):
            return None
        raise
    if days:
        df = df.where(F.col(partition_col).isin(days))
    return df.where(is_live(pointers(spark, path), partition_col)) if BATCH_COL in df.columns else df


def write_to_topic(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send each row's ``value`` as it is, unkeyed, to the topic named in ``topic``.

    Needs the Kafka connector on the classpath.
    """
    (
        messages.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
