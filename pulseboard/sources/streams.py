"""Streaming readers for app logs and the change feed.

Files: a folder of Parquet (or JSON-lines) files that collectors or the
change-capture client land; each new file is read once, tracked by the
query's checkpoint. Kafka: the topic's ``value`` is the message text; the
connector jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.schemas import RAW_TABLES
from pulseboard.sources.tables import table_path


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    The file source treats its path as a folder to list; a glob lets it
    read a single file as well.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream a raw table from ``<data_dir>/<name>.parquet`` (a file or a
    folder of files) with its fixed schema."""
    reader = spark.readStream.format(fmt).schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_exact_glob(table_path(data_dir, name)))


def read_stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream every file landing in ``folder``, read with the schema of a raw table."""
    reader = spark.readStream.format(fmt).schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _topic(spark: SparkSession, servers: str, topic: str, max_offsets: int | None) -> DataFrame:
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def logs_from_topic_rows(raw: DataFrame) -> DataFrame:
    """Kafka records (topic, partition, offset, timestamp, value) as ``app_logs`` rows.

    ``msg_id`` is built from the partition and offset (unique per message,
    equal for a redelivered offset), ``received_ms`` is the broker timestamp
    and ``collector`` the topic.
    """
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic").alias("collector"),
        F.unix_millis(F.col("timestamp")).alias("received_ms"),
        F.col("value").cast("string").alias("body"),
    )


def entries_from_topic_rows(raw: DataFrame) -> DataFrame:
    """Kafka records whose value is one change entry as JSON, as ``change_entries``
    rows (field names as the table's columns)."""
    entry = F.from_json(F.col("value").cast("string"), RAW_TABLES["change_entries"])
    return raw.select(entry.alias("e")).select("e.*")


def read_log_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """App logs from a Kafka topic, shaped like the ``app_logs`` table."""
    return logs_from_topic_rows(_topic(spark, bootstrap_servers, topic, max_offsets_per_trigger))


def read_change_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Change entries from a Kafka topic, shaped like the ``change_entries`` table."""
    return entries_from_topic_rows(_topic(spark, bootstrap_servers, topic, max_offsets_per_trigger))
