"""Order lines joined with their orders as both stream in, for search and reports.

A stream-to-stream join keeps the orders and lines that wait for each other in Spark's
state store, however far apart they arrive, so a batch costs what it brings. Matches
are stored in (create_date, batch_id) partitions, like the order table: readers take
the row of the latest order insert per line, and a line whose order changes its day
is removed from the old one. For much waiting data, choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions import id_text, whole_years
from pulseboard.operators.orders import is_valid_order, latest_by_key, order_inserts
from pulseboard.schemas import WIDE_LINE_SCHEMA
from pulseboard.sources import read_stream, read_table
from pulseboard.sources.sinks import read_partitioned
from pulseboard.streaming.common import (
    job_paths,
    run_until_done,
    start_batches,
    with_batch_col,
    write_batch,
)
from pulseboard.streaming.orders import ORDER_KEYS, latest_stored, with_moves

COLUMNS = WIDE_LINE_SCHEMA.fieldNames()

STORED_SCHEMA = with_batch_col(
    T.StructType(
        [
            *WIDE_LINE_SCHEMA.fields,
            T.StructField("executed_ms", T.LongType()),
            T.StructField("entry_id", T.LongType()),
            T.StructField("row_index", T.IntegerType()),
            T.StructField("removed", T.BooleanType()),
        ]
    )
)

LINE_FIELDS = ["order_id", "sku_id", "sku_num", "order_price"]
ORDER_FIELDS = ["create_date", "create_hour", "user_id", "province_id"]


def match_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Order lines with each valid insert of their order; both sides may be streams."""
    orders = order_inserts(entries).where(is_valid_order()).select(
        "id",
        *ORDER_KEYS,
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        "user_id",
        "province_id",
    )
    keyed = lines.select(id_text(F.col("order_id")).alias("id"), "detail_id", *LINE_FIELDS)
    return keyed.join(orders, "id").drop("id")


def with_names(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Add buyer, product and province; what isn't found is NULL."""
    users = read_table(spark, data_dir, "shop_users").select(
        id_text(F.col("user_id")).alias("user_id"),
        F.upper(F.trim(F.col("gender"), F.lit(" \t\n\x0b\f\r"))).alias("user_gender"),
        "birthday",
    )
    provinces = read_table(spark, data_dir, "provinces").select(
        id_text(F.col("province_id")).alias("province_id"), F.col("name").alias("province_name")
    )
    skus = read_table(spark, data_dir, "sku_info").select("sku_id", "sku_name", "category3_id")
    categories = read_table(spark, data_dir, "categories").select(
        "category3_id", "category1_name", "category2_name", "category3_name"
    )
    return (
        rows.join(users, "user_id", "left")
        .join(provinces, "province_id", "left")
        .join(skus.join(categories, "category3_id", "left"), "sku_id", "left")
        .withColumn("user_age", whole_years(F.col("birthday"), F.col("create_date").try_cast("date")))
        .withColumn("line_amount", (F.col("order_price") * F.col("sku_num")).cast("decimal(26,2)"))
        .select(*COLUMNS, *ORDER_KEYS)
    )


def store_matches(
    spark: SparkSession, data_dir: str, matches: DataFrame, table_path: str, epoch_id: int
) -> None:
    """Merge a batch of matched lines into the table."""
    # Kept, since the merge reads them several times and the state must be joined only once.
    latest = latest_by_key(matches, "detail_id", ORDER_KEYS, [*LINE_FIELDS, *ORDER_FIELDS]).persist()
    rows = with_names(spark, data_dir, latest)
    write_batch(
        with_moves(rows, table_path, epoch_id, STORED_SCHEMA, "detail_id"),
        table_path, "create_date", epoch_id,
    )
    latest.unpersist()


def read_wide_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored lines, one row per detail_id; a filter on create_date reads that day alone."""
    table = read_partitioned(spark, table_path, STORED_SCHEMA, "create_date")
    if table is None:
        return spark.createDataFrame([], WIDE_LINE_SCHEMA)
    return latest_stored(table, "detail_id").select(*COLUMNS)


def order_wide_stream(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream orders and their lines into a daily table of lines with buyer, product
    and province; return the table."""
    table_path, checkpoint_path = job_paths(spark, "wide_orders", table_path, checkpoint_path)
    matches = match_lines(
        read_stream(spark, data_dir, "order_lines", max_files_per_trigger),
        read_stream(spark, data_dir, "change_entries", max_files_per_trigger),
    )
    query = start_batches(
        matches,
        lambda batch, epoch: store_matches(batch.sparkSession, data_dir, batch, table_path, epoch),
        checkpoint_path,
        trigger,
    )
    run_until_done([query])
    return read_wide_lines(spark, table_path)
