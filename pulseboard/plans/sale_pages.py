"""Pages of a day's sale detail from rows kept in order.

Sorting a day for every page costs the same for the first page and the last, and more
the more rows the day has. ``index_pages`` sorts a stored day once into spans of
neighbouring keys and notes where each span starts, so that ``indexed_page`` reads the
one or two spans that hold the page, however far down it is.

An index folder holds one folder of spans per build and, in ``spans``, the list of them.
A build counts once its list is written, in one file; earlier builds stay, so readers of
an older one go on undisturbed. Pages of a keyword search are not indexed: see
``pulseboard.plans.sales.sale_detail_page``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.plans.sales import PAGE_COLUMNS, PAGE_SIZES, sale_detail_build
from pulseboard.schemas import SALE_DETAIL_SCHEMA
from pulseboard.session import work_path
from pulseboard.sources.sinks import read_partitioned

ROWS_PER_SPAN = 1_000_000

PAGE_SCHEMA = T.StructType([SALE_DETAIL_SCHEMA[c] for c in PAGE_COLUMNS])
SPAN_SCHEMA = "built_ms long, build string, span int, first_row long, n_rows long, total long, dt string"


def index_pages(
    spark: SparkSession, table_path: str, index_path: str, day: str, rows_per_span: int = ROWS_PER_SPAN
) -> None:
    """Sort a day of the table that ``sale_detail_build`` wrote into spans of about
    ``rows_per_span`` rows, by (user_id, sku_id). Run it again after the day was rebuilt.

    A day without rows gets an index without rows.
    """
    stored = read_partitioned(spark, table_path, SALE_DETAIL_SCHEMA, "dt")
    if stored is None:
        raise ValueError(f"no sale detail table at {table_path}")
    rows = stored.where(F.col("dt") == day).select(*PAGE_COLUMNS)
    build = f"build-{uuid.uuid4().hex}"
    (
        rows.repartitionByRange(rows.count() // rows_per_span + 1, "user_id", "sku_id")
        .withColumn("span", F.spark_partition_id())
        .write.partitionBy("span")
        .parquet(f"{index_path}/{build}")
    )
    spans = (
        spark.read.schema(T.StructType([*PAGE_SCHEMA, T.StructField("span", T.IntegerType())]))
        .parquet(f"{index_path}/{build}")
        .groupBy("span")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # a span before the first, without rows, stands for the day itself
    day_itself = spark.range(1).select(F.lit(-1).alias("span"), F.lit(0).cast("long").alias("n_rows"))
    so_far = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    (
        spans.unionByName(day_itself)
        .select(
            F.lit(time.time_ns() // 1_000_000).alias("built_ms"),
            F.lit(build).alias("build"),
            "span",
            (F.sum("n_rows").over(so_far) - F.col("n_rows")).alias("first_row"),
            "n_rows",
            F.sum("n_rows").over(Window.partitionBy()).alias("total"),
            F.lit(day).alias("dt"),
        )
        .coalesce(1)
        .write.mode("append")
        .partitionBy("dt")
        .parquet(f"{index_path}/spans")
    )


def _current_spans(spark: SparkSession, index_path: str, day: str) -> tuple[DataFrame, int]:
    """The spans of the day's latest build, and its number of rows."""
    schema = T.StructType.fromDDL(SPAN_SCHEMA)
    spans = read_partitioned(spark, f"{index_path}/spans", schema, "dt", [day])
    latest = None if spans is None else spans.agg(F.max(F.struct("built_ms", "build", "total"))).first()[0]
    if latest is None:
        raise ValueError(f"{day} has no page index at {index_path}")
    return spans.where(F.col("build") == latest.build), latest.total


def indexed_page(
    spark: SparkSession, index_path: str, day: str, offset: int = 0, page_size: int = 10
) -> DataFrame:
    """Rows number offset+1 ... offset+page_size of a day by (user_id, sku_id), with the
    day's row count: what ``sale_detail_page`` returns without a keyword."""
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    spans, total = _current_spans(spark, index_path, day)
    on_page = (F.col("first_row") < offset + page_size) & (F.col("first_row") + F.col("n_rows") > offset)
    held = spans.where(on_page).orderBy("span").collect()  # at most one span per row of the page
    if held:
        folders = [f"{index_path}/{s.build}/span={s.span}" for s in held]
        rows = spark.read.schema(PAGE_SCHEMA).parquet(*folders)
        rows = rows.orderBy("user_id", "sku_id").offset(offset - held[0].first_row).limit(page_size)
    else:
        rows = spark.createDataFrame([], PAGE_SCHEMA)
    return rows.withColumn("total", F.lit(total).cast("long"))


def last_sale_page(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """The last page of the latest day's sale detail, through a new table and page index."""
    table, index = work_path(spark, "sale_detail"), work_path(spark, "sale_pages")
    day = sale_detail_build(spark, data_dir, table_path=table).agg(F.max("dt")).first()[0]
    if day is None:
        return spark.createDataFrame([], PAGE_SCHEMA).withColumn("total", F.lit(0).cast("long"))
    index_pages(spark, table, index, day)
    _, total = _current_spans(spark, index, day)
    return indexed_page(spark, index, day, (total - 1) // page_size * page_size, page_size)
