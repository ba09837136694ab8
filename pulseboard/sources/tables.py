"""Batch readers for the raw tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Each read declares its schema, so Spark skips schema
inference and prunes columns and pushes filters straight into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))
