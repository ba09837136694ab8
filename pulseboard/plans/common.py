"""Inputs shared by the reports: parsed logs, launches, valid orders.

Every report reads the raw tables from a data folder and derives what it
needs lazily, so Catalyst prunes the columns and pushes the filters of the
final query into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions import utc_day
from pulseboard.operators.logs import parse_logs, startup_logs
from pulseboard.sources import read_table


def logs(spark: SparkSession, data_dir: str, with_ints: bool = False) -> DataFrame:
    return parse_logs(read_table(spark, data_dir, "app_logs"), with_ints=with_ints)


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup logs that name a user (copies not removed)."""
    return startup_logs(logs(spark, data_dir), require_user=True)


def latest_log_day(spark: SparkSession, data_dir: str) -> str | None:
    """The latest UTC day on which a log was received: the feed's "today"."""
    row = read_table(spark, data_dir, "app_logs").agg(
        utc_day(F.max("received_ms")).alias("d")
    ).first()
    return row["d"] if row else None


def report_day_or_latest(spark: SparkSession, data_dir: str, report_date: str | None) -> str:
    day = report_date or latest_log_day(spark, data_dir)
    if day is None:
        raise ValueError("no report date given and the log table is empty")
    return day
