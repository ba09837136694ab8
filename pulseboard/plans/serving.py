"""Dashboard reads over the serving tables the stream jobs keep.

The raw-log reports parse every log body; a live dashboard polled every few
seconds should instead read the daily active user table and the order
table, which are partitioned by day: a report date's query lists and reads
only that day's folders (and the day before for the hourly chart). The
results equal those of the raw-log reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.activity import previous_day
from pulseboard.plans.activity import hours_frame
from pulseboard.plans.dashboard import METRICS
from pulseboard.streaming.dau import read_dau_table
from pulseboard.streaming.orders import read_order_table

AMOUNT = "decimal(26,2)"


def dau_total(spark: SparkSession, dau_table: str, day: str) -> DataFrame:
    """Daily active users of a day: the day's rows of the table."""
    rows = read_dau_table(spark, dau_table).where(F.col("log_date") == day)
    return rows.agg(F.count(F.lit(1)).alias("dau")).select(F.lit(day).alias("log_date"), "dau")


def dau_by_hour(spark: SparkSession, dau_table: str, day: str) -> DataFrame:
    """Users of a day by the hour of their first launch (hours with users only)."""
    rows = read_dau_table(spark, dau_table).where(F.col("log_date") == day)
    return rows.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def order_amount_total(spark: SparkSession, order_table: str, day: str) -> DataFrame:
    """Orders and gross amount created on a day."""
    rows = read_order_table(spark, order_table).where(F.col("create_date") == day)
    return rows.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
    ).select(F.lit(day).alias("create_date"), "orders", "order_amount")


def order_amount_by_hour(spark: SparkSession, order_table: str, day: str) -> DataFrame:
    """Orders and gross amount of a day per creation hour (hours with orders only)."""
    rows = read_order_table(spark, order_table).where(F.col("create_date") == day)
    return rows.groupBy("create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"),
    )


def realtime_hour(
    spark: SparkSession, dau_table: str, order_table: str, day: str, metric: str = "dau"
) -> DataFrame:
    """24 rows of a metric by hour for a day and the calendar day before; gaps are 0."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    before = previous_day(day)
    if metric == "dau":
        rows = read_dau_table(spark, dau_table).where(F.col("log_date").isin(day, before))
        values = rows.groupBy(F.col("log_date").alias("d"), F.col("log_hour").alias("hour")).agg(
            F.count(F.lit(1)).cast("double").alias("v")
        )
    else:
        rows = read_order_table(spark, order_table).where(F.col("create_date").isin(day, before))
        values = rows.groupBy(F.col("create_date").alias("d"), F.col("create_hour").alias("hour")).agg(
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("v")
        )
    pivot = values.groupBy("hour").agg(
        F.sum(F.when(F.col("d") == day, F.col("v"))).alias("today"),
        F.sum(F.when(F.col("d") == before, F.col("v"))).alias("yesterday"),
    )
    return hours_frame(spark, "hour").join(pivot, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today"), F.lit(0.0)).alias("today"),
        F.coalesce(F.col("yesterday"), F.lit(0.0)).alias("yesterday"),
    )
