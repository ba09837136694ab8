"""App sessions: runs of a device's events without a long pause.

A default device id can send a large share of all events, so no step gathers a
device's events. They are split by hour first; each hour learns from a small table
of hours when the device's last event before it came and how many sessions it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import utc_day
from pulseboard.operators.logs import distinct_messages, event_logs
from pulseboard.plans.common import logs

#: A session ends after this long without an event of the device.
PAUSE_MS = 1_800_000

HOUR_MS = 3_600_000


def with_sessions(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Number the sessions of each ``mid``; events have ``mid`` and ``received_ms``."""
    hourly = events.withColumn("slot", F.floor(F.col("received_ms") / HOUR_MS))
    device = Window.partitionBy("mid").orderBy("slot")
    last = hourly.groupBy("mid", "slot").agg(F.max("received_ms").alias("last"))
    before = last.select("mid", "slot", F.lag("last").over(device).alias("before"))
    within = Window.partitionBy("mid", "slot").orderBy("received_ms")
    previous = F.coalesce(F.lag("received_ms").over(within), F.col("before"))
    opens = F.coalesce(F.col("received_ms") - previous >= pause_ms, F.lit(True)).cast("int")
    marked = hourly.join(before, ["mid", "slot"]).withColumn("opens", opens)
    opened = marked.groupBy("mid", "slot").agg(F.sum("opens").alias("own"))
    earlier = opened.select(
        "mid", "slot", (F.sum("own").over(device) - F.col("own")).alias("earlier")
    )
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.col("earlier") + F.sum("opens").over(running)
    return marked.join(earlier, ["mid", "slot"]).select("mid", "received_ms", number.alias("session"))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions per day: how many, how many events each, and how long they last."""
    events = distinct_messages(
        event_logs(logs(spark, data_dir)).where(F.col("mid").isNotNull()).select("msg_id", "mid", "received_ms")
    )
    sessions = (
        with_sessions(events)
        .groupBy("mid", "session")
        .agg(
            F.min("received_ms").alias("first"),
            F.max("received_ms").alias("last"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            utc_day(F.col("first")).alias("day"),
            "mid",
            "events",
            F.when(F.col("events") > 1, F.col("last") - F.col("first")).alias("length_ms"),
        )
    )
    shares = [
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY length_ms)").cast("long").alias(f"p{p}_ms")
        for p in (50, 90, 99)
    ]
    return sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("mid").alias("devices"),
        F.sum("events").alias("events"),
        (F.sum("events") / F.count(F.lit(1))).alias("events_per_session"),
        F.count("length_ms").alias("timed_sessions"),
        *shares,
    )
