"""User and device activity operators over parsed launch logs.

All "first launch" choices are aggregates (``min`` of a struct) rather than
window ranks: Spark combines them map-side, so a hot key such as a shared
account or a default device id is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import utc_day
from pulseboard.functions.time import MS_PER_DAY


def day_bounds_ms(day: str) -> tuple[int, int]:
    """[start, end) epoch-ms of a UTC 'yyyy-MM-dd' day."""
    import datetime as dt

    start = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    ms = int(start.timestamp() * 1000)
    return ms, ms + MS_PER_DAY


def on_day(day: str, ms_col: str = "received_ms") -> Column:
    """Predicate: the instant falls on the UTC day. A plain range on the
    raw column, so Parquet row groups outside the day are skipped."""
    lo, hi = day_bounds_ms(day)
    return (F.col(ms_col) >= F.lit(lo)) & (F.col(ms_col) < F.lit(hi))


def on_days(first: str, last: str, ms_col: str = "received_ms") -> Column:
    """Predicate: the instant falls on a UTC day in [first, last]."""
    lo, _ = day_bounds_ms(first)
    _, hi = day_bounds_ms(last)
    return (F.col(ms_col) >= F.lit(lo)) & (F.col(ms_col) < F.lit(hi))


def until_day(day: str, ms_col: str = "received_ms") -> Column:
    """Predicate: the instant falls on the UTC day or before it."""
    return F.col(ms_col) < F.lit(day_bounds_ms(day)[1])


#: Registers of a user sketch, as a power of two: 64 KB at most, and a standard error below 0.5%.
SKETCH_SIZE = 16


def user_sketch(key: str = "uid") -> Column:
    """A mergeable sketch of the distinct users."""
    return F.hll_sketch_agg(key, SKETCH_SIZE)


def previous_day(day: str) -> str:
    """The calendar day before a 'yyyy-MM-dd' day."""
    import datetime as dt

    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


#: Launch fields carried into the daily active user table, in order.
LAUNCH_FIELDS = ["mid", "app_id", "area", "os", "channel", "version"]


def first_launch_per_day(launches: DataFrame, key: str = "uid") -> DataFrame:
    """Each key's earliest launch of each UTC day (the daily active user rows).

    Order: smallest receive time, then smaller mid with NULL last, then
    smaller msg_id. Columns: log_date, <key>, mid, app_id, area, os,
    channel, version, log_type, ts, log_hour, msg_id.
    """
    others = [f for f in LAUNCH_FIELDS if f != key]
    best = F.min(
        F.struct(
            F.col("received_ms").alias("ts"),
            F.col("mid").isNull().alias("mid_missing"),
            F.col("mid").alias("mid_order"),
            F.col("msg_id"),
            *[F.col(f) for f in others],
            F.col("log_hour"),
        )
    ).alias("b")
    firsts = launches.groupBy("log_date", key).agg(best)
    return firsts.select(
        "log_date",
        key,
        *[F.col(f"b.{f}").alias(f) for f in others],
        F.lit("startup").alias("log_type"),
        F.col("b.ts").alias("ts"),
        F.col("b.log_hour").alias("log_hour"),
        F.col("b.msg_id").alias("msg_id"),
    )


def first_seen(rows: DataFrame, key: str, ms_col: str = "received_ms") -> DataFrame:
    """Each key's first instant over the whole input and its UTC day.

    Columns: <key>, first_ms, first_day.
    """
    return (
        rows.groupBy(key)
        .agg(F.min(ms_col).alias("first_ms"))
        .withColumn("first_day", utc_day(F.col("first_ms")))
    )


def active_days(launches: DataFrame, key: str = "uid") -> DataFrame:
    """Distinct (log_date, key) pairs: who was active on which day."""
    return launches.select("log_date", key).distinct()
