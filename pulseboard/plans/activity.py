"""Daily active users, new users and devices, retention and activity summaries.

A launch is a distinct startup message whose body is a JSON object with
``logType`` exactly "startup"; a user is a non-empty ``uid`` compared as
exact text; days and hours are UTC buckets of the receive time. Reports
that take a report date default to the latest day of the log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import has_user, label, whole_years
from pulseboard.operators.activity import (
    until_day,
    user_sketch,
    active_days,
    first_launch_per_day,
    first_seen,
    on_day,
)
from pulseboard.operators.graph import connected_components
from pulseboard.operators.logs import EVENT, STARTUP, startup_logs
from pulseboard.plans.common import launches, logs, report_day_or_latest
from pulseboard.sources import read_table


def _one_row(day: str, value, name: str) -> DataFrame:
    return value.select(F.lit(day).alias("log_date"), F.col(name).cast("long").alias(name))


def dau_total(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Daily active users of a report date: distinct users launching that day."""
    day = report_day_or_latest(spark, data_dir, report_date)
    dau = launches(spark, data_dir).where(on_day(day)).agg(F.countDistinct("uid").alias("dau"))
    return _one_row(day, dau, "dau")


def first_launch_hours(launch_rows: DataFrame) -> DataFrame:
    """(uid, log_hour) of each user's first launch within the given launches."""
    return (
        launch_rows.groupBy("uid")
        .agg(F.min(F.struct("received_ms", "log_hour")).alias("f"))
        .select("uid", F.col("f.log_hour").alias("log_hour"))
    )


def dau_by_hour(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Daily active users of a date by the UTC hour of their first launch that day."""
    day = report_day_or_latest(spark, data_dir, report_date)
    firsts = first_launch_hours(launches(spark, data_dir).where(on_day(day)))
    return firsts.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hourly_active_users(
    spark: SparkSession, data_dir: str, report_date: str | None = None
) -> DataFrame:
    """Distinct users launching in each hour of a date (a user counts in every hour)."""
    day = report_day_or_latest(spark, data_dir, report_date)
    rows = launches(spark, data_dir).where(on_day(day))
    return rows.groupBy("log_hour").agg(F.countDistinct("uid").alias("users"))


def hours_frame(spark: SparkSession, name: str = "log_hour") -> DataFrame:
    """The 24 hour labels '00' ... '23' as a one-column frame."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias(name))


def dau_cumulative(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Running total of daily active users by hour of first launch, all 24 hours."""
    by_hour = dau_by_hour(spark, data_dir, report_date)
    filled = hours_frame(spark).join(by_hour, "log_hour", "left").select(
        "log_hour", F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau")
    )
    # 24 rows: a single ordered window is the right tool here.
    running = Window.orderBy("log_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_dau", F.sum("dau").over(running).cast("long"))


def launch_count(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """App launches on a date before per-user deduplication (copies count once)."""
    day = report_day_or_latest(spark, data_dir, report_date)
    rows = startup_logs(logs(spark, data_dir)).where(on_day(day))
    return _one_row(day, rows.agg(F.countDistinct("msg_id").alias("launches")), "launches")


def new_users(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Users whose first launch ever falls on the report date."""
    day = report_day_or_latest(spark, data_dir, report_date)
    firsts = first_seen(launches(spark, data_dir).where(until_day(day)), "uid")
    count = firsts.where(F.col("first_day") == day).agg(F.count(F.lit(1)).alias("new_users"))
    return _one_row(day, count, "new_users")


def new_devices(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Devices whose first launch ever (with or without a user) falls on the date."""
    day = report_day_or_latest(spark, data_dir, report_date)
    rows = startup_logs(logs(spark, data_dir)).where(F.col("mid").isNotNull() & until_day(day))
    firsts = first_seen(rows, "mid")
    count = firsts.where(F.col("first_day") == day).agg(F.count(F.lit(1)).alias("new_devices"))
    return _one_row(day, count, "new_devices")


#: Launch fields a day's active users are broken down by.
BREAKDOWN_DIMENSIONS = ["channel", "os", "version", "area"]


def dau_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users per day by channel, os, version and area of the first launch."""
    firsts = first_launch_per_day(launches(spark, data_dir))
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), label(F.col(d)).alias("value"))
            for d in BREAKDOWN_DIMENSIONS
        ]
    )
    stacked = firsts.select("log_date", F.inline(pairs))
    return stacked.groupBy("log_date", "dimension", "value").agg(
        F.count(F.lit(1)).alias("users")
    )


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's active users split into first-time and returning users.

    One pass: a user's first day is the earliest of their active days, a
    window over one user's days (bounded by the date span).
    """
    active = active_days(launches(spark, data_dir))
    first_day = F.min("log_date").over(Window.partitionBy("uid"))
    flagged = active.select("log_date", (first_day == F.col("log_date")).alias("new"))
    return (
        flagged.groupBy(F.col("log_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.count(F.when(F.col("new"), 1)).alias("new_users"),
        )
        .withColumn("returning_users", F.col("dau") - F.col("new_users"))
    )


def _shift_day(col: str, days: int):
    return F.date_add(F.col(col).cast("date"), days).cast("string")


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active users who launch again the next calendar day.

    One pass over the logs: the distinct (day, uid) pairs of all startup
    messages give, per user, the next day they launch (a window over that
    user's days, one row per day, so bounded even for a shared account), and
    per day the active users, those back the next day, and whether the next
    calendar day has launches at all (a window over the per-day rows).
    """
    pairs = startup_logs(logs(spark, data_dir)).select("log_date", "uid").distinct()
    next_seen = F.lead("log_date").over(Window.partitionBy("uid").orderBy("log_date"))
    user = has_user(F.col("uid"))
    flagged = pairs.select(
        "log_date",
        user.alias("active"),
        (user & F.coalesce(next_seen == _shift_day("log_date", 1), F.lit(False))).alias("back"),
    )
    per_day = flagged.groupBy("log_date").agg(
        F.count(F.when(F.col("active"), 1)).alias("dau"),
        F.count(F.when(F.col("back"), 1)).alias("retained"),
    )
    # One row per day with launches: bounded by the date span.
    next_day = F.lead("log_date").over(Window.orderBy("log_date"))
    return (
        per_day.withColumn("next_has_launches", next_day == _shift_day("log_date", 1))
        .where(F.col("next_has_launches") & (F.col("dau") > 0))
        .select(
            F.col("log_date").alias("day"),
            "dau",
            "retained",
            (F.col("retained") / F.col("dau")).alias("rate"),
        )
    )


#: Days after the first launch that cohort retention looks at.
RETENTION_OFFSETS = 7


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of users first seen on a day, how many launch again 1 to 7 days later.

    One pass: a user's cohort day is the earliest of their active days (a
    window over one user's days); users are counted per (cohort, offset);
    each cohort's counts by offset are gathered into a map (at most one
    entry per day of the span), which gives the cohort size (offset 0), the
    retained users of offsets 1 to 7, and the latest day with launches.
    """
    active = active_days(launches(spark, data_dir))
    cohort_day = F.min("log_date").over(Window.partitionBy("uid"))
    offsets = active.select(cohort_day.alias("cohort_day"), "log_date").select(
        "cohort_day",
        F.datediff(F.col("log_date").cast("date"), F.col("cohort_day").cast("date")).alias("k"),
    )
    counts = offsets.groupBy("cohort_day", "k").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_day").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("by_offset"),
        F.max(F.date_add(F.col("cohort_day").cast("date"), F.col("k"))).alias("last_seen"),
    )
    # One row per cohort day: bounded by the date span.
    last_day = F.max("last_seen").over(Window.partitionBy())
    grid = cohorts.select(
        "cohort_day",
        "by_offset",
        last_day.alias("last_day"),
        F.explode(F.sequence(F.lit(1), F.lit(RETENTION_OFFSETS))).alias("day_offset"),
    ).where(F.date_add(F.col("cohort_day").cast("date"), F.col("day_offset")) <= F.col("last_day"))
    size = F.col("by_offset")[F.lit(0)]
    retained = F.coalesce(F.col("by_offset")[F.col("day_offset")], F.lit(0))
    return grid.select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        size.cast("long").alias("cohort_size"),
        retained.cast("long").alias("retained"),
        (retained / size).alias("rate"),
    )


#: Days in the trailing window of weekly active users.
WEEK_DAYS = 7


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active in the seven days ending on each day with launches.

    Each (day, user) pair counts toward the week ending on it and on the
    next six days; the same spread gives the day's own users (offset 0), so
    the logs are read once.
    """
    active = active_days(launches(spark, data_dir))
    day = F.col("log_date").cast("date")
    spread = active.select(
        "uid", F.posexplode(F.sequence(day, F.date_add(day, WEEK_DAYS - 1))).alias("k", "week_end")
    )
    per_end = spread.groupBy(F.col("week_end").cast("string").alias("day")).agg(
        F.countDistinct(F.when(F.col("k") == 0, F.col("uid"))).alias("dau"),
        F.countDistinct("uid").alias("wau"),
    )
    return per_end.where(F.col("dau") > 0).select("day", "dau", "wau")


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active users per day from a HyperLogLog sketch.

    The estimate's standard error is below half a percent, so that 3% are out of reach.
    Small counts are nearly exact. Repeated rows leave a sketch unchanged.
    """
    rows = launches(spark, data_dir)
    users = F.hll_sketch_estimate(user_sketch())
    return rows.groupBy(F.col("log_date").alias("day")).agg(users.alias("approx_dau"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last active day, active days, launches, devices, first launch time."""
    rows = launches(spark, data_dir)
    return rows.groupBy("uid").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.countDistinct("log_date").alias("active_days"),
        F.countDistinct("msg_id").alias("launches"),
        F.countDistinct("mid").alias("devices"),
        F.min("received_ms").alias("first_ts"),
    )


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last day seen, launches, events and distinct users."""
    rows = logs(spark, data_dir).where(
        F.col("log_type").isin(STARTUP, EVENT) & F.col("mid").isNotNull()
    )
    return rows.groupBy("mid").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.countDistinct(F.when(F.col("log_type") == STARTUP, F.col("msg_id"))).alias("launches"),
        F.countDistinct(F.when(F.col("log_type") == EVENT, F.col("msg_id"))).alias("events"),
        F.countDistinct(F.when(has_user(F.col("uid")), F.col("uid"))).alias("users"),
    )


def channel_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per day by the channel of their very first launch."""
    firsts = (
        launches(spark, data_dir)
        .groupBy("uid")
        .agg(F.min(F.struct("received_ms", "msg_id", "log_date", "channel")).alias("f"))
    )
    return firsts.groupBy(
        F.col("f.log_date").alias("first_day"), label(F.col("f.channel")).alias("channel")
    ).agg(F.count(F.lit(1)).alias("new_users"))


#: Age bands of the user profile breakdowns: under 20, 20 to 30 inclusive, over 30.
def age_band(age):
    return (
        F.when(age < 20, F.lit("under_20"))
        .when(age <= 30, F.lit("20_30"))
        .when(age > 30, F.lit("over_30"))
    )


def dau_by_gender_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users by profile gender and age band on that day."""
    active = active_days(launches(spark, data_dir))
    users = read_table(spark, data_dir, "shop_users").select(
        F.col("user_id").cast("string").alias("uid"), "gender", "birthday"
    )
    joined = active.join(users, "uid", "left")
    age = whole_years(F.col("birthday"), F.col("log_date").cast("date"))
    return joined.groupBy(
        F.col("log_date").alias("day"),
        F.upper(F.trim(F.col("gender"))).alias("gender"),
        age_band(age).alias("age_band"),
    ).agg(F.count(F.lit(1)).alias("users"))


def device_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and users linked by appearing in the same log, as connected groups.

    Nodes are 'mid:<mid>' and 'uid:<uid>'; a group is named after its
    smallest node label and reports its number of nodes.
    """
    rows = logs(spark, data_dir).where(
        F.col("log_type").isin(STARTUP, EVENT) & F.col("mid").isNotNull() & has_user(F.col("uid"))
    )
    edges = rows.select(
        F.concat(F.lit("mid:"), F.col("mid")).alias("src"),
        F.concat(F.lit("uid:"), F.col("uid")).alias("dst"),
    ).distinct()
    comps = connected_components(edges)
    return comps.select(
        F.substring_index(F.col("node"), ":", 1).alias("node_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("node_id"),
        "component",
        F.col("size").cast("long").alias("size"),
    )
