"""Dashboard reports: tiles, hourly charts, day-over-day changes, funnels.

These combine the launch and the order side. A report date defaults to the
latest day of the log table, the feed's "today".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import has_user, id_text, non_empty
from pulseboard.operators.activity import active_days, on_days, previous_day
from pulseboard.operators.logs import distinct_messages, event_logs, startup_logs
from pulseboard.plans.activity import dau_total, hours_frame, new_devices
from pulseboard.plans.common import launches, logs, report_day_or_latest
from pulseboard.plans.orders import AMOUNT, order_amount_total, valid_orders
from pulseboard.sources import read_table

#: Dashboard tiles: (position, id, display name).
TOTAL_TILES = [
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
]

METRICS = ("dau", "order_amount")


def realtime_totals(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """The three dashboard tiles of a date: active users, new devices, gross order amount."""
    day = report_day_or_latest(spark, data_dir, report_date)
    values = {
        "dau": dau_total(spark, data_dir, day).select(F.col("dau").alias("value")),
        "new_mid": new_devices(spark, data_dir, day).select(F.col("new_devices").alias("value")),
        "order_amount": order_amount_total(spark, data_dir, day).select(
            F.col("order_amount").alias("value")
        ),
    }
    tiles = [
        values[key].select(
            F.lit(pos).cast("int").alias("position"),
            F.lit(key).alias("id"),
            F.lit(name).alias("name"),
            F.col("value").cast("double").alias("value"),
        )
        for pos, key, name in TOTAL_TILES
    ]
    out = tiles[0]
    for t in tiles[1:]:
        out = out.unionByName(t)
    return out


def _check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def hourly_values(spark: SparkSession, data_dir: str, metric: str, days: list[str]) -> DataFrame:
    """(day, hour, value) of a metric's hourly series on the given days (sparse).

    'dau': users by the UTC hour of their first launch that day.
    'order_amount': gross amount of valid orders by creation hour.
    """
    _check_metric(metric)
    if metric == "dau":
        rows = launches(spark, data_dir).where(on_days(min(days), max(days)))
        firsts = rows.groupBy("log_date", "uid").agg(F.min("received_ms").alias("first_ms"))
        hours = firsts.select(
            F.col("log_date").alias("day"),
            F.lpad(
                F.floor(F.pmod(F.col("first_ms"), F.lit(86_400_000)) / F.lit(3_600_000))
                .cast("int")
                .cast("string"),
                2,
                "0",
            ).alias("hour"),
        )
        out = hours.groupBy("day", "hour").agg(F.count(F.lit(1)).cast("long").alias("value"))
    else:
        rows = valid_orders(spark, data_dir)
        out = (
            rows.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("value"))
        )
    return out.where(F.col("day").isin(days))


def realtime_hour(
    spark: SparkSession, data_dir: str, report_date: str | None = None, metric: str = "dau"
) -> DataFrame:
    """24 rows of a metric by hour for a date and the calendar day before; gaps are 0."""
    _check_metric(metric)
    day = report_day_or_latest(spark, data_dir, report_date)
    before = previous_day(day)
    values = hourly_values(spark, data_dir, metric, [day, before])
    pivot = values.groupBy("hour").agg(
        F.sum(F.when(F.col("day") == day, F.col("value"))).alias("today"),
        F.sum(F.when(F.col("day") == before, F.col("value"))).alias("yesterday"),
    )
    return hours_frame(spark, "hour").join(pivot, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today").cast("double"), F.lit(0.0)).alias("today"),
        F.coalesce(F.col("yesterday").cast("double"), F.lit(0.0)).alias("yesterday"),
    )


def hourly_series_map(
    spark: SparkSession, data_dir: str, report_date: str | None = None, metric: str = "dau"
) -> DataFrame:
    """The sparse hourly series of a date and the day before, as JSON objects keyed by hour."""
    _check_metric(metric)
    day = report_day_or_latest(spark, data_dir, report_date)
    before = previous_day(day)
    values = hourly_values(spark, data_dir, metric, [day, before])
    # At most 24 entries per day are collected into each map.
    series = values.groupBy("day").agg(
        F.to_json(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "value"))))
        ).alias("series")
    )
    which = spark.createDataFrame([("today", day), ("yesterday", before)], "which string, day string")
    return which.join(series, "day", "left").select(
        "which", "day", F.coalesce(F.col("series"), F.lit("{}")).alias("series")
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(metric, day, value) of the daily dashboard metrics on days with data.

    The three launch metrics come from one pass: distinct startup messages
    reduced to (day, uid) with their message count; a user's first day is
    the earliest day of their rows (a window over one user's days).
    """
    messages = distinct_messages(
        startup_logs(logs(spark, data_dir)).select("msg_id", "log_date", "uid")
    )
    per_user_day = messages.groupBy("log_date", "uid").agg(F.count(F.lit(1)).alias("n"))
    user = has_user(F.col("uid"))
    first_day = F.min("log_date").over(Window.partitionBy("uid"))
    flagged = per_user_day.select(
        "log_date", "n", user.alias("active"), (user & (first_day == F.col("log_date"))).alias("new")
    )
    per_day = flagged.groupBy(F.col("log_date").alias("day")).agg(
        F.count(F.when(F.col("active"), 1)).cast("double").alias("dau"),
        F.sum("n").cast("double").alias("launches"),
        F.count(F.when(F.col("new"), 1)).cast("double").alias("new_users"),
    )
    launch_metrics = per_day.select(
        "day",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("dau", "launches", "new_users")
                ]
            )
        ).alias("m"),
    ).select(F.col("m.metric").alias("metric"), "day", F.col("m.value").alias("value"))
    # A metric has no row on a day without data for it.
    launch_metrics = launch_metrics.where(
        (F.col("metric") == "launches") | (F.col("value") > 0)
    )
    amount = (
        valid_orders(spark, data_dir)
        .groupBy(F.col("create_date").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("value"))
        .select(F.lit("order_amount").alias("metric"), "day", "value")
    )
    return launch_metrics.unionByName(amount)


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily metric against the previous calendar day, in percent.

    Days without data between a metric's first and last day count as 0:
    each day with data also emits the empty days up to the metric's next
    day with data. Both windows hold one row per metric and calendar day.
    """
    metrics = daily_metrics(spark, data_dir)
    by_day = Window.partitionBy("metric").orderBy("d")
    dated = (
        metrics.withColumn("d", F.col("day").try_cast("date"))
        .where(F.col("d").isNotNull())
        .withColumn("next_d", F.lead("d").over(by_day))
    )
    last_empty = F.coalesce(F.date_sub(F.col("next_d"), 1), F.col("d"))
    filled = dated.select(
        "metric", "d", "value", F.explode(F.sequence(F.col("d"), last_empty)).alias("cal")
    ).select(
        "metric",
        F.col("cal").alias("d"),
        F.when(F.col("cal") == F.col("d"), F.col("value")).otherwise(F.lit(0.0)).alias("value"),
    )
    prev = F.lag("value").over(by_day)
    return filled.select(
        "metric",
        F.col("d").cast("string").alias("day"),
        "value",
        prev.alias("previous"),
    ).withColumn(
        "pct_change",
        F.when(
            F.col("previous").isNotNull() & (F.col("previous") != 0),
            F.lit(100.0) * (F.col("value") - F.col("previous")) / F.col("previous"),
        ),
    )


def _buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, uid) of users with a valid order created that day."""
    return (
        valid_orders(spark, data_dir, "user_id")
        .where(non_empty(F.col("user_id")))
        .select(F.col("create_date").alias("day"), F.col("user_id").alias("uid"))
        .distinct()
    )


def buyer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, active users, buyers, active users who bought, and the conversion rate.

    Active users and buyers are stacked as flagged (day, user) rows and
    reduced per (day, user), so each input is read once.
    """
    active = active_days(launches(spark, data_dir)).select(
        F.col("log_date").alias("day"), "uid", F.lit(True).alias("a"), F.lit(False).alias("b")
    )
    buyers = _buyers(spark, data_dir).select("day", "uid", F.lit(False).alias("a"), F.lit(True).alias("b"))
    per_user = active.unionByName(buyers).groupBy("day", "uid").agg(
        F.max("a").alias("a"), F.max("b").alias("b")
    )
    per_day = per_user.groupBy("day").agg(
        F.count(F.when(F.col("a"), 1)).alias("dau"),
        F.count(F.when(F.col("b"), 1)).alias("buyers"),
        F.count(F.when(F.col("a") & F.col("b"), 1)).alias("active_buyers"),
    )
    return per_day.where(F.col("dau") > 0).withColumn(
        "conversion", F.col("active_buyers") / F.col("dau")
    )


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: item clickers, cart adders, buyers, and users who did all three."""
    events = event_logs(logs(spark, data_dir), require_user=True)
    steps = events.where(F.col("event_id").isin("clickItem", "addCart")).select(
        F.col("log_date").alias("day"),
        "uid",
        (F.col("event_id") == "clickItem").alias("clicked"),
        (F.col("event_id") == "addCart").alias("carted"),
        F.lit(False).alias("bought"),
    )
    bought = _buyers(spark, data_dir).select(
        "day", "uid", F.lit(False).alias("clicked"), F.lit(False).alias("carted"), F.lit(True).alias("bought")
    )
    per_user = steps.unionByName(bought).groupBy("day", "uid").agg(
        F.max("clicked").alias("c"), F.max("carted").alias("a"), F.max("bought").alias("b")
    )
    return per_user.groupBy("day").agg(
        F.count(F.when(F.col("c"), 1)).alias("clickers"),
        F.count(F.when(F.col("a"), 1)).alias("carters"),
        F.count(F.when(F.col("b"), 1)).alias("buyers"),
        F.count(F.when(F.col("c") & F.col("a") & F.col("b"), 1)).alias("complete"),
    )


def sku_click_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and day: item clicks in the app next to orders and units ordered."""
    clicks = (
        event_logs(logs(spark, data_dir, with_ints=True))
        .where((F.col("event_id") == "clickItem") & F.col("item_id").isNotNull())
        .groupBy(F.col("log_date").alias("day"), F.col("item_id").alias("sku_id"))
        .agg(F.countDistinct("msg_id").alias("clicks"))
    )
    lines = read_table(spark, data_dir, "order_lines").dropDuplicates(["detail_id"]).select(
        id_text(F.col("order_id")).alias("id"), "sku_id", "sku_num"
    )
    orders = valid_orders(spark, data_dir).select("id", "create_date")
    ordered = (
        lines.join(orders, "id")
        .groupBy(F.col("create_date").alias("day"), "sku_id")
        .agg(
            F.countDistinct("id").alias("orders"),
            F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("units"),
        )
    )
    return clicks.join(ordered, ["day", "sku_id"], "full_outer").select(
        "day",
        "sku_id",
        F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
    )


#: Past days the hourly amount forecast averages over.
FORECAST_HISTORY_DAYS = 7


def hourly_amount_forecast(
    spark: SparkSession, data_dir: str, report_date: str | None = None
) -> DataFrame:
    """Expected order amount for every hour of a day, from the same hours of past days.

    The baseline of an hour is its mean amount over the previous seven
    calendar days (a day without orders in that hour counts as 0). It is
    scaled by how today's amount so far compares with the baseline of the
    hours already seen. Columns: hour, actual (NULL after the latest hour
    with orders), baseline, expected, is_forecast (the hour lies after it).
    """
    rows = valid_orders(spark, data_dir)
    if report_date is None:
        report_date = rows.agg(F.max("create_date")).first()[0]
        if report_date is None:
            raise ValueError("no report date given and there are no orders")
    day = report_date
    history = [day]
    for _ in range(FORECAST_HISTORY_DAYS):
        history.append(previous_day(history[-1]))
    past = history[1:]
    per = (
        rows.where(F.col("create_date").isin(history))
        .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    )
    by_hour = per.groupBy("hour").agg(
        F.sum(F.when(F.col("day") == day, F.col("amount"))).alias("actual"),
        (F.coalesce(F.sum(F.when(F.col("day").isin(past), F.col("amount"))), F.lit(0.0)) / len(past)).alias(
            "baseline"
        ),
    )
    grid = hours_frame(spark, "hour").join(by_hour, "hour", "left").select(
        "hour", "actual", F.coalesce(F.col("baseline"), F.lit(0.0)).alias("baseline")
    )
    # 24 rows: whole-day windows are cheap here.
    whole = Window.partitionBy()
    out = grid.withColumn(
        "last_seen", F.max(F.when(F.col("actual").isNotNull(), F.col("hour"))).over(whole)
    )
    seen = F.coalesce(F.col("hour") <= F.col("last_seen"), F.lit(False))
    actual = F.when(seen, F.coalesce(F.col("actual"), F.lit(0.0)))
    so_far = F.sum(actual).over(whole)
    base_so_far = F.sum(F.when(seen, F.col("baseline"))).over(whole)
    scale = F.when(base_so_far > 0, so_far / base_so_far).otherwise(F.lit(1.0))
    return out.select(
        "hour",
        actual.alias("actual"),
        "baseline",
        F.when(seen, actual).otherwise(F.col("baseline") * scale).alias("expected"),
        (~seen).alias("is_forecast"),
    )
