"""App log decoding, log quality and in-app behaviour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import has_user, label
from pulseboard.operators.logs import (
    EVENT,
    STARTUP,
    decode_events,
    decode_startups,
    distinct_messages,
    event_logs,
)
from pulseboard.plans.common import logs
from pulseboard.sources import read_table


def startup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launch rows with UTC day and hour buckets of the receive time."""
    return decode_startups(read_table(spark, data_dir, "app_logs"))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows with UTC day and hour buckets of the receive time."""
    return decode_events(read_table(spark, data_dir, "app_logs"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received rows, messages and their defects per receive day."""
    rows = logs(spark, data_dir)
    kind = (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(F.col("log_type") == STARTUP, F.lit("startup"))
        .when(F.col("log_type") == EVENT, F.lit("event"))
        .otherwise(F.lit("unrouted"))
    )
    no_uid = F.col("log_type").isin(STARTUP, EVENT) & ~has_user(F.col("uid"))
    # Copies share msg_id and content, so they share the day and the kind.
    per_message = rows.groupBy("log_date", "msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(kind).alias("kind"),
        F.first(no_uid).alias("no_uid"),
    )
    k = F.col("kind")
    return per_message.groupBy("log_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.count(F.when(k == "unparsable", 1)).alias("unparsable"),
        F.count(F.when(k == "startup", 1)).alias("startups"),
        F.count(F.when(k == "event", 1)).alias("events"),
        F.count(F.when(k == "unrouted", 1)).alias("unrouted"),
        F.count(F.when(F.col("no_uid"), 1)).alias("no_uid"),
    )


#: Delay buckets of logs carrying a client clock: upper bounds in ms, in order.
DELAY_BUCKETS = [
    ("under_1m", 60_000),
    ("1m_1h", 3_600_000),
    ("1h_1d", 86_400_000),
]


def client_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long logs with a client clock took to arrive, per receive day and delay bucket."""
    rows = logs(spark, data_dir, with_ints=True).where(F.col("client_ts").isNotNull())
    delay = F.col("received_ms") - F.col("client_ts")
    bucket = F.when(delay < 0, F.lit("negative"))
    for name, bound in DELAY_BUCKETS:
        bucket = bucket.when(delay < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return rows.groupBy("log_date", bucket.alias("bucket")).agg(
        F.countDistinct("msg_id").alias("logs"), F.max(delay).cast("long").alias("max_delay_ms")
    )


#: How many devices the daily volume report keeps (ties share a rank).
TOP_DEVICES = 20


def device_log_volume_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices sending the most logs each day, with their share of the day."""
    rows = logs(spark, data_dir).where(F.col("is_object") & F.col("mid").isNotNull())
    per = rows.groupBy(F.col("log_date").alias("day"), "mid").agg(
        F.countDistinct("msg_id").alias("logs")
    )
    totals = per.groupBy("day").agg(F.sum("logs").alias("day_logs"))
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("logs").desc())).cast("int")
    ).where(F.col("rank") <= TOP_DEVICES)
    return ranked.join(totals, "day").select(
        "day", "mid", "logs", (F.col("logs") / F.col("day_logs")).alias("share"), "rank"
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_logs(logs(spark, data_dir, with_ints=True))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-page moves per day, with the distinct users making them."""
    rows = _events(spark, data_dir).where(
        F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull()
    )
    return rows.groupBy("log_date", "page_id", "next_page_id").agg(
        F.countDistinct("msg_id").alias("moves"),
        F.countDistinct(F.when(has_user(F.col("uid")), F.col("uid"))).alias("users"),
    )


#: Event ids counted per item, and the report column each goes to.
ITEM_ACTIONS = [
    ("clickItem", "clicks"),
    ("addComment", "comments"),
    ("addCart", "carts"),
    ("addFavor", "favors"),
]


def item_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, comments, cart adds, favourites and users per item and day."""
    rows = distinct_messages(
        _events(spark, data_dir)
        .where(F.col("item_id").isNotNull())
        .select("msg_id", "log_date", "item_id", "event_id", "uid")
    )
    return rows.groupBy("log_date", "item_id").agg(
        *[F.count(F.when(F.col("event_id") == e, 1)).alias(name) for e, name in ITEM_ACTIONS],
        F.countDistinct(F.when(has_user(F.col("uid")), F.col("uid"))).alias("users"),
    )


#: Items the daily click report keeps.
TOP_ITEMS = 20


def item_click_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most clicked items per day with their click counts.

    Counts are exact: a per-(day, item) count is combined map-side, so its
    state is bounded by the catalog size per day, and exact counts meet any
    error bound a sketch would. Ties at the cut go to the smaller item id,
    so a day never has more than twenty rows.
    """
    clicks = _events(spark, data_dir).where(
        (F.col("event_id") == "clickItem") & F.col("item_id").isNotNull()
    )
    per = clicks.groupBy(F.col("log_date").alias("day"), "item_id").agg(
        F.countDistinct("msg_id").alias("est_clicks")
    )
    order = Window.partitionBy("day").orderBy(F.col("est_clicks").desc(), F.col("item_id"))
    return (
        per.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= TOP_ITEMS)
        .drop("_n")
    )


#: Length of the slots of time in which events look for their launch.
ATTRIBUTION_SLOT_MS = 600_000


def event_launch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, launch channel and event type, each event attributed to
    the latest launch of the same device at or before it.

    Events of a device are counted per millisecond first. So the rows of a slot of
    time are bounded, however many logs share a default device id. Each slot finds
    launches of its own, and events before its first one take the last launch of the
    slots before it.
    """
    messages = (
        logs(spark, data_dir)
        .where(F.col("mid").isNotNull() & F.col("log_type").isin(STARTUP, EVENT))
        .select("msg_id", "mid", "received_ms", "log_date", "log_type", "event_id", "channel")
        .distinct()
    )
    is_launch = F.col("log_type") == STARTUP
    moments = (
        messages.groupBy("mid", "received_ms", "log_date", F.when(~is_launch, F.col("event_id")).alias("event_id"))
        .agg(
            F.count(F.when(~is_launch, 1)).alias("events"),
            F.max(F.when(is_launch, F.struct("received_ms", "msg_id", "channel"))).alias("launch"),
        )
        .withColumn("slot", F.floor(F.col("received_ms") / ATTRIBUTION_SLOT_MS))
    )
    until_now = Window.partitionBy("mid", "slot").orderBy("received_ms").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slots = (
        moments.withColumn("own", F.max("launch").over(until_now))
        .groupBy("mid", "slot", "log_date", "event_id", "own.channel", F.col("own").isNotNull().alias("found"))
        .agg(F.sum("events").alias("events"), F.max("launch").alias("launch"))
    )
    before = Window.partitionBy("mid").orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    attributed = slots.withColumn("earlier", F.max("launch").over(before)).where(F.col("events") > 0)
    channel = F.when(F.col("found"), F.col("channel")).otherwise(F.col("earlier.channel"))
    alone = ~F.col("found") & F.col("earlier").isNull()
    return attributed.groupBy(
        F.col("log_date").alias("day"), label(channel).alias("channel"), "event_id"
    ).agg(
        F.sum("events").alias("events"),
        F.sum(F.when(alone, F.col("events")).otherwise(0)).alias("unattributed"),
    )
