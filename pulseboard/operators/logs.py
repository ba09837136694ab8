"""App log operators: parse, classify, decode and stamp received logs.

Redelivered messages are identical rows with the same ``msg_id``. Reports
that count messages count distinct ``msg_id``; reports that count distinct
users or devices need no deduplication at all, since a copy adds nothing to
a set. So the raw table is parsed without a shuffle and each report picks
the cheapest way to be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import (
    has_user,
    is_object,
    parse_int_fields,
    parse_text_fields,
    utc_day,
    utc_hour,
)
from pulseboard.functions.json_fields import one_of_array, only_element

STARTUP = "startup"
EVENT = "event"


def parse_logs(app_logs: DataFrame, with_ints: bool = False) -> DataFrame:
    """One row per received row, with the body's fields.

    Columns: msg_id, received_ms, log_date, log_hour, is_object, log_type,
    mid, uid, app_id, area, os, channel, version, event_id, and, with
    ``with_ints``, page_id, next_page_id, item_id, client_ts. Fields of a
    body that is not a JSON object are NULL.
    """
    # Each body is parsed once: the parsed structs pass through a one-row
    # generator, which predicates are not pushed below, so a filter on a
    # field never re-evaluates the parser in the scan.
    parsed_fields = [parse_text_fields(F.col("body")).alias("_t")]
    if with_ints:
        parsed_fields.append(parse_int_fields(F.col("body")).alias("_n"))
    parsed = app_logs.select(
        "msg_id", "received_ms", F.inline(F.array(F.struct(*parsed_fields)))
    )
    obj = is_object(F.col("_t"))

    def t(name):
        return F.when(obj, F.col("_t")[name])

    cols = [
        F.col("msg_id"),
        F.col("received_ms"),
        utc_day(F.col("received_ms")).alias("log_date"),
        utc_hour(F.col("received_ms")).alias("log_hour"),
        obj.alias("is_object"),
        t("logType").alias("log_type"),
        t("mid").alias("mid"),
        t("uid").alias("uid"),
        t("appId").alias("app_id"),
        t("area").alias("area"),
        t("os").alias("os"),
        t("channel").alias("channel"),
        t("version").alias("version"),
        t("eventId").alias("event_id"),
    ]
    if with_ints:

        def n(name):
            return F.when(obj, F.col("_n")[name])

        cols += [
            n("pageId").alias("page_id"),
            n("nextPageId").alias("next_page_id"),
            n("itemId").alias("item_id"),
            n("ts").try_cast("decimal(20,3)").alias("client_ts"),
        ]
    return parsed.select(*cols)


def startup_logs(logs: DataFrame, require_user: bool = False) -> DataFrame:
    """Parsed rows whose body is a JSON object with logType exactly 'startup'."""
    out = logs.where(F.col("log_type") == STARTUP)
    return out.where(has_user(F.col("uid"))) if require_user else out


def event_logs(logs: DataFrame, require_user: bool = False) -> DataFrame:
    """Parsed rows whose body is a JSON object with logType exactly 'event'."""
    out = logs.where(F.col("log_type") == EVENT)
    return out.where(has_user(F.col("uid"))) if require_user else out


def distinct_messages(rows: DataFrame) -> DataFrame:
    """Drop redelivered copies (identical rows sharing a msg_id)."""
    return rows.dropDuplicates(["msg_id"])


def decode_startups(app_logs: DataFrame) -> DataFrame:
    """Typed launch rows, one per distinct startup message.

    Body fields exactly as sent; ``ts`` is the receive time (a client ts is
    ignored); day and hour are the UTC buckets of ``ts``.
    """
    rows = startup_logs(parse_logs(app_logs))
    return distinct_messages(
        rows.select(
            "msg_id", "mid", "uid", "app_id", "area", "os", "channel", "version",
            F.lit(STARTUP).alias("log_type"),
            F.col("received_ms").alias("ts"),
            "log_date", "log_hour",
        )
    )


def decode_events(app_logs: DataFrame) -> DataFrame:
    """Typed event rows, one per distinct event message."""
    rows = event_logs(parse_logs(app_logs, with_ints=True))
    return distinct_messages(
        rows.select(
            "msg_id", "mid", "uid", "app_id", "area", "os", "event_id",
            "page_id", "next_page_id", "item_id",
            F.col("received_ms").alias("ts"),
            "log_date", "log_hour",
        )
    )


def route_of(log_type):
    """Output a log is routed to: 'startup', 'event', or NULL (not routed)."""
    return F.when(log_type == STARTUP, F.lit(STARTUP)).when(log_type == EVENT, F.lit(EVENT))


def stamp_and_route(app_logs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Stamp each log with its receive time and pick its route.

    Columns: msg_id, received_ms, log_date, route, stamped (and, with
    ``keep_body``, the raw body of logs that are not JSON objects). The body
    is parsed once, into a map of variants; ``stamped`` is NULL for bodies
    that are not JSON objects, which go to quarantine.
    """
    found = F.try_parse_json(one_of_array(F.col("body")))
    fields = only_element(found.try_cast("array<map<string,variant>>"))
    log_type = F.try_variant_get(fields["logType"], "$", "string")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("ts"))
    stamp = F.create_map(F.lit("ts"), F.col("received_ms").cast("variant"))
    return app_logs.select(
        "msg_id",
        "received_ms",
        utc_day(F.col("received_ms")).alias("log_date"),
        route_of(log_type).alias("route"),
        F.when(fields.isNotNull(), F.to_json(F.map_concat(kept, stamp))).alias("stamped"),
        *([F.when(fields.isNull(), F.col("body")).alias("body")] if keep_body else []),
    )
