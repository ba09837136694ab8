"""Order and change-feed reports.

Orders are the latest valid inserts of ``shop_online.order_info`` (see
``pulseboard.operators.orders``); ``create_date`` and ``create_hour`` are
taken from the create_time text as written, with no zone conversion, and
amounts are summed as exact decimals. Reports that take a report date
default to the latest creation day among the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import id_text, non_empty, utc_day
from pulseboard.operators.cdc import ROWDATA, changed_rows, image_map, image_value
from pulseboard.operators.orders import (
    ORDER_TABLE,
    SHOP_SCHEMA,
    latest_by_key,
    order_inserts,
    orders_for_reports,
    reject_reason,
    is_valid_order,
)
from pulseboard.sources import read_table
from pulseboard.functions.masking import mask_name, mask_phone
from pulseboard.functions.text import decimal_amount

AMOUNT = "decimal(26,2)"


def valid_orders(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Latest valid orders: id, day, hour, amount and the order fields asked for."""
    return orders_for_reports(read_table(spark, data_dir, "change_entries"), *fields)


def _sum_amount(col: str = "amount") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT)


def latest_order_day(order_rows: DataFrame) -> str | None:
    row = order_rows.agg(F.max("create_date").alias("d")).first()
    return row["d"] if row else None


def _order_day(order_rows: DataFrame, report_date: str | None) -> str:
    day = report_date or latest_order_day(order_rows)
    if day is None:
        raise ValueError("no report date given and there are no orders")
    return day


def order_amount_total(
    spark: SparkSession, data_dir: str, report_date: str | None = None
) -> DataFrame:
    """Orders and gross amount created on a report date, whatever their status."""
    rows = valid_orders(spark, data_dir)
    day = _order_day(rows, report_date)
    return (
        rows.where(F.col("create_date") == day)
        .agg(F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount"))
        .select(F.lit(day).alias("create_date"), "orders", "order_amount")
    )


def order_amount_by_hour(
    spark: SparkSession, data_dir: str, report_date: str | None = None
) -> DataFrame:
    """Orders and gross amount of a report date per creation hour (sparse)."""
    rows = valid_orders(spark, data_dir)
    day = _order_day(rows, report_date)
    return (
        rows.where(F.col("create_date") == day)
        .groupBy("create_hour")
        .agg(F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount"))
    )


def order_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, amount, orders without amount and late inserts per creation day and hour."""
    rows = valid_orders(spark, data_dir, "user_id")
    return rows.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct(F.when(non_empty(F.col("user_id")), F.col("user_id"))).alias("buyers"),
        _sum_amount().alias("order_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("no_amount"),
        F.count(F.when(utc_day(F.col("executed_ms")) > F.col("create_date"), 1)).alias(
            "late_orders"
        ),
    )


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per creation day by inserted status and payment method."""
    rows = valid_orders(spark, data_dir, "order_status", "payment_way")
    return rows.groupBy("create_date", "order_status", "payment_way").agg(
        F.count(F.lit(1)).alias("orders"), _sum_amount().alias("order_amount")
    )


#: Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per creation day.

    Uses Spark's Greenwald-Khanna sketch (``percentile_approx``): each value
    returned is an amount of that day, within 0.01% of the exact rank.
    """
    rows = valid_orders(spark, data_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "create_date",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def order_contact_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked consignee name and phone of every stored order."""
    rows = valid_orders(spark, data_dir, "consignee", "consignee_tel")
    return rows.select(
        "id",
        mask_name(F.col("consignee")).alias("consignee_masked"),
        mask_phone(F.col("consignee_tel")).alias("tel_masked"),
    )


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order inserts that cannot be stored: no id, or no usable create_time."""
    rows = order_inserts(read_table(spark, data_dir, "change_entries"))
    bad = rows.where(~is_valid_order()).select(
        "entry_id", "row_index", "executed_ms", reject_reason().alias("reason"), "id", "create_time"
    )
    return bad.dropDuplicates(["entry_id", "row_index"])


#: Fields of the current order state, from the after-image.
STATE_FIELDS = ["order_status", "user_id", "province_id", "total_amount", "create_time", "operate_time"]


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order after applying all inserts, updates and deletes."""
    rows = changed_rows(
        read_table(spark, data_dir, "change_entries"),
        SHOP_SCHEMA,
        ORDER_TABLE,
        ["INSERT", "UPDATE", "DELETE"],
    )
    is_delete = F.col("event_type") == "DELETE"
    changes = rows.select(
        F.when(is_delete, image_value(F.col("before"), "id"))
        .otherwise(image_value(F.col("after"), "id"))
        .alias("id"),
        "executed_ms",
        "entry_id",
        "row_index",
        "event_type",
        *[image_value(F.col("after"), f).alias(f) for f in STATE_FIELDS],
    ).where(non_empty(F.col("id")))
    last = latest_by_key(changes, "id", ["executed_ms", "entry_id", "row_index"], ["event_type", *STATE_FIELDS])
    return last.where(F.col("event_type") != "DELETE").select(
        "id",
        "order_status",
        "user_id",
        "province_id",
        decimal_amount(F.col("total_amount")).alias("total_amount"),
        "create_time",
        "operate_time",
        F.col("event_type").alias("last_event"),
        F.col("executed_ms").alias("last_change_ms"),
    )


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed database row of any table, images as name -> value maps."""
    entries = read_table(spark, data_dir, "change_entries").dropDuplicates(["entry_id"])
    rows = changed_rows(entries, rowdata_only=False)
    return rows.select(
        "entry_id",
        "row_index",
        "executed_ms",
        "change_date",
        "schema_name",
        "table_name",
        "event_type",
        image_map(F.col("before")).alias("before_image"),
        image_map(F.col("after")).alias("after_image"),
    )


def cdc_feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, changed rows, empty entries and redeliveries per day, database, table and statement."""
    keys = ["change_date", "entry_type", "schema_name", "table_name", "event_type"]
    entries = read_table(spark, data_dir, "change_entries").select(
        utc_day(F.col("executed_ms")).alias("change_date"),
        "entry_type", "schema_name", "table_name", "event_type", "entry_id",
        F.size("row_data").alias("n_rows"),
    )
    # Copies of an entry are identical rows, so they share every key column.
    per_entry = entries.groupBy(*keys, "entry_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_rows").alias("n_rows")
    )
    return per_entry.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.greatest(F.col("n_rows"), F.lit(0))), F.lit(0)).cast("long").alias("changed_rows"),
        F.count(F.when((F.col("entry_type") == ROWDATA) & (F.col("n_rows") <= 0), 1)).alias(
            "empty_entries"
        ),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status changes per day, from status to status, from update images."""
    rows = changed_rows(
        read_table(spark, data_dir, "change_entries"), SHOP_SCHEMA, ORDER_TABLE, ["UPDATE"]
    )
    moves = rows.select(
        "entry_id",
        "row_index",
        "change_date",
        image_value(F.col("before"), "order_status").alias("from_status"),
        image_value(F.col("after"), "order_status").alias("to_status"),
        image_value(F.col("after"), "id").alias("id"),
    ).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (
        moves.dropDuplicates(["entry_id", "row_index"])
        .groupBy("change_date", "from_status", "to_status")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct(F.when(non_empty(F.col("id")), F.col("id"))).alias("orders"),
        )
    )


def order_line_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order never arrived as a valid insert in the change feed."""
    lines = read_table(spark, data_dir, "order_lines").dropDuplicates(["detail_id"])
    ids = (
        order_inserts(read_table(spark, data_dir, "change_entries"))
        .where(is_valid_order())
        .select("id")
        .distinct()
    )
    keyed = lines.select("detail_id", "order_id", "sku_id", "create_time", id_text(F.col("order_id")).alias("id"))
    return keyed.join(ids, "id", "left_anti").select("detail_id", "order_id", "sku_id", "create_time")


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime orders, amount, first and last order time and provinces of every buyer."""
    rows = valid_orders(spark, data_dir, "user_id", "province_id").where(non_empty(F.col("user_id")))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum_amount().alias("order_amount"),
        F.min("create_time").alias("first_create_time"),
        F.max("create_time").alias("last_create_time"),
        F.countDistinct("province_id").alias("provinces"),
    )


#: Width of the colour bands of the sales map.
PROVINCE_BAND_WIDTH = 100


def province_sales(spark: SparkSession, data_dir: str, report_date: str | None = None) -> DataFrame:
    """Orders per province on a date, zero-filled, with a colour band and a rank."""
    rows = valid_orders(spark, data_dir, "province_id")
    day = _order_day(rows, report_date)
    counts = (
        rows.where(F.col("create_date") == day)
        .groupBy(F.col("province_id").alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    provinces = read_table(spark, data_dir, "provinces").select("province_id", "name")
    # The province list is a small fixed dimension: one row per province.
    filled = provinces.join(
        counts, id_text(provinces["province_id"]) == counts["pid"], "left"
    ).select("province_id", "name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value"))
    by_value = Window.orderBy(F.col("value").desc())
    return filled.select(
        "province_id",
        "name",
        "value",
        F.floor(F.col("value") / PROVINCE_BAND_WIDTH).cast("long").alias("band"),
        F.rank().over(by_value).cast("int").alias("rank"),
    )


def province_amount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, orders and buyers per province and creation day, with the day's share."""
    rows = valid_orders(spark, data_dir, "province_id", "user_id")
    per = rows.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct(F.when(non_empty(F.col("user_id")), F.col("user_id"))).alias("buyers"),
        _sum_amount().alias("order_amount"),
    )
    names = read_table(spark, data_dir, "provinces").select(
        id_text(F.col("province_id")).alias("province_id"), "name"
    )
    day_total = F.sum("order_amount").over(Window.partitionBy("create_date"))
    return per.join(names, "province_id", "left").select(
        "create_date",
        "province_id",
        "name",
        "orders",
        "buyers",
        "order_amount",
        F.when(day_total != 0, F.col("order_amount").cast("double") / day_total.cast("double")).alias(
            "share"
        ),
    )


def new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creation day's buyers split into first-time and returning buyers.

    A buyer is a non-empty user_id of a valid order; a buyer's first day is
    the creation day of their earliest order (smallest create_time).
    Columns: create_date, buyers, new_buyers, returning_buyers, orders.
    """
    rows = valid_orders(spark, data_dir, "user_id").where(non_empty(F.col("user_id")))
    firsts = rows.groupBy("user_id").agg(
        F.substring(F.min("create_time"), 1, 10).alias("first_day")
    )
    per_day = rows.groupBy("create_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.join(firsts, "user_id")
        .groupBy("create_date")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("first_day") == F.col("create_date"), 1)).alias("new_buyers"),
            F.sum("n").cast("long").alias("orders"),
        )
        .select(
            "create_date",
            "buyers",
            "new_buyers",
            (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
            "orders",
        )
    )
