"""Payment reports: how soon orders are paid, and payments that disagree with them.

A payment counts when its status is PAID. Payments are added up per order before
they meet the orders, so the join has one row per order on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions import clock_seconds, id_text, label
from pulseboard.plans.orders import AMOUNT, valid_orders
from pulseboard.sources import read_table


def received_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts that brought money (copies not removed)."""
    return read_table(spark, data_dir, "payments").where(label(F.col("payment_status")) == "paid")


def order_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: orders, paid orders, and seconds from order to first payment.

    Paid orders without a usable time count as paid but have no lag.
    """
    paid = (
        received_payments(spark, data_dir)
        .groupBy(id_text(F.col("order_id")).alias("id"))
        .agg(F.min(clock_seconds(F.col("payment_time"))).alias("paid_at"))
        .withColumn("paid", F.lit(True))
    )
    lag = F.col("paid_at") - clock_seconds(F.col("create_time"))
    rows = valid_orders(spark, data_dir).join(paid, "id", "left").withColumn("lag", lag)
    shares = [
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY lag)").cast("long").alias(f"p{p}_s")
        for p in (50, 90, 99)
    ]
    return rows.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("paid").alias("paid_orders"),
        (F.count("paid") / F.count(F.lit(1))).alias("paid_share"),
        F.count("lag").alias("timed_orders"),
        *shares,
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their amount, and payments without an order."""
    paid = (
        received_payments(spark, data_dir)
        .select("payment_id", "order_id", "total_amount")
        .dropDuplicates(["payment_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("total_amount").cast(AMOUNT).alias("paid_amount"),
        )
        .withColumn("id", id_text(F.col("order_id")))
    )
    orders = valid_orders(spark, data_dir).select(
        "id", F.col("amount").alias("order_amount"), F.lit(True).alias("known")
    )
    difference = (F.col("paid_amount") - F.col("order_amount")).cast(AMOUNT)
    issue = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("order_amount").isNull(), "no_amount")
        .when(F.col("difference") > 0, "overpaid")
        .when(F.col("difference") < 0, "underpaid")
    )
    return (
        paid.join(orders, "id", "left")
        .withColumn("difference", difference)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("order_id", "payments", "paid_amount", "order_amount", "difference", "issue")
    )
