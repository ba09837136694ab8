"""SKUs bought in the same order, for "often bought together" suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions import id_text
from pulseboard.operators.orders import is_valid_order, order_inserts
from pulseboard.session import checkpoint_dir
from pulseboard.sources import read_table


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct SKUs (``sku_id``) of each valid order (``id``)."""
    orders = order_inserts(read_table(spark, data_dir, "change_entries")).where(is_valid_order())
    lines = read_table(spark, data_dir, "order_lines")
    skus = lines.select(id_text(F.col("order_id")).alias("id"), "sku_id").distinct()
    return skus.join(orders.select("id"), "id", "left_semi")


def pair_counts(rows: DataFrame) -> DataFrame:
    """Baskets holding both ``sku_a`` and ``sku_b``, for sku_a <= sku_b.

    A SKU's pair with itself counts the baskets that hold it.
    """
    a = rows.select("id", F.col("sku_id").alias("sku_a"))
    b = rows.select("id", F.col("sku_id").alias("sku_b"))
    both = a.join(b, "id").where(F.col("sku_a") <= F.col("sku_b"))
    return both.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU pairs found in one order, with support, confidence both ways and lift.

    An order adds each of its SKU pairs once, so the work follows the result; counts
    are combined before the shuffle and never exceed the pairs of the catalog.
    """
    checkpoint_dir(spark)
    rows = baskets(spark, data_dir).checkpoint()
    total = rows.select(F.countDistinct("id")).first()[0]
    counts = pair_counts(rows).checkpoint()
    alone = counts.where(F.col("sku_a") == F.col("sku_b"))
    pairs = (
        counts.where(F.col("sku_a") < F.col("sku_b"))
        .join(alone.select("sku_a", F.col("orders").alias("orders_a")), "sku_a")
        .join(alone.select("sku_b", F.col("orders").alias("orders_b")), "sku_b")
    )
    confidence = F.col("orders") / F.col("orders_a")
    return pairs.select(
        "sku_a",
        "sku_b",
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders") / F.lit(total)).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("orders") / F.col("orders_b")).alias("confidence_ba"),
        (confidence / (F.col("orders_b") / F.lit(total))).alias("lift"),
    )
