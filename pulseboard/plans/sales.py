"""Sale detail: units, orders and amount per day, user and SKU, and the
search page built on it (keyword search, paging, gender and age shares,
category rollups, top sellers).

The detail rows are aggregated from order lines of valid orders *before*
joining the user profiles and the SKU catalog: the joins are one-to-one on
unique keys, so the result is the same and the joins see one row per
(day, user, SKU) instead of one per line. The catalog and the category
table are small dimensions, broadcast after their size is checked, which
also keeps hot SKUs out of any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions import id_text, whole_years
from pulseboard.plans.orders import valid_orders
from pulseboard.schemas import SALE_DETAIL_COLUMNS, SALE_DETAIL_SCHEMA
from pulseboard.session import checkpoint_dir, work_path
from pulseboard.sources import read_table
from pulseboard.sources.sinks import empty_partitions, overwrite_partitions, read_partitioned

AMOUNT = "decimal(26,2)"


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale detail rows, one per (dt, user_id, sku_id), computed lazily."""
    orders = valid_orders(spark, data_dir, "user_id").select(
        "id", F.col("user_id").alias("order_user"), F.col("create_date").alias("dt")
    )
    lines = (
        read_table(spark, data_dir, "order_lines")
        .dropDuplicates(["detail_id"])
        .select(id_text(F.col("order_id")).alias("id"), "sku_id", "order_price", "sku_num")
    )
    per = (
        lines.join(orders, "id")
        .groupBy("dt", "order_user", "sku_id")
        .agg(
            F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("sku_num"),
            F.countDistinct("id").alias("order_count"),
            F.coalesce(F.sum(F.col("order_price") * F.col("sku_num")), F.lit(0))
            .cast(AMOUNT)
            .alias("order_amount"),
        )
    )
    users = read_table(spark, data_dir, "shop_users").select(
        id_text(F.col("user_id")).alias("order_user"),
        F.upper(F.trim(F.col("gender"))).alias("user_gender"),
        "birthday",
        F.col("user_level").try_cast("int").alias("user_level"),
    )
    skus = (
        read_table(spark, data_dir, "sku_info").select(
            "sku_id", "spu_id", "price", "sku_name", "tm_id", "category3_id"
        )
    )
    categories = read_table(spark, data_dir, "categories")
    joined = per.join(users, "order_user").join(skus, "sku_id").join(categories, "category3_id")
    return joined.select(
        "dt",
        F.col("order_user").alias("user_id"),
        id_text(F.col("sku_id")).alias("sku_id"),
        "user_gender",
        whole_years(F.col("birthday"), F.col("dt").try_cast("date")).alias("user_age"),
        "user_level",
        F.col("price").alias("order_price"),
        "sku_name",
        id_text(F.col("tm_id")).alias("sku_tm_id"),
        id_text(F.col("category1_id")).alias("sku_category1_id"),
        id_text(F.col("category2_id")).alias("sku_category2_id"),
        id_text(F.col("category3_id")).alias("sku_category3_id"),
        F.col("category1_name").alias("sku_category1_name"),
        F.col("category2_name").alias("sku_category2_name"),
        F.col("category3_name").alias("sku_category3_name"),
        id_text(F.col("spu_id")).alias("spu_id"),
        "sku_num",
        "order_count",
        "order_amount",
    )


def sale_detail_build(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Build the sale detail table, partitioned by dt, and return the built days.

    With a day range only those days are rebuilt; every other day already in
    the table stays as it is. Without one, every day is built.
    """
    path = table_path or work_path(spark, "sale_detail")

    def in_range(rows: DataFrame) -> DataFrame:
        if first_day:
            rows = rows.where(F.col("dt") >= first_day)
        return rows.where(F.col("dt") <= last_day) if last_day else rows

    def days_of(table: DataFrame | None) -> set[str]:
        return set() if table is None else {r.dt for r in in_range(table).select("dt").distinct().collect()}

    before = days_of(read_partitioned(spark, path, SALE_DETAIL_SCHEMA, "dt"))
    rows = in_range(sale_detail(spark, data_dir)).select(*SALE_DETAIL_COLUMNS)
    if before:  # the old days are compared with the new ones, from one computation
        checkpoint_dir(spark)
        rows = rows.checkpoint()
        empty_partitions(rows, path, "dt", sorted(before - days_of(rows)))
    overwrite_partitions(rows, path, "dt")
    built = read_partitioned(spark, path, SALE_DETAIL_SCHEMA, "dt")
    if built is None:
        return spark.createDataFrame([], SALE_DETAIL_SCHEMA)
    return in_range(built).select(*SALE_DETAIL_COLUMNS)


def _detail(spark: SparkSession, data_dir: str, table_path: str | None) -> DataFrame:
    """The stored sale detail, or without a table the rows computed from the raw tables."""
    if table_path is None:
        return sale_detail(spark, data_dir)
    stored = read_partitioned(spark, table_path, SALE_DETAIL_SCHEMA, "dt")
    if stored is None:
        raise ValueError(f"no sale detail table at {table_path}")
    return stored.select(*SALE_DETAIL_COLUMNS)


def _search_day(detail: DataFrame, report_date: str | None) -> str:
    if report_date:
        return report_date
    day = detail.agg(F.max("dt")).first()[0]
    if day is None:
        raise ValueError("no report date given and the sale detail is empty")
    return day


def keyword_terms(keyword: str | None) -> list[str]:
    """The search terms of a keyword: split on white space; blank gives none."""
    return (keyword or "").split()


def search_rows(detail: DataFrame, day: str, keyword: str | None) -> DataFrame:
    """Detail rows of a day whose sku_name contains every term, ignoring case."""
    cond = F.col("dt") == day
    name = F.lower(F.col("sku_name"))
    for term in keyword_terms(keyword):
        cond = cond & F.coalesce(name.contains(F.lower(F.lit(term))), F.lit(False))
    return detail.where(cond)


def sale_detail_search(
    spark: SparkSession,
    data_dir: str,
    report_date: str | None = None,
    keyword: str = "",
    table_path: str | None = None,
) -> DataFrame:
    """A day's sale detail rows whose SKU name contains every word of the keyword.

    With the ``table_path`` that ``sale_detail_build`` wrote, only that day is read;
    without one the rows are computed from the raw tables.
    """
    detail = _detail(spark, data_dir, table_path)
    return search_rows(detail, _search_day(detail, report_date), keyword)


#: Page sizes the search page offers.
PAGE_SIZES = (10, 20, 50, 100)

PAGE_COLUMNS = [
    "dt", "user_id", "sku_id", "sku_name", "user_gender", "user_age",
    "sku_num", "order_count", "order_amount",
]


def sale_detail_page(
    spark: SparkSession,
    data_dir: str,
    report_date: str | None = None,
    keyword: str = "",
    offset: int = 0,
    page_size: int = 10,
    table_path: str | None = None,
) -> DataFrame:
    """One page of search hits ordered by (user_id, sku_id), with the hit count.

    The page is a top-(offset + size) per partition merged on the driver, so
    only the page's rows leave the executors.
    """
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    hits = sale_detail_search(spark, data_dir, report_date, keyword, table_path)
    return page_of(hits, offset, page_size)


def page_of(hits: DataFrame, offset: int, page_size: int) -> DataFrame:
    """Hits number offset+1 ... offset+page_size by (user_id, sku_id), with the hit count."""
    hits = hits.select(*PAGE_COLUMNS)
    total = hits.count()
    page = hits.orderBy("user_id", "sku_id").offset(offset).limit(page_size)
    return page.withColumn("total", F.lit(total).cast("long"))


#: Gender codes of the profiles and the pie chart's labels (male, female).
GENDER_NAMES = [("M", "男"), ("F", "女")]


def sale_gender_ratio(
    spark: SparkSession,
    data_dir: str,
    report_date: str | None = None,
    keyword: str = "",
    table_path: str | None = None,
) -> DataFrame:
    """Share of search hits by buyer gender (NULL for unknown)."""
    return gender_shares(sale_detail_search(spark, data_dir, report_date, keyword, table_path))


def gender_shares(hits: DataFrame) -> DataFrame:
    """(name, value, pct) of hits per gender group; no hits gives no rows."""
    name = None
    for code, label in GENDER_NAMES:
        name = (F.when if name is None else name.when)(F.col("user_gender") == code, F.lit(label))
    counts = hits.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("value"))
    # A handful of rows: one per gender group.
    total = F.sum("value").over(Window.partitionBy())
    return counts.select("name", "value", (F.lit(100.0) * F.col("value") / total).alias("pct"))


#: Age bands of the search page: label, lowest age, highest age (inclusive).
AGE_BANDS = [
    ("20岁以下", None, 19),
    ("20-30岁", 20, 30),
    ("30岁以上", 31, None),
]


def sale_age_ratio(
    spark: SparkSession,
    data_dir: str,
    report_date: str | None = None,
    keyword: str = "",
    table_path: str | None = None,
) -> DataFrame:
    """Share of search hits by buyer age band; always three rows."""
    return age_shares(sale_detail_search(spark, data_dir, report_date, keyword, table_path))


def age_shares(hits: DataFrame) -> DataFrame:
    """(name, value, pct) of hits per age band; always three rows."""
    age = F.col("user_age")
    sums = []
    for i, (_, lo, hi) in enumerate(AGE_BANDS):
        cond = age.isNotNull()
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        sums.append(F.count(F.when(cond, 1)).alias(f"b{i}"))
    one = hits.agg(*sums)
    labels = ", ".join(f"'{label}', b{i}" for i, (label, _, _) in enumerate(AGE_BANDS))
    stacked = one.select(F.expr(f"stack({len(AGE_BANDS)}, {labels}) as (name, value)"))
    total = F.sum("value").over(Window.partitionBy())
    return stacked.select(
        "name",
        F.col("value").cast("long").alias("value"),
        F.when(total > 0, F.lit(100.0) * F.col("value") / total).alias("pct"),
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily amount, units and buyers by category level 1, 2 and 3, with subtotals."""
    detail = sale_detail(spark, data_dir)
    rolled = detail.rollup("dt", "sku_category1_id", "sku_category2_id", "sku_category3_id").agg(
        F.sum("order_amount").cast(AMOUNT).alias("order_amount"),
        F.sum("sku_num").cast("long").alias("units"),
        F.countDistinct("user_id").alias("buyers"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits (dt, c1, c2, c3): 3 = level 1, 1 = level 2, 0 = level 3.
    level = F.when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 0, 3)
    return rolled.where(F.col("_gid").isin(0, 1, 3)).select(
        "dt",
        level.cast("int").alias("level"),
        "sku_category1_id",
        "sku_category2_id",
        "sku_category3_id",
        "order_amount",
        "units",
        "buyers",
    )


#: SKUs kept per day in the top-seller report (ties share a rank).
TOP_SKUS = 10


def sku_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SKUs with the highest sales amount each day, ties kept."""
    detail = sale_detail(spark, data_dir)
    per = detail.groupBy("dt", "sku_id").agg(
        F.first("sku_name").alias("sku_name"),
        F.sum("order_amount").cast(AMOUNT).alias("order_amount"),
        F.sum("sku_num").cast("long").alias("units"),
    )
    # At most one row per catalog SKU per day in each window partition.
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("dt").orderBy(F.col("order_amount").desc()))
    )
    return ranked.where(F.col("rank") <= TOP_SKUS).select(
        "dt", "sku_id", "sku_name", "order_amount", "units", F.col("rank").cast("int")
    )
