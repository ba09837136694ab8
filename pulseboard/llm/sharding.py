"""Balanced sharding on a consistent-hash ring with bounded loads.

Every shard has many points on a ring. A document's id names a place on the ring, and
the next point clockwise names its shard. A shard takes no more than its even share:
the documents beyond it continue clockwise to the next shard with room. So all shards
end equally full, and another number of shards moves few documents.

What goes where is settled on counts for each point of the ring, a table whose size
depends on the shards alone. The documents only look up their place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_dir

#: Places on the ring.
PLACES = 1 << 16


def ring_points(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """The points of the ring, numbered clockwise from 1 in ``arc``.

    A shard has the same places whatever the number of shards.
    """
    place = F.pmod(F.xxhash64("id", F.lit("point")), F.lit(PLACES))
    return spark.range(shards * points).select(
        F.floor(F.col("id") / points).cast("int").alias("shard"),
        place.alias("place"),
        F.row_number().over(Window.orderBy(place, "id")).alias("arc"),
    )


def arc_places(ring: DataFrame) -> DataFrame:
    """The arc of each place. Places after the last point have none; theirs is the first."""
    before = F.coalesce(F.lag("place").over(Window.orderBy("arc")), F.lit(-1))
    spans = ring.select("arc", before.alias("before"), "place").where("before < place")
    return spans.select("arc", F.explode(F.expr("sequence(before + 1, place)")).alias("place"))


def sum_before(amount: str | Column, window: Window) -> Column:
    """Sum of the rows before this one."""
    amounts = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(amounts, F.lit(0))


def fill_shards(ring: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """Deal out each arc's documents: those ranked from ``low`` to before ``high`` get the
    ``slots`` of ``shard`` from ``slot`` on.

    ``loads`` has the number ``n`` of documents of an arc. A shard keeps those of its own
    arcs that come first clockwise. The others wait in a queue that goes round the ring,
    twice at most, and leaves as many at each point as its shard has room for.
    """
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    room = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    mine = Window.partitionBy("shard")
    arcs = (
        ring.join(loads, "arc", "left")
        .select("arc", "shard", F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("room", room)
        .withColumn("slot", F.least("room", sum_before("n", mine.orderBy("arc"))))
        .withColumn("kept", F.least("n", F.col("room") - F.col("slot")))
        .withColumn("own", F.sum("kept").over(mine))
    )

    row = F.struct("arc", "shard", (F.col("n") - F.col("kept")).alias("over"), (F.col("room") - F.col("own")).alias("free"), "own")
    sweep = arcs.agg(F.array_sort(F.collect_list(row)).alias("arcs"))
    free = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.filter("arcs", lambda x: x["shard"] == s)[0]["free"],
    )

    def visit(state: Column, x: Column) -> Column:
        waiting = state["waiting"] + x["over"]
        left = F.least(waiting, F.get(state["free"], x["shard"]))
        after = F.transform(state["free"], lambda f, s: F.when(s == x["shard"], f - left).otherwise(f))
        return F.struct(
            after.alias("free"),
            (waiting - left).alias("waiting"),
            F.concat(state["left"], F.array(left)).alias("left"),
        )

    again = F.transform("arcs", lambda x: x.withField("over", F.lit(0).cast("long")))
    none = F.array().cast("array<bigint>")
    start = F.struct(free.alias("free"), F.lit(0).cast("long").alias("waiting"), none.alias("left"))
    queue = F.aggregate(F.concat("arcs", again), start, visit, lambda state: state["left"])
    visits = (
        sweep.select("arcs", F.posexplode(queue).alias("visit", "n"))
        .where("n > 0")
        .select("visit", "n", F.get("arcs", F.col("visit") % F.size("arcs")).alias("at"))
    )
    by_visit = Window.orderBy("visit")
    slot = F.col("at.own") + sum_before("n", Window.partitionBy("at.shard").orderBy("visit"))
    found = visits.select(
        sum_before("n", by_visit).alias("begin"),
        F.struct(F.col("at.shard").alias("shard"), slot.alias("slot"), sum_before("n", by_visit).alias("begin")).alias("to"),
    )
    over = arcs.where("n > kept").withColumn("over", F.col("n") - F.col("kept"))
    queued = sum_before("over", Window.orderBy("arc"))
    sent = over.select(
        queued.alias("begin"), F.struct("arc", "kept", queued.alias("begin")).alias("of"), "over"
    )

    # Both cut the queue into ranges; each range between two cuts has one arc and one shard.
    in_order = Window.orderBy("begin")
    end = F.coalesce(F.lead("begin").over(in_order), F.sum("over").over(Window.partitionBy(F.lit(0))))
    latest = in_order.rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        sent.unionByName(found, allowMissingColumns=True)
        .select(
            "begin",
            end.alias("end"),
            F.last("of", ignorenulls=True).over(latest).alias("of"),
            F.last("to", ignorenulls=True).over(latest).alias("to"),
        )
        .where("begin < end")
    )
    moved = ranges.select(
        "of.arc",
        (F.col("of.kept") + F.col("begin") - F.col("of.begin")).alias("low"),
        (F.col("of.kept") + F.col("end") - F.col("of.begin")).alias("high"),
        "to.shard",
        (F.col("to.slot") + F.col("begin") - F.col("to.begin")).alias("slot"),
    )
    stay = arcs.where("kept > 0").select("arc", F.lit(0).alias("low"), F.col("kept").alias("high"), "shard", "slot")
    return stay.union(moved)


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    points: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and eight more), ``text_crc32``,
    ``shard`` (from 0), ``slot`` (the row's place in its shard, without gaps from 0) and the
    columns named in ``keep``. ``points`` is a shard's number of points on the ring.

    A null text is an empty one. A null id is an id like others. Rows of one id start from
    one place of the ring, however many there are, and spread over the next shards once
    theirs is full. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Checkpointed, so that a row keeps its part when an executor is lost.
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(PLACES)).alias("place"),
        F.spark_partition_id().alias("part"),
        F.struct(*keep).alias("kept_columns") if keep else F.lit(None).alias("kept_columns"),
    ).checkpoint()
    ring = ring_points(spark, shards, points)
    # Broadcasts: at most PLACES rows here, and a few rows for each point below.
    placed = rows.join(F.broadcast(arc_places(ring)), "place", "left").withColumn(
        "arc", F.coalesce("arc", F.lit(1))
    )
    parts = placed.groupBy("arc", "part").agg(F.count(F.lit(1)).alias("n"))
    ranges = fill_shards(ring, parts.groupBy("arc").agg(F.sum("n").alias("n")), shards)

    # Rows are ranked within the part of an arc that one input partition holds.
    first = parts.select("arc", "part", sum_before("n", Window.partitionBy("arc").orderBy("part")).alias("first"))
    within = Window.partitionBy("arc", "part").orderBy("place", "doc_id", "text_crc32")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).join(first, ["arc", "part"])
    rank = F.col("first") + F.col("rank")
    to = F.broadcast(ranges.withColumnRenamed("arc", "of_arc"))
    found = ranked.join(to, (F.col("arc") == F.col("of_arc")) & (rank >= F.col("low")) & (rank < F.col("high")))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("slot") + rank - F.col("low")).cast("long").alias("slot"),
        *[F.col("kept_columns")[name].alias(name) for name in keep],
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` to a new folder with one subfolder per shard."""
    assigned.repartition("shard", F.floor(F.col("slot") / (1 << 20))).write.partitionBy("shard").parquet(path)
