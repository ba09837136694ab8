"""Test items found inside documents, to keep benchmarks out of training data.

Items are grouped by size, and each group is indexed by MinHash sketches just
large enough that a document which contains the asked share of an item's word
shingles must hold one from its sketch. Documents probe that small index with all
their shingles, whatever their own length, and every candidate is then verified
by exact containment.

Everything here is column expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.session import work_path


def shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words of letters and digits, in lower case.

    A text of fewer words is one run; one without words has none.
    """
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    split = F.when(plain != "", F.split(plain, " "))

    def hashes(of: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(of) - words),
            lambda i: F.xxhash64(*[F.get(of, i + k) for k in range(words)]),
        )
        return F.when(F.size(of) >= words, runs).otherwise(
            F.array(F.xxhash64(*[F.get(of, F.lit(k)) for k in range(words)]))
        )

    # One pass over a one-element array keeps the words from being split anew for each use.
    return F.when(plain != "", F.flatten(F.transform(F.array(split), hashes)))


def sketch_items(items: DataFrame, words: int, share: float) -> DataFrame:
    """Items with their distinct shingles, smallest first, and the sketch of their size class.

    The class has the sizes from one power of two to the next. An item of n
    shingles may miss (1 - share) n of them, so one more than that from the
    largest size of the class is enough.
    """
    sized = items.select(
        "item_id", F.sort_array(F.array_distinct(shingle_hashes(F.col("text"), words))).alias("shingles")
    ).where(F.size("shingles") > 0)
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    enough = F.floor(F.round((1 - share) * largest, 6)).cast("int") + 1
    return sized.withColumn("sketch", F.slice("shingles", F.lit(1), enough))


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Items of which a document contains at least ``share`` of the word shingles.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id`` and
    ``containment`` once for every such pair.

    Texts are compared by their letters and digits, in lower case. A text of fewer
    words than a shingle is found only where a whole text has the same words. Null
    and blank texts match nothing. Repeated rows count once, with the highest
    containment among rows that share an id; null ids are treated as one id.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    index = sketch_items(items.select("item_id", "text").distinct(), words, share)
    keys = index.select("item_id", F.explode("sketch").alias("shingle"))
    spark = docs.sparkSession
    found = work_path(spark, "candidates")
    (
        texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), words)).alias("shingle"))
        .join(keys, "shingle")
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"))
        .write.parquet(found)
    )
    # Read back, the candidates have a known size, by which Spark picks the join.
    candidates = spark.read.parquet(found).withColumnRenamed("doc_id", "of")
    own = F.array_distinct(shingle_hashes(F.col("text"), words))
    checked = (
        texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("of")))
        .select("doc_id", own.alias("own"), F.explode("items").alias("item_id"))
        .join(index.select("item_id", "shingles"), "item_id")
        .select(
            "doc_id",
            "item_id",
            (F.size(F.array_intersect("shingles", "own")) / F.size("shingles")).alias("containment"),
        )
        .where(F.col("containment") >= share)
    )
    return checked.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
