"""From raw documents to training sequences, in five stages.

Texts without a language go, one document of each group of near copies stays,
documents that hold a benchmark item go, secrets are cut out of the texts, and
what is left is packed into sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same
columns, the last one sequences. ``run`` writes every stage's result to the
session's shared folder and reads it again, so that a lost executor costs the
current stage at most.

Null, shared and repeated ids are no obstacle: every decision is made on a row's text, and
of repeated rows one stays. Null texts go first. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import decontaminate, language, packing, secrets, simhash
from pulseboard.llm.queries import read
from pulseboard.session import work_path


def with_document(docs: DataFrame) -> DataFrame:
    """Ids and texts, with the whole row beside them."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that can be in no language, null texts and those without a letter, and
    fill in the language of those without a label.

    A corpus without labels teaches no language: all its other texts stay, without one.
    """
    model = language.fit_languages(docs)
    found = language.identify_languages(with_document(docs), model, keep=("document",))
    known = F.when(F.col("lang") != language.UNKNOWN, F.col("lang"))
    filled = {"lang": F.coalesce(F.col("document.lang"), known)}
    return found.where(F.col("letters") > 0).select(
        *[filled.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group of near copies."""
    return simhash.one_of_near_duplicates(docs)


def drop_leaked_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts are told apart by a 64-bit hash, since ids may be null or shared. It is as short as
    an id, which keeps the joins small.
    """
    digest = F.xxhash64("text")
    texts = docs.select(digest.alias("digest"), "text")
    leaks = decontaminate.find_test_items(texts, read(spark, data_dir, "benchmark"), id_col="digest")
    return docs.join(leaks.select("doc_id").distinct().toDF("leaked"), digest == F.col("leaked"), "left_anti")


def cut_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secrets.find_secrets(with_document(docs), keep=("document",))
    text = secrets.redact(F.col("document.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(
        *[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmarks", drop_leaked_test_items),
    ("secrets", cut_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        done = work_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
