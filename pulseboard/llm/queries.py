"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one DataFrame over the whole
table it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (
    alignment,
    context_tree,
    decontaminate,
    language,
    neighbours,
    packing,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three of four folds of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""

    def listed(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(each, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(form.kind).alias(f"n_{form.kind}") for form in secrets.FORMS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    docs, items = (read(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.find_test_items(docs, items)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log-probability under a model of four of five folds of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(5) == 1
    found = context_tree.score_documents(docs, ~held_out)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being toxic, learned from the labelled ones."""
    docs, labels = (read(spark, data_dir, t) for t in ("documents", "labels"))
    chain = toxicity.fit_chain(docs, labels, ("quality", "toxic"))
    found = toxicity.classify_texts(docs, chain)
    return found.select("doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), "p_toxic", "p_quality")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that no earlier passage of 20 words repeats, as a checksum."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, and its place there."""
    found = sharding.assign_shards(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how common the links of their ids are."""
    aligned = alignment.align_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_a",
        "n_b",
        F.size("links").cast("long").alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "links",
        "chunk",
    )
    found = alignment.count_links(alignment.store(aligned))
    return found.select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),  # each group ends with one link
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
