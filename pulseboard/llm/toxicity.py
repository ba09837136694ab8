"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each category's model sees the words of
a text and the chances of all categories before it. While training, those chances
come from models that haven't seen the row, so that later models learn how far
earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.batches import split_words, text_slices


@dataclass(frozen=True)
class Chain:
    """``weights[c]``: intercept, one weight per word, one per earlier category."""

    words: list[str]
    categories: tuple[str, ...]
    weights: list[np.ndarray]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method, with a penalty on all but the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def chain_weights(x: np.ndarray, labels: np.ndarray, folds: int) -> list[np.ndarray]:
    """Fit the categories in order, each on out-of-fold chances of those before it."""
    weights = []
    fold = np.arange(len(x)) % folds
    for c in range(labels.shape[1]):
        y = labels[:, c]
        weights.append(fit_linear(x, y))
        unseen = np.empty(len(x))
        for k in range(folds):
            out = fold == k
            w = fit_linear(x[~out], y[~out])
            unseen[out] = logistic(w[0] + x[out] @ w[1:])
        x = np.column_stack([x, unseen])
    return weights


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...],
    most_rows: int = 20_000,
    most_words: int = 300,
    folds: int = 5,
) -> Chain:
    """Learn a chain from labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a 0 or 1 for
    each of ``categories``. At most ``most_rows`` labelled rows are used, chosen by a
    hash of their id. The features are the ``most_words`` words whose presence tells
    most about any category. Rows with a null id, text or label teach nothing.
    """
    asked = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories])
    chosen = asked.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most most_rows numbers
        .where(F.col("text").isNotNull())
        .select(
            "doc_id",
            F.array(*categories).alias("labels"),
            F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("words"),
        )
        .checkpoint()
    )
    count = rows.count()
    if not count:
        return Chain([], categories, [np.zeros(1 + c) for c in range(len(categories))])
    shares = np.array(rows.agg(*[F.avg(F.col("labels")[c]) for c in range(len(categories))]).first())
    n = F.count(F.lit(1))
    strength = [
        F.pow(F.sum(F.col("labels")[c]) - n * float(share), F.lit(2.0))
        / (n * max(float(share * (1 - share)), 1e-6))
        for c, share in enumerate(shares)
    ]
    best = (
        rows.select("labels", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(n.alias("n"), F.greatest(*strength, F.lit(0.0)).alias("strength"))
        .where((F.col("n") >= 5) & (F.col("n") <= 0.9 * count))
        .orderBy(F.desc("strength"), "word")
        .limit(most_words)
    )
    words = [r.word for r in best.collect()]
    known = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    table = rows.select(
        "doc_id",
        "labels",
        F.transform(F.array_intersect("words", known), lambda w: F.array_position(known, w)).alias("at"),
    ).orderBy("doc_id").collect()
    x = np.zeros((len(table), len(words)))
    for i, r in enumerate(table):
        x[i, np.array(r["at"], int) - 1] = 1
    return Chain(words, categories, chain_weights(x, np.array([r["labels"] for r in table]), folds))


def classify_texts(
    docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and the chance of each category, in the chain's order, for every row.

    Whole texts are read. A null, empty or blank text has none of the chain's words
    and gets the chances that go with that. Repeated rows get equal chances, and a
    null id stays null.
    """
    known = pa.array(chain.words, pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
            words, starts = split_words(plain, lower=False)
            at = pc.fill_null(pc.index_in(words, known), -1).to_numpy()
            of = np.repeat(np.arange(rows.num_rows), np.diff(starts))
            x = np.zeros((rows.num_rows, len(known)))
            x[of[at >= 0], at[at >= 0]] = 1
            for w in chain.weights:
                x = np.column_stack([x, logistic(w[0] + x @ w[1:])])
            chances = [pa.array(x[:, len(known) + c]) for c in range(len(chain.categories))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *chances], ["doc_id", *[f"p{c}" for c in range(len(chances))]]
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = [f"p{c} double" for c in range(len(chain.categories))]
    found = texts.mapInArrow(run, ", ".join([f"doc_id {kind}", *columns]))
    return found.toDF("doc_id", *[f"p_{c}" for c in chain.categories])
