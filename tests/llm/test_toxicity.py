"""Classifier chains on held-out rows; the marked words are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pulseboard.llm.toxicity import chain_weights, classify_texts, fit_chain, logistic
from tests.llm.conftest import made_up_text


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    chain = fit_chain(docs, labels.where(~held_out), ("quality", "toxic"))
    found = classify_texts(docs, chain).join(labels.where(held_out), "doc_id")
    toxic = F.col("toxic") == 1
    caught, wrong = found.agg(
        F.avg(F.when(toxic, (F.col("p_toxic") >= 0.5).cast("int"))),
        F.avg(F.when(~toxic, (F.col("p_toxic") >= 0.5).cast("int"))),
    ).first()
    assert caught > 0.7
    assert wrong < 0.01


def test_odd_rows(spark, make_docs, odd_rows):
    rng = random.Random(1)
    rows, labels = list(odd_rows), [(1, 1, 0), (6, None, 1), (None, 1, 1), (999, 1, 1)]
    for n in range(100, 300):
        rude = rng.random() < 0.4
        words = made_up_text(n, 40).split() + ["gribble"] * rude
        rng.shuffle(words)
        rows.append((n, " ".join(words)))
        labels.append((n, int(rude), int(rude and n % 2)))
    table = spark.createDataFrame(labels, "doc_id long, rude int, worse int")
    chain = fit_chain(make_docs(rows), table, ("rude", "worse"))
    assert chain.words[0] == "gribble"
    got = classify_texts(make_docs(rows), chain).collect()
    assert len(got) == len(rows)
    chances = {r.doc_id: r.p_rude for r in got}
    assert all((chances[i] > 0.5) == bool(rude) for i, rude, _ in labels[4:])
    assert max(chances[1], chances[2], chances[3]) < 0.5
    assert classify_texts(make_docs([]), chain).count() == 0


def test_no_labels_at_all(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    chain = fit_chain(make_docs([(1, "a text")]), none, ("toxic",))
    assert classify_texts(make_docs([(1, "a text")]), chain).first().p_toxic == 0.5


def test_later_categories_use_earlier_chances():
    rng = np.random.default_rng(0)
    x = (rng.random((2000, 3)) < 0.5).astype(float)
    first = x[:, 0] * x[:, 1]
    weights = chain_weights(x, np.column_stack([first, first]), folds=4)
    assert weights[1][-1] > 1
    assert logistic(np.array([0.0]))[0] == 0.5
