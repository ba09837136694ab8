"""Languages are found on texts that the model hasn't seen."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from pulseboard.llm.language import best_path, find_words, fit_languages, identify_languages
from pulseboard.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_texts_split_into_spans(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_languages(docs)
    parts = {
        lang: docs.where((F.col("lang") == lang) & (F.col("n_chars") > 400)).orderBy("doc_id").first().text[:300]
        for lang in ("en", "de")
    }
    mixed = spark.createDataFrame([(1, parts["en"] + ". " + parts["de"])], "doc_id int, text string")
    (row,) = identify_languages(mixed, model).collect()
    assert [s.lang for s in row.spans] == ["en", "de"]
    assert abs(row.spans[1].start - 302) < 25
    assert 0.4 < row.score < 0.6


def test_odd_rows_and_scripts(spark, make_docs, odd_rows):
    taught = [("aa", "one two three four"), ("bb", "одна два три четыре"), (None, "x"), ("cc", None)]
    model = fit_languages(spark.createDataFrame(taught, "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    rows = [*odd_rows, (20, "четыре one два"), (21, "123 ... !")]
    got = identify_languages(make_docs(rows), model).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    assert [found[i].lang for i in (1, 2, 3, 21)] == ["und"] * 4
    assert (found[1].score, found[1].spans) == (0.0, [])
    assert found[4].lang == "aa"
    assert found[20].lang == "bb"
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(make_docs([]), model).count() == 0


def test_a_model_without_languages_knows_nothing(spark, make_docs):
    model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert [r.lang for r in identify_languages(make_docs([(1, "word")]), model).collect()] == ["und"]


def test_path_equals_trying_all_labels():
    rng = np.random.default_rng(3)
    sizes = [5, 0, 1, 6, 3]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    scores = rng.normal(size=(starts[-1], 3)).astype(np.float32)
    labels = best_path(scores, starts, 0.7)
    value = lambda own, path: sum(own[i, p] for i, p in enumerate(path)) - 0.7 * sum(
        a != b for a, b in itertools.pairwise(path)
    )
    for a, b in itertools.pairwise(starts):
        best = max(value(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a))
        assert abs(value(scores[a:b], labels[a:b]) - best) < 1e-4


def test_words_keep_their_positions():
    import pyarrow as pa

    texts = ["", "Été à 東京!", "  x1y "]
    words = find_words(pa.array(texts, pa.large_string()))
    assert words.starts.tolist() == [0, 0, 3, 5]
    cut = [texts[t][a:b] for t, a, b in zip([1, 1, 1, 2, 2], words.begins, words.ends, strict=True)]
    assert cut == ["Été", "à", "東京", "x", "y"]


def test_marks_alone_are_no_letters(make_docs):
    docs = [(1, "aha aha", "aa"), (2, "oho oho", "bb")]
    model = fit_languages(make_docs([]).sparkSession.createDataFrame(docs, "doc_id long, text string, lang string"))
    found = identify_languages(make_docs([(1, "\u2764\ufe0f"), (2, "1\ufe0f\u20e3 2"), (3, "aha\ufe0f")]), model)
    assert {r.doc_id: (r.lang, r.letters > 0) for r in found.collect()} == {
        1: ("und", False), 2: ("und", False), 3: ("aa", True)
    }
