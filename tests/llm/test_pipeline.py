"""Each stage of the corpus pipeline takes effect and leaves clean documents alone.

The texts, the password among them, are made up for the test.
"""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import made_up_text


@pytest.fixture
def folder(spark, work_dir):
    item = made_up_text(900, 40)
    texts = {n: made_up_text(n, 80) for n in range(20)}
    texts |= {20: None, 21: "12 34 !", 22: texts[3], 23: made_up_text(23, 50) + " " + item}
    texts[24] = made_up_text(24, 60) + " password=made-up-for-tests"
    docs = [(i, t, "xx", "s", None if t is None else len(t)) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        f"{work_dir}/benchmark.parquet"
    )
    return work_dir


def test_stages_one_by_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    everything = set(range(25))
    assert set(left["language"]) == everything - {20, 21}
    assert set(left["near copies"]) == everything - {20, 21, 22}
    assert set(left["benchmarks"]) == everything - {20, 21, 22, 23}
    last = left["secrets"]
    assert last[24].text == made_up_text(24, 60) + " [SECRET]"
    assert last[24].n_chars == len(last[24].text)
    assert all(last[n].text == made_up_text(n, 80) for n in range(20))


def test_whole_run_gives_sequences(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(20)) | {24}
    assert all(len(np.frombuffer(r.tokens, "<u4")) == r.length for r in rows)


def test_one_row_stays_of_each_group_of_near_copies(spark, work_dir):
    a, b, c, d = (made_up_text(n, 80) for n in range(40, 44))
    rows = [(1, a)] * 5 + [(None, b), (None, b), (None, c), (2, d), (3, d), (3, made_up_text(44, 80)), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, work_dir).collect()
    want = [(1, a), (None, b), (None, c), (2, d), (3, made_up_text(44, 80))]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_texts_of_an_unlabelled_corpus_stay(spark, work_dir):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "ещё", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_known_languages(spark, docs, work_dir).collect()
    assert {r.doc_id for r in left} == {1, 4}
    assert {r.lang for r in left} == {None}


def test_languages_are_filled_in(spark, work_dir):
    rows = [(n, made_up_text(n, 50), "aa") for n in range(5)] + [(5, made_up_text(5, 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, work_dir).collect()} == {"aa"}


def test_leaked_texts_go_by_text_and_not_by_id(spark, folder):
    leaked = made_up_text(23, 50) + " " + made_up_text(900, 40)
    rows = [(None, leaked), (1, leaked), (1, made_up_text(1, 80)), (None, made_up_text(2, 80)), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_leaked_test_items(spark, docs, folder).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, rows[2:]))


def test_an_empty_table_gives_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
