"""Test items are found exactly where a document holds enough of their shingles."""

from __future__ import annotations

import re

from pulseboard.llm.decontaminate import find_test_items
from tests.llm.conftest import made_up_text


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_pairs_equal_brute_force(spark, make_docs, odd_rows):
    items = [(n, made_up_text(50 + n, 6 + 9 * n)) for n in range(12)]
    items += [(20, None), (21, ""), (22, "One!"), (23, items[3][1])]
    rows = list(odd_rows)
    for n, text in items[:12]:
        words = text.split()
        for k, kept in enumerate((1.0, 0.9, 0.8, 0.5)):  # pieces of items in long documents
            part = " ".join(words[: round(kept * len(words))])
            rows.append((100 * n + 50 + k, made_up_text(n, 900) + " -- " + part.upper() + ", " + made_up_text(k, 90)))
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, of string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_test_items(make_docs(rows), table).collect()}
    want = {}
    for doc_id, text in rows:
        own = plain_shingles(text)
        for item_id, item in items:
            asked = plain_shingles(item)
            if asked and len(asked & own) / len(asked) >= 0.8:
                want[doc_id, item_id] = len(asked & own) / len(asked)
    assert got == want
    assert len(want) > 20


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([], "item_id int, text string")
    assert find_test_items(make_docs([(1, "some text of a few words")]), items).count() == 0
    some = spark.createDataFrame([(1, "some text of a few words")], "item_id int, text string")
    assert find_test_items(make_docs([]), some).count() == 0
