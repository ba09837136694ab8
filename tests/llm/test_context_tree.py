"""The context tree against plain context-tree weighting, and scores on odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm.context_tree import (
    code_scores,
    context_codes,
    merged,
    mix_top,
    score_documents,
    weigh_root,
)
from pulseboard.llm.queries import document_scores


def test_weights_equal_a_recursive_tree(make_docs):
    """With every context kept, the chance of each bit is the tree's own definition."""
    texts, depth = ["abba", "abab ab", "b"], 2
    asked = ["ab", "ba", "abba", ""]
    docs = make_docs(list(enumerate(texts + asked)))
    found = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 3, depth).collect()}
    seen: dict = {}
    for text in texts:
        data = b"\xff" * depth + text.encode() + b"\xff"
        for p in range(depth, len(data)):
            for d in range(depth + 1):
                for bit in range(8):
                    node = (data[p - d : p], data[p] >> (8 - bit), bit)
                    seen.setdefault(node, [0, 0])[data[p] >> (7 - bit) & 1] += 1

    def estimate(a, b):
        return math.exp(
            math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        )

    def weighted(context, node):
        own = estimate(*seen.get((context, *node), (0, 0)))
        if len(context) == depth:
            return own
        deeper = [c for c, *rest in seen if len(c) == len(context) + 1 and c[1:] == context and tuple(rest) == node]
        return (own + math.prod(weighted(c, node) for c in deeper)) / 2

    def chance(context, node, value):
        a, b = seen.get((context, *node), (0, 0))
        own = ((b if value else a) + 0.5) / (a + b + 1)
        if len(context) == depth:
            return own
        share = estimate(a, b) / 2 / weighted(context, node)
        whole = full[len(full) - len(context) - 1 :]
        return share * own + (1 - share) * chance(whole, node, value)

    for number, text in enumerate(asked, 3):
        data, total = b"\xff" * depth + text.encode() + b"\xff", 0.0
        for p in range(depth, len(data)):
            full = data[:p]
            for bit in range(8):
                total += math.log10(chance(b"", (data[p] >> (8 - bit), bit), data[p] >> (7 - bit) & 1))
        assert found[number] == pytest.approx(total, rel=1e-4)


def test_chances_of_a_byte_add_up_to_one():
    depth, raw = 3, np.frombuffer(b"\xff" * 3 + b"some words " * 50, np.uint8)
    seen = context_codes(raw, np.arange(depth, len(raw)), depth)
    every = (np.unique(seen >> 8)[:, None] << 8 | np.arange(256)).ravel()
    codes, counts = merged([seen, every], [np.ones_like(seen), np.zeros_like(every)])
    root, whole = weigh_root(codes, counts, depth)
    above = mix_top(root.codes, root.counts, whole, depth)
    scores = code_scores(codes, counts, depth, root.codes, above)
    assert np.allclose((10.0**scores).reshape(-1, 256).sum(axis=1), 1, atol=1e-4)


def test_rare_contexts_count_however_large_the_corpus(make_docs):
    """Words taught three times are known, also among a million other bytes."""
    rng = random.Random(5)
    rare, other = (" ".join("".join(rng.choices(ascii_lowercase, k=12)) for _ in range(60)) for _ in range(2))
    rows = [(n, "common text " * 1000) for n in range(90)] + [(100 + n, rare) for n in range(3)]
    docs = make_docs([*rows, (200, rare), (201, other)])
    found = {r.doc_id: r.bits_per_byte for r in score_documents(docs, F.col("doc_id") < 200).collect()}
    assert found[200] < 0.5 * found[201]


def test_word_model_equals_a_plain_count(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    training = F.col("doc_id") > 4
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    taught = [split(t) for i, t in odd_rows if i is not None and i > 4]
    counts = Counter(w for words in taught for w in words)
    total, kinds = sum(counts.values()) + len(taught), len(counts) + 1
    weight = lambda c: math.log10((c + 0.5) / (total + 0.5 * (kinds + 1)))
    for share in (0.001, 0.5):  # words known everywhere, and words joined
        got = score_documents(docs, training, depth=2, frequent_share=share).collect()
        want = []
        for i, text in odd_rows:
            words = split(text)
            score = sum(weight(counts[w]) for w in words) + weight(len(taught))
            want.append((str(i), len(words) + 1, sum(counts[w] > 0 for w in words) + 1, total, round(score, 4)))
        found = [(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got]
        assert sorted(found) == sorted(want)
        assert all(r.score < 0 for r in got)


def test_without_training_or_rows(make_docs):
    (row,) = score_documents(make_docs([(1, "ab")]), F.lit(False)).collect()
    assert row.score == pytest.approx(-3 * math.log10(256), rel=1e-5)
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert score_documents(make_docs([]), F.lit(True)).count() == 0


def test_unseen_texts_score_better_than_by_single_words(spark, data_root):
    found = document_scores(spark, os.path.join(data_root, "sf0.1")).where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
