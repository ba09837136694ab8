"""Near words against a comparison of all pairs, and forms against plain following."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pulseboard.llm import variants
from pulseboard.llm.variants import group_variants, letter_counts, letter_runs, near_in_group, within


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, count: int, letters: str = "abcdé") -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(count)})


def expected(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < 2 * n:
            form = None
        forms[word], rows[word] = form, (n, len(near))
    found = set()
    for word, (n, n_near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, n, n_near, counts.get(forms[word])))
    return found


@pytest.mark.parametrize("group_words", [1 << 13, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, group_words):
    """With small groups the trees' tops have many branches."""
    monkeypatch.setattr(variants, "GROUP_WORDS", group_words)
    rng = random.Random(3)
    counts = {w: int(3 * 2 ** rng.expovariate(0.5)) for w in made_up_words(1, 600)}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    rows += [("abcd", "short")] * 9 + [("eeeeee", "rare")] * 2 + [(None, "x")] * 5
    found = group_variants(spark.createDataFrame(rows, "word string, form string"))
    got = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == expected(counts)


def test_a_tree_finds_all_points_within_a_distance():
    words, asked = made_up_words(4, 500), made_up_words(5, 80)
    points, others = letter_counts(words), letter_counts(asked)
    found = {(i, j) for of, at in within(points, others, 2) for i, j in zip(of.tolist(), at.tolist())}
    far = np.abs(others[:, None] - points).sum(axis=2)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(far <= 2))))


def test_letter_order_decides():
    words = ["abcde", "bacde", "abcdf", "abxde"]
    of, at = near_in_group(5, words, ["abcde", "abde", "cabd"])
    assert sorted(zip(of.tolist(), at.tolist())) == [(0, 2), (0, 3), (1, 0), (1, 3)]


def test_letter_runs_of_odd_rows(make_docs):
    text = "Don't ÉTÉ naïve_x 12 東京 " + "y" * 100_000
    found = letter_runs(make_docs([(1, text), (2, None), (None, "A")])).collect()
    want = {(1, w): 1 for w in ("don", "t", "ÉtÉ", "naïve", "x", "y" * 100_000)} | {(None, "a"): 1}
    assert Counter((r.doc_id, r.word) for r in found) == want


def test_very_long_words_and_none(spark):
    long = "ab" * 20_000
    rows = [(w,) for w in [long] * 3 + [long[1:]] * 6]
    found = {r.n: (r.root == long[1:], r.n_near) for r in group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {3: (True, 1), 6: (True, 1)}
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
