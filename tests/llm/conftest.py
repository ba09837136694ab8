"""Small document tables that the tests of text operators share."""

from __future__ import annotations

import random

import pytest

#: Extra columns whose names operators also use inside or return.
CLASHING = "fingerprint string, spans string, tokens string, start string, part int"


def made_up_text(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    parts = ["ta", "ri", "mo", "len", "sho", "ké", "ur", "ing", "pa", "do"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture
def make_docs(spark):
    """Builds a documents table with clashing extra columns from (doc_id, text) pairs."""

    def make(rows):
        full = [(i, t, "x", "x", "x", "x", 0) for i, t in rows]
        return spark.createDataFrame(full, f"doc_id long, text string, {CLASHING}")

    return make


@pytest.fixture
def odd_rows():
    """Null, empty, blank, short and very long texts, ties, copies and a null id."""
    base = made_up_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n  "),
        (4, "one"),
        (5, "Two  words\x0b here \n end "),
        (6, base),
        (7, base),
        (7, base),
        (8, base + " more"),
        (None, made_up_text(2, 30)),
        (9, made_up_text(3, 40_000)),
        (10, "ÉTÉ 東京 <|endoftext|> \x00 it's"),
    ]
