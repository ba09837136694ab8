"""Removed words equal those of a plain search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from pulseboard.llm import repeats
from tests.llm.conftest import made_up_text


def plain_removal(rows, window):
    seen, out = {}, {}
    last = float("inf")
    for doc_id, text in sorted(set(rows), key=lambda r: (last if r[0] is None else r[0], r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for p in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[p : p + window]), (doc_id, text, p)) != (doc_id, text, p):
                gone |= set(range(p, p + window))
        out[doc_id, text] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return sorted(((r[0], *out[r]) for r in rows), key=str)


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("window", [20, 7])
def test_removal_equals_plain_search(make_docs, odd_rows, monkeypatch, small, window):
    if small:  # many chunks and ranges
        monkeypatch.setattr(repeats, "CHUNK_BYTES", 9_000)
        monkeypatch.setattr(repeats, "RANGE_BYTES", 20_000)
    rng = random.Random(window)
    passages = [made_up_text(500 + n, rng.randint(window - 2, 3 * window)) for n in range(12)]
    rows = list(odd_rows)
    for n in range(60):
        parts = [made_up_text(1000 + n, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 4)):
            parts += [rng.choice(passages), made_up_text(rng.randint(0, 9**9), rng.randint(0, 12))]
        rows.append((100 + n, "\n".join(parts)))
    rows.append((300, "same word " * 200))
    got = repeats.remove_repeats(make_docs(rows), window).collect()
    found = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str)
    assert found == plain_removal(rows, window)
    for r in got:
        assert sum(s.end - s.start for s in r.repeats) == r.n_removed


def test_an_empty_table_gives_no_rows(make_docs):
    assert repeats.remove_repeats(make_docs([])).count() == 0
