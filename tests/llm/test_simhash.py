"""Near-duplicate groups equal those found by comparing all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from pulseboard.llm.simhash import allot_distances, group_bits, near_duplicates, near_pairs, plan_search
from tests.llm.conftest import made_up_text


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    group = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if (marks[a][1] ^ marks[b][1]).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {}
    for (i, _), g in zip(marks, group, strict=True):
        if i is not None:
            first[g] = min(i, first.get(g, i))
    return [(i, m, first.get(g)) for (i, m), g in zip(marks, group, strict=True)]


def test_groups_equal_brute_force(make_docs, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for n in range(40):  # chains of texts that each change one word of the last
        words = made_up_text(100 + n // 8, 150).split()
        for k in range(n % 8):
            words[(k * 17) % 150] = str(k)
        rows.append((100 + n, " ".join(words)))
    rng.shuffle(rows)
    got = near_duplicates(make_docs(rows)).collect()
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got]
    want = plain_groups(rows)
    assert sorted(found, key=str) == sorted(want, key=str)
    assert len({c for *_, c in want}) < len(want) - 10


def test_an_empty_table_gives_no_rows(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("most", [1, 3, 5])
def test_no_pair_within_the_distance_is_missed(spark, most):
    rng = random.Random(most)
    values = set()
    for _ in range(30):
        centre = rng.getrandbits(64) | 0xFFFF  # sixteen bits always agree
        values |= {centre}
        for _ in range(8):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [v - 2**64 if v >> 63 else v for v in sorted(values)]
    bits = np.array([[v >> b & 1 for b in range(64)] for v in values], float)
    search = plan_search(len(values), bits.T @ bits, most)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.src, r.dst) for r in near_pairs(table, search, most).collect()}
    want = {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most
    }
    assert got == want


def test_bits_that_say_little_get_no_search():
    bits = np.random.default_rng(0).integers(0, 2, (500, 64)).astype(float)
    bits[:, :32] = bits[:, :1]  # half of the bits are copies of one
    both = bits.T @ bits
    groups = group_bits(500, both, 2)
    assert sorted(map(set, groups), key=min)[0] == set(range(32))
    _, distances = allot_distances(500, both, groups, 3)
    assert sum(d + 1 for d in distances) == 4
