"""Shards against a plain walk round the ring, their balance, and growth."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import pytest

from pulseboard.llm.queries import sharded_documents
from pulseboard.llm.sharding import arc_places, assign_shards, fill_shards, ring_points, write_shards


def test_ranges_equal_a_plain_walk(spark):
    """Each arc's rows beyond a full shard go to the first one clockwise with room."""
    shards, points = 5, 4
    ring = ring_points(spark, shards, points)
    owner = {r.arc: r.shard for r in ring.collect()}
    loads = {arc: (arc * 7) % 23 if arc % 3 else 0 for arc in owner} | {8: 400}
    table = spark.createDataFrame(list(loads.items()), "arc int, n long")
    found = defaultdict(dict)
    for r in fill_shards(ring, table, shards).collect():
        for rank in range(r.low, r.high):
            found[r.arc][rank] = r.shard, r.slot + rank - r.low

    total = sum(loads.values())
    room = {s: total // shards + (s < total % shards) for s in range(shards)}
    want, queue = defaultdict(dict), []
    kept = {}
    for arc in sorted(owner):
        kept[arc] = min(loads[arc], room[owner[arc]])
        room[owner[arc]] -= kept[arc]
        for rank in range(kept[arc]):
            want[arc][rank] = owner[arc]
    for lap in range(2):
        for arc in sorted(owner):
            if not lap:
                queue += [(arc, rank) for rank in range(kept[arc], loads[arc])]
            while queue and room[owner[arc]]:
                of, rank = queue.pop(0)
                want[of][rank] = owner[arc]
                room[owner[arc]] -= 1
    assert {a: {r: s for r, (s, _) in ranks.items()} for a, ranks in found.items()} == want
    slots = defaultdict(list)
    for ranks in found.values():
        for shard, slot in ranks.values():
            slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_place_has_the_next_point(spark):
    ring = ring_points(spark, 3, 5)
    points = sorted((r.place, r.arc) for r in ring.collect())
    arc_of = {r.place: r.arc for r in arc_places(ring).collect()}
    for place in range(0, 1 << 16, 97):
        assert arc_of.get(place, 1) == next((arc for p, arc in points if p >= place), 1)


def test_odd_rows_and_a_hot_id_are_spread_evenly(make_docs, odd_rows):
    rows = odd_rows + [(77, "same")] * 100 + [(n, "é") for n in range(100, 200)]
    found = assign_shards(make_docs(rows), shards=7, keep=("spans",)).collect()
    sizes = lambda t: len((t or "").encode()) + 8
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(i), sizes(t)) for i, t in rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert {r.text_crc32 for r in found if r.doc_id == 77} == {zlib.crc32(b"same")}
    assert {r.spans for r in found} == {"x"}


def test_one_more_shard_moves_few_rows(make_docs):
    docs = make_docs([(n, str(n)) for n in range(4000)])
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_few_rows_and_none(make_docs):
    assert {r.slot for r in assign_shards(make_docs([(1, "a"), (2, "b")])).collect()} == {0}
    assert assign_shards(make_docs([])).count() == 0


def test_shards_are_written_apart(spark, make_docs, tmp_path):
    write_shards(assign_shards(make_docs([(n, "a") for n in range(9)]), shards=3), f"{tmp_path}/out")
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} == {f"shard={n}" for n in range(3)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_fill_the_shards_evenly(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = sharded_documents(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
