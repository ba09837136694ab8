"""Removal of word sequences that occur earlier in the corpus.

Every document is cut into blocks of words that don't overlap. A long enough
repeat holds at least one whole block of each place where it stands, so the blocks
are indexed and probed with every rolling window of the same length. Where probes
hit, the windows of full length around them are compared over the whole corpus,
and neighbouring repeats join into maximal ones.

Documents are dealt into chunks by their id, and word hashes into ranges. A chunk
sends each range its distinct hashes as one packed row, so a passage that a third
of all documents share is one number from each chunk. Answers come back as packed
rows, too. Texts are shuffled once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.batches import split_words

#: Bytes of text in a chunk, and bytes of text whose hashes make a range.
CHUNK_BYTES, RANGE_BYTES = 8 << 20, 32 << 20

FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """The documents of a chunk in order of their ids, and their words' hashes.

    Rows that repeat an id and a text are one document.
    """

    def __init__(self, table: pa.Table, window: int):
        table = table.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = table.column("doc_id").combine_chunks()
        texts = pc.fill_null(table.column("text").combine_chunks(), "").cast(pa.large_string())
        new = np.ones(len(ids), bool)
        if len(ids) > 1:
            order = pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy()
            for i in np.flatnonzero(order[1:] == order[:-1]) + 1:
                new[i] = ids[i] != ids[i - 1] and ids[i].is_valid or texts[i] != texts[i - 1]
        self.ids, self.document = ids, np.cumsum(new) - 1
        self.order = pc.fill_null(ids, np.iinfo(np.int64).max).filter(pa.array(new)).to_numpy()
        self.words, self.starts = split_words(texts.filter(pa.array(new)), lower=False)
        named = self.words.dictionary_encode()
        each = np.fromiter(
            (xxhash.xxh64_intdigest(w) for w in named.dictionary.to_pylist()),
            np.uint64,
            len(named.dictionary),
        )
        self.hashes = each[named.indices.to_numpy()]
        self.window, self.block = window, (window + 1) // 2
        self.sizes = np.diff(self.starts)
        self.place = np.arange(len(self.words)) - np.repeat(self.starts[:-1], self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place

    def rolled(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on; of no meaning near the end."""
        out, done = np.zeros(len(self.hashes), np.uint64), 0
        part, size = self.hashes, 1
        while size <= length:  # by doubling: runs of 1, 2, 4 ... words
            if length & size:
                shifted = np.zeros_like(out)
                shifted[: len(out) - done] = part[done:]
                out = out * power(size) + shifted
                done += size
            ahead = np.zeros_like(part)
            ahead[: max(len(part) - size, 0)] = part[size:]
            part, size = part * power(size) + ahead, 2 * size
        out = (out ^ out >> np.uint64(32)) * FACTOR
        return out ^ out >> np.uint64(29)

    def block_codes(self, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a block can start, and its hash: range above, 32 bits below."""
        long = np.repeat(self.sizes >= self.window, self.sizes)
        at = np.flatnonzero(long & (self.left >= self.block))
        return at, in_ranges(self.rolled(self.block)[at], ranges, np.uint64(0xFFFFFFFF))


def power(n: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), n, 1 << 64))


def in_ranges(hashes: np.ndarray, ranges: int, low: np.uint64) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32) | hashes & low


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def packed(values: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in values], pa.binary())


def remove_repeats(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window repeats if the same words also start earlier: in a document of a smaller
    id, or earlier in the same one. Windows are judged on the input, not on what is
    left of it. Words stand between ASCII white space and count as written.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept``
    (the words left, joined by single spaces) and ``repeats`` (``start`` and ``end`` of
    each removed stretch, in words, the end exclusive).

    Ids are integers; null ids come after all others. A null text has no words. Rows
    that repeat an id and a text are one document, returned as often as it came. Of
    different texts with one id, the smaller text comes first. Windows are compared by
    64-bit hashes.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = math.ceil((size + 1) / CHUNK_BYTES), math.ceil((size + 1) / RANGE_BYTES)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def by_range(chunk: int, codes: np.ndarray, *columns: np.ndarray) -> list[tuple]:
        """Rows of a range, the chunk and what belongs to the range of each column."""
        cuts = np.searchsorted(codes, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        return [
            (r, chunk, *[c[a:b] for c in columns])
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        at, codes = chunk.block_codes(ranges)
        blocks = np.unique(codes[chunk.place[at] % chunk.block == 0])
        found, counts = np.unique(codes, return_counts=True)
        found = np.repeat(found, np.minimum(counts, 2))  # twice: more than one is all that matters
        rows = by_range(key[0].as_py(), found, found.astype("<u4"), is_in(found, blocks))
        return pa.table(
            {
                "range": pa.array([r[0] for r in rows], pa.int64()),
                "chunk": pa.array([r[1] for r in rows], pa.int64()),
                "probes": packed([r[2] for r in rows]),
                "blocks": packed([np.packbits(r[3]) for r in rows]),
            }
        )

    def match(table: pa.Table) -> pa.Table:
        probes = unpacked(table.column("probes"), "<u4")
        bits = unpacked(table.column("blocks"), "u1")
        blocks = [p[np.unpackbits(b, count=len(p)).view(bool)] for p, b in zip(probes, bits, strict=True)]
        found = np.sort(np.concatenate(probes))
        again = np.unique(found[1:][found[1:] == found[:-1]])
        hits = again[is_in(again, np.unique(np.concatenate(blocks)))]
        own = [np.unique(p[is_in(p, hits)]) for p in probes]
        return pa.table(
            {"chunk": table.column("chunk"), "range": table.column("range"), "hits": packed(own)}
        )

    def compare(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        at, codes = chunk.block_codes(ranges)
        hits = [
            h.astype(np.uint64) | np.uint64(r << 32)
            for r, h in zip(
                answers.column("range").to_pylist(), unpacked(answers.column("hits"), "<u4"), strict=True
            )
        ]
        near = np.zeros(len(chunk.words) + window + 1, np.int64)
        hit = at[is_in(codes, np.sort(np.concatenate(hits)))] if hits else at[:0]
        near[hit + 1] = 1
        near = np.cumsum(near)
        start = np.flatnonzero(chunk.left >= window)
        start = start[near[start + window - chunk.block + 1] > near[start]]
        whole = chunk.rolled(window)[start]
        code = in_ranges(whole, ranges, np.uint64(0))
        order = np.lexsort((start, whole, code))
        code, whole, start = code[order], whole[order], start[order]
        first = np.append(True, whole[1:] != whole[:-1])[: len(whole)]
        code, whole, start = code[first], whole[first], start[first]
        document = np.searchsorted(chunk.starts, start, side="right") - 1
        rows = by_range(key[0].as_py(), code, whole, chunk.order[document])
        return pa.table(
            {
                "range": pa.array([r[0] for r in rows], pa.int64()),
                "chunk": pa.array([r[1] for r in rows], pa.int64()),
                "windows": packed([r[2] for r in rows]),
                "documents": packed([r[3] for r in rows]),
            }
        )

    def settle(table: pa.Table) -> pa.Table:
        windows = unpacked(table.column("windows"), "<u8")
        whole = np.concatenate(windows)
        document = np.concatenate(unpacked(table.column("documents"), "<i8"))
        order = np.lexsort((document, whole))
        same = np.append(False, whole[order][1:] == whole[order][:-1])
        later = np.zeros(len(whole), bool)
        later[order[same]] = True  # an id lies in one chunk, so no two are equal here
        cuts = np.cumsum([len(w) for w in windows])[:-1]
        lost = [w[x] for w, x in zip(windows, np.split(later, cuts), strict=True)]
        return pa.table({"chunk": table.column("chunk"), "lost": packed(lost)})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        start = np.flatnonzero(chunk.left >= window)
        whole = chunk.rolled(window)[start]
        _, first, at = np.unique(whole, return_index=True, return_inverse=True)
        again = first[at] != np.arange(len(whole))
        lost = unpacked(answers.column("lost"), "<u8")
        if lost:
            again |= is_in(whole, np.sort(np.concatenate(lost)))
        cover = np.zeros(len(chunk.words) + 1, np.int64)
        np.add.at(cover, start[again], 1)
        np.add.at(cover, start[again] + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.append(0, np.cumsum(gone))[chunk.starts]
        offsets = pa.array(chunk.starts - removed, pa.int32())
        left = chunk.words.filter(pa.array(~gone)).cast(pa.string())
        kept = pc.binary_join(pa.ListArray.from_arrays(offsets, left), " ")
        repeats = [[] for _ in chunk.sizes]
        before = np.append(False, gone[:-1])[: len(gone)] & (chunk.place > 0)
        after = np.append(gone[1:], False)[: len(gone)] & (chunk.left > 1)
        begins, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
        of = np.searchsorted(chunk.starts, begins, side="right") - 1
        for i, a, b in zip(of, chunk.place[begins].tolist(), chunk.place[ends].tolist(), strict=True):
            repeats[i].append({"start": a, "end": b + 1})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        document = pa.array(chunk.document)
        return pa.table(
            {
                "doc_id": chunk.ids,
                "n_words": pa.array(chunk.sizes).take(document),
                "n_removed": pa.array(np.diff(removed)).take(document),
                "kept": kept.take(document),
                "repeats": pa.array(repeats, spans).take(document),
            }
        )

    probes = dealt.groupBy("chunk").applyInArrow(
        probe, "range long, chunk long, probes binary, blocks binary"
    )
    hits = probes.groupBy("range").applyInArrow(match, "chunk long, range long, hits binary")
    windows = (
        dealt.groupBy("chunk")
        .cogroup(hits.groupBy("chunk"))
        .applyInArrow(compare, "range long, chunk long, windows binary, documents binary")
    )
    lost = windows.groupBy("range").applyInArrow(settle, "chunk long, lost binary")
    return (
        dealt.groupBy("chunk")
        .cogroup(lost.groupBy("chunk"))
        .applyInArrow(
            remove,
            "doc_id long, n_words long, n_removed long, kept string, "
            "repeats array<struct<start: long, end: long>>",
        )
    )
