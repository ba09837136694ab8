"""Language-model scores of texts by context-tree weighting.

A text is a string of bytes, each byte eight yes-or-no decisions. For every
decision there is a tree of contexts, the bytes before it. Each context has a
Krichevsky-Trofimov estimate from its own counts, and the tree mixes the estimates
of all depths by how well each has explained the training texts. Scores are
log10-probabilities of whole texts, which give the code length per byte.

The tree holds every context of the training texts and so grows with them. It is
never in one place: the subtrees below the two nearest bytes are weighed in tasks
of their own, and the driver only joins their roots. Texts are kept in chunks, which
get the scores of the contexts that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.batches import split_words, text_slices
from pulseboard.session import checkpoint_dir

#: Ends each text and stands before its first byte: a byte that no text holds.
EDGE = 0xFF

#: Depth of the contexts whose subtrees are weighed apart from one another. There are
#: at most 65,536 of them, and only the tree above them is put together on the driver.
ROOT = 2

#: Groups that the subtrees are dealt into, at least. Beyond as many chunks of text there is
#: one for each chunk, so that a group stays as large as it is.
SHARDS = 256

#: Text whose contexts are looked up together, and text handled at once.
CHUNK_BYTES, PART_BYTES = 16 << 20, 2 << 20


def text_bytes(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as bytes with A-Z in lower case, ``depth`` edges before and one after each.

    Also returns where each text starts, with its edges (one more than texts).
    """
    lower = pc.ascii_lower(texts).cast(pa.large_binary())
    before, after, none = (
        pa.scalar(bytes([EDGE]) * n, pa.large_binary()) for n in (depth, 1, 0)
    )
    joined = pc.binary_join_element_wise(before, lower, after, none)
    starts = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False)))
    return np.frombuffer(joined.buffers()[2], np.uint8, int(starts[-1])), starts.astype(np.int64)


def coded(raw: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the bytes to code: all but the edges before each text."""
    own = np.ones(len(raw), bool)
    for k in range(depth):
        own[starts[:-1] + k] = False
    return np.flatnonzero(own)


def context_codes(raw: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The bytes before each position, the nearest highest, and in the lowest eight
    bits the byte itself. In this order the contexts of a subtree stand together."""
    code = np.zeros(max(len(raw) - depth, 0), np.int64)
    for k in [*range(1, depth + 1), 0]:
        code <<= 8
        code |= raw[depth - k : len(raw) - k]
    return code[at - depth]


def merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    every, n = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(every, kind="stable")  # fast for codes in order one after another
    every = every[order]
    begin = np.flatnonzero(np.diff(every, prepend=-1))
    return every[begin], np.add.reduceat(n[order], begin) if len(begin) else n


def merged_in_turn(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As ``merged``, of parts that are never held together.

    They are merged once there is as much of them as of what is merged already.
    """
    whole = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > max(len(whole[0]), 1 << 20):
            whole = merged(*map(list, zip(whole, *waiting, strict=True)))
            waiting, size = [], 0
    return merged(*map(list, zip(whole, *waiting, strict=True)))


def packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: all first bytes, then all second ones, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.Codec("zstd").compress(planes, asbytes=True)


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.Codec("zstd").decompress(data, count * width)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, count).T).view(kind)[:, 0]


def log_factorials(n: np.ndarray, half: int) -> np.ndarray:
    """ln n!, or with ``half`` ln Gamma(n + 1/2) - ln Gamma(1/2); large n by Stirling's series."""
    found = SMALL[half][np.minimum(n, len(SMALL[half]) - 1)]
    far = np.flatnonzero(n >= len(SMALL[half]))
    x = n[far] + (0.5 if half else 1.0)
    found[far] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    found[far] -= 0.5 * np.log(np.pi) * half
    return found


SMALL = [np.append(0, np.cumsum(np.log(np.arange(1, 4096) - shift))) for shift in (0.0, 0.5)]


@dataclass
class Level:
    """The contexts of one depth with their next bytes, in order."""

    codes: np.ndarray
    counts: np.ndarray
    parent: np.ndarray | None = None  # row of the next lower depth


def levels_of(codes: np.ndarray, counts: np.ndarray, depth: int, least: int) -> list[Level]:
    """Counts at the depths from ``least`` to ``depth``, from those at the last."""
    levels = [Level(codes, counts)]
    for _ in range(depth - least):
        last = levels[0]
        shorter, last.parent = np.unique(last.codes >> 16 << 8 | last.codes & 0xFF, return_inverse=True)
        sums = np.bincount(last.parent, last.counts, len(shorter)).astype(np.int64)
        levels.insert(0, Level(shorter, sums))
    return levels


class Decision:
    """One of a byte's eight decisions, the highest bit first, in all contexts of some depths.

    A node is a context with the bits decided before.
    """

    def __init__(self, levels: list[Level], bit: int) -> None:
        self.begin, self.node, self.total, self.ones, self.parent = [], [], [], [], []
        for level in levels:
            new = np.diff(level.codes >> (8 - bit), prepend=-1) != 0
            begin = np.flatnonzero(new)
            if level.parent is not None:
                self.parent.append(self.node[-1][level.parent[begin]])
            self.begin.append(begin)
            self.node.append(np.cumsum(new) - 1)
            self.total.append(np.add.reduceat(level.counts, begin))
            self.ones.append(np.add.reduceat(level.counts * (level.codes >> (7 - bit) & 1), begin))

    def weigh(self, below: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log-probability that the mixture gives the training texts at the lowest depth,
        and at each depth the share in it of the contexts' own estimates.

        ``below`` has the log-probabilities at the last depth, if that has deeper ones.
        """
        shares: list[np.ndarray] = []
        for d in range(len(self.total) - 1, -1, -1):
            total, ones = self.total[d], self.ones[d]
            if d == len(self.total) - 1 and below is not None:
                shares.append(np.empty(0))
                continue
            own = log_factorials(ones, 1) + log_factorials(total - ones, 1) - log_factorials(total, 0)
            if d == len(self.total) - 1:
                below = own
                shares.append(np.ones(len(own)))
                continue
            deeper = np.bincount(self.parent[d], below, len(own))
            below = np.logaddexp(own, deeper) - np.log(2)
            shares.append(np.exp(own - np.log(2) - below))
        return below, shares[::-1]

    def mix(self, shares: list[np.ndarray], above: np.ndarray) -> np.ndarray:
        """Carry the mixture down: the chance of a one so far and the weight that is left,
        for each node of the last depth."""
        for d, share in enumerate(shares):
            if d:
                above = above[:, self.parent[d - 1]]
            if not len(share):
                break
            chance, left = above
            estimate = (self.ones[d] + 0.5) / (self.total[d] + 1)
            above = np.stack([chance + left * share * estimate, left * (1 - share)])
        return above


def weigh_root(codes: np.ndarray, counts: np.ndarray, depth: int) -> tuple[Level, np.ndarray]:
    """The subtrees' root contexts, and for each of their rows the eight log-probabilities."""
    levels = levels_of(codes, counts, depth, min(ROOT, depth))
    whole = np.empty((len(levels[0].codes), 8))
    for bit in range(8):
        decision = Decision(levels, bit)
        whole[:, bit] = decision.weigh()[0][decision.node[0]]
    return levels[0], whole


def mix_top(codes: np.ndarray, counts: np.ndarray, whole: np.ndarray, depth: int) -> np.ndarray:
    """What the tree above the roots hands down to each of their rows: 8 x 2 x rows."""
    levels = levels_of(codes, counts, min(ROOT, depth), 0)
    above = np.empty((8, 2, len(codes)))
    for bit in range(8):
        decision = Decision(levels, bit)
        start = np.tile([[0.0], [1.0]], len(decision.total[0]))
        if len(levels) > 1:
            _, shares = decision.weigh(whole[decision.begin[-1], bit])
            start = decision.mix(shares, start)
        above[bit] = start[:, decision.node[-1]]
    return above


def code_scores(
    codes: np.ndarray, counts: np.ndarray, depth: int, root_codes: np.ndarray, above: np.ndarray
) -> np.ndarray:
    """Log10-probability of each code's byte after its context."""
    levels = levels_of(codes, counts, depth, min(ROOT, depth))
    above = above[:, :, np.searchsorted(root_codes, levels[0].codes)]
    score = np.zeros(len(codes))
    for bit in range(8):
        decision = Decision(levels, bit)
        one = decision.mix(decision.weigh()[1], above[bit][:, decision.begin[0]])[0][decision.node[-1]]
        score += np.log10(np.where(codes >> (7 - bit) & 1, one, 1 - one))
    return score


def in_chunks(texts: DataFrame) -> DataFrame:
    """Runs of rows as single compressed values: ``chunk`` and ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = count = 0

        def chunk() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as stream:
                for rows in held:
                    stream.write_batch(rows)
            values = [pa.array([first + count]), pa.array([sink.getvalue().to_pybytes()])]
            return pa.RecordBatch.from_arrays(values, ["chunk", "rows"])

        for rows, part in text_slices(batches, most_bytes=PART_BYTES):
            held.append(rows)
            size += pc.sum(pc.binary_length(part)).as_py()
            if size >= CHUNK_BYTES:
                yield chunk()
                held, size, count = [], 0, count + 1
        if held:
            yield chunk()

    return texts.mapInArrow(run, "chunk long, rows binary")


def rows_of(chunk: pa.Scalar) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    return text_slices(iter(pa.ipc.open_stream(chunk.as_buffer())), most_bytes=PART_BYTES)


def taught_codes(chunk: pa.Scalar, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of each part of a chunk, with how often its training texts have them."""
    for rows, part in rows_of(chunk):
        raw, starts = text_bytes(part, depth)
        taught = rows.column("training").to_numpy(zero_copy_only=False)
        code = context_codes(raw, coded(raw, starts, depth), depth) << 1
        code |= np.repeat(taught, np.diff(starts) - depth)
        code, n = np.unique(code, return_counts=True)
        yield code >> 1, n * (code & 1)


def count_contexts(chunks: DataFrame, depth: int, shards: int) -> DataFrame:
    """The distinct codes of each chunk by shard, with how often training texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*batch.columns, strict=True):
                codes, n = merged_in_turn(taught_codes(data, depth))
                root = codes >> 8 * (depth + 1 - min(ROOT, depth))
                shard = (root * 40503 & 0xFFFF) * shards >> 16
                order = np.argsort(shard, kind="stable")
                ends = np.cumsum(np.bincount(shard, minlength=shards))
                parts = [(k, order[a:b]) for k, (a, b) in enumerate(pairwise([0, *ends])) if b > a]
                columns = {
                    "shard": pa.array([k for k, _ in parts], pa.int32()),
                    "chunk": pa.array([chunk.as_py()] * len(parts), pa.int64()),
                    "size": pa.array([len(at) for _, at in parts], pa.int64()),
                    "codes": pa.array([packed(np.diff(codes[at], prepend=0)) for _, at in parts]),
                    "counts": pa.array([packed(n[at]) for _, at in parts]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return chunks.mapInArrow(run, "shard int, chunk long, size long, codes binary, counts binary")


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """The rows of each shard, which follow one another, and its distinct codes with counts."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=itemgetter("shard")):
        held: list[dict] = []

        def parts(group: Iterator[dict] = group, held: list[dict] = held) -> Iterator[tuple]:
            for row in group:
                held.append(row)
                yield codes_in(row), unpacked(row["counts"], row["size"], np.int64)

        codes, counts = merged_in_turn(parts())
        yield held, codes, counts


def codes_in(row: dict) -> np.ndarray:
    return np.cumsum(unpacked(row["codes"], row["size"], np.int64))


def score_contexts(chunks: DataFrame, depth: int) -> DataFrame:
    """Log10-probability of every byte after its context: for each chunk, its codes and
    their ``scores`` in some rows."""
    # Checkpointed partitions keep their rows in order, so that shards stay together.
    shards = min(max(SHARDS, chunks.count()), 1 << 16)
    found = count_contexts(chunks, depth, shards).repartition("shard").sortWithinPartitions("shard").checkpoint()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, counts in by_shard(batches):
            root, whole = weigh_root(codes, counts, depth)
            values = [pa.array([x.tobytes()]) for x in (root.codes, root.counts, whole)]
            yield pa.RecordBatch.from_arrays(values, ["codes", "counts", "whole"])

    roots = found.mapInArrow(weigh, "codes binary, counts binary, whole binary").toArrow()
    codes, counts, whole = (
        np.frombuffer(b"".join(roots.column(name).to_pylist()), kind)
        for name, kind in (("codes", np.int64), ("counts", np.int64), ("whole", np.float64))
    )
    order = np.argsort(codes)
    root_codes = codes[order]
    above = mix_top(root_codes, counts[order], whole.reshape(-1, 8)[order], depth)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, counts in by_shard(batches):
            scores = code_scores(codes, counts, depth, root_codes, above).astype(np.float32)
            for row in rows:
                own = packed(scores[np.searchsorted(codes, codes_in(row))])
                values = [pa.array([x]) for x in (row["chunk"], row["size"], row["codes"], own)]
                yield pa.RecordBatch.from_arrays(values, ["chunk", "size", "codes", "scores"])

    return found.mapInArrow(score, "chunk long, size long, codes binary, scores binary")


def text_scores(part: pa.Array, depth: int, codes: pa.Array, scores: np.ndarray) -> np.ndarray:
    """Log10-probability of each text, its end included."""
    raw, starts = text_bytes(part, depth)
    code = context_codes(raw, coded(raw, starts, depth), depth)
    each = scores[pc.index_in(pa.array(code), codes).to_numpy()].astype(np.float64)
    return np.add.reduceat(each, starts[:-1] - depth * np.arange(len(part)))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches):
            words, _ = split_words(part, lower=True)
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays(
                [found.field(0).cast(pa.string()), found.field(1)], ["word", "n"]
            )

    counts = texts.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 6,
    frequent_share: float = 2.0**-20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every row's text by a model of the rows for which ``training`` holds.

    Returns ``doc_id``, ``n_bytes``, ``score`` (log10-probability of the text and
    its end), ``bits_per_byte``, and for comparison a model of single words:
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score`` (log10-probability of the tokens, half a
    count being added to each).

    Words with at least ``frequent_share`` of all training tokens, at most
    ``1 / frequent_share`` of them, go to every task; the counts of the others are
    joined. A null text is an empty one. Repeated rows are scored alike, and a null
    id stays null. If ``training`` holds nowhere, or is null, nothing is learned from
    the row; a model without training gives every byte the same chance.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    ).withColumn("text_hash", F.hash("text"))
    taught = texts.where("training")
    checkpoint_dir(docs.sparkSession)
    chunks = in_chunks(texts.select("doc_id", "text", "text_hash", "training")).checkpoint()
    contexts = score_contexts(chunks, depth)

    counts = count_words(taught).checkpoint()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    ends = taught.count()
    total = words + ends
    every = total + 0.5 * (distinct + (ends > 0) + 1)
    frequent = counts.where(F.col("n") >= frequent_share * total).toArrow().combine_chunks()
    known = frequent.column("word").combine_chunks().cast(pa.large_string())
    weight = np.log10((np.append(frequent.column("n").to_numpy(), ends) + 0.5) / every)

    def run(chunk: pa.Table, found_in: pa.Table) -> pa.Table:
        rows_in = found_in.to_pylist()
        codes = pa.array(np.concatenate([codes_in(row) for row in rows_in]))
        scores = np.concatenate([unpacked(row["scores"], row["size"], np.float32) for row in rows_in])
        done = []
        for rows, part in rows_of(chunk.column("rows")[0]):
            found, starts = split_words(part, lower=True)
            at = pc.fill_null(pc.index_in(found, known), -1).to_numpy()
            sums = np.append(0, np.cumsum(np.where(at >= 0, weight[at], 0.0)))[starts]
            seen = np.append(0, np.cumsum(at >= 0))[starts]
            columns = {
                "doc_id": rows.column(0),
                "text_hash": rows.column(2),
                "n_bytes": pc.binary_length(part).cast(pa.int64()),
                "score": pa.array(text_scores(part, depth, codes, scores)),
                "n_tokens": pa.array(np.diff(starts) + 1),
                "n_frequent": pa.array(np.diff(seen) + (ends > 0)),
                "frequent_score": pa.array(np.diff(sums) + weight[-1]),
            }
            done.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(done)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            found, starts = split_words(part, lower=True)
            rare = pc.is_null(pc.index_in(found, known)).to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(rows.num_rows), np.diff(starts))[rare]
            names = found.filter(pa.array(rare)).dictionary_encode()
            cell = of * max(len(names.dictionary), 1) + names.indices.to_numpy()
            cells, n = np.unique(cell, return_counts=True)
            of, name = np.divmod(cells, max(len(names.dictionary), 1))
            columns = {
                "doc_id": rows.column(0).take(pa.array(of)),
                "text_hash": rows.column(2).take(pa.array(of)),
                "word": names.dictionary.take(pa.array(name)).cast(pa.string()),
                "n": pa.array(n),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = texts.schema["doc_id"].dataType.simpleString()
    key = texts.select("doc_id", "text", "text_hash")
    scored = chunks.groupBy("chunk").cogroup(contexts.groupBy("chunk")).applyInArrow(
        run,
        f"doc_id {kind}, text_hash int, n_bytes long, score double, n_tokens long, "
        "n_frequent long, frequent_score double",
    )
    rare = key.mapInArrow(rare_words, f"doc_id {kind}, text_hash int, word string, n long")
    seen = F.coalesce("seen", F.lit(0))
    each = rare.join(counts.withColumnRenamed("n", "seen"), "word", "left").select(
        "doc_id",
        "text_hash",
        (F.col("n") * F.log10((seen + 0.5) / every)).alias("rare_score"),
        F.when(seen > 0, F.col("n")).otherwise(0).alias("n_rare"),
        F.lit(0).alias("copies"),
    )
    # Repeated rows add their words up; counting the rows gives each its share.
    nothing = key.select("doc_id", "text_hash", F.lit(0.0), F.lit(0).cast("long"), F.lit(1))
    sums = (
        each.union(nothing)
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"))
        .agg(
            (F.sum("rare_score") / F.sum("copies")).alias("rare_score"),
            (F.sum("n_rare") / F.sum("copies")).cast("long").alias("n_rare"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    return scored.join(sums, same).select(
        "doc_id",
        "n_bytes",
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        "n_tokens",
        (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.col("rare_score")).alias("base_score"),
    )
