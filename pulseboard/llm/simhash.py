"""Near-duplicate groups by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole
search. Bits that tend to agree are grouped into partitions, so that some
partitions say much and others little. Each partition gets a distance of its
own, chosen by dynamic programming on estimated candidate counts, such that two
fingerprints within the limit must be within that distance in some partition.
Equal partition values are joined, and every candidate's whole distance is
checked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.batches import split_words, spread, text_slices
from pulseboard.operators.graph import connected_components
from pulseboard.session import checkpoint_dir

BITS = 64


def text_fingerprints(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if over half of the shingle hashes have it.

    A text of fewer words than a shingle is one shingle; one without words gets 0.
    """
    words, starts = split_words(texts, lower=True)
    count = np.diff(starts)
    out = np.zeros(len(count), np.uint64)
    shingles = np.where(count == 0, 0, np.maximum(count - shingle + 1, 1))
    has = shingles > 0
    if not has.any():
        return out
    spaced = pc.binary_join_element_wise(words, pa.scalar("", words.type), pa.scalar(" ", words.type))
    raw = memoryview(spaced.buffers()[2])
    ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    first = spread(starts[:-1], shingles)
    last = first + np.repeat(np.minimum(count, shingle), shingles) - 1
    begins = np.where(first > 0, ends[first - 1], 0).tolist()
    digest = xxhash.xxh64_intdigest
    pairs = zip(begins, (ends[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(raw[a:b], seed) for a, b in pairs), np.uint64, len(first))

    at = (np.cumsum(shingles) - shingles)[has]
    half = shingles[has].astype(np.uint64)
    found = np.zeros(len(at), np.uint64)
    one = np.uint64(1)
    for bit in range(BITS):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & one, at)
        found |= (2 * ones > half).astype(np.uint64) << np.uint64(bit)
    out[has] = found
    return out


def fingerprints(
    docs: DataFrame,
    shingle: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``doc_id``, the columns named in ``keep``, and ``fingerprint`` (a long with the
    64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = text_fingerprints(texts, shingle, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(found)], ["row", "fingerprint"]
            )

    texts = docs.select(
        F.struct(F.col(id_col).alias("doc_id"), *keep).alias("row"), F.col(text_col).alias("text")
    )
    result = T.StructType([texts.schema["row"], T.StructField("fingerprint", T.LongType())])
    return texts.mapInArrow(run, result).select("row.*", "fingerprint")


@dataclass(frozen=True)
class Partition:
    """Bits that are compared together, and how far apart a candidate may be in them."""

    bits: tuple[int, ...]
    distance: int  # -1: the partition isn't searched

    def mask(self, bits: tuple[int, ...] | None = None) -> int:
        """The bits as a signed 64-bit number."""
        whole = sum(1 << bit for bit in (self.bits if bits is None else bits))
        return whole - (1 << BITS) if whole >> (BITS - 1) else whole

    def flips(self) -> list[int]:
        """What turns a value into every value within the distance."""
        return [
            self.mask(some)
            for n in range(self.distance + 1)
            for some in combinations(self.bits, n)
        ]


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j set (64 x 64)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
            bits = bits.astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        counts = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(counts))), pa.array(counts)], ["cell", "n"]
        )

    sums = distinct.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():  # always 4,097 rows
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(count: int, both: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into equal groups, each of bits that correlate with one another."""
    share = np.diag(both) / max(count, 1)
    spread_of = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(count, 1) - np.outer(share, share)) / np.outer(spread_of, spread_of)
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (alike[b, list(left)].max(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allot_distances(
    count: int, both: np.ndarray, groups: list[tuple[int, ...]], most: int
) -> tuple[float, list[int]]:
    """Distances for the groups that cost least, and their estimated rows.

    The distances plus one must add up to ``most + 1``: fingerprints further
    apart than that in every group differ in more than ``most`` bits.
    """
    share = np.diag(both) / max(count, 1)
    costs = []
    for bits in groups:
        apart = np.array([1.0])  # chance of each distance within the group
        for bit in bits:
            differ = 2 * share[bit] * (1 - share[bit])
            apart = np.append(apart * (1 - differ), 0) + np.append(0, apart * differ)
        near = np.cumsum(apart)
        probes = np.cumsum([math.comb(len(bits), n) for n in range(most + 1)])
        costs.append([0.0] + [count * (probes[t] + count * near[t] / 2) for t in range(most + 1)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        best = {
            total: min(
                (best[total - own][0] + cost[own], [*best[total - own][1], own - 1])
                for own in range(min(total, most + 1) + 1)
                if total - own in best
            )
            for total in range(most + 2)
        }
    return best[most + 1]


def plan_search(count: int, both: np.ndarray, most: int) -> list[Partition]:
    """The cheapest partitions and distances, by estimate, for ``most`` differing bits."""
    plans = []
    for parts in range(1, most + 2):
        groups = group_bits(count, both, parts)
        cost, distances = allot_distances(count, both, groups, most)
        plans.append((cost, parts, groups, distances))
    _, _, groups, distances = min(plans)
    return [Partition(g, d) for g, d in zip(groups, distances, strict=True) if d >= 0]


def near_pairs(distinct: DataFrame, search: list[Partition], most: int) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that differ in at most ``most`` bits."""

    def values(name: str, flipped: bool) -> DataFrame:
        cells = F.array(
            *[
                F.struct(
                    F.lit(number).alias("part"),
                    F.col("fingerprint").bitwiseAND(F.lit(part.mask())).alias("value"),
                    F.array(*[F.lit(x) for x in (part.flips() if flipped else [0])]).alias("flips"),
                )
                for number, part in enumerate(search)
            ]
        )
        return (
            distinct.select(F.col("fingerprint").alias(name), F.explode(cells).alias("cell"))
            .select(name, "cell.part", "cell.value", F.explode("cell.flips").alias("flip"))
            .select(name, "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        )

    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= most
    return (
        values("src", flipped=True)
        .join(values("dst", flipped=False), ["part", "value"])
        .where((F.col("src") < F.col("dst")) & close)
        .select("src", "dst")
    )


def link_fingerprints(marked: DataFrame, most_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its smallest id (``first_id``) and the ``root``
    of its group, a fingerprint that only this group has."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    count, both = bit_statistics(distinct.select("fingerprint"))
    pairs = near_pairs(distinct, plan_search(count, both, most_bits), most_bits)
    linked = connected_components(pairs).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root")
    )
    return distinct.join(linked, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    most_bits: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by fingerprints that differ in few bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest doc_id that links lead to. Copies share a
    fingerprint and are handled as one, so a text that fills a third of all rows
    costs no more than any other.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Repeated rows are returned as often as they came. A null id is returned, but
    is no component's smallest unless all its ids are null. An empty table gives
    an empty result; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, seed, id_col, text_col).checkpoint()
    rooted = link_fingerprints(marked, most_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    most_bits: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One whole row of each group of near copies: one with the group's smallest id.

    Repeated rows leave one, texts that share an id are told apart, and a null id
    stays only in a group that has no other.
    """
    checkpoint_dir(docs.sparkSession)
    linked = link_fingerprints(fingerprints(docs, shingle, seed, id_col, text_col), most_bits)
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint"))
    chosen = linked.groupBy("root").agg(first.alias("first")).select("first.fingerprint")
    whole = docs.select(F.col(id_col), F.col(text_col), F.struct("*").alias("document"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("document"))
    # Copies are reduced to one before they meet, however many there are.
    return (
        fingerprints(whole, shingle, seed, id_col, text_col, keep=("document",))
        .groupBy("fingerprint")
        .agg(F.min_by("document", order).alias("document"))
        .join(chosen, "fingerprint", "left_semi")
        .select("document.*")
    )
