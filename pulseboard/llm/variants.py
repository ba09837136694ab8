"""Spelling variants: words one edit apart, and the common form each leads to.

A word is a point whose coordinates count its letters. One edit moves it by two at
most, so a word's near words lie in a small box around it. K-d trees find them, one
for each length of word: words of a length are searched for replaced letters, and the
words one letter longer for inserted ones. The order of the letters then decides.

The top of each tree is fitted on a sample and deals the words into groups of bounded
size. Each task builds the rest of one group's tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_dir

#: Maximal runs of these are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Coordinates of a word. Letters that share one bring words no further apart.
AXES = 32

#: Words that the tops of the trees are fitted on, at most, and words that a task searches.
SAMPLE_WORDS, GROUP_WORDS = 1 << 16, 1 << 13

#: Points that are compared one by one, and comparisons made at once.
BUCKET, AT_ONCE = 16, 1 << 18


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters of the texts, A-Z in lower case: ``doc_id`` and ``word``."""
    text = F.translate(F.col(text_col), UPPER, LOWER)
    return docs.select(
        F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word")
    )


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and each word's length."""
    return (
        np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
        np.fromiter(map(len, words), np.int64, len(words)),
    )


def letter_counts(words: list[str]) -> np.ndarray:
    """Each word as a point."""
    codes, sizes = letter_codes(words)
    cell = np.repeat(np.arange(len(words)) * AXES, sizes) + codes % AXES
    return np.bincount(cell, minlength=AXES * len(words)).reshape(-1, AXES).astype(np.int32)


def distance_to_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far points are from a box, along the axes."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1)


def split(points: np.ndarray) -> tuple[int, int] | None:
    """The axis along which points differ most and the last value of its lower half."""
    low, high = points.min(axis=0), points.max(axis=0)
    axis = int(np.argmax(high - low))
    if low[axis] == high[axis]:
        return None
    return axis, int(min(np.median(points[:, axis]), high[axis] - 1))


@dataclass
class Top:
    """The upper part of a tree: a split with two branches, or the number of a group."""

    group: int = 0
    axis: int = 0
    cut: int = 0
    below: Top | None = None
    above: Top | None = None

    @classmethod
    def fit(cls, points: np.ndarray, most: float, number: Callable[[], int]) -> Top:
        """Split until no group has more than ``most`` points, or only equal ones."""
        found = split(points) if len(points) > most else None
        if found is None:
            return cls(number())
        lower = points[:, found[0]] <= found[1]
        return cls(0, *found, cls.fit(points[lower], most, number), cls.fit(points[~lower], most, number))

    def groups(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each group with the points that may have others in it within ``radius``."""
        unbounded = np.iinfo(np.int32).max // 4
        waiting = [(self, np.arange(len(points)), np.zeros(AXES, np.int32), np.full(AXES, unbounded, np.int32))]
        while waiting:
            node, rows, low, high = waiting.pop()
            rows = rows[distance_to_box(points[rows], low, high) <= radius]
            if node.below is None:
                yield node.group, rows
            elif len(rows):
                up_to, beyond = high.copy(), low.copy()
                up_to[node.axis], beyond[node.axis] = node.cut, node.cut + 1
                waiting += [(node.below, rows, low, up_to), (node.above, rows, beyond, high)]


def within(points: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an asked point and one of ``points`` within ``radius``, by a k-d tree whose
    nodes are pruned by the box around their points."""
    waiting = [(np.arange(len(points)), np.arange(len(asked)))]
    while waiting:
        at, of = waiting.pop()
        here = points[at]
        of = of[distance_to_box(asked[of], here.min(axis=0), here.max(axis=0)) <= radius]
        if not len(of):
            continue
        found = split(here) if len(at) > BUCKET else None
        if found is not None:
            lower = here[:, found[0]] <= found[1]
            waiting += [(at[lower], of), (at[~lower], of)]
            continue
        step = max(1, AT_ONCE // len(at))
        for some in (of[i : i + step] for i in range(0, len(of), step)):
            far = np.abs(asked[some][:, None] - here).sum(axis=2)
            i, j = np.nonzero(far <= radius)
            yield some[i], at[j]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of one length, as rows of code points, differ in one letter."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether dropping one letter of the longer word gives the shorter one."""
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1)
    return (front | (short == long[:, 1:])).all(axis=1)


def near_in_group(length: int, words: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked word and one of ``words``, all ``length`` letters long, that are one
    edit apart. Asked words are as long or one letter shorter."""
    codes = letter_codes(words)[0].reshape(-1, length)
    points = letter_counts(words)
    found = [np.zeros((2, 0), np.int64)]
    for size, radius, check in ((length, 2, one_replaced), (length - 1, 1, one_inserted)):
        of = np.flatnonzero(np.fromiter(map(len, asked), np.int64, len(asked)) == size)
        if not len(of):
            continue
        some = [asked[i] for i in of]
        asked_codes = letter_codes(some)[0].reshape(len(some), size)
        for i, j in within(points, letter_counts(some), radius):
            right = check(asked_codes[i], codes[j])
            found.append(np.stack([of[i[right]], j[right]]))
    asked_at, at = np.concatenate(found, axis=1)
    return asked_at, at


def fit_tops(words: DataFrame, total: int) -> dict[int, Top]:
    """A tree's top for each length with more words than a task searches.

    It is fitted on SAMPLE_WORDS words with the smallest hashes, or on all if there are fewer.
    """
    sample = words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).select("word").toArrow()
    by_length: dict[int, list[str]] = {}
    for word in sample.column("word").to_pylist():
        by_length.setdefault(len(word), []).append(word)
    most = GROUP_WORDS * min(1.0, SAMPLE_WORDS / max(total, 1))
    tops = {}
    for length, some in by_length.items():
        numbers = iter(range(len(some) + 1))
        tops[length] = Top.fit(letter_counts(some), most, lambda numbers=numbers: next(numbers))
    return tops


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart.

    ``words`` has distinct ``word`` and how often each occurs, ``n``. Returns each pair both
    ways: ``word``, ``near`` and ``near_n``.
    """
    tops = fit_tops(words, words.count())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word goes to its own group, and as a question to all that may have near ones."""
        for batch in batches:
            found = batch.column(0).to_pylist()
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                points = letter_counts([found[i] for i in rows])
                for length, radius, asked in ((size, 0, False), (size, 2, True), (size + 1, 1, True)):
                    for group, some in tops.get(length, Top()).groups(points, radius):
                        part = batch.take(pa.array(rows[some]))
                        same = [pa.array(np.full(len(some), x)) for x in (length, group, asked)]
                        yield pa.RecordBatch.from_arrays([*same, *part.columns], names)

    def search(rows: pa.Table) -> pa.Table:
        asked = rows.filter(rows.column("asked"))
        stored = rows.filter(pc.invert(rows.column("asked")))
        pairs = [np.zeros(0, np.int64)] * 2
        if len(stored):
            length = rows.column("length")[0].as_py()
            pairs = near_in_group(length, *(t.column("word").to_pylist() for t in (stored, asked)))
        of, at = (t.take(pa.array(i)) for t, i in zip((asked, stored), pairs, strict=True))
        both = [(of, at)]
        longer = pc.not_equal(*(pc.utf8_length(t.column("word")) for t in (of, at)))
        both.append((at.filter(longer), of.filter(longer)))  # asked one way only
        return pa.concat_tables(
            pa.table({"word": a.column("word"), "near": b.column("word"), "near_n": b.column("n")}) for a, b in both
        )

    names = ["length", "group", "asked", "word", "n"]
    return (
        words.select("word", "n")
        .mapInArrow(deal, "length long, group long, asked boolean, word string, n long")
        .groupBy("length", "group")
        .applyInArrow(search, "word string, near string, near_n long")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to by its ``form``, as ``root``.

    Each pass doubles the steps taken. A form is at least twice as frequent as its word, so
    the way is short and has no circles.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = further.select("word", "root")
        if further.where(F.col("next").isNotNull()).isEmpty():
            return roots


def group_variants(
    runs: DataFrame, least_letters: int = 5, least_count: int = 3, word_col: str = "word"
) -> DataFrame:
    """Find each word's near words and the common form it is a variant of.

    ``runs`` has one row for each time that a word occurs. Words with fewer than
    ``least_letters`` letters or ``least_count`` occurrences are left out. Returns for each
    word ``n`` (occurrences), ``n_near`` (words one edit apart), ``form`` and ``form_n`` (the
    most frequent of them and its occurrences, ties to the first in code-point order; null
    unless twice as frequent as the word) and ``root`` (the last word that forms lead to).

    Null words are ignored, other columns too. An empty table gives no rows.
    """
    checkpoint_dir(runs.sparkSession)
    words = (
        runs.where(F.length(word_col) >= least_letters)
        .groupBy(F.col(word_col).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
        .checkpoint()
    )
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("first")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    common = -F.col("first.order") >= 2 * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("first.near")).alias("form"),
        F.when(common, -F.col("first.order")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
