"""Language identification of whole texts and of the spans within them.

Each word gets a score for every language from the letter triples it holds. The
script of its letters narrows the languages first. A Viterbi search then labels
the words of a text, paying a penalty at every switch, so that mixed texts split
into spans and stray words don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.batches import text_slices

#: First code point of each run of Unicode blocks that share a script: Latin,
#: Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts of India, Thai and its
#: neighbours, Georgian, Hangul, Ethiopic, further scripts, Latin and Greek
#: additions, punctuation, kana, Han, further scripts, Hangul, the rest.
SCRIPT_STARTS = np.array(
    [
        0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x10A0, 0x1100,
        0x1200, 0x1380, 0x1E00, 0x2000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0,
    ]
)

#: Letter triples are counted in this many buckets.
BUCKETS = 1 << 16

UNKNOWN = "und"

#: Text scored at once: every letter takes some sixty bytes of working memory.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages: log-probability of a letter triple
    allowed: np.ndarray  # scripts x languages


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order, with the letter triples they hold."""

    starts: np.ndarray  # words before each text; one more than texts
    begins: np.ndarray  # first character of each word in its text
    ends: np.ndarray  # character after its last
    scripts: np.ndarray
    triples: np.ndarray  # buckets, word after word
    first_triple: np.ndarray  # where each word's triples start


def find_words(texts: pa.Array) -> Words:
    """Cut texts into runs of letters, in lower case."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]", " ")
    padded = pc.binary_join_element_wise(
        pa.scalar("", plain.type), plain, pa.scalar("", plain.type), pa.scalar(" ", plain.type)
    )  # a space before and after each text
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    first_byte = np.concatenate(([0], np.cumsum(sizes)))
    raw = np.frombuffer(padded.buffers()[2], np.uint8, int(first_byte[-1]))
    letter = raw != 32
    begin = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1

    characters = np.cumsum((raw & 0xC0) != 0x80)
    starts = np.searchsorted(begin, first_byte)
    before = np.repeat(characters[first_byte[:-1]], np.diff(starts))
    wide = raw.astype(np.uint32)
    lead = wide[begin]
    more = [wide[np.minimum(begin + k, len(wide) - 1)] & 0x3F for k in (1, 2)]
    point = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | more[0], (lead & 0x0F) << 12 | more[0] << 6 | more[1]],
        0x20000,
    )
    scripts = np.searchsorted(SCRIPT_STARTS, point, side="right") - 1

    # Triples around each letter byte: one more byte on either side.
    code = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
    middle = np.flatnonzero(letter[1:-1])
    triples = (code[middle] * np.uint32(2654435761)) >> np.uint32(16)
    return Words(
        starts,
        characters[begin] - 1 - before,
        characters[end] - 1 - before,
        scripts,
        triples,
        np.searchsorted(middle, begin - 1),
    )


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_share: float = 0.01
) -> LanguageModel:
    """Learn letter triples and scripts of each language from all labelled rows.

    Rows with a null text or language teach nothing. A language may use a script
    in which at least ``least_share`` of its words are written. What reaches the
    driver is one table of counts of a fixed size per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        size = BUCKETS + len(SCRIPT_STARTS)
        for rows, texts in text_slices(batches, most_bytes=SLICE_BYTES):
            words = find_words(texts)
            names = rows.column(0).dictionary_encode()
            of_word = np.repeat(names.indices.to_numpy(), np.diff(words.starts))
            in_word = np.diff(np.append(words.first_triple, len(words.triples)))
            cells = [
                np.repeat(of_word, in_word) * size + words.triples,
                of_word * size + BUCKETS + words.scripts,
            ]
            found = np.bincount(np.concatenate(cells), minlength=size * len(names.dictionary))
            for name, row in zip(names.dictionary.to_pylist(), found.reshape(-1, size), strict=True):
                counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            filled = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled)), pa.array(filled), pa.array(row[filled])],
                ["lang", "cell", "n"],
            )

    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).dropna()
    sums = (
        labelled.mapInArrow(count, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
    )
    found = sums.toArrow()
    names = found.column("lang").combine_chunks().dictionary_encode()
    languages = names.dictionary.to_pylist()
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[found.column("cell").to_numpy(), names.indices.to_numpy()] = found.column("n").to_numpy()
    order = np.argsort(np.array(languages, dtype=object))
    table = table[:, order]
    triples, scripts = table[:BUCKETS], table[BUCKETS:]
    weights = np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * BUCKETS))
    allowed = scripts >= least_share * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel([languages[i] for i in order], weights.astype(np.float32), allowed)


def best_path(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the best sum of scores less a penalty per switch.

    Texts are searched side by side, word by word, the longest first.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begin = starts[:-1][order]
    longest = int(sizes.max()) if len(sizes) else 0
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    came = np.empty(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        now = value[:n]
        top = now.argmax(axis=1)[:, None]
        switched = np.take_along_axis(now, top, 1) - penalty
        stay = now >= switched
        value[:n] = np.where(stay, now, switched) + scores[begin[:n] + t]
        came[begin[:n] + t] = np.where(stay, own, top)
    labels = np.empty(len(scores), np.int64)
    state = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        at = begin[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came[at, state[: active[t]]]
    return labels


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 12.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Label every row's text with its languages.

    Returns ``doc_id``, the columns named in ``keep``, ``lang`` (the language of
    most letters), ``score`` (its share of the letters), ``spans`` (``lang``, ``start`` and ``end`` of each
    stretch of one language, in characters, the end exclusive) and ``letters`` (how many the text has).

    A null text, one without a letter, and any text under a model that has learned
    no language get ``und``, score 0 and no spans; ``letters`` tells them apart. Repeated rows are labelled alike;
    a null id stays null; ties go to the first language by name.
    """
    languages = model.languages

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, most_bytes=SLICE_BYTES):
            # Marks alone, as after a digit or a sign, are no letters.
            lettered = pc.match_substring_regex(texts, r"\pL")
            words = find_words(pc.if_else(lettered, texts, pa.scalar("", texts.type)))
            count, n = rows.num_rows, len(words.begins)
            share = np.zeros((count, len(languages) + 1))
            sizes = np.append(0, np.cumsum(words.ends - words.begins))
            letters = np.diff(sizes[words.starts]).astype(np.int64)
            spans = [[] for _ in range(count)]
            if n and languages:
                scores = np.add.reduceat(model.weights[words.triples], words.first_triple)
                scores[~model.allowed[words.scripts]] -= 1000.0
                labels = best_path(scores, words.starts, penalty)
                text = np.repeat(np.arange(count), np.diff(words.starts))
                np.add.at(share, (text, labels), words.ends - words.begins)
                turn = np.flatnonzero(
                    np.concatenate(([True], (np.diff(labels) != 0) | (np.diff(text) != 0)))
                )
                last = np.append(turn[1:], n) - 1
                for i, lang, a, b in zip(
                    text[turn].tolist(),
                    labels[turn].tolist(),
                    words.begins[turn].tolist(),
                    words.ends[last].tolist(),
                    strict=True,
                ):
                    spans[i].append({"lang": languages[lang], "start": a, "end": b})
            top = share.argmax(axis=1)
            total = share.sum(axis=1)
            some = total > 0
            score = share[np.arange(count), top] / np.maximum(total, 1)
            names = [languages[i] if ok else UNKNOWN for i, ok in zip(top, some, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(names, pa.string()),
                    pa.array(score),
                    pa.array(spans, SPANS),
                    pa.array(letters),
                ],
                ["row", "lang", "score", "spans", "letters"],
            )

    texts = docs.select(
        F.struct(F.col(id_col).alias("doc_id"), *keep).alias("row"), F.col(text_col).alias("text")
    )
    found = T.StructType.fromDDL(
        "lang string, score double, spans array<struct<lang: string, start: long, end: long>>, letters long"
    )
    result = T.StructType([texts.schema["row"], *found])
    return texts.mapInArrow(label, result).select("row.*", "lang", "score", "spans", "letters")


SPANS = pa.list_(
    pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


