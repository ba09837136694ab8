"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers encode every text in full. Where a token of each ends and a token of
each with a leading space follows, the text is cut into windows, about one word each.
What a window's tokens have in common depends on their ids alone, so each distinct
window is aligned once and the rest look it up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulseboard.llm.batches import text_slices
from pulseboard.llm.packing import encode_texts, read_encoding
from pulseboard.session import work_path

#: Text aligned at once; its documents look up the counts of their links together.
CHUNK_BYTES = 2 << 20

#: Joins the groups of a text.
SEMICOLON = pa.scalar(";", pa.large_string())

#: Stands between the two sides of a window; no token has this id.
MIDDLE = -1

#: What may follow a token in written groups.
MARKS = [",", "|", ";", ""]


@dataclass
class Vocabulary:
    """The bytes that each id of a tokenizer stands for."""

    tokens: pa.LargeBinaryArray
    sizes: np.ndarray
    spaced: np.ndarray  # begins with a space

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(
            pa.array(tokens, pa.large_binary()),
            np.array([len(t) for t in tokens]),
            np.array([t[:1] == b" " for t in tokens]),
        )


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Each piece's text, byte pieces as their byte."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    ]


@dataclass
class Tokens:
    """The tokens of some texts, one after another."""

    ids: np.ndarray
    starts: np.ndarray  # first token of each text, and the end

    def joined(self, vocabulary: Vocabulary) -> tuple[memoryview, np.ndarray]:
        """The tokens' bytes, and where each text's bytes start."""
        ends = np.append(0, np.cumsum(vocabulary.sizes[self.ids]))
        data = vocabulary.tokens.take(pa.array(self.ids)).buffers()[2]
        return memoryview(data or b""), ends[self.starts]

    def only(self, chosen: np.ndarray) -> Tokens:
        counts = np.diff(self.starts)
        return Tokens(
            self.ids[np.repeat(chosen, counts)], np.append(0, np.cumsum(np.where(chosen, counts, 0)))
        )


def encode_pieces(model: SentencePieceProcessor, texts: pa.LargeStringArray) -> Tokens:
    pieces = model.encode(texts.to_pylist(), num_threads=1)
    starts = np.append(0, np.cumsum([len(p) for p in pieces], dtype=np.int64))
    return Tokens(np.fromiter(chain.from_iterable(pieces), np.int64, int(starts[-1])), starts)


def same_bytes(texts: pa.LargeStringArray, sides: list[tuple[memoryview, np.ndarray]]) -> np.ndarray:
    """Which texts are the bytes of their tokens on either side."""
    found = np.zeros(len(texts), bool)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        raw = text.as_buffer()
        found[i] = all(memoryview(raw) == data[at[i] : at[i + 1]] for data, at in sides)
    return found


def window_keys(a: Tokens, b: Tokens, first_a: np.ndarray, first_b: np.ndarray) -> pa.LargeBinaryArray:
    """The ids of each window as bytes: those of ``a``, MIDDLE, those of ``b``.

    ``first_a`` and ``first_b`` are the windows' first tokens on either side.
    """
    count = np.arange(len(first_a))
    starts = first_a + first_b + count
    in_a, in_b = (np.diff(f, append=len(t.ids)) for f, t in ((first_a, a), (first_b, b)))
    ids = np.full(len(a.ids) + len(b.ids) + len(count), MIDDLE, np.int32)
    ids[np.arange(len(a.ids)) + np.repeat(first_b + count, in_a)] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(first_a + in_a + count + 1, in_b)] = b.ids
    offsets = 4 * np.append(starts, len(ids)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(count), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def written_ids(count: int) -> pa.LargeStringArray:
    """Every id in decimal with each of MARKS after it, mark by mark."""
    return pa.array([f"{i}{mark}" for mark in MARKS for i in range(count)], pa.large_string())


def align_windows(
    keys: pa.LargeBinaryArray, sizes_a: np.ndarray, sizes_b: np.ndarray, written: pa.LargeStringArray
) -> tuple[pa.LargeStringArray, pa.LargeListArray]:
    """Cut windows, given as by ``window_keys``, wherever both sides have a token's end.

    Returns each window's groups as ``a1,a2|b1;a3|b2,b3`` and for each group its last token
    of either side, as one number.
    """
    count = np.arange(len(keys) + 1)
    starts = np.frombuffer(keys.buffers()[1], np.int64, len(count)) // 4
    ids = np.frombuffer(keys.buffers()[2] or b"", np.int32, int(starts[-1]))
    of = np.repeat(count[:-1], np.diff(starts))
    middle = np.flatnonzero(ids == MIDDLE)[of]
    at_a, at_b = np.flatnonzero(np.arange(len(ids)) < middle), np.flatnonzero(np.arange(len(ids)) > middle)
    a, b = ids[at_a].astype(np.int64), ids[at_b].astype(np.int64)
    # Both sides of a window have the same bytes, so their ends can be counted on throughout.
    _, last_a, last_b = np.intersect1d(
        np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]), assume_unique=True, return_indices=True
    )
    window = of[at_a[last_a]]

    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a] = MARKS.index("|")
    mark_b[last_b] = np.where(np.diff(window, append=-1) == 0, MARKS.index(";"), MARKS.index(""))
    group_a, group_b = (np.cumsum(mark > 0) - (mark > 0) for mark in (mark_a, mark_b))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = mark_a * (len(written) // len(MARKS)) + a
    order[np.arange(len(b)) + (last_a + 1)[group_b]] = mark_b * (len(written) // len(MARKS)) + b
    tokens = written.take(pa.array(order))
    ends = np.frombuffer(tokens.buffers()[1], np.int64, len(order) + 1)[starts - count]
    text = pa.LargeStringArray.from_buffers(
        len(keys), pa.py_buffer(np.ascontiguousarray(ends)), tokens.buffers()[2] or pa.py_buffer(b"")
    )
    links = pa.LargeListArray.from_arrays(
        pa.array(np.searchsorted(window, count)), pa.array(a[last_a] << 32 | b[last_b])
    )
    return text, links


def align_tokens(
    a: Tokens, b: Tokens, words_a: Vocabulary, words_b: Vocabulary, written: pa.LargeStringArray
) -> tuple[pa.Array, pa.Array]:
    """Each text's groups and links (lists). Both sides are tokens of the same bytes."""
    begins = []
    for side, words in ((a, words_a), (b, words_b)):
        sizes = words.sizes[side.ids]
        begins.append(np.cumsum(sizes) - sizes)
    # Every text begins with a space, so that no window crosses texts.
    anchors = np.intersect1d(
        begins[0][words_a.spaced[a.ids]], begins[1][words_b.spaced[b.ids]], assume_unique=True
    )
    first_a, first_b = (np.searchsorted(begin, anchors) for begin in begins)
    keys = window_keys(a, b, first_a, first_b).dictionary_encode()
    groups, links = align_windows(keys.dictionary, words_a.sizes, words_b.sizes, written)

    window = np.searchsorted(first_a, a.starts)  # first window of each text
    groups = pc.binary_join(
        pa.LargeListArray.from_arrays(pa.array(window), groups.take(keys.indices)), SEMICOLON
    )
    links = links.take(keys.indices)
    at = links.offsets.to_numpy() if len(links) else np.zeros(1, np.int64)
    values = links.flatten()
    return groups, pa.LargeListArray.from_arrays(pa.array((at - at[0])[window]), values)


def align_documents(
    docs: DataFrame,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, a space before it, with a byte-level tokenizer (A) and one of
    pieces (B), and group the tokens between the offsets where both have one's end.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``groups`` (decimal ids in
    order, ``a1,a2|b1;a3|b2,b3``), ``links`` (for each pair of tokens that end together,
    ``a << 32 | b``) and ``chunk``, which texts read together share.

    Special tokens are not added, and their strings in a text are plain text. A null or
    empty text has no tokens, nor has one that the tokens of either side don't spell byte by
    byte. Repeated rows are aligned alike, and a null id stays null. The paths default to
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names;
    every executor must be able to read them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        encoding = read_encoding(byte_level_path or os.path.join(folder, "byte_bpe_50k.tiktoken"))
        model = SentencePieceProcessor(
            model_file=piece_path or os.path.join(folder, "piece_bpe_32k.model")
        )
        words_a = Vocabulary.of([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])
        words_b = Vocabulary.of(piece_bytes(model))
        written = written_ids(max(len(words_a.sizes), len(words_b.sizes)))
        first = TaskContext.get().partitionId() << 32
        for count, (rows, texts) in enumerate(text_slices(batches, most_bytes=CHUNK_BYTES)):
            spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
            a = Tokens(*encode_texts(encoding, spaced))
            b = encode_pieces(model, texts)
            spelled = same_bytes(spaced, [a.joined(words_a), b.joined(words_b)])
            spelled &= pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
            a, b = a.only(spelled), b.only(spelled)
            groups, links = align_tokens(a, b, words_a, words_b, written)
            columns = [
                rows.column(0),
                pa.array(np.diff(a.starts)),
                pa.array(np.diff(b.starts)),
                groups.cast(pa.string()),
                links.cast(pa.list_(pa.int64())),
                pa.array(np.full(rows.num_rows, first + count)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links", "chunk"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>, chunk long"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned texts how common their links are in all of them.

    ``aligned`` has ``links`` and ``chunk`` and is stored, so that chunks stay as they are. ``count_sum`` sums over a text's links how many links of all texts
    have the same pair of ids; ``n_best`` counts the links whose pair is the most frequent
    of its B id, ties included.
    """
    pairs = (
        aligned.select("chunk", F.explode("links").alias("pair"))
        .groupBy("chunk", "pair")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # An id has at most as many pairs as the other vocabulary has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = (
        pairs.groupBy("pair")
        .agg(F.sum("n").alias("total"))
        .withColumn("best", F.col("total") == F.max("total").over(of_b))
    )
    known = pairs.select(F.col("chunk").alias("of_chunk"), "pair").join(totals, "pair")

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        links = texts.column("links").combine_chunks()
        starts = links.offsets.to_numpy().astype(np.int64)
        at = pc.index_in(links.flatten(), known.column("pair").combine_chunks()).to_numpy(zero_copy_only=False)
        sums = []
        for name in ("total", "best"):
            each = known.column(name).to_numpy().astype(np.int64)[at]
            sums.append(np.diff(np.append(0, np.cumsum(each))[starts - starts[0]]))
        names = [n for n in texts.column_names if n not in ("links", "chunk")]
        return texts.select(names).append_column("count_sum", pa.array(sums[0])).append_column(
            "n_best", pa.array(sums[1])
        )

    kept = aligned.drop("links", "chunk").schema.fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (
        aligned.groupBy("chunk")
        .cogroup(known.groupBy("of_chunk"))
        .applyInArrow(look_up, f"{schema}, count_sum long, n_best long")
    )


def store(aligned: DataFrame) -> DataFrame:
    """Write aligned texts to the session's shared folder and read them from there, so that
    a lost executor costs no encoding. Links take much less room there than in a checkpoint."""
    path = work_path(aligned.sparkSession, "aligned")
    aligned.write.option("compression", "zstd").parquet(path)
    return aligned.sparkSession.read.parquet(path)
