"""Sequence packing by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two, the binary
digits of its token count, and each piece is a training sequence of its own.
Batches are drawn from one length at a time, so no sequence crosses documents
and none needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.batches import spread, text_slices

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: The special token of the byte-level vocabulary, whose id follows those of the others.
SPECIAL = "<|endoftext|>"

#: Stands between words that are encoded together: white space that no token joins.
BREAK = "\x0b"


def piece_lengths(length: int, longest: int) -> list[int]:
    """Cut ``length`` into as many ``longest`` as fit, then falling powers of two."""
    rest = length % longest
    return [longest] * (length // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1
    ]


def read_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of byte-level tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}
    )


def encode_texts(
    encoding: tiktoken.Encoding, texts: pa.Array, special: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in one array, and where each text's ids start (one more than texts).

    With ``special`` the special token's string in a text gets its id; otherwise it is
    text like any other.

    A byte-level encoding never joins a letter and the space after it into one
    token, so texts are cut at spaces and each distinct word is encoded once.
    Where white space follows a space, the split depends on the whole run and
    the text is encoded in one go.
    """
    lists = pc.split_pattern(texts, " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    parts = lists.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    first = np.zeros(len(parts), dtype=bool)
    first[starts[:-1]] = True
    opening = parts.filter(pa.array(first)).dictionary_encode()
    spaced = parts.filter(pa.array(~first)).dictionary_encode()
    words = opening.dictionary.to_pylist() + [" " + w for w in spaced.dictionary.to_pylist()]
    codes = np.empty(len(parts), dtype=np.int64)
    codes[first] = opening.indices.to_numpy()
    codes[~first] = spaced.indices.to_numpy() + len(opening.dictionary)

    whole = np.array([w[:1] == " " and not w[1:2].strip() or BREAK in w or special and SPECIAL in w for w in words])
    allowed = {SPECIAL} if special else set()
    for i in np.flatnonzero(whole):
        words[i] = ""
    joined = encoding.encode_to_numpy(BREAK.join(words) + BREAK, disallowed_special=())
    breaks = np.flatnonzero(joined == encoding.encode_single_token(BREAK.encode()))
    begins = np.concatenate(([0], breaks[:-1] + 1))
    sizes = breaks - begins
    ids = joined[spread(begins[codes], sizes[codes])].astype("<u4")
    ends = np.concatenate(([0], np.cumsum(sizes[codes])))[starts]

    at = np.flatnonzero(np.add.reduceat(whole[codes], starts[:-1]))
    if len(at):
        each = np.split(ids, ends[1:-1])
        for i in at:
            each[i] = encoding.encode_to_numpy(
                texts[i].as_py(), allowed_special=allowed, disallowed_special=()
            ).astype("<u4")
        ids = np.concatenate(each)
        ends = np.concatenate(([0], np.cumsum([len(x) for x in each])))
    return ids, ends


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    longest: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into training sequences of power-of-two lengths.

    A document is the token ids of its text followed by ``end_id``. Returns one
    row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``tokens`` (binary, little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (0, as each piece fills a
    sequence). The special token's string in a text becomes that token. ``length`` is also the bucket a piece belongs to.

    A null or empty text is a document of the end id alone. Repeated rows are
    packed again, each into sequences of its own; a null id stays null; other
    columns are ignored. ``longest`` must be a power of two. The tokenizer is a
    byte-level one, a file of tokens and ranks; its path defaults to
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names. It must be readable on every executor.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_encoding(
            tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        end = np.array([end_id], dtype="<u4").tobytes()
        for rows, texts in text_slices(batches):
            ids, ends = encode_texts(encoding, texts, special=True)
            raw = memoryview(ids.tobytes())
            of, start, length, total, tokens = [], [], [], [], []
            for i in range(rows.num_rows):
                whole = bytes(raw[4 * ends[i] : 4 * ends[i + 1]]) + end
                at = 0
                for n in piece_lengths(len(whole) // 4, longest):
                    of.append(i)
                    start.append(at)
                    length.append(n)
                    total.append(len(whole) // 4)
                    tokens.append(whole[4 * at : 4 * (at + n)])
                    at += n
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(of)),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(tokens, pa.binary()),
                    pa.array(total, pa.int64()),
                ],
                ["doc_id", "start", "length", "tokens", "doc_tokens"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long"
    )
    return pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to a new folder with one subfolder per length, to batch from."""
    packed.write.partitionBy("length").parquet(path)
