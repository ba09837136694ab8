"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once by a task; a longer single text is handled alone.
SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: int = 1, most_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with a bounded amount of text.

    Yields the rows and their texts, null texts as empty ones.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
        # Workers of one executor share its memory, also with later stages.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and where each text's words start.

    Returns all words in one array and ``starts`` of one more element than
    there are texts: text i has the words ``starts[i]:starts[i + 1]``.
    ``lower`` turns A-Z into a-z and leaves other letters as they are.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # white space at either end leaves an empty word
        starts = np.concatenate(([0], np.cumsum(filled)))[starts]
        words = words.filter(pa.array(filled))
    return words, starts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
