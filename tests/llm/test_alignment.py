"""Aligned tokens against a plain walk over both tokenizers' output."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulseboard.llm.alignment import align_documents, align_windows, count_links, store, written_ids
from pulseboard.llm.queries import aligned_documents


def byte_of_char() -> dict[str, int]:
    """Printable bytes stand for themselves in a byte-level vocabulary, others for letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@pytest.fixture(scope="module")
def plain_alignment():
    """Groups and links of one text, found by walking over all byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_of_char()

    def spell(piece: str) -> bytes:
        if piece.startswith("<0x"):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def align(text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
        if not text:
            return 0, 0, []
        a = level.encode(" " + text, add_special_tokens=False).ids
        b = model.encode(text)
        in_a = [bytes(letters[c] for c in level.id_to_token(i)) for i in a]
        in_b = [spell(model.id_to_piece(i)) for i in b]
        if not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
            return 0, 0, []
        groups, rest_a, rest_b, left, right = [], [*zip(a, in_a)], [*zip(b, in_b)], [], []
        size_a = size_b = 0
        while rest_a or rest_b:
            if size_a <= size_b:
                i, raw = rest_a.pop(0)
                left.append(i)
                size_a += len(raw)
            else:
                i, raw = rest_b.pop(0)
                right.append(i)
                size_b += len(raw)
            if size_a == size_b:
                groups.append((left, right))
                left, right = [], []
        return len(a), len(b), groups

    return align


def written(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def expected(rows, align):
    found = [(i, *align(text)) for i, text in rows]
    pairs = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    for doc_id, n_a, n_b, groups in found:
        counts = [(pairs[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        yield (
            doc_id, n_a, n_b, len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts),
            written(groups),
        )


def test_odd_rows_equal_a_plain_walk(make_docs, odd_rows, plain_alignment):
    rows = [r for r in odd_rows if len(r[1] or "") < 10_000] + [
        (20, "  two  spaces before and after  "),
        (21, "a▁b"),  # the mark for spaces itself: pieces read it as a space
        (22, "don't  stop\r\n\tnaïve ﬁancée 12,345 🙂🙂  x"),
        (23, "<s> <|endoftext|> </s><0x41>"),
    ]
    aligned = store(align_documents(make_docs(rows)))
    found = [
        (r.doc_id, r.n_a, r.n_b, r.groups.count("|"), r.n_best, r.count_sum, r.groups)
        for r in count_links(aligned).collect()
    ]
    assert sorted(map(str, found)) == sorted(map(str, expected(rows, plain_alignment)))
    assert {r[0]: r[1] for r in found}[21] == 0


def test_windows_are_cut_at_common_ends():
    """Ends after 2, 3 and 5 bytes on one side, after 3 and 5 on the other; then one of each."""
    keys = pa.array([np.array(k, np.int32).tobytes() for k in ([1, 2, 3, -1, 4, 5], [3, -1, 5])], pa.large_binary())
    groups, links = align_windows(keys, np.array([0, 2, 1, 2]), np.array([0, 0, 0, 0, 3, 2]), written_ids(6))
    assert groups.to_pylist() == ["1,2|4;3|5", "3|5"]
    assert links.to_pylist() == [[2 << 32 | 4, 3 << 32 | 5], [3 << 32 | 5]]


def test_an_empty_table_has_no_tokens(make_docs):
    assert count_links(store(align_documents(make_docs([])))).count() == 0
    (row,) = count_links(store(align_documents(make_docs([(1, None)])))).collect()
    assert (row.n_a, row.n_b, row.groups, row.count_sum) == (0, 0, "", 0)


def test_documents_get_their_checksums(spark, data_root, plain_alignment):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    want = {i: (a, b, n, n, best, total, digest(text)) for i, a, b, n, best, total, text in expected(rows, plain_alignment)}
    assert {r[0]: tuple(r[1:]) for r in aligned_documents(spark, folder).collect()} == want
