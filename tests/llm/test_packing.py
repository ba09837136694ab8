"""Packed sequences give back every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulseboard.llm.packing import encode_texts, pack_documents, piece_lengths, read_encoding


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoding():
    return read_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from([*"ab \n\t\x0b\xa0É'1,s", "<|endoftext|>"])).map("".join), min_size=1, max_size=4))
def test_word_by_word_encoding_equals_the_tokenizer(tokenizer, encoding, texts):
    ids, ends = encode_texts(encoding, pa.array(texts, pa.large_string()), special=True)
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_piece_lengths_are_falling_powers_of_two():
    assert piece_lengths(2 * 1024 + 13, 1024) == [1024, 1024, 8, 4, 1]
    assert piece_lengths(1, 1024) == [1]
    assert all(sum(piece_lengths(n, 8)) == n for n in range(1, 100))


def test_every_token_lies_in_one_piece(make_docs, odd_rows, tokenizer):
    rows = pack_documents(make_docs(odd_rows), longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {r.offset for r in rows} == {0}
    assert {r.length for r in rows} <= {1, 2, 4, 8, 16, 32, 64}
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist(), r.doc_tokens))
    for doc_id, text in odd_rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        copies = sum(i == doc_id for i, _ in odd_rows)
        got = sorted(pieces[doc_id])[::copies]
        assert [x for _, ids, _ in got for x in ids] == want
        assert {total for _, _, total in got} == {len(want)}


def test_an_empty_table_gives_no_pieces(make_docs):
    assert pack_documents(make_docs([])).count() == 0


def test_lengths_must_be_powers_of_two(make_docs):
    with pytest.raises(ValueError):
        pack_documents(make_docs([]), longest=1000)
