"""Tests that per-word encoding produces the same token IDs as tokenizing the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studyloom.llm import tokenizing
from studyloom.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

PARTS = [
    *" \n\t\r\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff\x1fa1.,'sé中ก😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path())


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=7
    )
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=1000)
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [[*encode(text), 7] for text in texts]


def test_full_cache_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 8)
    for text in filter(None, EDGE_CASE_TEXTS):
        assert encode_texts(encoder, [text]) == [[*encode(text), 7]]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["", "Hello,  World", "é\n"]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Encoder(spark, path), texts) == expected
