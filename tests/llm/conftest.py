"""Fixtures for the corpus operators."""

import re

import pytest
from tokenizers import Tokenizer

from studyloom.llm import simhash
from studyloom.llm.tokenizing import get_tokenizer_path
from studyloom.operators.staging import stage
from tests.llm.corpus import EDGE_CASE_URLS, documents, write_corpus
from tests.test_plans_at_scale import executed_plan


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(doc_id, [0, 0, 1, None][doc_id % 4]) for doc_id, *_ in documents()] + [
        (None, 1),
        (2, 0),
        (1, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents(),
        list(enumerate(EDGE_CASE_URLS)),
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token IDs by passing the full text to the tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def probe_joins(monkeypatch):
    """Return a list that records the strategy each SimHash search uses to join probes to pages."""
    join_strategies = []

    def recording_stage(df):
        join_strategies.extend(re.findall(r"(\w+Join)\S* \[page#", executed_plan(df)))
        return stage(df)

    monkeypatch.setattr(simhash, "stage", recording_stage)
    return join_strategies
