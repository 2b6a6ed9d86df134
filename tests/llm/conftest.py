"""Shared tokenizer and edge-case document fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from sluicebox.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from sluicebox.llm.tokens.vocabulary import load_vocabulary
from tests.llm.documents import EDGE_CASE_ROWS, documents, with_conflicting_columns


def _load_vocabulary_and_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return load_vocabulary(name), Tokenizer.from_file(str(path))


@pytest.fixture(scope="session")
def byte_tokenizer():
    """Load the byte-level vocabulary and a reference ``Tokenizer`` from the same file."""
    return _load_vocabulary_and_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    """Load the end-of-word-marker vocabulary and a reference ``Tokenizer`` from the same file."""
    return _load_vocabulary_and_tokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return null, duplicate, empty and very long documents, with conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return documents(spark, [])
