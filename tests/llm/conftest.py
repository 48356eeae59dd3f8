"""Shared fixtures for the corpus tests."""

import pytest

from feedloom.llm.tokenizers import BytePairTokenizer
from tests.helpers import query


@pytest.fixture(scope="session")
def tokenizer():
    return BytePairTokenizer.load()


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    """Return the sample document texts keyed by ``doc_id``."""
    return dict(query(data_dir, "SELECT doc_id, text FROM documents"))
