"""Vocabulary file and session configuration fixtures for the corpus operator tests."""

import pytest

from tallywing.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from tallywing.llm.tokenizing import get_vocabulary_path


@pytest.fixture(scope="session")
def byte_bpe():
    return get_vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_model():
    return get_vocabulary_path(PIECE_MODEL_FILE)


@pytest.fixture
def at_size(request, size):
    """Force the large-input code paths when the test's ``size`` parameter is "large"."""
    if size == "large":
        request.getfixturevalue("as_if_large")
