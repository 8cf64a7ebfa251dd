import pytest

from lakesift.llm.vocabulary import load_ranks
from tests.llm.corpora import build_reference_tokenizer


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture(scope="session")
def tokenize(ranks):
    """Return a reference function that encodes a full text to token ids with tiktoken."""
    return build_reference_tokenizer(ranks).encode_ordinary
