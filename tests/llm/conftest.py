import pytest
from tokenizers import Tokenizer

from flowguard.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from flowguard.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="session")
def byte_file():
    return tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_library(byte_file):
    return Tokenizer.from_file(byte_file)


@pytest.fixture(scope="session")
def word_library(word_file):
    return Tokenizer.from_file(word_file)
