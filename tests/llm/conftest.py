"""Shared fixtures for the tokenizer and the sample documents."""

import pytest
from tokenizers import Tokenizer

from regionrisk.llm.encoding import get_tokenizer_path
from regionrisk.llm.queries import BYTE_TOKENIZER_FILE
from tests.support import read_raw_rows


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def shared_rows(medium_folder):
    return [
        (row["doc_id"], row["text"])
        for row in read_raw_rows(medium_folder, "documents")
    ]
