"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))
