"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fieldgauge.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_file(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
