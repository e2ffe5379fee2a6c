"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from storypulse.llm.tokens import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a full text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
