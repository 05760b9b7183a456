import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quotemill.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(str(tokenizer_dir / DEFAULT_FILE))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
