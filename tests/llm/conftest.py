import os
from pathlib import Path

import pytest

from tests.llm.corpora import write_edge_case_corpus
from traceloom.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> Path:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
