import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from insightmill.llm.bpe import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Reference Hugging Face tokenizer whose token IDs our implementation must match."""
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
