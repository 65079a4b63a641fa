import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from billfold.llm import recipe
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def sample(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], recipe.VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
