import pytest
from tokenizers import Tokenizer

from rowtide.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that tokenizes the full text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
