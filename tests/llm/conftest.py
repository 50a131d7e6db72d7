import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from oddsmith.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token ids using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
