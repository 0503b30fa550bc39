from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from weirwatch.llm.tokenization import vocabulary_file


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token ids with the tokenizers library."""
    tokenizer_cache = {}

    def encode(name: str, text: str | None) -> list[int]:
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(vocabulary_file(name))
            tokenizer_cache[name].encode_special_tokens = True
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
