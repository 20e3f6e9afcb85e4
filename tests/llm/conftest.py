from __future__ import annotations

import os

import pytest

from citelake.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
