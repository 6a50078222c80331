from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlemill.llm.encoding import default_tokenizer


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for every generated document."""
    return list(
        zip(
            *pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())
