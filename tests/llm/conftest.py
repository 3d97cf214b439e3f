"""Fixtures for the corpus operators."""

import pytest

from newsloom.llm import texts


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Reduce the chunk size so that small test corpora exercise sliced Arrow batches, as large datasets do."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 5_000)
