import string

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table, with columns that clash with names the operators use."""

    def make(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, "en", s, None, 1, "x") for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, node string")

    return make


@pytest.fixture
def words():
    """Made-up distinct words: words(3, "a") is "aa ab ac"."""
    return lambda n, start="": " ".join(start + string.ascii_lowercase[i // 26] + string.ascii_lowercase[i % 26] for i in range(n))
