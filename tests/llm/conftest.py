"""Small tables for the text-corpus operators."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, name string, item string, n long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Make a documents table from texts; its further columns have names that operators use too."""
    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([(i, text, "en", None, "x", 1) for i, text in rows], DOC_SCHEMA)
    return make
