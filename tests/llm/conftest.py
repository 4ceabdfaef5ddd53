"""Rows for the tests of the training-data operators; all texts are made up."""

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from texts or (doc_id, text[, source]) rows."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r[:2], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
