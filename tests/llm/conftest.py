"""Builders for small document tables."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)

    return build
