from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCUMENTS)
    return build
