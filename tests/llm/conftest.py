from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of texts, with columns whose names could clash."""
    def make(texts, ids=None):
        rows = [(i if ids is None else ids[i], text, None if text is None else len(text), i) for i, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, fingerprint long")
        return frame.withColumns({name: F.lit("x") for name in ("words", "document", "places", "failures", "key", "_text")})

    return make
