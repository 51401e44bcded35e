"""Small documents that the tests build themselves; all texts are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    def build(texts, **extra):
        rows = [(i, t, "en", f"s{i % 3}", *extra.values()) for i, t in enumerate(texts)]
        names = "doc_id long, text string, lang string, source string" + "".join(f", `{k}` string" for k in extra)
        return spark.createDataFrame(rows, names)

    return build
