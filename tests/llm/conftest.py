"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture()
def docs(spark):
    """Build a table of documents from (doc_id, text) pairs, with a column that clashes with inner names."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id bigint, text string, lang string, shard int")

    return make


@pytest.fixture()
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
