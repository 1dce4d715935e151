"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import DOCUMENTS, document_rows, with_clashing_columns
from tests.llm.plain_alignment import ReferenceAligner


@pytest.fixture(scope="session")
def documents(table):
    """Build a documents table from `(doc_id, text)` pairs, with many conflicting column names."""
    return lambda texts: with_clashing_columns(
        table(DOCUMENTS, document_rows(texts)).repartition(3)
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_aligner(tokenizer_dir):
    return ReferenceAligner(tokenizer_dir)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run a test twice, with broadcast joins enabled and disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr("changeflow.llm.tables.MAX_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
