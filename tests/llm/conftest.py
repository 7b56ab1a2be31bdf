"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored_texts(small_snapshot):
    """Return the document texts of the smallest snapshot, keyed by `doc_id`."""
    table = pq.read_table(f"{small_snapshot}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
