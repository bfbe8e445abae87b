"""Fixtures that load the sample corpus as plain Python values."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_store):
    return (
        pq.read_table(f"{sample_store}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return [doc["text"] for doc in sample_documents]


@pytest.fixture(scope="session")
def sample_labels(sample_store):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_store}/labels.parquet").to_pylist()
    }
