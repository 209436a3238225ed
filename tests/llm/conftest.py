"""Fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    """Return the directory of the sample dataset with 1,000 documents."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> dict[int, str]:
    """Map each sample document's id to its text, in ascending id order."""
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
