"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import create_corpus_dir, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Create a corpus of edge-case documents with null, duplicate and conflicting labels."""
    labels = [
        (None, 0),
        (300, None),
        (300, 1),
        (300, 1),
        (300, 0),
        (2**40, 1),
        (999, 0),
    ]
    return create_corpus_dir(
        tmp_path_factory.mktemp("corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Create a corpus with empty document and label tables."""
    return create_corpus_dir(tmp_path_factory.mktemp("corpus"), [])
