"""Fixtures for the corpus operators."""

import pytest

from clickledger.llm.queries import load_standard_vocabulary
from tests.llm.support import make_documents, edge_case_documents
from tests.support import sample_data_dir, read_table_rows


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset with 1,000 documents."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[dict]:
    """Read the sample dataset's documents."""
    return read_table_rows(sample_dir, "documents")


@pytest.fixture(scope="session", params=["odd", "blank", "empty"])
def awkward_rows(request) -> list[dict]:
    """Parametrize a test over edge-case documents, blank documents and an empty corpus."""
    corpora = {
        "odd": edge_case_documents(),
        "blank": make_documents([None, "", " \n"]),
        "empty": [],
    }
    return corpora[request.param]


@pytest.fixture(scope="session")
def vocabulary():
    """Load the byte-level vocabulary."""
    return load_standard_vocabulary()
