import pytest

from tests.llm.support import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd(spark):
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def nothing(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the directory containing 1,000 sample documents and their labels."""
    return str(samples / "sf0.01")
