import pytest

from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, build_document_table


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a document DataFrame from texts (IDs from 0) or row dicts."""
    return lambda *rows: spark.createDataFrame(
        build_document_table(rows), DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(*EDGE_CASE_TEXTS)
