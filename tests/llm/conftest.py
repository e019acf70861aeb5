import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Return documents with nulls, empty and very long texts, ties, duplicate rows and conflicting extra columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
