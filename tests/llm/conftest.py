import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_data):
    """Return the sample corpus as a dict mapping `doc_id` to text."""
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
