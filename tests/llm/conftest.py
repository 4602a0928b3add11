import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
