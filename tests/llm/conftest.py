import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored(data_dir):
    """Provide a function that reads an input table as a list of dicts."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
