import os
from pathlib import Path

import duckdb
import hypothesis
import pytest

from newsloom.schemas import INPUT_TABLES
from newsloom.session import build_session

# Every example runs a Spark job, so use few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that reports run on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Neither UTC nor the newsroom's time zone, to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide a function that runs DuckDB SQL on the input tables and returns an Arrow table."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield lambda statement: connection.sql(statement).to_arrow_table()
