import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farebox.queries.inputs import WITH_TRIPS_SQL
from farebox.session import build_session
from farebox.sources.tables import TABLE_NAMES, table_path
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("farebox tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    """Return a data directory with 30,000 trips, enough to train the models."""
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def scattered_dir(sample_dir, tmp_path_factory) -> str:
    """Return a data directory with each sample table shuffled and split into four files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in TABLE_NAMES:
        table = pq.read_table(table_path(sample_dir, name))
        os.mkdir(table_path(output_dir, name))
        permutation = np.random.default_rng(0).permutation(table.num_rows)
        for part in range(4):
            pq.write_table(
                table.take(permutation[part::4]),
                f"{table_path(output_dir, name)}/{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "scattered_dir"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and shuffled data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def clean(data_dir) -> pd.DataFrame:
    """Return the clean trips in `data_dir`, computed by DuckDB and ordered by row_id."""
    return (
        connect_duckdb(data_dir)
        .execute(f"{WITH_TRIPS_SQL} FROM clean ORDER BY row_id")
        .df()
    )


@pytest.fixture(scope="session")
def model(clean) -> pd.DataFrame:
    """Return the model input rows: clean trips with non-null pickup and drop-off location IDs."""
    return clean.dropna(subset=["pulocationid", "dolocationid"]).reset_index(drop=True)
