import os
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from stepwell import build_session
from stepwell.sources.batches import published_path
from stepwell.sources.tables import SCHEMAS
from stepwell.streaming.base import read_file_stream
from tests.awkward import generate_edge_case_tables
from tests.tables import CATALOGS, make_arrow_table, write_data_folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a SparkSession in a non-UTC time zone with a DST transition inside the test data's date range.

    Results must not depend on the session time zone. Failed tasks are retried, as they would be on a cluster.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def published(spark, out):
    """Return a function that resolves the path of a table published under `out`."""
    return partial(published_path, spark, out)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the DataFrames that are written or checkpointed during a test."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    write = dataframe_cls.write.fget
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: captured_dfs.append(df) or write(df)),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or checkpoint(df),
    )
    return captured_dfs


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends a file to each source table and restarts a streaming job from its checkpoint."""
    file_ids = count()

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{next(file_ids)}.parquet",
            )
        job.drain(
            *(
                read_file_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in tables
            )
        )

    return append_and_run


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes an events file to a data directory and returns the directory path."""
    input_dir, file_ids = tmp_path / "data", count()
    (input_dir / "onboarding_events.parquet").mkdir(parents=True)
    pq.write_table(
        make_arrow_table("funnel_steps", CATALOGS["funnel_steps"]),
        input_dir / "funnel_steps.parquet",
    )

    def write_events(rows, name=None):
        file_path = (
            input_dir
            / "onboarding_events.parquet"
            / f"{name or next(file_ids)}.parquet"
        )
        pq.write_table(make_arrow_table("onboarding_events", rows), file_path)
        return str(input_dir)

    return write_events
