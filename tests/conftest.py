import os
import uuid

import pytest

from cropsky.session import LOCAL_JVM_OPTIONS, build_local_session
from tests.awkward import write_edge_case_tables


def get_sample_folder(name):
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # Use a zone with daylight saving time to check that results are time zone independent.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "4",
        # The tests are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
    }
    session = build_local_session(8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables at a scale factor large enough to train models."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Sample tables at the smallest scale factor."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small tables covering edge cases that are missing from the sample data."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database_url(spark, tmp_path):
    """JDBC URL of a new, empty database. Derby is bundled with Spark and runs in its JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
