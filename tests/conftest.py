import os
import time

import pytest

from sirenlake.session import create_local_session
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    # PySpark converts collected timestamps to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = create_local_session(8, {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    """Path to recorded tables with extra nulls and duplicate rows and keys, or None if absent."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    return data_dir if os.path.isdir(data_dir) else None


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), EdgeCaseTables(7).tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["recorded", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def foreign_time_zone(spark):
    """Set a session time zone with a fractional-hour UTC offset. Results must not depend on it."""
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
