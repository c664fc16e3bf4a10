"""Fixtures shared by all tests."""

import os
import uuid
from contextlib import chdir
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from studyloom import Settings, build_session, clock
from studyloom.sources.database import Database
from studyloom.sources.landed import TABLES, table_path
from tests.support import AS_OF, LandingZone

hypothesis_settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def pinned_clock():
    clock.set_run_time(AS_OF)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the package from it.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """Create a session with partition coalescing and automatic broadcast joins disabled, to mimic large datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def settings(tmp_path):
    return Settings(AS_OF, target=str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark):
    """Provide an in-memory Derby database in the Spark session's JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    """Create a landing zone in which every table exists but is empty, and return its path."""
    landing_zone = LandingZone(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        landing_zone.add(table, schema=pq.read_schema(table_path(small, table)))
    return landing_zone.path
