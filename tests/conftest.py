import hypothesis
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.small_shop import SMALL_SHOP
from tests.support import sample_folder, write_export
from tillhouse.session import start_session

# Every example runs Spark jobs, so limit Hypothesis to a few deterministic examples.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session that simulates large tables by disabling automatic broadcast joins and partition coalescing.

    Its time zone has daylight-saving gaps, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """A session with a low broadcast threshold that fits a few hundred rows, but not many thousands."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("small"), **SMALL_SHOP)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))
