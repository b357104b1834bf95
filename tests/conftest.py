import os

import pytest

from manchete.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a half-hour offset and DST to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: about 500 articles, 800 users and 12,000 read events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset ten times the sample size, for quality metrics that need many users."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small synthetic dataset with many nulls, duplicates, ties and malformed strings."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_portal()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset with populated rule tables but no articles, users or requests."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), made_up.RULE_TABLES)
