import os
from pathlib import Path

import pytest

from parcelproof import Audit, get_session
from parcelproof.operators.skew import HOT_KEY_ROWS
from parcelproof.session import session_conf
from parcelproof.sources.folders import materialize
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, which must not affect any result."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, overlaps and hot keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def messy_audit(spark, messy) -> Audit:
    """Compute the audit of the messy tables once per test session."""
    audit = Audit.of(spark, messy)
    return audit.using(shipment_audit=materialize(audit.shipment_audit))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable auto-broadcast and lower the hot key threshold."""
    with session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "10"}
    ):
        yield
