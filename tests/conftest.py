import os
from pathlib import Path

import pytest

from salesmart.ingest.staging import Staging
from salesmart.session import build_session
from salesmart.sources.lake import Lake
from salesmart.sources.tables import TableStore, create_small_dataframe
from tests.awkward import write_edge_case_extracts
from tests.shop import Shop


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_extracts():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_extracts():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extracts(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and tuples."""

    def create_df(schema, *rows):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return create_small_dataframe(
            spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small datasets span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


@pytest.fixture
def store(spark, tmp_path):
    """Return a table store that partitions even tiny tables."""
    return TableStore(spark, str(tmp_path / "store"), partition_rows=20)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def staging(spark, tmp_path):
    return Staging.at(spark, str(tmp_path / "staging"))
