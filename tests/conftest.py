import os

import pytest
from pyspark.sql import SparkSession

from tests.samples import write_parquet_atomically, version
from topicferry import settings
from topicferry.sources.tables import TABLE_SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(settings.BATCH_INTERVAL_KEY, "0 seconds")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_data_dir(spark, tmp_path_factory):
    """Create empty tables, seeding only the schema version that the framed jobs need to start."""
    base_dir = str(tmp_path_factory.mktemp("empty tables"))
    for name, schema in TABLE_SCHEMAS.items():
        rows = [version(1, 7)] if name == "schema_versions" else []
        write_parquet_atomically(table_path(base_dir, name), rows, schema)
    return base_dir


@pytest.fixture(params=["broadcast", "shuffle"])
def any_join(request, spark):
    """Run a test twice: with default settings, and with lookup table broadcasts disabled."""
    if request.param == "shuffle":
        spark.conf.set(settings.BROADCAST_LIMIT_KEY, "0")
    yield request.param
    spark.conf.unset(settings.BROADCAST_LIMIT_KEY)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
