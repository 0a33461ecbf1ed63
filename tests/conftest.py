import itertools
import os

import pytest
from pyspark.sql import SparkSession

from kerbside.operators import skew
from kerbside.sources.tables import read_table
from tests import odd_rows
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # The tests run thousands of tiny jobs, so planning and codegen dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must be in UTC regardless of the session time zone, so use an unusual offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request):
    """Parametrise a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(tmp_path):
    """Return a factory that writes input tables to a new directory; omitted tables are empty."""
    counter = itertools.count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture
def frame(spark, make_tables):
    """Return a factory that builds a DataFrame from rows, using an input table's schema."""
    return lambda rows, name="violations": read_table(
        spark, make_tables(**{name: rows}), name
    )


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values until the end of the test."""
    changed_keys = set()

    def set_conf(overrides):
        changed_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def files_on_driver(spark):
    """Return a function that runs a job and counts the files Spark lists for the driver."""
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def count_listed_files(job, *args):
        initial_count = files_discovered.getCount()
        job(spark, *args)
        return files_discovered.getCount() - initial_count

    return count_listed_files


@pytest.fixture
def metered(spark):
    """Return a function that instruments a DataFrame with an accumulator counting rows read."""

    def instrument(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return instrument


@pytest.fixture
def as_if_large(settings):
    """Force large-data code paths: no broadcasts, a low hot-key threshold and no AQE coalescing."""
    settings(
        {
            skew.BROADCAST_BYTES_SETTING: "-1",
            skew.HOT_KEY_ROWS_SETTING: "25",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
