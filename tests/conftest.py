import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quartermill.operators import pruning
from quartermill.sources import folders
from tests import awkward
from tests.installation import PipelineHarness
from tests.support import LANDING_SCHEMAS, append_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        # The next four settings only reduce startup overhead for the many small test jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of generated sample tables used to compare results."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write each edge-case table as three files, which streaming queries read one per micro-batch."""
    landing_dir = tmp_path_factory.mktemp("awkward")
    tables = awkward.generate_edge_case_tables(LANDING_SCHEMAS)
    for part in range(3):
        append_landing_tables(
            landing_dir, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return str(landing_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    overrides = {"sector_lists": [("sectors.txt", "Quarries"), ("subsectors.txt", "")]}
    return append_landing_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(LANDING_SCHEMAS, ()) | overrides,
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def landing(request):
    """Parametrize over the sample, edge-case and empty landing directories."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins. Explicit broadcast hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["list", "broadcast", "bloom filter"])
def pruning_by(request, monkeypatch):
    """Parametrize over the key pruning strategies, forcing each one even for small key sets."""
    if request.param != "list":
        monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", -1)
    if request.param == "bloom filter":
        monkeypatch.setattr(pruning, "MAX_BROADCAST_ROWS", -1)
    return request.param


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a helper that interrupts a write after all files are written but before they are published."""

    def fail_publish(spark, folder):
        raise InterruptedError

    def run_interrupted(write_fn):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folders, "publish", fail_publish)
            write_fn()

    return run_interrupted
