import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_rows
from tests.brute_force.world import ReferenceContext
from tests.support import get_physical_plan, run_queries, write_tables
from threatsift.operators import groups, narrowing
from threatsift.plans.catalog import QUERIES
from threatsift.plans.inputs import Inputs
from threatsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Fail on implicit cross joins caused by a missing join key, in any step of any job.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def world(data_root, tmp_path_factory):
    """Build a reference context from the smallest sample tables plus edge-case rows."""
    return ReferenceContext(
        write_tables(
            tmp_path_factory.mktemp("odd"),
            **odd_rows.load_tables_with_edge_cases(data_root / "sf0.001")
        )
    )


@pytest.fixture(scope="session")
def results(spark, world):
    """Run every catalog query on :func:`world` and return the rows keyed by query name."""
    return run_queries(spark, world.folder, QUERIES)


@pytest.fixture
def inputs(spark, world):
    return Inputs(spark, world.folder)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Force multiple shuffle partitions and shuffle joins so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(params=["listed", "broadcast", "bloom filter", "full bloom filter"])
def key_set_size(request, monkeypatch):
    """Parametrize a test over the filter strategies used for increasingly large key sets."""
    if request.param != "listed":
        monkeypatch.setattr(narrowing, "MAX_LISTED_KEYS", -1)
    if "bloom" in request.param:
        monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", -1)
    if "full" in request.param:
        monkeypatch.setattr(narrowing, "MAX_FILTER_WORDS", 1)
    return request.param


@pytest.fixture
def salted_joins(monkeypatch):
    """Lower the hot-key threshold to a few rows and record the join keys of salted joins."""
    monkeypatch.setattr(groups, "MIN_HOT_ROWS", 3)
    salted_keys = set()
    original_join = groups.HotKeys.join

    def record_and_join(hot_keys, df, values_df, keys, *how):
        salted_keys.update(keys if hot_keys.hashes else ())
        return original_join(hot_keys, df, values_df, keys, *how)

    monkeypatch.setattr(groups.HotKeys, "join", record_and_join)
    return salted_keys


@pytest.fixture
def written_plans(settings, monkeypatch):
    """Capture the formatted physical plan of every DataFrame written to Parquet during a test."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
