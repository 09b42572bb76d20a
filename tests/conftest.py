"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import copy
import os
from pathlib import Path

import pytest

from edgeloom.runtime import scratch
from edgeloom.runtime.files import Location
from edgeloom.runtime.scratch import CHECKPOINT_SETTING
from edgeloom.runtime.session import build_session, session_settings
from tests.support import TINY_TASK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "edgeloom-tests",
        "local[*,2]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.default.parallelism": 4,
            "spark.sql.shuffle.partitions": 4,
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_tasks(spark):
    with session_settings(spark, TINY_TASK_SETTINGS):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Limit input splits to a few lines each."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 48}):
        yield


@pytest.fixture(params=["mounted", "other", "relinking"])
def folder(request, spark, tmp_path, monkeypatch):
    """Expose ``tmp_path`` as a local path, via a non-``file:`` scheme, or with concat support."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if request.param == "other":
        mount_table = f"test{abs(hash(tmp_path))}"
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
        )
        return Location(spark, f"viewfs://{mount_table}/in")
    if request.param == "relinking":
        # Without its checksum wrapper, Hadoop's local file system supports concat like HDFS.
        concatenate = Location.concatenate

        def concatenate_without_checksums(target, sources):
            Path(target.parent.mounted_path, f".{target.name}.crc").unlink()
            raw_target = copy.copy(target)
            raw_target._fs = target._fs.getRawFileSystem()
            concatenate(raw_target, sources)

        monkeypatch.setattr(Location, "can_concatenate", lambda _: True)
        monkeypatch.setattr(Location, "concatenate", concatenate_without_checksums)
    return Location(spark, tmp_path)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record an ``Observation`` each time an iteration materializes a result with metrics."""
    observations = []
    observation_cls = scratch.Observation

    def record_observation() -> object:
        observations.append(observation_cls())
        return observations[-1]

    monkeypatch.setattr(scratch, "Observation", record_observation)
    return observations
