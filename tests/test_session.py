"""Tests for Spark session configuration and concurrent actions."""

import time

import pytest

from tests.sessions import settings
from tilewright.session import build_session, run_concurrently, with_defaults


def test_defaults_apply_only_to_unset_config_keys(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = with_defaults(
            spark,
            {"spark.sql.shuffle.partitions": "5", "spark.sql.pivotMaxValues": "7"},
        )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cloned_session.conf.get("spark.sql.pivotMaxValues") == "7"
    assert spark.conf.get("spark.sql.pivotMaxValues") != "7"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_cloned_session_inherits_core_config_from_later_builder(spark, tmp_path):
    key = "spark.checkpoint.dir"
    original_value = spark.conf.get(key)
    try:
        assert with_defaults(build_session({key: str(tmp_path)}), {}).conf.get(
            key
        ) == str(tmp_path)
    finally:
        build_session({key: original_value})
