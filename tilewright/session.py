"""Helpers for creating Spark sessions and submitting jobs."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are performance tuning only and do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a stage of a few megabytes use every core; large stages are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state grows with the catalogue, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _set_missing_configs(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override all defaults; cluster config overrides ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("tilewright").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return _set_missing_configs(builder.getOrCreate(), SQL_DEFAULTS)


def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config as ``spark``, using ``settings`` as defaults for unset keys."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # A builder can apply settings to a running session that conf.set rejects, such as spark.checkpoint.dir.
            new_session._jsparkSession.sessionState().conf().setConfString(key, value)
    return _set_missing_configs(new_session, settings)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors can run its functions without installing the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for every action to succeed or fail before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
