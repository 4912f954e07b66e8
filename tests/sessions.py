"""SparkSession helpers for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tilewright.session import build_session

# The tests run thousands of tiny jobs, for which the optimising JIT compiler (C2) costs more time than it saves.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local SparkSession that stores intermediate results in ``checkpoint_dir``."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions -Xms2g {_JVM_OPTIONS}",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
