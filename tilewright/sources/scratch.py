"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tilewright.sources import filesystem


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", "")
    current_folder = sc.getCheckpointDir()
    if (
        current_folder
        and urlsplit(configured_folder).path.rstrip("/") in current_folder
    ):
        return current_folder
    if not configured_folder and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="tilewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitions and the row order within them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def tabulate(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table, partitioned by the ``partition_by`` columns.

    Unlike a checkpoint, a table gives the planner accurate size statistics, so a join can broadcast it if it
    is small without first shuffling the other side. The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    filesystem.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)
