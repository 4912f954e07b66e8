"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

import posixpath
import re
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# The characters that Spark percent-encodes in partition folder names, and its placeholder for an empty value.
_UNSAFE_IN_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _percent_encode(text: str) -> str:
    return _UNSAFE_IN_NAMES.sub(lambda match: f"%{ord(match.group()):02X}", text)


def escape_name(name: str) -> str:
    """Escape a string for use as part of a file name, preventing path traversal and glob expansion."""
    return _percent_encode(name).replace("}", "%7D")


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style partition folder name for a column value."""
    return f"{column}={_percent_encode(str(value)) or _EMPTY_PARTITION}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder for deletion on application exit. Only for folders the application just created for itself."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob. False if Hadoop rejects a name with a colon, which Spark never writes."""
    fs, hadoop_path = _resolve(spark, pattern)
    try:
        return bool(fs.globStatus(hadoop_path))
    except IllegalArgumentException:
        return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small, new UTF-8 file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}")
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _move(spark, temp_path, path)


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to a sibling ``_superseded`` folder so that a new version can be written.

    Nothing is deleted: previously delivered outputs are retained in a folder that Spark's readers skip.
    """
    if exists(spark, path):
        folder, name = posixpath.split(path)
        archive_folder = posixpath.join(folder, "_superseded")
        make_folder(spark, archive_folder)
        _move(
            spark,
            path,
            f"{archive_folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{name}",
        )
