"""Represent raw input files as a DataFrame with one row per file.

Each row has a ``file_name`` and either the ``path`` and ``size`` of a file that tasks open directly, or the
``content`` of a packed file (one stored inline in a table).
"""

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.session import register_pickle_by_value, with_defaults
from tilewright.sources import filesystem
from tilewright.sources.tables import batch_limit_options

register_pickle_by_value(__name__)

# On unpacking, names that a file system would reject or Spark's file stream would skip are percent-encoded
# and given this prefix.
_ESCAPE_PREFIX = "escaped~"
_NEEDS_ESCAPING = re.compile(
    rf"\A(\Z|[._]|{_ESCAPE_PREFIX})|[\x00-\x1f/:=\\]|\._COPYING_\Z"
)
_CHARS_TO_ENCODE = re.compile(r"[\x00-\x1f/:=\\%+._]")
_MAX_NAME_BYTES = 255
# Hadoop success markers and checksum files, which are not input data.
_MARKER_FILE = re.compile(r"_SUCCESS|\..*\.crc")
_FILES_PER_BATCH = 10_000


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)([a-z0-9]+):(?://([^/]*))?(.*)", path
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), fs_path
    return arrow_fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}{quote(fs_path)}"
    )


def _decode_file_name(stored_name: Column) -> Column:
    escaped = F.replace(
        F.substr(stored_name, F.lit(len(_ESCAPE_PREFIX) + 1)), F.lit("/")
    )
    return F.coalesce(
        F.when(stored_name.startswith(_ESCAPE_PREFIX), F.try_url_decode(escaped)),
        stored_name,
    ).alias("file_name")


def _list_file_batches(
    root: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = resolve_filesystem(root)
    root_info = fs.get_file_info(fs_path)
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(arrow_fs.FileSelector(fs_path, recursive=True))
    )
    files = (
        {
            "stored": (subpath := entry.path[len(fs_path) :])[1:] or entry.base_name,
            "path": root + subpath,
            "size": entry.size,
        }
        for entry in entries
        if entry.is_file and not _MARKER_FILE.fullmatch(entry.base_name)
    )
    return map(pa.RecordBatch.from_pylist, batched(files, _FILES_PER_BATCH))


def _build_file_listing(spark: SparkSession, path: str) -> DataFrame:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    list_root = partial(_list_file_batches, filesystem.qualify_path(spark, path))
    files = spark.range(1, numPartitions=1).mapInArrow(
        list_root, "stored string, path string, size bigint"
    )
    return files.select(_decode_file_name(F.col("stored")), "*")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List one file, or a folder recursively, including hidden and empty files. Names are relative to the folder."""
    return _build_file_listing(spark, path).drop("stored")


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per new file in a folder or its subfolders, except those from ``list_unstreamable_files``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # By default Spark launches one listing task per file in a micro-batch.
    n_tasks = str(spark.sparkContext.defaultParallelism)
    session = with_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )
    reader = (
        session.readStream.format("binaryFile")
        .schema(schema)
        .options(**batch_limit_options(files_per_batch))
    )
    # By default Spark ignores files over a week older than the newest, which could skip files restored from an archive.
    file_stream = reader.options(maxFileAge="36500d", recursiveFileLookup=True).load(
        folder
    )
    stored_name = F.substr(
        "path", F.lit(len(filesystem.qualify_path(spark, folder)) + 2)
    )
    return file_stream.select(
        _decode_file_name(stored_name), "path", F.col("length").alias("size")
    )


def list_unstreamable_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that Spark's file stream skips: empty files, hidden files and files in hidden folders."""
    return (
        _build_file_listing(spark, folder)
        .filter(r"size = 0 OR stored RLIKE r'(^|/)[._]|\._COPYING_$'")
        .drop("stored")
    )


def _encode_file_name(name: str) -> str:
    if len(name.encode()) <= _MAX_NAME_BYTES and not _NEEDS_ESCAPING.search(name):
        return name
    escaped = _ESCAPE_PREFIX + _CHARS_TO_ENCODE.sub(
        lambda match: f"%{ord(match.group()):02X}", name
    )
    # Split long names into nested folders to fit the length limit; a UTF-8 character takes at most four bytes.
    return "/".join(map("".join, batched(escaped, _MAX_NAME_BYTES // 4)))


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    fs.create_dir(f"{root}.drafts")
    for batch in batches:
        for name, content in zip(
            map(_encode_file_name, batch["file_name"].to_pylist()), batch["content"]
        ):
            # Write to a temporary path first so that file watchers and retried tasks never see a partial file.
            temp_path = f"{root}.drafts/{uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            if "/" in name:
                fs.create_dir(f"{root}/{posixpath.dirname(name)}")
            fs.move(temp_path, f"{root}/{name}")
        yield batch.select(["file_name"])


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each ``(file_name, content)`` row as a file in a shared folder. The writes run on the executors."""
    filesystem.make_folder(files.sparkSession, folder)
    write = partial(_write_files, filesystem.qualify_path(files.sparkSession, folder))
    files.mapInArrow(write, "file_name string").write.format("noop").mode(
        "append"
    ).save()
