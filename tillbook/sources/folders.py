"""File listing, copying and hashing utilities that Spark's readers do not provide.

These run on the executors using Arrow file systems. If Arrow lacks a client or credentials for a
folder, they fall back to the session's Hadoop client and process files sequentially.
"""

import hashlib
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillbook.session import checkpoint_rows, create_report_df, scratch_path
from tillbook.shipping import ship_package
from tillbook.sources.staging import write_parquet
from tillbook.sources.storage import StoragePath

ENTRIES_PER_BATCH = 10_000

# A null size marks a folder that has not been listed yet. Times are in whole epoch seconds.
_ENTRY = "file_key string, size_bytes bigint, modified bigint"
_ENTRY_NAMES = ("file_key", "size_bytes", "modified")

# Deep enough to list a year/month/day layout and its files in a single job.
_LEVELS_PER_JOB = 4
_BLOCK_BYTES = 4 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(folder: StoragePath) -> str | None:
    """Return the Arrow URI for an existing folder, or None if Arrow cannot access it."""
    scheme, _, location = folder.resolved().partition(":")
    location = location if location.startswith("//") else f"//{location}"
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    try:
        file_system, path = arrow_fs.FileSystem.from_uri(uri)
        return (
            uri
            if file_system.get_file_info(path).type == arrow_fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def list_files(root: StoragePath, subfolder: str) -> DataFrame:
    """List `file_key` (relative to `root`), `size_bytes` and `modified` for files in `subfolder`.

    Recurses to any depth, repartitioning the folders at each level. The listing is materialized so
    that all consumers see the same snapshot. `modified` is in epoch seconds.
    """
    spark, uri = root.spark, arrow_uri(root)
    if uri is None:
        return _list_through_hadoop(root, subfolder)
    ship_package(spark)

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            folders = (
                batch["file_key"].filter(batch["size_bytes"].is_null()).to_pylist()
            )
            for entries in batched(_list_children(uri, folders), ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*entries)), batch.schema)

    is_folder = col("size_bytes").isNull()
    entries_df = create_report_df(spark, [{"file_key": subfolder}], _ENTRY)
    files_df = create_report_df(spark, [], _ENTRY)
    for level in count(1):
        if level > 1:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "file_key"
            )
        entries_df = entries_df.mapInArrow(expand_folders, _ENTRY)
        if level % _LEVELS_PER_JOB == 0:
            entries_df = checkpoint_rows(entries_df)
            entries_df, files_df = entries_df.filter(is_folder), files_df.union(
                entries_df.filter(~is_folder)
            )
            if not entries_df.count():
                return files_df


def copy_files(keys: DataFrame, source: StoragePath, target: StoragePath) -> None:
    """Copy each `file_key` under `source` to its `copy_key` under `target`, in chunks."""
    keys = keys.select("file_key", "copy_key")
    source_uri = arrow_uri(source)
    target_uri = arrow_uri(target)
    if source_uri is None or target_uri is None:
        for key, copy_key in keys.toLocalIterator():
            (source / key).copy_to(target / copy_key)
        return
    ship_package(source.spark)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = map(
            arrow_fs.FileSystem.from_uri, (source_uri, target_uri)
        )
        for batch in batches:
            for key, copy_key in zip(*batch.to_pydict().values()):
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{key}", compression=None
                    ) as input_stream,
                    new_file(target_fs, f"{target_root}/{copy_key}") as output_stream,
                ):
                    shutil.copyfileobj(input_stream, output_stream, _BLOCK_BYTES)
            yield batch

    keys.mapInArrow(copy_partition, keys.schema).count()


def with_digests(files: DataFrame, root: StoragePath) -> DataFrame:
    """Add a `digest` column with the SHA-256 of the file at `root/file_key`, read in chunks."""
    spark, uri = root.spark, arrow_uri(root)
    if uri is None:
        keys = (row["file_key"] for row in files.select("file_key").toLocalIterator())
        digests = ({"file_key": key, "digest": (root / key).sha256()} for key in keys)
        return files.join(
            _spool_to_df(spark, digests, "file_key string, digest binary"), "file_key"
        )

    @arrow_udf("binary")
    def hash_files(keys: pa.Array) -> pa.Array:
        file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
        file_digests = []
        for key in keys.to_pylist():
            with file_system.open_input_stream(
                f"{base_path}/{key}", compression=None
            ) as stream:
                file_digests.append(hashlib.file_digest(stream, "sha256").digest())
        return pa.array(file_digests, pa.binary())

    # Each row is tiny but triggers a full file read, so balance partitions by row count, not size.
    repartitioned_df = files.repartition(
        spark.sparkContext.defaultParallelism, "file_key"
    )
    return repartitioned_df.withColumn("digest", hash_files("file_key"))


@contextmanager
def new_file(
    file_system: arrow_fs.FileSystem, path: str, modified: int | None = None
) -> Iterator[pa.NativeFile]:
    """Write a file atomically by staging it under a temporary name and moving it to `path`.

    Retried tasks and streaming readers therefore never see a partial file. Setting `modified`
    (epoch seconds) is only supported on a mounted file system.
    """
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if modified is not None:
        os.utime(temp_path, (modified, modified))
    file_system.move(temp_path, path)


def _list_children(
    root_uri: str, folders: list[str]
) -> Iterator[tuple[str, int | None, int | None]]:
    file_system, root = arrow_fs.FileSystem.from_uri(root_uri)
    for key in folders:
        for entry in _iter_entries(file_system, f"{root}/{key}".rstrip("/")):
            if entry.is_file:
                yield entry.path[len(root) + 1 :], entry.size, entry.mtime_ns // 10**9
            elif entry.type == arrow_fs.FileType.Directory:
                yield entry.path[len(root) + 1 :], None, None


def _iter_entries(
    file_system: arrow_fs.FileSystem, folder: str
) -> Iterator[arrow_fs.FileInfo]:
    """Yield a folder's entries. Mounted folders are scanned lazily, as Arrow lists eagerly."""
    if isinstance(file_system, arrow_fs.LocalFileSystem) and os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(
            arrow_fs.FileSelector(folder, allow_not_found=True)
        )


def _list_through_hadoop(root: StoragePath, subfolder: str) -> DataFrame:
    prefix_len = len(root.qualified()) + 1
    entries = (
        (path[prefix_len:], size, modified)
        for path, size, modified in (root / subfolder).walk()
    )
    return _spool_to_df(
        root.spark, (dict(zip(_ENTRY_NAMES, entry)) for entry in entries), _ENTRY
    )


def _spool_to_df(
    spark: SparkSession, records: Iterable[dict], schema: str
) -> DataFrame:
    """Build a DataFrame by spooling records to Parquet, holding one batch in memory at a time."""
    spool_dir = StoragePath(spark, scratch_path(spark, "files"))
    spool_dir.make_folder()
    for batch in batched(records, ENTRIES_PER_BATCH):
        write_parquet(create_report_df(spark, batch, schema).coalesce(1), spool_dir)
    return spark.read.schema(schema).parquet(str(spool_dir))
