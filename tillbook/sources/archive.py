"""Restore a landing folder from an archive table with one row per file."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from tillbook.shipping import ship_package
from tillbook.sources.folders import arrow_uri, new_file
from tillbook.sources.storage import StoragePath


def restore_files(
    archive_df: DataFrame, root: str, preserve_mtime: bool = True
) -> None:
    """Write each row's `file_text` to `root/file_key` on the executors.

    With `preserve_mtime`, modification times are set to `last_modified` in whole seconds. This needs
    a mounted file system; any other raises ValueError rather than producing incorrect timestamps.
    """
    folder = StoragePath(archive_df.sparkSession, root)
    folder.make_folder()
    root_uri = arrow_uri(folder)
    if root_uri is None:
        raise ValueError(f"Arrow, which writes the files, cannot reach {root}")
    if preserve_mtime and not root_uri.startswith("file:"):
        raise ValueError(
            f"Modification times cannot be set in {root}; use a mounted folder"
        )
    ship_package(archive_df.sparkSession)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for key, mtime, text in zip(*batch.columns):
                path = posixpath.normpath(f"{base_path}/{key.as_py()}")
                if not path.startswith(f"{base_path}/"):
                    raise ValueError(
                        f"The file key {key} points outside the landing folder"
                    )
                with new_file(
                    file_system, path, mtime.as_py() if preserve_mtime else None
                ) as stream:
                    stream.write(text.as_buffer())
            yield batch.select(["file_key"])

    files_df = archive_df.select(
        "file_key", unix_seconds("last_modified").alias("modified"), "file_text"
    )
    files_df.mapInArrow(write_files, "file_key string").count()
