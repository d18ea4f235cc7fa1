"""File selection, listing and scanning for a landing directory.

Spark's readers skip files and directories whose names start with "_" or ".", but upstream systems
use such names too. These hidden files are copied to names Spark accepts and scanned with the rest.
"""

import re
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    substr,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook.functions.columns import all_of, any_of
from tillbook.functions.dates import resolve_utc_datetime
from tillbook.session import listing_settings, scratch_path, temporary_settings
from tillbook.sources.folders import copy_files, list_files
from tillbook.sources.storage import StoragePath

Reader = DataFrameReader | DataStreamReader

# Maximum number of explicit file paths passed to Spark. Above this, Spark lists and filters the directory.
MAX_NAMED_FILES = 50_000

# Paths Spark treats as hidden. Names like `_a=b` and directories named like Parquet summary files are exempt.
_HIDDEN_PATH_PATTERN = (
    r"/\.|/(?!_(common_)?metadata[^/]*/)_[^/=]*(/|\z)|\._COPYING_(/|\z)"
)

# Copies are stored at `<source modification time>/<file key>`, escaped so Spark does not skip them.
_ESCAPES = {"~": "~t", "_": "~u", "/.": "/~d"}


@dataclass(frozen=True)
class LandingFiles:
    """Files under `root`, filtered by key (the path relative to `root`) and modification time.

    The key must start with `prefix` and, if `endings` are given, end with one of them. Matching is
    case-sensitive. Modification times are truncated to seconds. `modified_after` is exclusive,
    while `modified_from` and `modified_until` are inclusive. Set `skip_hidden` when hidden names
    mark in-progress uploads; such files are then neither listed nor read.
    """

    root: str
    prefix: str = ""
    endings: tuple[str, ...] = ()
    modified_after: datetime | None = None
    modified_from: datetime | None = None
    modified_until: datetime | None = None
    skip_hidden: bool = False
    listing: DataFrame | None = field(default=None, compare=False, repr=False)

    def listed(self, spark: SparkSession) -> "LandingFiles":
        """Return a copy with a snapshot of the directory listing, for jobs that reuse the listing."""
        return replace(
            self, listing=list_files(self._existing_root(spark), self._subfolder)
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """List `file_key`, `size_bytes` and `last_modified` without opening files. Includes empty files."""
        listing = self.listed(spark).listing if self.listing is None else self.listing
        last_modified = timestamp_seconds("modified").alias("last_modified")
        files_df = listing.select("file_key", "size_bytes", last_modified).filter(
            self._in_range()
        )
        files_df = files_df.filter(
            any_of(col("file_key").endswith(suffix) for suffix in self.endings or [""])
        )
        return files_df.filter(~self._is_hidden()) if self.skip_hidden else files_df

    def scan(
        self, spark: SparkSession, reader: Reader, copies_dir: str | None = None
    ) -> DataFrame:
        """Load the files with a batch or streaming `reader`.

        Adds `file_key`, `last_modified` and `block_start`, the byte offset of the row's file split.
        Spark pushes filters on these columns down to the file listing, so excluded files are never
        opened. Streams must pass `copies_dir`, a directory the caller keeps in sync with `copy_hidden`.
        """
        if self.listing is None and copies_dir is None:
            return self.listed(spark).scan(spark, reader)
        root = self._existing_root(spark)
        source_dir = root / self._subfolder
        reader = reader.option("recursiveFileLookup", True)
        if self.endings:
            reader = reader.option(
                "pathGlobFilter", "*{" + ",".join(map(_escape_glob, self.endings)) + "}"
            )
        if isinstance(reader, DataStreamReader):
            # Use a glob so the directory does not have to exist when the stream starts.
            parent, _, name = _escape_glob(source_dir.qualified()).rpartition("/")
            df = reader.load(f"{parent}/{{{name}}}")
        elif (keys := self._few_recent_keys(spark)) is not None:
            with temporary_settings(spark, listing_settings(spark)):
                df = reader.load([_escape_glob(str(root / key)) for key in keys])
        else:
            df = reader.load(
                [_escape_glob(str(source_dir))] if source_dir.exists() else []
            )
        df = _with_file_metadata(
            df,
            _relative_file_key(root),
            unix_seconds("_metadata.file_modification_time"),
        )

        if copies_dir is None and self.copy_hidden(
            spark, scratch_dir := scratch_path(spark, "hidden")
        ):
            copies_dir = scratch_dir
        if copies_dir is not None:
            df = df.unionByName(_scan_copies(reader, StoragePath(spark, copies_dir)))
        return df.filter(self._in_range())

    def copy_hidden(self, spark: SparkSession, copies_dir: str) -> int:
        """Copy non-empty hidden files that are not yet in `copies_dir` and return the number copied."""
        target = StoragePath(spark, copies_dir)
        missing_df = self.manifest(spark).filter(
            self._is_hidden() & (col("size_bytes") > 0)
        )
        if target.child_names():
            reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
            missing_df = missing_df.join(
                _scan_copies(reader, target), "file_key", "left_anti"
            )
        if file_count := missing_df.count():
            target.make_folder()
            path = concat(unix_seconds("last_modified"), lit("/"), "file_key")
            for unescaped, escaped in _ESCAPES.items():
                path = F.replace(path, lit(unescaped), lit(escaped))
            to_copy_df = missing_df.withColumn("copy_key", path)
            repartitioned_df = to_copy_df.repartition(
                min(file_count, spark.sparkContext.defaultParallelism)
            )
            copy_files(repartitioned_df, self._existing_root(spark), target)
        return file_count

    @property
    def _subfolder(self) -> str:
        return self.prefix.rpartition("/")[0]

    def _few_recent_keys(self, spark: SparkSession) -> list[str] | None:
        """Return non-hidden keys for a small incremental read, else None. Avoids relisting older files."""
        if not (self.modified_after or self.modified_from):
            return None
        visible_df = self.manifest(spark).filter(~self._is_hidden()).select("file_key")
        return (
            [key for (key,) in visible_df.collect()]
            if visible_df.count() <= MAX_NAMED_FILES
            else None
        )

    def _is_hidden(self) -> Column:
        relative_path = substr("file_key", lit(self.prefix.rfind("/") + 2))
        return concat(lit("/"), relative_path).rlike(_HIDDEN_PATH_PATTERN)

    def _existing_root(self, spark: SparkSession) -> StoragePath:
        root = StoragePath(spark, self.root)
        if not root.exists():
            raise FileNotFoundError(f"The landing folder {self.root} does not exist")
        return root

    def _in_range(self) -> Column:
        """Build the key and modification time filter for files under the prefix directory."""
        conditions = []
        last_modified = col("last_modified")
        if self.prefix.rpartition("/")[2]:
            conditions.append(col("file_key").startswith(self.prefix))
        if self.modified_after:
            conditions.append(last_modified > resolve_utc_datetime(self.modified_after))
        if self.modified_from:
            conditions.append(last_modified >= resolve_utc_datetime(self.modified_from))
        if self.modified_until:
            conditions.append(
                last_modified <= resolve_utc_datetime(self.modified_until)
            )
        return all_of(conditions)


def _scan_copies(reader: Reader, copies_dir: StoragePath) -> DataFrame:
    path = _relative_file_key(copies_dir)
    for unescaped, escaped in reversed(_ESCAPES.items()):
        path = F.replace(path, lit(escaped), lit(unescaped))
    key = regexp_replace(path, r"\A[^/]*/", "")
    mtime = substring_index(path, "/", 1).cast("long")
    return _with_file_metadata(
        reader.option("pathGlobFilter", "*").load(_escape_glob(str(copies_dir))),
        key,
        mtime,
    )


def _with_file_metadata(df: DataFrame, key: Column, mtime_seconds: Column) -> DataFrame:
    return df.select(
        "*",
        key.alias("file_key"),
        timestamp_seconds(mtime_seconds).alias("last_modified"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def _relative_file_key(base_dir: StoragePath) -> Column:
    # Spark reports a percent-encoded URI. Escape "+" first, or `url_decode` would turn it into a space.
    uri = col("_metadata.file_path")
    decoded = url_decode(F.replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    return substr(path, lit(len(base_dir.qualified()) + 2))


def _escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)
