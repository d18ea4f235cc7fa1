"""External Parquet tables in the session catalog, written so that an interrupted job can be rerun.

Files are never overwritten in place. Data goes to a new version directory, and the table or
partition locations in the catalog are updated only once the write is complete. A job can therefore
read the table it is overwriting, and readers never see partial output. Each table is assumed to
have a single writer at a time.
"""

import json
import re
import uuid
import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import quoted
from tillbook.session import scratch_path
from tillbook.sources.staging import write_parquet
from tillbook.sources.storage import ManagedFolder, StoragePath

DEFAULT_DATABASE = "retail"

Partition = tuple[str, ...]

# Written after the data files, so it also serves as the version's commit marker.
_ENTRY_FILE = "_table.json"


class MissingTableError(ValueError):
    """Raised when a job requires a table that has not been written."""


@dataclass(frozen=True)
class Warehouse:
    """The root directory for tables and the default database for unqualified table names."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse with its own database in the shared scratch directory."""
        root = scratch_path(spark, "warehouse")
        return cls(spark, root, database=root.rpartition("/")[2])

    def table(self, name: str) -> "Table":
        """Return a handle for a `[database.]table` name. The table does not have to exist yet."""
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a table name of the form [database.]table"
            )
        database, _, table = name.lower().rpartition(".")
        database = database or self.database.lower()
        return Table(
            database, table, StoragePath(self.spark, self.root) / database / table
        )


@dataclass(frozen=True)
class _CatalogEntry:
    """A table's expected catalog metadata. Sessions without a metastore restore the table from it.

    `partitions` maps partition values to directories. All paths are relative to the table root.
    """

    folder: str
    columns: str
    partition_by: tuple[str, ...]
    partitions: dict[Partition, str]

    @classmethod
    def from_json(cls, text: str) -> "_CatalogEntry":
        metadata = json.loads(text)
        partitions = {
            _parse_partition_values(path): path
            for path in metadata["partitions"].values()
        }
        return cls(
            metadata["folder"],
            metadata["columns"],
            _as_tuple(metadata["partition_by"]),
            partitions,
        )

    def to_json(self) -> str:
        partitions = {path.partition("/")[2]: path for path in self.partitions.values()}
        return json.dumps(vars(self) | {"partitions": partitions})

    def data_folders(self) -> set[str]:
        return set(self.partitions.values()) if self.partition_by else {self.folder}

    def layout(self) -> str:
        """Return a fingerprint of the schema and partitioning, which the catalog cannot alter in place."""
        return (
            f"Layout {zlib.crc32(repr((self.columns, self.partition_by)).encode()):08x}"
        )


class Table:
    """A named table. Partition values must be non-null, non-empty strings.

    With a single partition column, its name and values may be passed as strings instead of tuples.
    """

    def __init__(self, database: str, table: str, root: StoragePath):
        self.spark = root.spark
        self.name = f"{database}.{table}"
        self._database = quoted(database)
        self._identifier = f"{quoted(database)}.{quoted(table)}"
        self._home = root
        self._written_here: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether the table exists, either in the warehouse or elsewhere in the catalog."""
        return self._current_entry() is not None or self._in_catalog()

    def read(self) -> DataFrame:
        """Read the table. Raises `MissingTableError` if it has not been written."""
        if not self.exists():
            raise MissingTableError(
                f"Table {self.name} does not exist; run the job that writes it"
            )
        return self.spark.table(self._identifier)

    def side_table(self, purpose: str) -> "Table":
        """Return an auxiliary metadata table, stored under this table's root so both are deleted together."""
        database, _, table = self.name.partition(".")
        return Table(database, f"{table}__{purpose}", self._home / purpose)

    def replace(
        self, rows: DataFrame, partition_by: str | Sequence[str] | None = None
    ) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        self._refuse_managed_table()
        previous = self._saved_entry()
        partition_by = _as_tuple(partition_by)
        version, partitions, row_count = self._write_new_folder(rows, partition_by)
        entry = _CatalogEntry(
            version, rows.schema.toNullable().toDDL(), partition_by, partitions
        )
        self._commit(entry, previous)
        return row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str | Sequence[str],
        partitions: Collection[str | Partition] = (),
    ) -> int:
        """Overwrite the partitions present in `rows` and drop any others listed in `partitions`.

        The rest of the table is unchanged. The table is created if it does not exist.
        """
        previous = self._current_entry()
        partition_by = _as_tuple(partition_by)
        if previous is None:
            self._refuse_foreign_table()
            return self.replace(rows, partition_by)
        if previous.partition_by != partition_by:
            raise ValueError(
                f"Table {self.name} is not partitioned by {', '.join(partition_by)}"
            )

        version, written, row_count = self._write_new_folder(
            self._conformed(rows), partition_by
        )
        to_drop = set(map(_as_tuple, partitions))
        retained = {
            values: path
            for values, path in previous.partitions.items()
            if values not in to_drop
        }
        self._commit(
            _CatalogEntry(version, previous.columns, partition_by, retained | written),
            previous,
        )
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows to an unpartitioned table such as a log, creating it if needed."""
        entry = self._current_entry()
        if entry is None:
            self._refuse_foreign_table()
            return self.replace(rows)
        if entry.partition_by:
            raise ValueError(
                f"Table {self.name} is partitioned; replace a partition instead"
            )
        row_count = write_parquet(self._conformed(rows), self._home / entry.folder)[
            "rows"
        ]
        self.spark.catalog.refreshTable(self._identifier)
        return row_count

    def partition_columns(self) -> tuple[str, ...]:
        """The columns that the table is partitioned by; none if it has not been written."""
        entry = self._saved_entry()
        return entry.partition_by if entry else ()

    def partitions(self, written_after: str = "") -> list[Partition]:
        """Return sorted partition values, optionally only those written after a `last_write` version."""
        entry = self._saved_entry()
        partition_paths = entry.partitions.items() if entry else ()
        return sorted(
            values
            for values, path in partition_paths
            if path.partition("/")[0] > written_after
        )

    def last_write(self) -> str:
        """Return the table's latest version ID, which sorts after all earlier ones."""
        entry = self._saved_entry()
        return entry.folder if entry else ""

    def superseded_folders(self) -> list[str]:
        """List directories the table no longer references, for a retention policy to expire."""
        entry = self._saved_entry()
        if entry is None:
            return []
        older_versions = (
            version for version in self._folder_names() if version < entry.folder
        )
        older_paths = {
            path for version in older_versions for path in self._leaf_folders(version)
        }
        return [
            str(self._home / path)
            for path in sorted(older_paths - entry.data_folders())
        ]

    def _commit(self, entry: _CatalogEntry, previous: _CatalogEntry | None) -> None:
        self._save(entry)
        self._register(entry, previous)
        self._tidy_up(entry, previous)

    def _partition_folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in (self._home / parent).child_names()
            if "=" in name
        ]

    def _leaf_folders(self, parent: str) -> list[str]:
        subdirs = self._partition_folders(parent)
        return [leaf for subdir in subdirs for leaf in self._leaf_folders(subdir)] or [
            parent
        ]

    def _write_new_folder(
        self, rows: DataFrame, partition_by: tuple[str, ...]
    ) -> tuple[str, dict[Partition, str], int]:
        """Write a new version directory and return its name, partition paths and row count."""
        version_number = (
            max((int(name[:8]) for name in self._folder_names()), default=0) + 1
        )
        # Tasks from a failed write may still be running, so never reuse a directory name.
        version = f"{version_number:08d}-{uuid.uuid4().hex[:8]}"
        version_dir = ManagedFolder(self._home / version)
        try:
            row_count = write_parquet(rows, version_dir.location, partition_by)["rows"]
        except Exception:
            version_dir.remove()
            raise
        self._written_here[version] = version_dir
        paths = [version] if partition_by else []
        for _ in partition_by:
            paths = [
                subdir for path in paths for subdir in self._partition_folders(path)
            ]
        return (
            version,
            {_parse_partition_values(path): path for path in paths},
            row_count,
        )

    def _tidy_up(self, entry: _CatalogEntry, previous: _CatalogEntry | None) -> None:
        """Delete obsolete versions written by this instance, which a stream would otherwise accumulate.

        The previous version is retained for readers that are still using it.
        """
        active_paths = entry.data_folders() | (
            previous.data_folders() if previous else set()
        )
        active_versions = {entry.folder} | {
            path.partition("/")[0] for path in active_paths
        }
        for version in self._written_here.keys() - active_versions:
            self._written_here.pop(version).remove()

    def _conformed(self, rows: DataFrame) -> DataFrame:
        schema = self.spark.table(self._identifier).schema
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                f"Table {self.name} has the columns {schema.names}, not {rows.columns}"
            )
        return rows.to(schema)

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in self._home.child_names()
            if re.fullmatch(r"\d{8}-\w+", name)
        ]

    def _save(self, entry: _CatalogEntry) -> None:
        (self._home / entry.folder / _ENTRY_FILE).write_note(entry.to_json())

    def _saved_entry(self) -> _CatalogEntry | None:
        """Load the entry for the latest committed version, skipping incomplete writes."""
        for version in reversed(self._folder_names()):
            try:
                return _CatalogEntry.from_json(
                    (self._home / version / _ENTRY_FILE).read_note()
                )
            except json.JSONDecodeError:
                continue
        return None

    def _current_entry(self) -> _CatalogEntry | None:
        """Load the saved entry, re-registering it if the catalog metadata is missing or stale."""
        entry = self._saved_entry()
        if entry is not None and self._listed_description() != self._description(entry):
            self._refuse_managed_table()
            self._register(entry)
        return entry

    def _register(
        self, entry: _CatalogEntry, previous: _CatalogEntry | None = None
    ) -> None:
        """Sync the catalog with `entry` without exposing a temporarily empty table to readers.

        If the schema and partitioning are unchanged, the table is altered in place. Otherwise a staging
        table is created and renamed, so readers may briefly get an error, but never incorrect results.
        """
        catalog_comment = self._listed_description()
        root = self._home.qualified()
        sql = self.spark.sql
        identifier = self._identifier
        location = _sql_string_literal(f"{root}/{entry.folder}")
        if catalog_comment is None or not catalog_comment.startswith(entry.layout()):
            database_location = _sql_string_literal(root.rpartition("/")[0])
            sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {database_location}"
            )
            staging_table = f"{self._database}.draft_{uuid.uuid4().hex}"
            partition_columns = ", ".join(map(quoted, entry.partition_by))
            sql(
                f"CREATE TABLE {staging_table} ({entry.columns}) USING parquet "
                + (
                    f"PARTITIONED BY ({partition_columns}) "
                    if partition_columns
                    else ""
                )
                + f"LOCATION {location} COMMENT {_sql_string_literal(self._description(entry))}"
            )
            self._repoint_partitions(staging_table, entry, {})
            if catalog_comment is not None:
                sql(f"DROP TABLE {identifier}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {identifier}")
            return

        if not entry.partition_by:
            sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
        elif previous and catalog_comment == self._description(previous):
            self._repoint_partitions(identifier, entry, previous.partitions)
        else:
            spec_rows = sql(f"SHOW PARTITIONS {identifier}").collect()
            self._repoint_partitions(
                identifier,
                entry,
                {_parse_partition_values(row[0]): None for row in spec_rows},
            )
        # Set the comment last so that a partially updated catalog can be detected.
        sql(
            f"ALTER TABLE {identifier} SET TBLPROPERTIES ('comment' = {_sql_string_literal(self._description(entry))})"
        )

    def _repoint_partitions(
        self,
        identifier: str,
        entry: _CatalogEntry,
        registered: Mapping[Partition, str | None],
    ) -> None:
        """Sync the `registered` partitions with `entry`: add, relocate, then drop, in that order."""
        root = self._home.qualified()
        alter_table = f"ALTER TABLE {identifier}"

        def format_spec(values: Partition) -> str:
            pairs = (
                f"{quoted(col)} = {_sql_string_literal(value)}"
                for col, value in zip(entry.partition_by, values)
            )
            return f"PARTITION ({', '.join(pairs)})"

        def format_location(values: Partition) -> str:
            return (
                f"LOCATION {_sql_string_literal(f'{root}/{entry.partitions[values]}')}"
            )

        if to_add := entry.partitions.keys() - registered.keys():
            self.spark.sql(
                f"{alter_table} ADD {' '.join(f'{format_spec(v)} {format_location(v)}' for v in to_add)}"
            )
        for values in entry.partitions.keys() & registered.keys():
            if registered[values] != entry.partitions[values]:
                self.spark.sql(
                    f"{alter_table} {format_spec(values)} SET {format_location(values)}"
                )
        if to_drop := registered.keys() - entry.partitions.keys():
            self.spark.sql(
                f"{alter_table} DROP IF EXISTS {', '.join(map(format_spec, to_drop))}"
            )

    def _description(self, entry: _CatalogEntry) -> str:
        return f"{entry.layout()}, last written to {self._home / entry.folder}"

    def _listed_description(self) -> str | None:
        if not self._in_catalog():
            return None
        return self.spark.catalog.getTable(self._identifier).description or ""

    def _in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    def _refuse_managed_table(self) -> None:
        """Raise if an existing table is not external, since replacing a managed table deletes its files."""
        if (
            self._in_catalog()
            and self.spark.catalog.getTable(self._identifier).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} is not an external table; choose another name"
            )

    def _refuse_foreign_table(self) -> None:
        if self._in_catalog():
            raise ValueError(f"Table {self.name} is not stored under {self._home}")


def _as_tuple(names: str | Sequence[str] | None) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names or ())


def _parse_partition_values(path: str) -> Partition:
    """Parse the partition values from a Hive-style path such as `a=1/b=2`."""
    return tuple(
        unquote(segment.partition("=")[2])
        for segment in path.split("/")
        if "=" in segment
    )


def _sql_string_literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
