"""Table and view management for a single namespace.

Tables are ordinary external Spark tables. Each write goes to a new folder before the catalog is
updated to point to it, so a failed write loses no data and a table can be rebuilt from itself:

* ``replace`` sets the location of the whole table to the new folder.
* ``replace_partitions`` sets the locations of individual partitions.
* ``append`` adds partitions keyed by the caller's write id. They stay in the catalog even when
  empty, so retries are idempotent even if the rows are later changed or deleted.

Each table supports one writing application at a time. Unreferenced folders are retained for active
readers; ``superseded_folders`` lists them for a retention job.
"""

import json
import re
from collections.abc import Callable, Sequence
from threading import RLock
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sluicebox.functions.columns import quoted, quote_sql_string
from sluicebox.session import WRITE_SETTINGS, session_settings
from sluicebox.sources.datasets import from_rows
from sluicebox.sources.scratch import make_scratch_path, make_unique_name
from sluicebox.sources.storage import Storage
from sluicebox.sources.table_folders import FolderMetadata, TableFolders, version_parts

WRITE_ID = "write_id"
DEFAULT_WRITE_ID = "rows"
# Columns with this suffix are used only for partitioning and are dropped by ``read``.
LAYOUT_SUFFIX = "_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each type to the wider types it can be cast to without loss.
TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class Warehouse:
    """A namespace, ``schema`` or ``catalog.schema``, whose tables are stored under ``location``.

    The schema is created if it does not exist, so initialization is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.file_format = file_format
        self.storage = Storage(spark, location)
        self.location = self.storage.location
        catalog, _, self._schema = namespace.rpartition(".")
        self._catalog = catalog or spark.catalog.currentCatalog()
        self._prefix = f"{quoted(self._catalog)}.{quoted(self._schema)}"
        self._locks: dict[str, RLock] = {}
        location_sql = quote_sql_string(self.location)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._prefix} LOCATION {location_sql}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty namespace in the shared scratch space."""
        return cls(spark, make_unique_name(label), make_scratch_path(spark, label))

    def qualified(self, name: str) -> str:
        """Return the fully qualified, three-part SQL name of a table or view."""
        return f"{self._prefix}.{quoted(name)}"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this namespace."""
        return f"{self.location}/_streams/{stream_name}"

    def first_known(self, writer: str, description: str) -> str:
        """Return the first ``description`` recorded for a run or stream, saving this one if none is."""
        path = f"{self.location}/_writers/{writer}"
        stored_description = self.storage.read_text(path)
        if description and not stored_description:
            self.storage.write_text(path, description)
        return stored_description or description

    def exists(self, name: str) -> bool:
        """Return whether the table exists.

        Without a persistent catalog, tables from earlier sessions are re-registered from storage.
        """
        with self._lock(name):
            if self.spark.catalog.tableExists(self.qualified(name)):
                return True
            folders = self._folders(name)
            version = next(
                filter(folders.is_finished, reversed(folders.versions())), None
            )
            if version:
                self._point_table(name, version, folders.label(version))
                self._apply_updates(name)
            return version is not None

    def tables(self) -> list[str]:
        """List the names of the tables stored under this location."""
        names = self.storage.matching(self.location, "[^_]*")
        return [
            name for name in names if re.fullmatch(r"\w+", name) and self.exists(name)
        ]

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL with unqualified table and view names resolved against this namespace."""
        previous = (
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        )
        self.spark.sql(f"USE {self._prefix}")
        try:
            return self.spark.sql(statement, parameters)
        finally:
            self.spark.catalog.setCurrentCatalog(previous[0])
            self.spark.catalog.setCurrentDatabase(previous[1])

    def read(self, name: str, write_id: str | None = None) -> DataFrame:
        """Read a table or view, optionally filtered to the rows appended with ``write_id``."""
        df = self.read_with_layout(name)
        return drop_layout_columns(
            df if write_id is None else df.filter(df[WRITE_ID] == write_id)
        )

    def read_with_layout(self, name: str) -> DataFrame:
        """Read a table with all its partition columns, to allow partition pruning."""
        self.exists(name)
        return self.spark.table(self.qualified(name))

    def create_if_absent(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty appendable table if it does not exist."""
        if not self.exists(name):
            empty_df = from_rows(self.spark, [], schema.toDDL())
            self.replace(name, empty_df, partition_by=partition_by, appendable=True)

    def link(self, name: str, path: str, schema: StructType) -> None:
        """Register an external table over existing files without copying them."""
        self._point_table(name, path, FolderMetadata(schema.toNullable().toDDL(), ()))

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        write_id: str = DEFAULT_WRITE_ID,
        appendable: bool = False,
    ) -> DataFrame:
        """Replace the rows and schema of a table, and return the stored rows.

        ``replaced_by`` later returns ``write_id``. Only an ``appendable`` table accepts appends.
        """
        _validate_write_id(write_id)
        self._check_replaceable(name)
        if appendable:
            df = df.withColumn(WRITE_ID, F.lit(write_id))
            partition_by = [WRITE_ID, *partition_by]
        append_id = write_id if appendable else None
        metadata = FolderMetadata(
            df.schema.toNullable().toDDL(), partition_by, append_id
        )
        folders = self._folders(name)
        version = folders.new_version(write_id)
        folders.write(version, df, metadata, _commit_marker_partition(metadata))
        self._point_table(name, version, metadata)
        return self.read(name)

    def replaced_by(self, name: str) -> str | None:
        """Return the last committed ``replace``'s write id, or ``None`` if the table is missing."""
        return (
            version_parts(self._describe(name)["location"])[1]
            if self.exists(name)
            else None
        )

    def append(
        self, name: str, df: DataFrame, write_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows unless this write id is already committed. Existing rows are not modified.

        The table is created on first use, partitioned by ``partition_by``. New columns are added
        to the schema, and missing columns read as null. A lossy cast raises ``ValueError``.
        """
        _validate_write_id(write_id)
        with self._lock(name):
            if not self.exists(name):
                self.replace(
                    name,
                    df,
                    partition_by=partition_by,
                    write_id=write_id,
                    appendable=True,
                )
            elif not self.has_write(name, write_id):
                self._update(
                    name, df.withColumn(WRITE_ID, F.lit(write_id)), appended=write_id
                )

    def has_write(self, name: str, write_id: str) -> bool:
        """Return whether an append with this id was committed, even if it has no rows in the table."""
        if not self.exists(name):
            return False
        if WRITE_ID not in self._apply_updates(name).get("partition_columns", []):
            raise ValueError(
                f"{self.qualified(name)} was not created as an appendable table"
            )
        table_partition = f"{self.qualified(name)} PARTITION ({WRITE_ID} = {quote_sql_string(write_id)})"
        return bool(self.spark.sql(f"SHOW PARTITIONS {table_partition}").collect())

    def last_write(self, name: str) -> str | None:
        """Return the id of the last append or ``replace``, or ``None`` if the table is missing."""
        if not self.exists(name):
            return None
        properties = self._apply_updates(name).get("table_properties", {})
        return properties.get("last_write") or self.replaced_by(name)

    def replace_partitions(
        self, name: str, df: DataFrame, where: Column | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others matching ``where``.

        Columns are matched by name. If the write is interrupted, each partition is either fully
        old or fully new, and the next write to the table completes this one first.
        """
        with self._lock(name):
            existing_df, cleared_partitions = self.read_with_layout(name), []
            partition_cols = self._apply_updates(name).get("partition_columns")
            if not partition_cols or self.replaced_by(name) is None:
                raise ValueError(f"{name} is not a partitioned table of this warehouse")
            if where is not None:
                relative_path = F.substring_index(
                    "_metadata.file_path", "/", -len(partition_cols) - 1
                )
                paths_df = existing_df.filter(where).select(
                    F.substring_index(relative_path, "/", len(partition_cols))
                )
                cleared_partitions = [
                    unquote(partition) for (partition,) in paths_df.distinct().collect()
                ]
            if WRITE_ID in partition_cols and WRITE_ID not in df.columns:
                df = df.withColumn(WRITE_ID, F.lit(DEFAULT_WRITE_ID))
            self._update(name, df, cleared_partitions)

    def rewrite(
        self, name: str, transform: Callable[[DataFrame], DataFrame], where: Column
    ) -> None:
        """Rewrite partitions matching ``where`` with ``transform``, which also gets layout columns."""
        self.replace_partitions(
            name, transform(self.read_with_layout(name).filter(where)), where
        )

    def publish_view(
        self, view: str, table: str, columns: Sequence[str], where: str | None = None
    ) -> None:
        """Create or replace a view that exposes the listed columns of a table to SQL users."""
        self.exists(table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} AS "
            f"SELECT {', '.join(map(quoted, columns))} FROM {self.qualified(table)}"
            + (f" WHERE {where}" if where else "")
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List the table's old data folders that this warehouse no longer references."""
        if self.replaced_by(name) is None:
            return []
        return self._folders(name).superseded(self._version(name, self._describe(name)))

    def _update(
        self,
        name: str,
        df: DataFrame,
        cleared_partitions: Sequence[str] = (),
        appended: str | None = None,
    ) -> None:
        details = self._describe(name)
        folders = self._folders(name)
        partition_cols = details["partition_columns"]
        input_cols = {column.lower() for column in df.columns}
        if missing_cols := [
            key for key in partition_cols if key.lower() not in input_cols
        ]:
            raise ValueError(
                f"rows for {name} need its partition columns {', '.join(missing_cols)}"
            )
        aligned_df = _align_to_schema(df, self.spark.table(self.qualified(name)).schema)
        metadata = FolderMetadata(
            aligned_df.schema.toNullable().toDDL(), partition_cols, appended
        )
        folder = folders.update(
            self._version(name, details), _get_applied_update_count(details) + 1
        )
        folders.write(
            folder,
            aligned_df,
            metadata,
            [*cleared_partitions, *_commit_marker_partition(metadata)],
        )
        self._apply_updates(name)

    def _apply_updates(self, name: str) -> dict:
        """Register committed updates that are not yet in the catalog, and return the table details."""
        with self._lock(name):
            details = self._describe(name)
            folders = self._folders(name)
            applied_count = _get_applied_update_count(details)
            table = self.qualified(name)
            pending_updates = list(
                folders.updates(self._version(name, details), applied_count)
            )
            if not pending_updates:
                return details
            properties = {"updates": str(applied_count + len(pending_updates))}
            for folder in filter(folders.is_finished, pending_updates):
                metadata = folders.label(folder)
                self._add_columns(table, details, StructType.fromDDL(metadata.columns))
                self._point_partitions(
                    table, name, folder, metadata, are_new=bool(metadata.appended)
                )
                properties |= (
                    {"last_write": metadata.appended} if metadata.appended else {}
                )
            properties_sql = ", ".join(
                f"{key} = {quote_sql_string(value)}"
                for key, value in properties.items()
            )
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql})")
            return self._describe(name)

    def _point_table(self, name: str, folder: str, metadata: FolderMetadata) -> None:
        self._check_replaceable(name)
        staging_table = self.qualified(make_unique_name(f"{name}_staged"))
        partition_cols = metadata.partition_by
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({metadata.columns}) USING {self.file_format} "
            + (
                f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))}) "
                if partition_cols
                else ""
            )
            + f"OPTIONS (timeZone 'UTC') LOCATION {quote_sql_string(folder)}"
        )
        self._point_partitions(staging_table, name, folder, metadata, are_new=True)
        # Both tables are external, so the drop and rename are metadata-only operations.
        with self._lock(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.sql(
                f"ALTER TABLE {staging_table} RENAME TO {quoted(self._schema)}.{quoted(name)}"
            )

    def _point_partitions(
        self,
        table: str,
        name: str,
        folder: str,
        metadata: FolderMetadata,
        are_new: bool,
    ) -> None:
        locations = {
            _partition_clause(
                partition
            ): f"LOCATION {quote_sql_string(f'{folder}/{partition}')}"
            for partition in self._folders(name).partitions(
                folder, metadata.partition_by
            )
        }
        if not locations:
            return
        with session_settings(self.spark, WRITE_SETTINGS):
            partitions_sql = " ".join(
                f"{partition} {location}" for partition, location in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions_sql}")
            for partition, location in ({} if are_new else locations).items():
                self.spark.sql(f"ALTER TABLE {table} {partition} SET {location}")

    def _add_columns(self, table: str, details: dict, schema: StructType) -> None:
        if len(schema) > len(details["columns"]):
            existing_cols = {
                column.lower() for column in self.spark.table(table).columns
            }
            added_schema = StructType(
                [field for field in schema if field.name.lower() not in existing_cols]
            )
            if added_schema.fields:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({added_schema.toDDL()})"
                )

    def _check_replaceable(self, name: str) -> None:
        """Raise if the table exists and is not external, since dropping it could delete data files."""
        table = self.qualified(name)
        if (
            self.spark.catalog.tableExists(table)
            and self._describe(name)["type"] != "EXTERNAL"
        ):
            raise ValueError(f"{table} exists and is not an external table")

    def _describe(self, name: str) -> dict:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON")
        return json.loads(details_df.collect()[0][0])

    def _version(self, name: str, details: dict) -> str:
        return f"{self.location}/{name}/{details['location'].rstrip('/').rpartition('/')[2]}"

    def _folders(self, name: str) -> TableFolders:
        return TableFolders(self.storage, f"{self.location}/{name}", self.file_format)

    def _lock(self, name: str) -> RLock:
        """Return the per-table lock that serializes writes from streams in the same application."""
        return self._locks.setdefault(name, RLock())


def drop_layout_columns(df: DataFrame) -> DataFrame:
    """Drop the internal columns used only for partitioning."""
    return df.drop(
        WRITE_ID, *(name for name in df.columns if name.endswith(LAYOUT_SUFFIX))
    )


def _get_applied_update_count(details: dict) -> int:
    return int(details.get("table_properties", {}).get("updates", 0))


def _commit_marker_partition(metadata: FolderMetadata) -> list[str]:
    """Return the partition path that marks an append as committed, even if it has no rows."""
    values = (
        metadata.appended if key == WRITE_ID else NULL_PARTITION
        for key in metadata.partition_by
    )
    path = "/".join(
        f"{key}={value}" for key, value in zip(metadata.partition_by, values)
    )
    return [path] if metadata.appended else []


def _partition_clause(path: str) -> str:
    entries = []
    for segment in path.split("/"):
        key, value = map(unquote, segment.split("=", 1))
        literal = "NULL" if value == NULL_PARTITION else quote_sql_string(value)
        entries.append(f"{quoted(key)} = {literal}")
    return f"PARTITION ({', '.join(entries)})"


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and keeping extra columns last."""
    input_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        _cast_to_stored_type(input_fields.pop(field.name.lower(), None), field)
        for field in schema
    ]
    return df.select(*columns, *(quoted(field.name) for field in input_fields.values()))


def _cast_to_stored_type(
    source_field: StructField | None, target_field: StructField
) -> Column:
    target_type = target_field.dataType.simpleString()
    source_type = source_field.dataType.simpleString() if source_field else "void"
    if source_type not in (
        target_type,
        "void",
    ) and target_type not in TYPE_WIDENINGS.get(source_type, ()):
        raise ValueError(
            f"column {target_field.name} is {target_type} and would lose values of type {source_type}"
        )
    value = F.col(quoted(source_field.name)) if source_field else F.lit(None)
    return value.cast(target_field.dataType).alias(target_field.name)


def _validate_write_id(write_id: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", write_id):
        raise ValueError(
            f"a write id is a letter, then letters, digits or '_.-': {write_id!r}"
        )
