"""Readers for landing zone Parquet files with schema drift in column types and order."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sluicebox.operators.combine import union_by_name
from sluicebox.operators.conform import SOURCE_FILE, conform_schema, with_source_file
from sluicebox.sources.datasets import FILES_PER_BATCH, literal_path, stream_files
from sluicebox.sources.scratch import materialize
from sluicebox.sources.storage import Storage

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[StructType, Sequence[str]]]:
    """Group the files under ``paths`` by schema and return ``(schema, paths)`` pairs.

    Executors read each footer once. File paths are collected to the driver only if schemas differ.
    """
    groups = [paths]
    if len(paths) > 1 or not Storage(spark, paths[0]).is_file(paths[0]):
        fingerprints = materialize(
            _with_schema_fingerprint(list_files(spark, *paths).select("file_path"))
        )
        if fingerprints.select("footer").distinct().count() > 1:
            paths_by_fingerprint = defaultdict(list)
            for uri, fingerprint in sorted(fingerprints.collect()):
                paths_by_fingerprint[fingerprint].append(uri_to_path(uri))
            groups = paths_by_fingerprint.values()
    return [
        (spark.read.parquet(literal_path(group[0])).schema, group) for group in groups
    ]


def read_with_schema_drift(
    spark: SparkSession,
    sources: Iterable[str | Sequence[str]],
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union sources with differing schemas, conformed to ``schema`` plus ``source_file``.

    A source is a file, a directory, or a list of files that likely share a schema. Each file is
    read with its own types, using one scan per distinct schema. Raises eagerly, before anything
    is written, if a path does not exist or any file is missing a column.
    """
    paths_by_schema: dict[str, list[str]] = defaultdict(list)
    for source in sources:
        paths = [source] if isinstance(source, str) else list(source)
        for file_schema, group_paths in group_files_by_schema(spark, paths):
            paths_by_schema[_with_utc_timestamps(file_schema).toDDL()].extend(
                group_paths
            )
    return union_by_name(
        _conform_scan(
            spark.read.schema(ddl).parquet(*map(literal_path, paths)), schema, renames
        )
        for ddl, paths in paths_by_schema.items()
    )


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_path`` of each file that arrives at or under ``path``.

    Streaming the rows instead would require one fixed schema for all files before any arrive.
    """
    files = stream_files(spark, path, BINARY_FILE_SCHEMA, files_per_batch, "binaryFile")
    return files.select("_metadata.file_path")


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the data files at or under ``paths`` without opening them.

    ``file_path`` has the same URI format as ``source_file``, so it can be used as a join key.
    """
    files = spark.read.load(
        list(map(literal_path, paths)), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("modificationTime").alias("modified_ts"),
    ).filter(~F.col("file_name").rlike("^[._]"))


def get_total_size_bytes(spark: SparkSession, *paths: str) -> int:
    """Return the total size in bytes of the data files at or under ``paths``."""
    return list_files(spark, *paths).agg(F.sum("size_bytes")).first()[0] or 0


def uri_to_path(uri: str) -> str:
    """Percent-decode a ``file_path`` or ``source_file`` URI into a path."""
    return unquote(uri)


def _with_schema_fingerprint(files: DataFrame) -> DataFrame:
    """Add a ``footer`` fingerprint that matches only for files with the same columns and types."""

    # Nested so they are serialized with the task and executors do not need this package installed.
    def read_fingerprint(uri: str) -> str:
        try:
            fs, path = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", quote(uri, safe=":/%@"))
            )
            schema = pq.read_metadata(path, filesystem=fs).schema
        except (OSError, ValueError):
            # Spark may have access to storage that Arrow does not. Use the URI as a unique
            # fingerprint so that Spark reads this file's schema itself.
            return uri
        return repr(
            [(c.path, c.physical_type, c.logical_type.to_json()) for c in schema]
        )

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                map(read_fingerprint, batch["file_path"].to_pylist()), pa.string()
            )
            yield batch.append_column("footer", fingerprints)

    return files.mapInArrow(add_fingerprints, "file_path string, footer string")


def _with_utc_timestamps(schema: StructType) -> StructType:
    """Replace TIMESTAMP_NTZ with TIMESTAMP so the Parquet reader interprets the values as UTC."""
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if isinstance(field.dataType, TimestampNTZType)
                else StructField(field.name, field.dataType)
            )
            for field in schema
        ]
    )


def _conform_scan(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None
) -> DataFrame:
    return conform_schema(with_source_file(df), schema, renames, keep=[SOURCE_FILE])
