"""Readers for a data directory in which table ``name`` is stored as ``name.parquet``.

A table may be a single Parquet file or a directory of Parquet files.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FILES_PER_BATCH = 2_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given schema, or infer the schema if none is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(literal_path(table_path(data_dir, name)))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or a growing directory as a stream. The path does not have to exist yet."""
    parent_dir, _, name = literal_path(path.rstrip("/")).rpartition("/")
    # The streaming file source accepts a single file only when it is given as a glob pattern.
    pattern = f"{parent_dir}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the latest file.
    return reader.option("maxFileAge", "36500d").load(pattern, file_format)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples, embedded in the plan so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_config_rows(df: DataFrame) -> list[dict]:
    """Collect a config table to the driver for use in building a query plan."""
    return df.toArrow().to_pylist()
