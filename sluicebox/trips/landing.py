"""Read the raw monthly trip files from the landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.functions.times import TimestampLike, month_bounds
from sluicebox.operators.combine import union_by_name
from sluicebox.operators.conform import with_run_timestamp
from sluicebox.sources.landing import list_files, read_with_schema_drift
from sluicebox.trips.schema import CORE_SCHEMA, LINEAGE_COLUMNS, TRIPS_SCHEMA

MONTHS = ("2023-01", "2023-02", "2023-03", "2023-04", "2023-05")

# Maps source column names to canonical names where they differ.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
}

BRONZE_SCHEMA = StructType(
    [
        *CORE_SCHEMA,
        StructField("source_month", StringType()),
        *(TRIPS_SCHEMA[name] for name in LINEAGE_COLUMNS),
    ]
)


@dataclass(frozen=True)
class LandingZone:
    """A folder containing one Parquet delivery (a file or a folder of files) per month.

    ``file_pattern`` is the ``strftime`` pattern for a monthly delivery's name.
    """

    folder: str
    months: Sequence[str] = MONTHS
    file_pattern: str = "landing_%Y_%m.parquet"

    def path(self, month: str) -> str:
        """Return the path of a month's delivery."""
        return f"{self.folder.rstrip('/')}/{month_bounds(month)[0].strftime(self.file_pattern)}"

    def table_name(self, month: str) -> str:
        """Return the base name of a month's delivery, without the file extension."""
        return self.path(month).rpartition("/")[2].removesuffix(".parquet")

    def files(self, spark: SparkSession) -> DataFrame:
        """List data files with their ``source_month``, ``landing_table``, size and modification time."""
        return union_by_name(
            list_files(spark, self.path(month)).select(
                F.lit(month).alias("source_month"),
                F.lit(self.table_name(month)).alias("landing_table"),
                "*",
            )
            for month in self.months
        )

    def read(
        self, spark: SparkSession, loaded_at: TimestampLike | None = None
    ) -> DataFrame:
        """Read all months into the bronze schema. Raise if a month or column is missing."""
        return union_by_name(
            read_month(spark, month, [self.path(month)], loaded_at)
            for month in self.months
        )


def read_month(
    spark: SparkSession,
    month: str,
    paths: Sequence[str],
    loaded_at: TimestampLike | None = None,
) -> DataFrame:
    """Read files from one month's delivery into the bronze schema."""
    return with_bronze_lineage(
        read_with_schema_drift(spark, [paths], CORE_SCHEMA, COLUMN_RENAMES),
        month,
        loaded_at,
    )


def with_bronze_lineage(
    conformed_df: DataFrame, month: str, loaded_at: TimestampLike | None = None
) -> DataFrame:
    """Add the ``source_month`` and ``ingestion_ts`` lineage columns to conformed rows."""
    df = with_run_timestamp(conformed_df, "ingestion_ts", loaded_at)
    return df.withColumn("source_month", F.lit(month)).select(*BRONZE_SCHEMA.names)
