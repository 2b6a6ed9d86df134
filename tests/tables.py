"""Helpers for building small input tables from dictionaries. All data is synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sluicebox.trips.landing import COLUMN_RENAMES
from sluicebox.trips.schema import TRIPS_SCHEMA

INSTANT = pa.timestamp("us", "UTC")
ZONELESS = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()


def build_landing_schema(
    vendor_type, passenger_type, timestamp_type, amount_type=DOUBLE, **extra_columns
) -> pa.Schema:
    """Build a landing file schema with the given column types."""
    return pa.schema(
        {
            "vendorid": vendor_type,
            "tpep_pickup_datetime": timestamp_type,
            "tpep_dropoff_datetime": timestamp_type,
            "passenger_count": passenger_type,
            "total_amount": amount_type,
            **extra_columns,
        }
    )


def _schema(**columns) -> pa.Schema:
    return pa.schema(columns)


SCHEMAS = {
    "trips": to_arrow_schema(TRIPS_SCHEMA),
    "landing_2023_01": build_landing_schema(LONG, DOUBLE, INSTANT),
    "landing_2023_02": build_landing_schema(INT, LONG, ZONELESS),
    "landing_2023_03": build_landing_schema(INT, LONG, ZONELESS),
    "landing_2023_04": pa.schema(reversed(build_landing_schema(INT, DOUBLE, ZONELESS))),
    "landing_2023_05": build_landing_schema(LONG, LONG, INSTANT, note=TEXT),
    "landing_corrected": build_landing_schema(LONG, DOUBLE, INSTANT),
    "landing_text": build_landing_schema(TEXT, TEXT, TEXT, TEXT, note=TEXT),
    "file_listing": _schema(file_path=TEXT, size_bytes=LONG, modified_ts=INSTANT),
    "zones": _schema(zone_id=LONG, zone_name=TEXT, district=TEXT),
    "orders": _schema(o_orderkey=LONG, o_orderdate=ZONELESS),
    "lineitem": _schema(
        l_orderkey=LONG,
        l_linenumber=INT,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_returnflag=TEXT,
        l_shipdate=ZONELESS,
    ),
    "dq_history": _schema(
        rule_name=TEXT,
        dimension=TEXT,
        failed_records=LONG,
        total_records=LONG,
        failed_pct=DOUBLE,
        run_ts=INSTANT,
    ),
    "rule_specs": _schema(
        rule_name=TEXT,
        dimension=TEXT,
        check_kind=TEXT,
        target_column=TEXT,
        low_limit=DOUBLE,
        high_limit=DOUBLE,
        allowed_values=pa.list_(DOUBLE),
        on_fail=TEXT,
    ),
    "rule_settings": _schema(
        setting_name=TEXT,
        period_start=INSTANT,
        period_end=INSTANT,
        max_total_amount=DOUBLE,
        min_passengers=INT,
        max_passengers=INT,
        max_trip_hours=INT,
    ),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching ``tests.compare`` output."""
    return datetime.fromisoformat(text)


def trip(
    pickup: str | datetime = "2023-03-01 10:00", seconds: float = 600, **columns
) -> dict:
    """Build a trip record with valid defaults and optional column overrides."""
    pickup_ts = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendor_id": 1,
        "passenger_count": 1.0,
        "total_amount": 20.0,
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(seconds=seconds),
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "trip_distance": 3.0,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra_amount": 2.0,
        "tip_amount": 3.0,
        "store_and_fwd_flag": "N",
        "source_file": "feed/2023-03.parquet",
        "ingestion_ts": at("2023-03-02 03:00"),
        **columns,
    }


def as_published(row: Mapping) -> dict:
    """Return the trip with the monthly landing files' column names added as aliases."""
    return {
        **row,
        **{
            source_name: row[target_name]
            for source_name, target_name in COLUMN_RENAMES.items()
        },
    }


def make_trips_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from trip records."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS["trips"]), TRIPS_SCHEMA
    )


def add_file(
    data_dir: Path, table: str, rows: Sequence[Mapping], schema: pa.Schema | None = None
) -> Path:
    """Write a new Parquet part file to the table's directory and return its path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema or SCHEMAS[table]), file_path)
    return file_path


def write_data_dir(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        for part in range(files):
            add_file(data_dir, table, tables.get(table, [])[part::files])
    return str(data_dir)
