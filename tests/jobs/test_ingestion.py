"""Tests that landing files are ingested into bronze exactly once, despite schema drift."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sluicebox.operators.conform import MissingColumnsError, conform_schema
from sluicebox.plans.ingestion.audits import landing_manifest, schema_drift_report
from sluicebox.plans.ingestion.loads import (
    TEXT_ACCEPTED,
    TEXT_QUARANTINE,
    bronze_content_check,
    bronze_ingest,
    load_new_files,
    text_delivery_conform,
)
from sluicebox.plans.layers.stages import BRONZE, BRONZE_SOURCES
from sluicebox.sources.datasets import read_table
from sluicebox.sources.landing import read_with_schema_drift
from sluicebox.trips.landing import COLUMN_RENAMES, LandingZone
from sluicebox.trips.schema import CORE_COLUMNS, CORE_SCHEMA
from tests.compare import (
    answer,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    corrupt_files,
)
from tests.tables import SCHEMAS, add_file, as_published, at, trip

JANUARY_TABLE = "landing_2023_01"
RAW_ROW = as_published(trip("2023-03-12 02:30:00.000001"))
CONFORMED_ROW = (
    1,
    1.0,
    20.0,
    at("2023-03-12 02:30:00.000001"),
    at("2023-03-12 02:40:00.000001"),
)


def test_bronze_contains_all_landing_rows_with_lineage(spark, warehouse, any_dir):
    bronze = bronze_ingest(spark, any_dir, warehouse)
    assert_same_rows(
        bronze.select(*CORE_COLUMNS, "source_month"), answer(any_dir, "FROM landed")
    )
    lineage = collect_rows(
        bronze.groupBy("source_month", "source_file", "ingestion_ts").count()
    )
    assert all(
        f"landing_{month.replace('-', '_')}" in file for month, file, _, _ in lineage
    )
    assert len({ingestion_ts for _, _, ingestion_ts, _ in lineage} - {None}) == min(
        len(lineage), 1
    )
    assert dict(collect_rows(warehouse.read(BRONZE_SOURCES))) == {
        row[1]: row[3] for row in lineage
    }


def test_missing_month_or_column_leaves_bronze_unchanged(spark, warehouse, tmp_path):
    add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
    bronze_ingest(spark, str(tmp_path), warehouse, ("2023-01",))
    with pytest.raises(AnalysisException, match="landing_2023_02"):
        bronze_ingest(spark, str(tmp_path), warehouse, ("2023-01", "2023-02"))
    add_file(tmp_path, "landing_2023_02", [RAW_ROW], SCHEMAS[JANUARY_TABLE].remove(0))
    with pytest.raises(MissingColumnsError, match="vendorid"):
        bronze_ingest(spark, str(tmp_path), warehouse, ("2023-01", "2023-02"))
    assert collect_rows(warehouse.read(BRONZE).select(*CORE_COLUMNS)) == [CONFORMED_ROW]


def test_content_check_detects_changed_value_in_republished_file(
    spark, warehouse, tmp_path
):
    def run_check(folder, *amounts):
        add_file(
            tmp_path / folder,
            JANUARY_TABLE,
            [RAW_ROW | {"total_amount": a} for a in amounts],
        )
        return collect_rows(
            bronze_content_check(spark, str(tmp_path / folder), warehouse, ("2023-01",))
        )

    assert (
        run_check("first", 5, 5, 7)
        == run_check("reordered", 7, 5, 5)
        == [("2023-01", 3, 3, True)]
    )
    assert run_check("corrected", 6, 6, 7) == [("2023-01", 3, 3, False)]


def test_mixed_schema_files_are_read_with_one_scan_per_schema(spark, tmp_path):
    for month in (1, 2, 4, 3, 1):
        add_file(tmp_path, "mixed", [RAW_ROW], SCHEMAS[f"landing_2023_0{month}"])
    df = read_with_schema_drift(
        spark, [str(tmp_path / "mixed.parquet")], CORE_SCHEMA, COLUMN_RENAMES
    )
    assert collect_rows(df.select(*CORE_COLUMNS)) == [CONFORMED_ROW] * 5
    assert get_physical_plan(df).count("ReadSchema") == 3


def test_conform_schema_ignores_case_and_treats_naive_timestamps_as_utc(
    spark, tmp_path
):
    add_file(tmp_path, "landing_2023_04", [RAW_ROW])
    raw_df = read_table(spark, str(tmp_path), "landing_2023_04")
    uppercase_df = raw_df.toDF(*(name.upper() for name in raw_df.columns))
    assert collect_rows(conform_schema(uppercase_df, CORE_SCHEMA, COLUMN_RENAMES)) == [
        CONFORMED_ROW
    ]


def test_manifest_lists_only_data_files(spark, tmp_path):
    tables = [name for name in SCHEMAS if name.startswith("landing_2023")]
    files = {table: add_file(tmp_path, table, []) for table in tables}
    add_file(tmp_path, "landing_text", [])
    for marker in ("_SUCCESS", ".hidden.parquet", "_metadata"):
        files[JANUARY_TABLE].with_name(marker).write_text("marker")
    manifest = landing_manifest(spark, str(tmp_path))
    actual = collect_rows(manifest.select("landing_table", "file_name", "size_bytes"))
    assert sorted(actual) == [
        (name, file.name, file.stat().st_size) for name, file in files.items()
    ]


def test_manifest_lists_single_file_tables(spark, sample_dir):
    sizes = {
        file.name: file.stat().st_size
        for file in Path(sample_dir).glob("landing_2023_*")
    }
    manifest = landing_manifest(spark, sample_dir).select("file_name", "size_bytes")
    assert dict(collect_rows(manifest)) == sizes


def test_incremental_load_appends_only_new_files(warehouse, tmp_path):
    folder = tmp_path / "é [1] 100%"
    landing = LandingZone(str(folder), ["2023-01"])
    add_file(folder, JANUARY_TABLE, [RAW_ROW] * 2)
    load_new_files(warehouse, landing, 1)
    add_file(folder, JANUARY_TABLE, [RAW_ROW], SCHEMAS["landing_2023_02"])
    for load_number in (2, 2, 3):
        load_new_files(warehouse, landing, load_number)
    assert sorted(collect_rows(warehouse.read(BRONZE).select("load_number"))) == [
        (1,),
        (1,),
        (2,),
    ]


def test_rerun_with_same_load_number_ingests_new_files(warehouse, tmp_path):
    for _ in range(2):
        add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
        load_new_files(warehouse, LandingZone(str(tmp_path), ["2023-01"]), 1)
    assert warehouse.read(BRONZE).count() == 2


def test_unparseable_text_is_quarantined_with_original_values(
    spark, warehouse, tmp_path
):
    # The malformed amount is synthetic test data.
    rows = [{"vendorid": "2", "total_amount": amount} for amount in ("12,50", " 12.50")]
    add_file(tmp_path, "landing_text", rows)
    text_delivery_conform(spark, str(tmp_path), warehouse)
    [bad_row] = warehouse.read(TEXT_QUARANTINE).collect()
    assert (bad_row.original_text.total_amount, bad_row.bad_columns) == (
        "12,50",
        ["total_amount"],
    )
    assert collect_rows(warehouse.read(TEXT_ACCEPTED)) == [(2, None, 12.5, None, None)]


@pytest.mark.parametrize("rows", [[RAW_ROW], []])
def test_file_missing_required_column_fails_entire_month(
    spark, warehouse, tmp_path, rows
):
    add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
    bronze_ingest(spark, str(tmp_path), warehouse, ("2023-01",))
    add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
    add_file(tmp_path, JANUARY_TABLE, rows, SCHEMAS[JANUARY_TABLE].remove(0))
    with pytest.raises(MissingColumnsError, match="vendorid"):
        bronze_ingest(spark, str(tmp_path), warehouse, ("2023-01",))
    with pytest.raises(MissingColumnsError, match="vendorid"):
        load_new_files(warehouse, LandingZone(str(tmp_path), ["2023-01"]), 1)
    assert collect_rows(warehouse.read(BRONZE).select(*CORE_COLUMNS)) == [CONFORMED_ROW]


def test_reports_schema_drift_within_month(spark, tmp_path):
    add_file(tmp_path, "landing_text", [])
    for schema in (SCHEMAS[JANUARY_TABLE], SCHEMAS["landing_2023_05"].remove(0)):
        add_file(tmp_path, JANUARY_TABLE, [], schema)
    report = schema_drift_report(spark, str(tmp_path), ("2023-01",))
    drift_by_column = {
        row[1]: row[2:] for row in collect_rows(report) if row[0] == JANUARY_TABLE
    }
    assert drift_by_column["vendorid"] == (1, "bigint", "bigint", "missing")
    assert drift_by_column["passenger_count"] == (
        3,
        "bigint | double",
        "double",
        "cast",
    )
    assert drift_by_column["total_amount"] == (4, "double", "double", "keep")
    assert drift_by_column["note"] == (5, "string", None, "drop")


def test_incremental_load_finds_new_files_without_scanning_existing_rows(
    warehouse, tmp_path
):
    landing = LandingZone(str(tmp_path), ["2023-01"])
    add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
    load_new_files(warehouse, landing, 1)
    corrupt_files(warehouse.read(BRONZE).inputFiles())
    add_file(tmp_path, JANUARY_TABLE, [RAW_ROW] * 2)
    load_new_files(warehouse, landing, 2)
    assert sorted(
        row.row_count for row in warehouse.read(BRONZE_SOURCES).collect()
    ) == [1, 2]


@pytest.mark.parametrize("finished_loads", [0, 1])
def test_failure_before_recording_source_files_does_not_duplicate_rows(
    warehouse, tmp_path, stop_before, finished_loads
):
    def run_load(load_number):
        add_file(tmp_path, JANUARY_TABLE, [RAW_ROW])
        load_new_files(warehouse, LandingZone(str(tmp_path), ["2023-01"]), load_number)

    for load_number in range(finished_loads):
        run_load(load_number)
    with stop_before("append", BRONZE_SOURCES):
        run_load(1)
    run_load(2)
    assert warehouse.read(BRONZE).count() == finished_loads + 2
