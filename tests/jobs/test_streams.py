"""Tests that streaming output is independent of batching, row order and restarts."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.catalog import discover_jobs
from sluicebox.crosscheck import load_crosscheck_sql
from sluicebox.plans.layers.stages import BRONZE, QUARANTINE, SILVER
from sluicebox.session import SHUFFLE_PARTITIONS_CONF, session_settings
from sluicebox.streaming import late_rows
from sluicebox.streaming.impact import MONTHLY_TOTALS, stream_monthly_impact
from sluicebox.streaming.late_rows import LATE_ROWS, stream_late_rows
from sluicebox.streaming.layers import (
    start_ingestion_streams,
    start_silver_stream,
    stream_landing_ingest,
    stream_silver_dedup,
    stream_validate_route,
)
from sluicebox.streaming.monitors import (
    HOURLY_QUALITY,
    stream_failure_bursts,
    stream_hourly_quality,
)
from sluicebox.streaming.queries import LostCheckpointError
from sluicebox.streaming.refunds import REFUND_MATCHES, stream_refund_matching
from sluicebox.trips.landing import LandingZone
from sluicebox.trips.schema import stream_trips
from tests.compare import answer, assert_same_rows, collect_rows, run_sql
from tests.odd_data import make_edge_case_tables, make_edge_case_trips
from tests.tables import SCHEMAS, add_file, as_published, at, trip, write_data_dir

TRIP_STREAM_JOBS = [
    j
    for name, j in discover_jobs().items()
    if "stream" in name and load_crosscheck_sql(j)
]


def simulate_crash_before_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash after a batch's last write."""
    for commits_dir in Path(urlparse(warehouse.checkpoint_folder("")).path).glob(
        "*/commits"
    ):
        latest_commit = max(commits_dir.glob("[0-9]*"))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", TRIP_STREAM_JOBS)
def test_restarts_and_batch_replay_are_idempotent(spark, warehouse, tmp_path, job):
    for batch_index in range(3):
        add_file(tmp_path, "trips", make_edge_case_trips()[batch_index::3])
        result = job(spark, str(tmp_path), warehouse)
        if batch_index == 1:
            simulate_crash_before_commit(warehouse)
    assert_same_rows(result, run_sql(str(tmp_path), load_crosscheck_sql(job)))


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (stream_validate_route, QUARANTINE),
        (stream_monthly_impact, MONTHLY_TOTALS),
        (stream_refund_matching, REFUND_MATCHES),
        (stream_late_rows, LATE_ROWS),
    ],
)
def test_stream_recovers_from_failure_between_writes(
    spark, warehouse, odd_dir, monkeypatch, job, last_table
):
    original_append = warehouse.append

    def fail_on_last_table(name, *args):
        if name == last_table:
            raise ConnectionError
        original_append(name, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "append", fail_on_last_table)
        job(spark, odd_dir, warehouse)
    assert_same_rows(
        job(spark, odd_dir, warehouse), run_sql(odd_dir, load_crosscheck_sql(job))
    )


def test_landing_files_are_ingested_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    tables = make_edge_case_tables()
    data_dir = write_data_dir(tmp_path, tables)
    stream_landing_ingest(spark, data_dir, warehouse)
    simulate_crash_before_commit(warehouse)
    add_file(tmp_path, "landing_2023_02", tables["landing_2023_03"])
    bronze = stream_landing_ingest(spark, data_dir, warehouse)
    assert_same_rows(bronze.drop("ingestion_ts"), answer(data_dir, "FROM landed"))
    assert bronze.filter("ingestion_ts IS NULL").isEmpty()


def test_stream_ingests_all_landing_rows(spark, any_dir):
    bronze = stream_landing_ingest(spark, any_dir).drop("ingestion_ts")
    assert_same_rows(bronze, answer(any_dir, "FROM landed"))


def test_late_row_merges_two_failure_bursts(spark, warehouse, tmp_path):
    def ingest_and_get_bursts(*times):
        add_file(
            tmp_path,
            "trips",
            [trip(f"2023-03-01 {time}", vendor_id=0) for time in times],
        )
        return collect_rows(stream_failure_bursts(spark, str(tmp_path), warehouse))

    assert len(ingest_and_get_bursts("09:50", "10:00", "11:00", "11:10")) == 2
    assert ingest_and_get_bursts("10:30") == [
        (1, at("2023-03-01 09:50"), at("2023-03-01 11:10"), 5)
    ]


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    add_file(tmp_path, "trips", [trip()])
    query = start_silver_stream(
        stream_trips(spark, str(tmp_path)), warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staged_file = add_file(
            tmp_path / "upload", "trips", [trip(), trip(vendor_id=2)]
        )
        (tmp_path / "trips.parquet" / "second.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(SILVER).count() == 2


def test_running_ingestion_discovers_new_month_with_mixed_schemas(warehouse, tmp_path):
    add_file(tmp_path, "landing_2023_01", [as_published(trip())])
    for schema_name in ("landing_2023_01", "landing_2023_02"):
        add_file(
            tmp_path / "upload",
            "february",
            [as_published(trip())],
            SCHEMAS[schema_name],
        )
    landing = LandingZone(str(tmp_path), ["2023-01", "2023-02"])
    queries = start_ingestion_streams(landing, warehouse, every="100 milliseconds")

    def ingest_and_get_months():
        for query in queries:
            query.processAllAvailable()
        return sorted(row.source_month for row in warehouse.read(BRONZE).collect())

    try:
        assert ingest_and_get_months() == ["2023-01"]
        Path(landing.path("2023-02")).symlink_to(
            tmp_path / "upload" / "february.parquet"
        )
        assert ingest_and_get_months() == ["2023-01", "2023-02", "2023-02"]
    finally:
        for query in queries:
            query.stop()


def test_missing_required_column_fails_stream_without_writing_rows(
    spark, warehouse, tmp_path
):
    for schema in (SCHEMAS["landing_2023_01"], SCHEMAS["landing_2023_01"].remove(0)):
        add_file(tmp_path, "landing_2023_01", [as_published(trip())], schema)
    with pytest.raises(StreamingQueryException, match="lacks vendorid"):
        stream_landing_ingest(spark, str(tmp_path), warehouse)
    assert warehouse.read(BRONZE).isEmpty()


def test_new_checkpoint_with_existing_output_raises(
    spark, warehouse, tmp_path, monkeypatch
):
    add_file(tmp_path, "trips", [trip()])
    stream_silver_dedup(spark, str(tmp_path), warehouse)
    add_file(tmp_path, "trips", [trip(vendor_id=2)])
    with monkeypatch.context() as patch, pytest.raises(LostCheckpointError):
        patch.setattr(
            warehouse, "checkpoint_folder", lambda name: str(tmp_path / "new" / name)
        )
        stream_silver_dedup(spark, str(tmp_path), warehouse)
    assert stream_silver_dedup(spark, str(tmp_path), warehouse).count() == 2


def test_new_trip_rewrites_one_daily_partition_and_preserves_state_partition_count(
    spark, warehouse, tmp_path
):
    def ingest_and_get_files(*pickups):
        add_file(tmp_path, "trips", [trip(pickup) for pickup in pickups])
        stream_hourly_quality(spark, str(tmp_path), warehouse)
        return set(warehouse.read(HOURLY_QUALITY).inputFiles())

    num_partitions = spark.sparkContext.defaultParallelism + 3
    with session_settings(spark, {SHUFFLE_PARTITIONS_CONF: str(num_partitions)}):
        files_before = ingest_and_get_files("2023-03-01", "2023-03-02", "2023-04-01")
    changed_files = files_before ^ ingest_and_get_files("2023-03-02 12:00")
    assert changed_files and all("=2023-03-02/" in file for file in changed_files)
    state_dir = Path(
        urlparse(warehouse.checkpoint_folder(HOURLY_QUALITY)).path, "state", "0"
    )
    assert len(list(state_dir.glob("[0-9]*"))) == num_partitions


def test_in_order_loads_detect_late_rows_using_only_stored_watermark(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr(late_rows, "read_trips")
    first_ts, second_ts, third_ts = (at(f"2023-03-{day}") for day in (20, 21, 22))
    batches = [
        [
            trip("2023-03-15", ingestion_ts=first_ts),
            trip("2023-09-01", ingestion_ts=first_ts),
        ],
        [
            trip("2023-03-01", ingestion_ts=second_ts),
            trip("2023-03-16", ingestion_ts=second_ts),
        ],
        [
            trip("2023-02-28 23:59:59.999999", ingestion_ts=second_ts),
            trip("2023-03-01", ingestion_ts=third_ts),
            trip(pickup_ts=None, ingestion_ts=third_ts),
        ],
    ]
    for rows in batches:
        add_file(tmp_path, "trips", rows)
        report = stream_late_rows(spark, str(tmp_path), warehouse)
    assert sorted(collect_rows(report)) == [
        (first_ts, None, 2, 0),
        (second_ts, at("2023-03-01"), 3, 1),
        (third_ts, at("2023-03-02"), 2, 1),
    ]
