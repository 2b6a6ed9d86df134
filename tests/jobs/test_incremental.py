"""Test that repeated and out-of-order batches produce the same result as a full rebuild."""

import re

import pytest

from sluicebox.crosscheck import load_crosscheck_sql
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF
from sluicebox.plans.incremental.backfill import rebuild_months
from sluicebox.plans.incremental.batches import split_by_load_time
from sluicebox.plans.incremental.silver import (
    RELAXED_LIMITS,
    merge_batch,
    quarantine_replay,
    release_from_quarantine,
)
from sluicebox.plans.incremental.upserts import (
    AMENDED_TRIPS,
    BUCKET_COLUMN,
    LATEST_LOADS,
    amended_trip_upsert,
    upsert_amendments,
    upsert_file_loads,
    redelivered_file_upsert,
)
from sluicebox.plans.layers.stages import GOLD, QUARANTINE, SILVER
from sluicebox.session import session_settings
from sluicebox.sources.merges import prune_to_batch
from sluicebox.trips.layers import get_rejected_trips, trusted_trips
from sluicebox.trips.schema import (
    CORE_COLUMNS,
    GOLD_COLUMNS,
    LINEAGE_COLUMNS,
    read_trips,
)
from tests.compare import (
    answer,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    corrupt_files,
)
from tests.tables import at, trip, make_trips_df

OUT_OF_ORDER_LOADS = (2, 3, 1, 2)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_merged_batches_match_full_rebuild(spark, warehouse, odd_dir, broadcast_bytes):
    trips_df = read_trips(spark, odd_dir)
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: broadcast_bytes}):
        for batch_number in OUT_OF_ORDER_LOADS:
            merge_batch(
                warehouse, split_by_load_time(trips_df)[batch_number], batch_number
            )
    assert_same_rows(
        warehouse.read(SILVER).select(*GOLD_COLUMNS), answer(odd_dir, "FROM silver")
    )
    assert_same_rows(warehouse.read(QUARANTINE), get_rejected_trips(trips_df))


def test_older_load_does_not_overwrite_newer_load(spark, warehouse, odd_dir):
    batches = split_by_load_time(
        read_trips(spark, odd_dir).select(*CORE_COLUMNS, *LINEAGE_COLUMNS)
    )
    for batch_number in OUT_OF_ORDER_LOADS:
        upsert_file_loads(warehouse, batches[batch_number], batch_number)
    expected = run_sql(odd_dir, load_crosscheck_sql(redelivered_file_upsert))
    assert_same_rows(
        warehouse.read(LATEST_LOADS).select(expected.column_names), expected
    )


def test_upsert_handles_out_of_order_amendments(spark, warehouse, odd_dir):
    batches = split_by_load_time(read_trips(spark, odd_dir))
    for batch_number in OUT_OF_ORDER_LOADS:
        upsert_amendments(warehouse, batches[batch_number])
    expected = run_sql(odd_dir, load_crosscheck_sql(amended_trip_upsert))
    assert_same_rows(
        warehouse.read(AMENDED_TRIPS).select(expected.column_names), expected
    )


def test_quarantine_replay_matches_rebuild_and_is_idempotent(spark, warehouse, odd_dir):
    assert not quarantine_replay(spark, odd_dir, warehouse).isEmpty()
    assert release_from_quarantine(warehouse, RELAXED_LIMITS).isEmpty()
    trips_df = read_trips(spark, odd_dir)
    assert_same_rows(warehouse.read(SILVER), trusted_trips(trips_df, RELAXED_LIMITS))
    assert_same_rows(
        warehouse.read(QUARANTINE), get_rejected_trips(trips_df, RELAXED_LIMITS)
    )


@pytest.mark.parametrize("refunds", [0, 1])
def test_batch_merge_is_idempotent_after_quarantine_replay(spark, warehouse, refunds):
    rows = [trip(), trip(passenger_count=8), *[trip(total_amount=-20)] * refunds]
    merge_batch(warehouse, make_trips_df(spark, rows), 1)
    release_from_quarantine(warehouse, RELAXED_LIMITS)
    merge_batch(warehouse, make_trips_df(spark, rows), 1)
    assert (warehouse.read(SILVER).count(), warehouse.read(QUARANTINE).count()) == (
        2,
        refunds,
    )


def test_merge_preserves_first_batch_number_and_ingestion_time(spark, warehouse):
    first_ts, second_ts, third_ts = (at(f"2023-03-0{day}") for day in (2, 3, 4))
    duplicates = [
        trip(vendor_id=None, ingestion_ts=ts) for ts in (second_ts, first_ts, third_ts)
    ]
    merge_batch(warehouse, make_trips_df(spark, duplicates[:2]), 1)
    merge_batch(
        warehouse, make_trips_df(spark, [duplicates[2], trip(ingestion_ts=third_ts)]), 2
    )
    silver_df = warehouse.read(SILVER).select(
        "vendor_id", "batch_number", "first_ingestion_ts"
    )
    assert set(collect_rows(silver_df)) == {(None, 1, first_ts), (1, 2, third_ts)}


def test_merge_prunes_partitions_to_days_in_batch(spark, warehouse):
    days = ["2023-01-05", "2023-01-06", "2023-03-01", "2023-05-19", "2023-05-20"]
    initial_df = trusted_trips(make_trips_df(spark, [trip(day) for day in days]))
    warehouse.replace(SILVER, initial_df, appendable=True)
    merge_batch(
        warehouse, make_trips_df(spark, [trip(day, vendor_id=2) for day in days]), 1
    )
    corrupt_files(
        filter(
            re.compile("|".join(days[1:-1])).search, warehouse.read(SILVER).inputFiles()
        )
    )
    batch_df = make_trips_df(spark, [trip(days[0]), trip(days[-1], vendor_id=6)])
    merge_batch(warehouse, batch_df, 2)
    assert collect_rows(warehouse.read(SILVER, "batch-2").select("vendor_id")) == [(6,)]
    plan = get_physical_plan(
        prune_to_batch(
            warehouse.read_with_layout(SILVER), batch_df, "pickup_ts", CORE_COLUMNS
        )
    )
    assert re.search("PartitionFilters: .*pickup_day.*2023-05-20", plan)


def test_amendment_rewrites_only_affected_day_partition(spark, warehouse):
    days = ["2023-03-01", "2023-03-02", "2023-03-02 12:00", "2023-03-03"]
    upsert_amendments(warehouse, make_trips_df(spark, [trip(day) for day in days]))
    files_before = set(warehouse.read(AMENDED_TRIPS).inputFiles())
    upsert_amendments(
        warehouse, make_trips_df(spark, [trip("2023-03-02", total_amount=25)])
    )
    amended_df = warehouse.read(AMENDED_TRIPS)
    assert all(
        "=2023-03-02/" in file for file in files_before ^ set(amended_df.inputFiles())
    )
    assert sorted(row.total_amount for row in amended_df.collect()) == [20, 20, 20, 25]


def test_redelivery_rewrites_one_bucket_and_recovers_from_failure(
    spark, warehouse, stop_before
):
    def upsert_batch(batch_number, files):
        rows = [
            trip(source_file=file, ingestion_ts=at(f"2023-03-0{batch_number}"))
            for file in files
        ]
        upsert_file_loads(warehouse, make_trips_df(spark, rows), batch_number)

    upsert_batch(1, map(str, range(100)))
    stored_df = warehouse.read_with_layout(LATEST_LOADS)
    bucket_by_file = dict(collect_rows(stored_df.select("source_file", BUCKET_COLUMN)))
    corrupt_files(
        file
        for file in stored_df.inputFiles()
        if f"={bucket_by_file['7']}/" not in file
    )
    with stop_before("replace_partitions", LATEST_LOADS):
        upsert_batch(2, ["7", "7"])
    upsert_batch(2, ["7", "7"])
    rewritten_df = warehouse.read_with_layout(LATEST_LOADS).filter(
        f"{BUCKET_COLUMN} = '{bucket_by_file['7']}'"
    )
    files_in_bucket = [
        file for file in bucket_by_file if bucket_by_file[file] == bucket_by_file["7"]
    ]
    assert sorted(row.source_file for row in rewritten_df.collect()) == sorted(
        [*files_in_bucket, "7"]
    )
    assert len(files_in_bucket) < 20


def test_backfill_overwrites_or_clears_only_requested_months(spark, warehouse):
    def get_january_files():
        return {
            file for file in warehouse.read(GOLD).inputFiles() if "=2023-01" in file
        }

    initial_df = make_trips_df(
        spark, [trip("2023-01-05"), trip("2023-02-05"), trip("2023-03-05")]
    )
    backfill_df = make_trips_df(spark, [trip("2023-01-06"), trip("2023-02-06")])
    warehouse.replace(GOLD, trusted_trips(initial_df), partition_by=["pickup_month"])
    files_before = get_january_files()
    for _ in range(2):
        rebuild_months(warehouse, backfill_df, ["2023-02", "2023-03"])
        pickups = sorted(collect_rows(warehouse.read(GOLD).select("pickup_ts")))
        assert pickups == [(at("2023-01-05"),), (at("2023-02-06"),)]
    assert files_before and get_january_files() == files_before
