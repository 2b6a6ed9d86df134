"""Test that merges prune target table reads and rewrites without missing matching rows."""

from sluicebox.operators.combine import (
    MAX_BROADCAST_BYTES_CONF,
    COLUMN_BYTES,
    ROW_OVERHEAD_BYTES,
)
from sluicebox.session import session_settings
from sluicebox.sources.datasets import from_rows
from sluicebox.sources.merges import prune_to_batch, upsert
from sluicebox.trips.schema import CORE_COLUMNS
from tests.compare import assert_same_rows, collect_rows
from tests.tables import at, trip, make_trips_df


def test_large_batch_pruning_keeps_dense_day_and_late_row_matches(spark):
    late_rows = [
        trip("1969-12-31 23:59:59.5"),
        trip("2023-01-05", vendor_id=None),
        trip(pickup_ts=None),
    ]
    same_day_rows = [trip("2023-03-01 00:00"), trip("2023-03-01 23:59:59.999999")]
    unmatched_rows = [trip("2023-01-05"), trip("2023-02-10"), trip("2023-03-02 00:00")]
    target_df = make_trips_df(spark, late_rows + same_day_rows + unmatched_rows)
    batch_df = make_trips_df(spark, late_rows + [trip("2023-03-01 10:00")] * 20)
    with session_settings(
        spark, {MAX_BROADCAST_BYTES_CONF: str(5 * (ROW_OVERHEAD_BYTES + COLUMN_BYTES))}
    ):
        pruned_df = prune_to_batch(target_df, batch_df, "pickup_ts", CORE_COLUMNS)
    assert_same_rows(pruned_df, make_trips_df(spark, late_rows + same_day_rows))
    assert prune_to_batch(
        target_df, batch_df.limit(0), "pickup_ts", CORE_COLUMNS
    ).isEmpty()


def test_upsert_rewrites_only_affected_date_partitions(spark, warehouse):
    def upsert_and_list_first_day_files(*rows):
        batch_df = from_rows(spark, rows, "key int, value int, seen_ts timestamp")
        upsert(warehouse, "t", batch_df, ["key"], "seen_ts")
        return {
            file for file in warehouse.read("t").inputFiles() if "=2023-01-01" in file
        }

    first_day_ts = at("2023-01-01 23:59")
    second_day_ts = at("2023-01-02")
    original_files = upsert_and_list_first_day_files(
        (1, 0, first_day_ts), (None, 0, None), (2, 0, None)
    )
    assert original_files and original_files == upsert_and_list_first_day_files(
        (None, 5, None), (3, 5, second_day_ts)
    )
    actual = set(collect_rows(warehouse.read("t")))
    assert actual == {
        (1, 0, first_day_ts),
        (None, 5, None),
        (2, 0, None),
        (3, 5, second_day_ts),
    }
