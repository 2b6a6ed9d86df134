"""Tests that adding or restating a month matches a full rebuild, even after an interruption."""

import pytest

from sluicebox.plans.incremental.restatement import restate_month
from sluicebox.plans.incremental.roll_forward import roll_forward
from sluicebox.plans.layers.run import RunConfig, build_layers
from sluicebox.plans.layers.stages import (
    BRONZE,
    BRONZE_SOURCES,
    GOLD,
    GOLD_VIEW,
    QUARANTINE,
    SILVER,
)
from sluicebox.trips.landing import LandingZone
from tests.compare import collect_rows, corrupt_files
from tests.tables import add_file, as_published, trip


def land_trips(folder, table, *rows):
    """Write a landing file from ``(pickup day, amount)`` pairs; the amount identifies the trip."""
    trips = [trip(f"2023-{day}", total_amount=amount) for day, amount in rows]
    return add_file(folder, f"landing_{table}", list(map(as_published, trips)))


def amounts(warehouse, table):
    return sorted(row.total_amount for row in warehouse.read(table).collect())


@pytest.mark.parametrize(
    "stop",
    [("append", QUARANTINE), ("append", SILVER), ("replace_partitions", QUARANTINE)],
)
def test_roll_forward_releases_early_rows_from_quarantine_and_loads_late_rows(
    warehouse, tmp_path, stop_before, stop
):
    landing = LandingZone(str(tmp_path))
    early_rows = [("02-01", 2), ("02-01", 2), ("02-01", -2), ("03-01", 3)]
    january_file = land_trips(tmp_path, "2023_01", ("01-31", 1), *early_rows)
    land_trips(
        tmp_path, "2023_02", ("01-31", 1), ("01-30", 4), ("02-01", 2), ("02-28", 5)
    )
    assert collect_rows(roll_forward(warehouse, landing, "2023-01")) == [
        (5, 4, 1, 0, 0, 1.0)
    ]
    corrupt_files([january_file.as_uri()])
    with stop_before(*stop):
        roll_forward(warehouse, landing, "2023-02")
    for _ in range(2):
        assert collect_rows(roll_forward(warehouse, landing, "2023-02")) == [
            (9, 2, 4, 2, 1, 3.0)
        ]
    assert amounts(warehouse, SILVER) == amounts(warehouse, GOLD_VIEW) == [1, 2, 4, 5]
    reasons = dict(
        collect_rows(
            warehouse.read(QUARANTINE).select("total_amount", "dq_failed_rules")
        )
    )
    assert reasons == {-2: ["total_amount_positive"], 3: ["pickup_within_period"]}


@pytest.mark.parametrize(
    "stop",
    [
        ("replace_partitions", GOLD),
        ("append", QUARANTINE),
        ("replace_partitions", BRONZE),
    ],
)
def test_restate_month_removes_only_trips_absent_from_all_source_files(
    warehouse, tmp_path, stop_before, stop
):
    source_files = [
        land_trips(
            tmp_path, "2023_02", ("02-10", 1), ("03-01", 2), ("03-02", 3), ("02-10", -1)
        ),
        land_trips(
            tmp_path, "2023_03", ("03-01", 2), ("03-05", 4), ("04-01", 5), ("03-05", -4)
        ),
    ]
    corrected_file = land_trips(
        tmp_path, "corrected", ("03-02", 3), ("03-05", 4), ("03-09", 6), ("03-09", -6)
    )
    config = RunConfig(
        LandingZone(str(tmp_path), ["2023-02", "2023-03"]), silver_by_day=True
    )
    build_layers(warehouse, config, stop_after=GOLD_VIEW)
    corrupt_files(file.as_uri() for file in source_files)

    def get_february_files():
        data_files = (
            warehouse.read(SILVER).inputFiles() + warehouse.read(GOLD).inputFiles()
        )
        return {file for file in data_files if "=2023-02" in file}

    files_before = get_february_files()
    with stop_before(*stop):
        restate_month(warehouse, "2023-03", str(corrected_file))
    changes = restate_month(warehouse, "2023-03", str(corrected_file))
    change_kinds = dict(collect_rows(changes.select("total_amount", "change_kind")))
    assert change_kinds == {5: "removed", 6: "added"}
    assert restate_month(warehouse, "2023-03", str(corrected_file)).isEmpty()
    assert (
        amounts(warehouse, SILVER) == amounts(warehouse, GOLD_VIEW) == [1, 2, 3, 4, 6]
    )
    assert amounts(warehouse, QUARANTINE) == [-6, -1]
    assert amounts(warehouse, BRONZE) == [-6, -1, 1, 2, 3, 3, 4, 6]
    assert collect_rows(warehouse.read(BRONZE_SOURCES).select("row_count")) == [
        (4,),
        (4,),
    ]
    assert len(files_before) == 2 and get_february_files() == files_before
