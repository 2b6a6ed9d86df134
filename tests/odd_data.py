"""Synthetic edge-case tables covering boundary values, nulls, NaN, duplicates and ties."""

from datetime import timedelta
from math import inf, nan
from random import Random

from tests.tables import SCHEMAS, as_published, at, trip

SOURCE_FILES = [
    "a/2023-01.parquet",
    "A/2023-01.parquet",
    "b/é 12023-02-03.parquet",
    "no month",
    "😀",
    "～",
]
LOAD_TIMES = [
    "2023-01-20",
    "2023-02-28 23:59:59.999999",
    "2023-03-01",
    "2023-03-31",
    "2023-04-01",
]
LOAD_TIMES += ["2023-04-30 23:00", "2023-05-01", "2023-06-20"]
PICKUP_TIMES = [
    "2023-01-01",
    "2023-02-10 08:00",
    "2023-02-28 23:40",
    "2023-03-10 11:40",
]
PICKUP_TIMES += [
    "2023-03-12 05:00",
    "2023-04-20 11:40",
    "2023-05-06 22:00",
    "2023-05-31 23:00",
]

EDGE_CASE_VALUES = {
    "vendor_id": [None, None, 0, 5, 7],
    "passenger_count": [None, None, 0.0, -0.0, 1.5, 6.0, 7.0, 9.0, 10.0, nan],
    # No sum of these amounts falls on a half cent, where rounding would depend on summation order.
    "total_amount": [None, 0.0, -0.0, 1.006, 1000.0, 1000.01, 5000.0, 5000.5, -3.0],
    "pickup_ts": [None],
    "dropoff_ts": [None],
    "pickup_zone_id": [None, 3, 999],
    "dropoff_zone_id": [None, -1],
    "trip_distance": [None, 0.0, 100.0, 400.0, nan],
    "payment_type": [None, 0, 9],
    "tip_amount": [None, -1.0, nan, inf],
}
EDGE_CASE_DURATIONS = [-60, 0, 0.4, 1, 86_400, 86_401, 259_200, 259_201]
EDGE_CASE_PICKUP_TIMES = [
    "1969-12-31 23:59:59.5",
    "2022-12-31 23:59:59.999999",
    "2023-06-01",
]
EDGE_CASE_PICKUP_TIMES += ["0001-01-02", "9999-11-30"]

# Deliberately malformed strings.
NUMERIC_STRINGS = [
    None,
    "",
    "  ",
    "2",
    " -07 ",
    "2.50",
    "2.",
    ".5",
    "+2",
    "1e3",
    "2,5",
    "NaN",
    "２",
]
NUMERIC_STRINGS += [
    "\t2",
    "2\n",
    "$2",
    "9223372036854775807",
    "9223372036854775808",
    "-0",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2023-03-12 02:30:00",
    " 2023-03-01T10:00:00.123456 ",
    "2023-03-01",
]
TIMESTAMP_STRINGS += [
    "2023-02-30 10:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01 10:00:60",
]
TIMESTAMP_STRINGS += [
    "01/03/2023 10:00:00",
    "2023-03-01 10:00:00.1234567",
    "2023-03-01 10:00:00Z",
]

ZONES = [
    (1, "Dock", None),
    (2, "Dock", "East"),
    (3, None, "East"),
    (4, " Hill", "West"),
]
RULE_SPECS = [
    (
        "vendor present",
        "completeness",
        "not_null",
        "vendor_id",
        None,
        None,
        None,
        "warn",
    ),
    ("Far", "accuracy", "at_most", "trip_distance", 5.0, 150.0, None, "fail"),
    ("moved", "validity", "greater_than", "trip_distance", 0.0, 1.0, None, "drop"),
    ("open", "Validity", "greater_than", "total_amount", None, None, None, "fail"),
    ("tip.low", "validity", "in_range", "tip_amount", 0.0, None, None, "drop"),
    ("tip.high", "validity ", "in_range", "tip_amount", None, 18.0, None, "DROP"),
    ("car's seats", "validity", "in_range", "passenger_count", 1.0, 4.0, None, "warn"),
    (
        "paid",
        "validity",
        "one_of",
        "payment_type",
        None,
        None,
        [1.0, None, 2.5],
        "warn",
    ),
    (
        "nan listed",
        "validity",
        "one_of",
        "passenger_count",
        None,
        None,
        [0.0, 1.0, nan],
        "warn",
    ),
    ("none allowed", "validity", "one_of", "vendor_id", None, None, [], "warn"),
    ("no list", "validity", "one_of", "vendor_id", None, None, None, "fail"),
    ("text column", "validity", "not_null", "source_file", None, None, None, "fail"),
    ("other case", "validity", "not_null", "VENDOR_ID", None, None, None, "fail"),
    (
        "other kind",
        "plausibility",
        "multiple_of",
        "total_amount",
        5.0,
        None,
        None,
        "fail",
    ),
]
LIMIT_SETTINGS = [
    ("standard", at("2023-01-01"), at("2023-06-01"), 1000.0, 1, 6, 24),
    ("it's wide", at("1960-01-01"), at("2100-01-01"), inf, 0, 9, 2_000_000),
    ("nan cap", at("2023-01-01"), at("2023-06-01"), nan, 1, 6, 24),
    (
        "a moment later",
        at("2023-01-01 00:00:00.000001"),
        at("2023-06-01"),
        1000.0,
        1,
        6,
        24,
    ),
    ("reversed", at("2023-06-01"), at("2023-01-01"), 1000.0, 6, 1, 0),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng, trips = Random(1), make_edge_case_trips()
    integer_passenger_trips = [
        row for row in trips if (row["passenger_count"] or 0) % 1 == 0
    ]
    landing_tables = {
        f"landing_2023_0{month}": list(map(as_published, rng.sample(source, 150)))
        for month, source in enumerate(
            [
                trips,
                integer_passenger_trips,
                integer_passenger_trips,
                trips,
                integer_passenger_trips,
            ],
            1,
        )
    }
    file_paths = [*SOURCE_FILES[1:], "new.parquet", "new.PARQUET", "new.parquet.tmp"]
    column_values = [
        NUMERIC_STRINGS,
        TIMESTAMP_STRINGS,
        TIMESTAMP_STRINGS,
        NUMERIC_STRINGS,
        NUMERIC_STRINGS,
        [None, "é\n"],
    ]
    tuples_by_table = {
        "landing_text": [tuple(map(rng.choice, column_values)) for _ in range(150)],
        "file_listing": [
            (path, 0, at(LOAD_TIMES[-1]) + timedelta(i % 2))
            for i, path in enumerate(file_paths)
        ],
        "dq_history": _make_scorecard_history(rng),
        "zones": ZONES,
        "rule_specs": RULE_SPECS,
        "rule_settings": LIMIT_SETTINGS,
        "orders": [(1, at("1995-01-01")), (2, None), (3, at("1998-05-31 23:30"))],
        "lineitem": _make_order_lines(rng),
    }
    records_by_table = {
        table: [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
        for table, rows in tuples_by_table.items()
    }
    corrected_rows = landing_tables["landing_2023_03"][40:] + list(
        map(as_published, rng.sample(trips, 60))
    )
    return {
        "trips": trips,
        **landing_tables,
        "landing_corrected": corrected_rows,
        **records_by_table,
    }


def make_edge_case_trips() -> list[dict]:
    """Generate unordered trips with invalid values, duplicates, refunds, amendments and clock skew.

    Duplicates of a single record make up a third of the rows.
    """
    rng, rows = Random(0), []
    for _ in range(500):
        rows.append(row := _make_edge_case_trip(rng))
        while rng.random() < 0.4:
            rows.append(row := {**_make_resent_row(row, rng), **_make_lineage(rng)})
    rows += [trip("2023-01-01"), trip("2023-01-05", total_amount=nan)]
    rows += [trip("2023-04-05", total_amount=amount) for amount in (inf, -inf)]
    rows += [
        trip("2023-02-10 08:00", **_make_lineage(rng)) for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_trip(rng: Random) -> dict:
    pickup = at(rng.choice(PICKUP_TIMES)) + timedelta(seconds=rng.randrange(9000) / 2)
    row = trip(
        rng.choice(EDGE_CASE_PICKUP_TIMES) if rng.random() < 0.04 else pickup,
        (
            rng.choice(EDGE_CASE_DURATIONS)
            if rng.random() < 0.1
            else rng.randrange(60, 3000)
        ),
        vendor_id=rng.choice([1, 2]),
        passenger_count=rng.choice([1.0, 1.0, 2.0]),
        total_amount=rng.randrange(500, 3000) / 100,
        pickup_zone_id=rng.choice([1, 2]),
        **_make_lineage(rng),
    )
    edge_case_columns = [column for column in EDGE_CASE_VALUES if rng.random() < 0.06]
    return row | {
        column: rng.choice(EDGE_CASE_VALUES[column]) for column in edge_case_columns
    }


def _make_lineage(rng: Random) -> dict:
    return {
        "source_file": rng.choice(SOURCE_FILES),
        "ingestion_ts": at(rng.choice(LOAD_TIMES)),
    }


def _make_resent_row(row: dict, rng: Random) -> dict:
    amount = row["total_amount"]
    ts_columns = ("pickup_ts", "dropoff_ts")
    offsets = [
        timedelta(seconds=seconds) for seconds in (-30, -12, 0, 20, 30, 30.000001)
    ]
    overrides = [
        {},
        {"total_amount": amount and -amount},
        {"total_amount": amount and amount + 1},
        {name: row[name] and row[name] + rng.choice(offsets) for name in ts_columns},
    ]
    return row | rng.choice(overrides)


def _make_scorecard_history(rng: Random) -> list[tuple]:
    return [
        (
            rule,
            "validity",
            rng.choice([0, 0, 3, 9, 10, 30, 400]),
            rng.choice([0, 1000, 1000, 4 * 10**15]),
            rng.choice([0.0, -0.0, 0.5, 0.5, nan]),
            at("2023-01-01") + timedelta(hours=run * run),
        )
        for run in range(40)
        for rule in ("a", "A", "b", "c")
        if rng.random() < 0.8
    ]


def _make_order_lines(rng: Random) -> list[tuple]:
    ship_dates = [
        "1994-12-31 23:59",
        "1995-01-01",
        "1998-05-31 23:30",
        "2000-12-31",
        "2001-01-01",
    ]
    column_values = [
        [1, 2, 3, 4],
        [None, *range(1, 12)],
        [None, 0.0, 1.0, 50.0, 50.5, nan],
        [None, 0.0, 10.5, 99.25, 100_000.0, 100_000.5, nan],
        [None, "A", "N", "a", "R "],
        [None, *map(at, ship_dates)],
    ]
    return [tuple(map(rng.choice, column_values)) for _ in range(120)]
