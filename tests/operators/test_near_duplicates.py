"""Test that grid-based clustering matches brute-force pairwise clustering."""

from random import Random

from pyspark.sql import functions as F

from sluicebox.operators.near_duplicates import (
    COLUMNS_PER_BLOCK,
    cluster_shifted_records,
)
from sluicebox.session import session_settings
from sluicebox.sources.datasets import from_rows
from tests.compare import collect_rows

SECOND = 1_000_000
TOLERANCE = 30 * SECOND
BLOCK_WIDTH = COLUMNS_PER_BLOCK * TOLERANCE


def cluster_with_spark(spark, points):
    df = from_rows(spark, points, "key int, x long, y long").select(
        "key",
        F.timestamp_micros("x").alias("began"),
        F.timestamp_micros("y").alias("ended"),
    )
    result_df = cluster_shifted_records(
        df, ["key"], "began", "ended", TOLERANCE // SECOND
    )
    return collect_rows(
        result_df.select(
            "key", *map(F.unix_micros, result_df.columns[1:5]), "cluster_size"
        )
    )


def cluster_by_brute_force(points):
    unvisited, members = set(points), set()
    while unvisited:
        cluster = [unvisited.pop()]
        for key, x, y in cluster:
            neighbors = {
                other
                for other in unvisited
                if other[0] == key
                and max(abs(other[1] - x), abs(other[2] - y)) <= TOLERANCE
            }
            unvisited -= neighbors
            cluster += neighbors
        earliest = min(point[1:] for point in cluster)
        members |= {
            (*point, *earliest, len(cluster)) for point in cluster if len(cluster) > 1
        }
    return members


def test_clustering_matches_brute_force_on_random_records(spark):
    rng, points = Random(3), []
    for key in [None, *range(150)]:
        origin, spread = rng.choice([0, -BLOCK_WIDTH, BLOCK_WIDTH // 3]), rng.choice(
            [30, 60, 150]
        )
        for _ in range(rng.choice([2, 5, 8, 40])):
            x, y = (
                rng.randrange(-spread, spread) * SECOND + rng.choice([0, 1])
                for _ in "xy"
            )
            points += [(key, origin + x, y)] * rng.choice([1, 2])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = cluster_with_spark(spark, points)
    assert len(actual) == len(set(actual))
    assert set(actual) == cluster_by_brute_force(points)


def test_multi_block_chain_and_dense_group_each_form_one_cluster(spark):
    chain_points = [(1, i * TOLERANCE, -i * TOLERANCE) for i in range(5_000)]
    dense_points = [(2, i * 7_919 % TOLERANCE, i) for i in range(50_000)]
    actual = cluster_with_spark(
        spark, [*chain_points, *dense_points, (1, None, 0), (3, 0, 0), (3, 0, 0)]
    )
    assert len(actual) == 55_000
    assert {(row[0], *row[3:]) for row in actual} == {
        (1, 0, 0, 5_000),
        (2, 0, 0, 50_000),
    }
