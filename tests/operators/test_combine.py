"""Tests for joins, lookups, deduplication and reconciliation."""

from pyspark.sql import functions as F

from sluicebox.operators.combine import (
    MAX_BROADCAST_BYTES_CONF,
    as_lookup,
    join_null_safe,
)
from sluicebox.operators.dedup import (
    count_duplicates,
    deduplicate_by_max,
    find_new_keys,
)
from sluicebox.operators.reconcile import reconcile
from sluicebox.session import session_settings
from sluicebox.sources.datasets import from_rows
from tests.compare import get_physical_plan, collect_rows


def test_null_safe_join_matches_null_keys(spark):
    left_df = from_rows(spark, [(None, "a"), (1, "b")], "key int, own string")
    right_df = from_rows(spark, [(None, "c")], "key int, other string")
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert set(collect_rows(joined_df)) == {(None, "a", "c"), (1, "b", None)}


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def is_broadcast(num_rows, text_length):
        lookup_df = spark.range(num_rows).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        return "Broadcast" in get_physical_plan(
            spark.range(1000).join(as_lookup(lookup_df), "id")
        )

    broadcast_conf = {
        MAX_BROADCAST_BYTES_CONF: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf):
        assert is_broadcast(num_rows=10, text_length=1)
        assert not is_broadcast(num_rows=1000, text_length=1)
        assert not is_broadcast(num_rows=10, text_length=2000)


def test_deduplicate_by_max_keeps_entire_max_row(spark):
    df = from_rows(
        spark, [(None, 2, 1), (None, 2, 3), (None, 1, 9)], "key int, a int, b int"
    )
    assert collect_rows(deduplicate_by_max(df, ["key"], ["a", "b"])) == [(None, 2, 3)]


def test_find_new_keys_aggregates_only_unseen_keys(spark):
    df = from_rows(spark, [(None, 1), (1, 5), (1, 2), (2, 3)], "key int, value int")
    existing_df = from_rows(spark, [(None,), (2,), (3,)], "key int")
    assert collect_rows(find_new_keys(df, existing_df, ["key"], F.min("value"))) == [
        (1, 2)
    ]


def test_reconciliation_detects_missing_row(spark):
    valid_df = spark.range(5).union(spark.range(2))

    def is_balanced(silver_df):
        layers = {
            "bronze": spark.range(10),
            "quarantine": spark.range(3),
            "silver": silver_df,
        }
        return reconcile(layers, count_duplicates(valid_df, ["id"])).first().balanced

    assert is_balanced(spark.range(5))
    assert not is_balanced(spark.range(4))
