"""Test that sketch and sample estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from sluicebox import RuleSet
from sluicebox.crosscheck import load_crosscheck_sql
from sluicebox.operators.sampling import sample_per_rule
from sluicebox.operators.sketches import (
    distinct_sketch,
    quantile_sketch,
    build_group_sketches,
)
from sluicebox.plans.estimates.samples import (
    quarantine_review_sample,
    sampled_scorecard,
)
from sluicebox.plans.estimates.sketches import (
    QUANTILES_PER_MILLE,
    SEEN_TRIPS_FILTER,
    approx_amount_quantiles,
    approx_distinct_profile,
    distinct_trip_rollup,
    resent_trip_screen,
)
from sluicebox.plans.quality.scorecards import quality_scorecard
from sluicebox.trips.schema import CORE_COLUMNS
from tests.compare import query_rows, collect_rows, run_sql

CORE_COLUMNS_SQL = ", ".join(CORE_COLUMNS)


def assert_close(estimated_rows, exact_rows, rel_tol):
    """Compare ``(key, exact count, *estimates)`` rows, allowing estimates an error of ``rel_tol`` or 2."""
    expected = {row[:2]: row[2:] for row in exact_rows}
    assert sorted((row[:2] for row in estimated_rows), key=str) == sorted(
        expected, key=str
    )
    for row in estimated_rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=rel_tol, abs=2)


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    exact_sql = f"""
        SELECT pickup_month, count(*), count(DISTINCT ({CORE_COLUMNS_SQL})), count(DISTINCT total_amount),
               count(DISTINCT pickup_zone_id || '>' || dropoff_zone_id)
        FROM checked GROUP BY ALL"""
    assert_close(
        collect_rows(approx_distinct_profile(spark, any_dir)),
        query_rows(any_dir, exact_sql),
        0.05,
    )


def test_rolled_up_sketches_are_within_three_percent(spark, any_dir):
    exact_sql = f"""
        SELECT *, (SELECT count(DISTINCT ({CORE_COLUMNS_SQL})) FROM valid
                   WHERE ingestion_ts < began + INTERVAL 1 MONTH)
        FROM (SELECT date_trunc('month', ingestion_ts)::TIMESTAMP AS began,
                     count(*), count(DISTINCT ({CORE_COLUMNS_SQL}))
              FROM valid GROUP BY ALL)"""
    assert_close(
        collect_rows(distinct_trip_rollup(spark, any_dir)),
        query_rows(any_dir, exact_sql),
        0.03,
    )


def test_quantiles_are_within_rank_error(spark, any_dir):
    exact_sql = """
        SELECT 'trusted', pickup_month, list(total_amount) FROM silver GROUP BY ALL
        UNION ALL
        SELECT 'naive', pickup_month, list(total_amount) FROM checked
        WHERE isfinite(total_amount) AND pickup_ts >= '2023-01-01' AND pickup_ts < '2023-06-01'
        GROUP BY ALL"""
    groups = {
        (layer, month): sorted(amounts)
        for layer, month, amounts in query_rows(any_dir, exact_sql)
    }
    estimates = collect_rows(approx_amount_quantiles(spark, any_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*g, p) for g in groups for p in QUANTILES_PER_MILLE
    )
    for layer, month, per_mille, count, amount in estimates:
        amounts, tolerance = groups[layer, month], count / 2000 + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    count = 3_000_000
    df = spark.range(count, numPartitions=40).selectExpr(
        f"double(id * 7919 % {count}) AS x"
    )
    sketches_df = build_group_sketches(
        df, [], {"kll": quantile_sketch("x"), "hll": distinct_sketch(["x"])}
    )
    quantiles, distinct_count = sketches_df.selectExpr(
        "kll_sketch_get_quantile_double(kll, array(0.01D, 0.5D, 0.999D))",
        "hll_sketch_estimate(hll)",
    ).first()
    assert quantiles == pytest.approx(
        [0.01 * count, 0.5 * count, 0.999 * count], abs=count / 2000
    )
    assert distinct_count == pytest.approx(count, rel=0.03)


def test_duplicate_screen_has_no_false_negatives_and_few_false_positives(
    spark, warehouse, any_dir
):
    loads_sql = f"""
        SELECT {CORE_COLUMNS_SQL}, min(ingestion_ts) < '2023-04-01', max(ingestion_ts) >= '2023-04-01'
        FROM valid GROUP BY ALL"""
    trips = query_rows(any_dir, loads_sql)
    is_duplicate = {
        tuple(key): before_cutoff
        for *key, before_cutoff, since_cutoff in trips
        if since_cutoff
    }
    screened_rows = collect_rows(resent_trip_screen(spark, any_dir, warehouse))
    flagged_keys = {row[:-1] for row in screened_rows if row[-1]}
    duplicate_keys = {key for key, duplicated in is_duplicate.items() if duplicated}
    assert sorted((row[:-1] for row in screened_rows), key=str) == sorted(
        is_duplicate, key=str
    )
    assert duplicate_keys <= flagged_keys
    assert (
        len(flagged_keys - duplicate_keys)
        <= 0.02 * (len(screened_rows) - len(duplicate_keys)) + 5
    )
    assert (
        warehouse.read(SEEN_TRIPS_FILTER).count() <= sum(row[-2] for row in trips) / 3
    )


def test_sampled_scorecard_is_within_sampling_error(spark, any_dir):
    exact_scorecard = collect_rows(
        run_sql(any_dir, load_crosscheck_sql(quality_scorecard))
    )
    estimates = {
        row[:2]: row[2:] for row in collect_rows(sampled_scorecard(spark, any_dir))
    }
    assert len(estimates) == len(exact_scorecard)
    for rule, dimension, failed, total, _ in exact_scorecard:
        sample_rows, sample_failures, estimate = estimates[rule, dimension]
        assert abs(sample_rows - total / 10) <= 1.5 * sqrt(total) + 5
        assert estimate == 10 * sample_failures
        assert abs(estimate - failed) <= 15 * sqrt(failed) + 50


def test_samples_up_to_twenty_distinct_failing_records_per_rule(spark, any_dir):
    per_rule_sql = f"""
        SELECT count(fails), list(population) FILTER (drawn), list(sample_number) FILTER (drawn),
               bool_and(fails IS NOT NULL)
        FROM (SELECT DISTINCT unnest(failed) AS rule_name, [({CORE_COLUMNS_SQL})] AS record, true AS fails
              FROM checked)
        FULL JOIN (SELECT *, [({CORE_COLUMNS_SQL})] AS record, true AS drawn FROM chosen)
            USING (rule_name, record)
        GROUP BY rule_name"""
    rule_stats = query_rows(
        any_dir, per_rule_sql, chosen=quarantine_review_sample(spark, any_dir)
    )
    for failed_count, populations, sample_numbers, all_fail in rule_stats:
        assert all_fail and set(populations) == {failed_count}
        assert sorted(sample_numbers) == list(range(1, min(failed_count, 20) + 1))


def test_sampling_is_not_biased_by_row_position_or_duplicates(spark):
    df = spark.range(20_000).selectExpr("if(id < 2000, id, id % 1000) AS id")
    sample_df = sample_per_rule(
        df, RuleSet([("never", "validity", "false")]), ["id"], 400, seed=1
    )
    assert 160 <= sample_df.filter("id < 1000").count() <= 240
