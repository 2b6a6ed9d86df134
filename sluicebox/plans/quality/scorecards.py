"""Data quality scorecards for the built-in trip rules, and scorecard history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import TimestampLike, now, within_period
from sluicebox.operators.ordered import with_global_rank
from sluicebox.operators.scorecards import (
    score_dimensions,
    count_failures,
    scorecard,
    sort_by_failure_rate,
)
from sluicebox.plans.layers.stages import HISTORY, record_scorecard
from sluicebox.sources.datasets import read_table
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import with_time_features
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips

# Validation runs as (run timestamp, ingestion cutoff, rule limits).
EXAMPLE_RUNS = (
    ("2023-03-01", "2023-03-01", STANDARD_LIMITS),
    ("2023-05-01", "2023-05-01", STANDARD_LIMITS),
    ("2023-08-01", None, TripLimits(max_total_amount=150.0)),
)


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Append per-rule failure counts to the history and return them, highest failure rate first."""
    warehouse = warehouse or Warehouse.scratch(spark, "scorecard")
    scorecard_df = scorecard(
        read_trips(spark, data_dir), get_trip_rules(limits), digits=4
    )
    return sort_by_failure_rate(
        record_scorecard(warehouse, scorecard_df, now()).drop("run_ts")
    )


def failure_rate(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Return one wide row with per-rule failure counts and the share of rows failing any rule."""
    return count_failures(read_trips(spark, data_dir), get_trip_rules(limits))


def dimension_scorecard(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Score trips on the five data quality dimensions covered by the rules, plus uniqueness."""
    return score_dimensions(
        read_trips(spark, data_dir), get_trip_rules(limits), CORE_COLUMNS
    )


def vendor_month_scorecard(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Compute the scorecard by vendor and pickup month to trace failures to their source."""
    trips = with_time_features(read_trips(spark, data_dir))
    return scorecard(trips, get_trip_rules(limits), by=["vendor_id", "pickup_month"])


def scorecard_history_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_run_ts: TimestampLike = "2023-08-01",
    second_run_ts: TimestampLike = "2023-08-02",
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Import an existing history and append two runs, the second with a new ``dataset`` column.

    Schema evolution does not rewrite earlier rows; they read as null in the new column.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "history")
    warehouse.append(HISTORY, read_table(spark, data_dir, "dq_history"), "imported")
    scorecard_df = scorecard(
        read_trips(spark, data_dir), get_trip_rules(limits), digits=4
    )
    recorded_df = record_scorecard(warehouse, scorecard_df, first_run_ts)
    record_scorecard(
        warehouse, recorded_df.withColumn("dataset", F.lit("trips")), second_run_ts
    )
    return warehouse.read(HISTORY)


def rank_history(history: DataFrame) -> DataFrame:
    """Add ``sort_rank`` and sort by it: latest run first, then highest failure rate."""
    ranked = with_global_rank(history, ["run_ts", "failed_pct"], "sort_rank")
    return ranked.orderBy("sort_rank", "rule_name")


def scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full data quality history, ranked by latest run, then highest failure rate."""
    return rank_history(read_table(spark, data_dir, "dq_history"))


def read_ranked_history(warehouse: Warehouse) -> DataFrame:
    """Read and rank the scorecard history of a namespace without scanning trip data."""
    return rank_history(warehouse.read(HISTORY))


def stored_run_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: Sequence[
        tuple[TimestampLike, TimestampLike | None, TripLimits]
    ] = EXAMPLE_RUNS,
) -> DataFrame:
    """Record a scorecard for each validation run and return the ranked history."""
    warehouse = warehouse or Warehouse.scratch(spark, "history")
    trips = read_trips(spark, data_dir)
    for run_ts, ingestion_cutoff, limits in runs:
        run_trips = trips.filter(within_period("ingestion_ts", None, ingestion_cutoff))
        record_scorecard(
            warehouse, scorecard(run_trips, get_trip_rules(limits), digits=4), run_ts
        )
    return read_ranked_history(warehouse)
