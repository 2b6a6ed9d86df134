"""Reports based on random samples. Change ``seed`` to get a different sample."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.sampling import estimate_scorecard, sample_per_rule
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips


def sampled_scorecard(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    seed: int = 1,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Estimate the scorecard from a random sample, as a check before a full run."""
    return estimate_scorecard(
        read_trips(spark, data_dir), get_trip_rules(limits), one_in, seed
    )


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    seed: int = 1,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Sample up to ``size`` rejected records per rule, so that rare failures are reviewed too."""
    return sample_per_rule(
        read_trips(spark, data_dir), get_trip_rules(limits), CORE_COLUMNS, size, seed
    )
