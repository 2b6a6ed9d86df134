"""Anomaly scoring for valid trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.columns import ColumnOrName
from sluicebox.functions.numbers import finite_or_null
from sluicebox.functions.times import seconds_between, utc_hour
from sluicebox.models.rarity import RarityFeature, fit_rarity_model, with_anomaly_score
from sluicebox.operators.dedup import deduplicate
from sluicebox.sources.scratch import materialize
from sluicebox.trips.layers import get_valid_trips
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits
from sluicebox.trips.schema import CORE_COLUMNS, ROUTE_COLUMNS, read_trips

# Each feature specifies the column to score and the columns that define its comparison group.
RARITY_FEATURES = (
    RarityFeature(
        "amount_for_distance", "amount_class", ["distance_class"], stepped=True
    ),
    RarityFeature(
        "distance_for_duration", "distance_class", ["duration_class"], stepped=True
    ),
    RarityFeature(
        "duration_for_amount", "duration_class", ["amount_class"], stepped=True
    ),
    RarityFeature("distance_for_route", "distance_class", ROUTE_COLUMNS),
    RarityFeature("time_for_zone", "day_quarter", ["pickup_zone_id"]),
)


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, limits: TripLimits = STANDARD_LIMITS
) -> DataFrame:
    """Score each valid record by how rare its mix of amount, distance, duration, zones and time is.

    A score of 0 indicates a typical trip; higher scores are more anomalous.
    ``main_reason`` names the feature that contributes most to the score.
    """
    bucket_columns = {
        "amount_class": _log2_bucket("total_amount"),
        "distance_class": _log2_bucket("trip_distance"),
        "duration_class": _log2_bucket(seconds_between("pickup_ts", "dropoff_ts")),
        "day_quarter": F.floor(utc_hour("pickup_ts") / 6),
    }
    valid_df = get_valid_trips(read_trips(spark, data_dir), limits)
    features_df = materialize(
        deduplicate(
            valid_df, [*CORE_COLUMNS, "trip_distance", *ROUTE_COLUMNS]
        ).withColumns(bucket_columns)
    )
    return with_anomaly_score(
        features_df, RARITY_FEATURES, fit_rarity_model(features_df, RARITY_FEATURES)
    ).drop(*bucket_columns)


def _log2_bucket(value: ColumnOrName) -> Column:
    """Return ``floor(log2(value))``, or null for non-positive, null and non-finite values."""
    return F.floor(F.log2(finite_or_null(value)))
