"""Models trained on earlier trips and applied to later ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.times import (
    HOUR_SECONDS,
    TimestampLike,
    instant,
    time_bucket,
    utc_date,
    utc_hour,
    within_period,
)
from sluicebox.models.effects import fit_effects, with_estimate
from sluicebox.models.linear import fit_linear, predict_linear
from sluicebox.operators.dedup import deduplicate
from sluicebox.operators.rules import RuleSet
from sluicebox.operators.validation import valid_rows
from sluicebox.sources.warehouse import Warehouse
from sluicebox.trips.layers import (
    trusted_trips,
    get_valid_trips,
    with_duration,
    with_time_features,
)
from sluicebox.trips.rules import STANDARD_LIMITS, TripLimits, get_trip_rules
from sluicebox.trips.schema import CORE_COLUMNS, read_trips

AMOUNT_MODEL = "amount_model"
PASSENGER_MODEL = "passenger_model"
PASSENGER_ESTIMATES = "passenger_estimates"
RISK_MODEL = "risk_model"

TRAINING_END = "2023-05-01"
MAX_PLAUSIBLE_MILES = 100
HOURS_PER_WEEK = 168


def expected_amount_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_end: TimestampLike = TRAINING_END,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Regress amount on distance and duration, and flag later trips above 3x the prediction."""
    warehouse = warehouse or Warehouse.scratch(spark, "amounts")
    valid_distance_df = get_valid_trips(read_trips(spark, data_dir), limits).filter(
        f"trip_distance > 0 AND trip_distance <= {MAX_PLAUSIBLE_MILES}"
    )
    features_df = with_duration(
        deduplicate(valid_distance_df, [*CORE_COLUMNS, "trip_distance"])
    )
    is_training = within_period("pickup_ts", None, training_end)
    features = ["trip_distance", "trip_duration_sec"]
    fitted_df = fit_linear(features_df.filter(is_training), features, "total_amount")
    prediction = predict_linear(warehouse.replace(AMOUNT_MODEL, fitted_df))
    return (
        features_df.filter(~is_training)
        .select(*CORE_COLUMNS, "trip_distance", prediction.alias("predicted_amount"))
        .filter("predicted_amount IS NOT NULL")
        .withColumn("suspect", F.expr("total_amount > 3 * predicted_amount"))
    )


def passenger_imputation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limits: TripLimits = STANDARD_LIMITS,
    training_end: TimestampLike = TRAINING_END,
) -> DataFrame:
    """Impute missing passenger counts for otherwise valid trips from day type and time of day.

    Trusted trips after the training period are also scored, as a ``holdout`` set for evaluating
    the ``missing`` estimates. Estimates are stored separately from silver, in their own column.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "imputation")
    trips_df = read_trips(spark, data_dir)
    model_terms = ("is_weekend", ["day_part"])
    features = {
        "is_weekend": F.weekday(utc_date("pickup_ts")) >= 5,
        "day_part": F.floor(utc_hour("pickup_ts") / 3),
    }
    is_training = within_period("pickup_ts", None, training_end)
    training_df = trusted_trips(trips_df.filter(is_training), limits).withColumns(
        features
    )
    date_columns = [utc_date("pickup_ts").alias("pickup_date")]
    fitted_df = fit_effects(
        training_df, *model_terms, F.col("passenger_count"), occasions=date_columns
    )
    model_df = warehouse.replace(PASSENGER_MODEL, fitted_df)

    other_rules = RuleSet(
        rule
        for rule in get_trip_rules(limits)
        if rule.name != "passenger_count_not_null"
    )
    is_missing = F.isnull("passenger_count")
    inference_df = deduplicate(
        valid_rows(trips_df.filter(is_missing | ~is_training), other_rules),
        CORE_COLUMNS,
    )
    scored_df = with_estimate(
        inference_df.withColumns(features), model_df, *model_terms, "estimate"
    )
    clamped_estimate = _clamp("estimate", limits.min_passengers, limits.max_passengers)
    estimates_df = scored_df.filter("estimate IS NOT NULL").select(
        *CORE_COLUMNS,
        F.when(is_missing, "missing").otherwise("holdout").alias("kind"),
        clamped_estimate.alias("estimated_passengers"),
    )
    return warehouse.replace(PASSENGER_ESTIMATES, estimates_df)


def quarantine_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_end: TimestampLike = TRAINING_END,
    limits: TripLimits = STANDARD_LIMITS,
) -> DataFrame:
    """Fit a rejection risk model and predict the failure rate per segment in later loads."""
    warehouse = warehouse or Warehouse.scratch(spark, "risk")
    trips_df = with_time_features(read_trips(spark, data_dir))
    is_invalid = get_trip_rules(limits).any_fails
    model_terms = ("payment_type", ["vendor_id", "pickup_zone_id", "pickup_hour"])
    is_training = within_period("ingestion_ts", None, training_end)
    fitted_df = fit_effects(
        trips_df.filter(is_training), *model_terms, is_invalid.cast("int")
    )
    model_df = warehouse.replace(RISK_MODEL, fitted_df)
    holdout_counts_df = (
        trips_df.filter(~is_training)
        .groupBy("vendor_id", "payment_type", "pickup_zone_id", "pickup_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_invalid).alias("invalid_rows"),
        )
    )
    scored_df = with_estimate(holdout_counts_df, model_df, *model_terms, "risk").filter(
        "risk IS NOT NULL"
    )
    return scored_df.withColumn("risk", _clamp("risk", 0, 1))


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    limits: TripLimits = STANDARD_LIMITS,
    training_end: TimestampLike = TRAINING_END,
) -> DataFrame:
    """Forecast trusted trips per hour from weekly seasonality and flag large deviations.

    The forecast is the training mean for the same hour of the week, counting empty hours as 0. The
    tolerance is 25% of the forecast for real demand changes plus four standard deviations of
    Poisson noise.
    """
    hour = timedelta(hours=1)
    epoch, start, end = map(
        instant, ("1970-01-01", limits.period_start, limits.period_end)
    )
    calendar_df = spark.range(
        (start - epoch) // hour, (end - epoch) // hour, numPartitions=1
    )
    trusted_df = trusted_trips(read_trips(spark, data_dir), limits)
    counts_df = trusted_df.groupBy(
        time_bucket("pickup_ts", HOUR_SECONDS).alias("id")
    ).count()
    hourly_df = calendar_df.join(counts_df, "id", "left").selectExpr(
        f"timestamp_seconds(id * {HOUR_SECONDS}) AS hour_start",
        f"pmod(id, {HOURS_PER_WEEK}) AS hour_of_week",
        "coalesce(count, 0) AS actual_trips",
    )
    is_training = within_period("hour_start", None, training_end)
    hour_of_week_window = Window.partitionBy("hour_of_week")
    seasonal_mean = F.avg(F.when(is_training, F.col("actual_trips"))).over(
        hour_of_week_window
    )
    tolerance = "0.25D * expected_trips + 4 * sqrt(expected_trips + 1)"
    return (
        hourly_df.withColumn("expected_trips", F.coalesce(seasonal_mean, F.lit(0.0)))
        .filter(~is_training)
        .drop("hour_of_week")
        .withColumn(
            "unusual", F.expr(f"abs(actual_trips - expected_trips) > {tolerance}")
        )
    )


def _clamp(column: str, low: float, high: float) -> Column:
    return F.least(F.greatest(column, F.lit(float(low))), F.lit(float(high)))
