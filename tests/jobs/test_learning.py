"""Tests that evaluate models against simple baselines on holdout data."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicebox import RuleSet
from sluicebox.models.effects import fit_effects, with_estimate
from sluicebox.models.linear import fit_linear
from sluicebox.models.suggestions import suggest_rules
from sluicebox.operators.validation import rejected_rows
from sluicebox.plans.learning.anomalies import trip_anomaly_scores
from sluicebox.plans.learning.calibration import rule_suggestions
from sluicebox.plans.learning.predictions import (
    expected_amount_model,
    hourly_volume_forecast,
    passenger_imputation,
    quarantine_risk_model,
)
from sluicebox.sources.datasets import from_rows
from sluicebox.trips.schema import CORE_COLUMNS
from tests.compare import (
    answer,
    to_arrow_table,
    query_rows,
    assert_same_rows,
    collect_rows,
)
from tests.tables import add_file, at, trip, make_trips_df

TRIP = ", ".join(CORE_COLUMNS)
MODELS = [expected_amount_model, passenger_imputation, quarantine_risk_model]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def make_valid_trips(count):
    rng, start = Random(4), at("2023-03-01 10:00")
    fares = [rng.randrange(1200, 1800) / 100 for _ in range(count)]
    return [
        trip(start + timedelta(seconds=n), fare_amount=fare, total_amount=fare + 5)
        for n, fare in enumerate(fares)
    ]


def test_amount_model_is_on_par_with_least_squares_baseline(spark, data_dir):
    records_sql = f"""
        (SELECT DISTINCT {TRIP}, trip_distance, seconds FROM valid
         WHERE trip_distance > 0 AND trip_distance <= 100)"""
    features_sql = f"SELECT 1, trip_distance, seconds, total_amount FROM {records_sql}"
    train = np.array(query_rows(data_dir, f"{features_sql} WHERE month(pickup_ts) < 5"))
    test = np.array(query_rows(data_dir, f"{features_sql} WHERE month(pickup_ts) = 5"))
    baseline_mae = np.abs(
        test[:, :3] @ np.linalg.lstsq(train[:, :3], train[:, 3])[0] - test[:, 3]
    ).mean()

    scored = to_arrow_table(expected_amount_model(spark, data_dir))
    expected = answer(data_dir, f"FROM {records_sql} WHERE month(pickup_ts) = 5").drop(
        ["seconds"]
    )
    assert_same_rows(scored.select(expected.column_names), expected)
    actual, predicted = (
        scored[name].to_numpy() for name in ("total_amount", "predicted_amount")
    )
    assert np.abs(actual - predicted).mean() <= 1.05 * baseline_mae
    assert scored["suspect"].to_pylist() == list(actual > 3 * predicted)


def test_passenger_imputation_is_on_par_with_day_type_mean_baseline(spark, data_dir):
    estimates = to_arrow_table(passenger_imputation(spark, data_dir))
    expected_sql = f"""
        SELECT {TRIP}, 'holdout' AS kind FROM silver WHERE month(pickup_ts) = 5
        UNION
        SELECT {TRIP}, 'missing' FROM checked WHERE failed = ['passenger_count_not_null']"""
    assert_same_rows(
        estimates.drop(["estimated_passengers"]), answer(data_dir, expected_sql)
    )
    assert all(
        1 <= value <= 6 for value in estimates["estimated_passengers"].to_pylist()
    )
    errors_sql = """
        SELECT count(*), avg((passenger_count - estimated_passengers) ** 2),
               avg((passenger_count - usual) ** 2)
        FROM estimates JOIN (
            SELECT isodow(pickup_ts) > 5 AS weekend, avg(passenger_count) AS usual
            FROM silver WHERE month(pickup_ts) < 5 GROUP BY ALL
        ) ON weekend = (isodow(pickup_ts) > 5)
        WHERE kind = 'holdout'"""
    [(count, model_mse, baseline_mse)] = query_rows(
        data_dir, errors_sql, estimates=estimates
    )
    assert model_mse <= (1 + 20 / count) * baseline_mse


def test_risk_model_is_on_par_with_payment_type_failure_rate_baseline(spark, data_dir):
    risks = to_arrow_table(quarantine_risk_model(spark, data_dir))
    expected_sql = """
        SELECT vendor_id, payment_type, pickup_zone_id, pickup_hour,
               count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows
        FROM checked WHERE ingestion_ts >= '2023-05-01' GROUP BY ALL"""
    assert_same_rows(risks.drop(["risk"]), answer(data_dir, expected_sql))
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())
    errors_sql = """
        WITH training AS (
            SELECT payment_type AS paid, (NOT is_valid)::INT AS bad
            FROM checked WHERE ingestion_ts < '2023-05-01')
        SELECT sum(row_count)::BIGINT,
               sum(invalid_rows * (1 - 2 * risk) + row_count * risk ** 2),
               sum(invalid_rows * (1 - 2 * usual) + row_count * usual ** 2)
        FROM (SELECT *, coalesce(
                  (SELECT avg(bad) FROM training WHERE paid IS NOT DISTINCT FROM payment_type),
                  (SELECT avg(bad) FROM training)) AS usual
              FROM risks)"""
    [(count, model_error, baseline_error)] = query_rows(
        data_dir, errors_sql, risks=risks
    )
    assert model_error <= (1 + 100 / count) * baseline_error


@pytest.mark.parametrize("job", MODELS)
def test_empty_training_set_returns_no_predictions(spark, tmp_path, job):
    holdout_kwargs = {"pickup": "2023-05-02", "ingestion_ts": at("2023-05-03")}
    add_file(
        tmp_path,
        "trips",
        [trip(**holdout_kwargs), trip(**holdout_kwargs, passenger_count=None)],
    )
    assert job(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [*MODELS, trip_anomaly_scores, rule_suggestions])
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "prediction", "other_label"),
    [
        (expected_amount_model, "predicted_amount", {"total_amount": 900}),
        (passenger_imputation, "estimated_passengers", {"passenger_count": 6}),
        (quarantine_risk_model, "risk", {"total_amount": -1}),
        (hourly_volume_forecast, "expected_trips", {"total_amount": -1}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, prediction, other_label
):
    def predict(folder, **overrides):
        holdout = [
            trip(f"2023-05-03 10:{n}", ingestion_ts=at("2023-05-04"))
            for n in range(10, 60)
        ]
        add_file(
            tmp_path / folder,
            "trips",
            make_valid_trips(100) + [row | overrides for row in holdout],
        )
        return sorted(
            row[prediction] for row in job(spark, str(tmp_path / folder)).collect()
        )

    baseline = predict("usual")
    assert baseline and predict("changed", **other_label) == pytest.approx(baseline)


def test_fit_linear_recovers_coefficients_with_constant_feature(spark):
    df = spark.range(50).selectExpr("id AS x", "7 AS constant", "3 + 2 * id AS y")
    coefficients = dict(collect_rows(fit_linear(df, ["x", "constant"], "y")))
    assert coefficients == pytest.approx({"(intercept)": 3, "x": 2, "constant": 0})


def test_fit_effects_learns_multi_day_effect_and_ignores_repeated_record(spark):
    multi_day_df = spark.range(4000).selectExpr(
        "id % 4 AS zone", "id DIV 40 AS day", "int(zone = 0) AS y"
    )
    repeated_df = spark.range(300).selectExpr("9 AS zone", "0 AS day", "1 AS y")
    df = multi_day_df.union(repeated_df).withColumn("kind", F.lit(0))
    model = fit_effects(df, "kind", ["zone"], F.col("y"), occasions=[F.col("day")])
    scored = with_estimate(
        df.select("kind", "zone").distinct(), model, "kind", ["zone"], "y"
    )
    estimates = dict(collect_rows(scored.select("zone", "y")))
    assert estimates[0] > 0.9 and estimates[1] < 0.1
    assert estimates[9] == pytest.approx(1300 / 4300)


def test_every_valid_record_has_anomaly_score(spark, odd_dir):
    scores = to_arrow_table(trip_anomaly_scores(spark, odd_dir))
    expected_sql = f"SELECT DISTINCT {TRIP}, trip_distance, pickup_zone_id, dropoff_zone_id FROM valid"
    assert_same_rows(
        scores.drop(["anomaly_score", "main_reason"]), answer(odd_dir, expected_sql)
    )
    assert all(0 <= score < 100 for score in scores["anomaly_score"].to_pylist())


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    outliers = [trip(total_amount=200), trip(seconds=40_000, total_amount=21.5)]
    add_file(tmp_path, "trips", make_valid_trips(300) + outliers * 500)
    anomalies = trip_anomaly_scores(spark, str(tmp_path)).filter("anomaly_score > 1")
    reasons = dict(collect_rows(anomalies.select("total_amount", "main_reason")))
    assert reasons == {200: "amount_for_distance", 21.5: "duration_for_amount"}


def test_extreme_outliers_score_highest_in_sample_data(spark, sample_dir):
    outlier_count_sql = f"""
        SELECT count(*) FROM (FROM scores ORDER BY anomaly_score DESC LIMIT 40)
        SEMI JOIN (FROM valid
                   WHERE total_amount > 5 * (fare_amount + extra_amount + tip_amount)
                      OR trip_distance > 100 OR seconds NOT BETWEEN 30 AND 4 * 3600)
        USING ({TRIP})"""
    [(outlier_count,)] = query_rows(
        sample_dir, outlier_count_sql, scores=trip_anomaly_scores(spark, sample_dir)
    )
    assert outlier_count >= 36


def test_suggested_rules_work_in_rule_set_unmodified(spark, tmp_path):
    add_file(tmp_path, "trips", make_valid_trips(300) + [trip(payment_type=9)] * 500)
    suggestions = rule_suggestions(spark, str(tmp_path))
    rules = RuleSet(
        collect_rows(suggestions.select("rule_name", "dimension", "condition"))
    )
    new_trips = [
        trip(),
        trip(payment_type=9),
        trip(total_amount=19),
        trip(trip_distance=80),
    ]
    assert collect_rows(
        rejected_rows(make_trips_df(spark, new_trips), rules, ["dq_failed_rules"])
    ) == [
        (["payment_type_known"],),
        (["total_amount_is_fare_amount_plus_extra_amount_plus_tip_amount"],),
        (["trip_distance_usual_range"],),
    ]


def test_suggested_range_covers_extreme_doubles(spark):
    df = from_rows(spark, [(5e-324,), (1.79e308,)], "x double")
    suggestions = suggest_rules(df, measures=["x"], codes=[]).filter(
        "check_kind = 'in_range'"
    )
    assert collect_rows(suggestions.select("failed_records")) == [(0,)]


def test_suggested_rules_have_low_failure_rate_on_edge_case_data(spark, odd_dir):
    failed_pcts = [
        pct
        for (pct,) in collect_rows(
            rule_suggestions(spark, odd_dir).select("failed_pct")
        )
    ]
    assert failed_pcts and max(failed_pcts) <= 2
