"""The eleven data quality rules for trip records."""

from dataclasses import dataclass
from functools import lru_cache

from sluicebox.functions.times import TimestampLike, seconds_between
from sluicebox.operators.rules import (
    RuleSet,
    after,
    at_most,
    duration_within,
    greater_than,
    in_period,
    in_range,
    not_null,
    one_of,
)


@dataclass(frozen=True)
class TripLimits:
    """Configurable thresholds for the trip rules. ``period_end`` is exclusive."""

    period_start: TimestampLike = "2023-01-01"
    period_end: TimestampLike = "2023-06-01"
    max_total_amount: float = 1000.0
    min_passengers: int = 1
    max_passengers: int = 6
    max_trip_hours: int = 24
    vendors: tuple[int, ...] = (1, 2, 6, 7)


STANDARD_LIMITS = TripLimits()


def get_trip_rules(limits: TripLimits = STANDARD_LIMITS) -> RuleSet:
    """Return the rules for the given limits, in the order a row's failures are reported.

    Rule names do not depend on the limits, so the scorecard history remains comparable. A null
    ``vendor_id`` does not fail any rule.
    """
    return _build_rules(limits)


@lru_cache(maxsize=64)
def _build_rules(limits: TripLimits) -> RuleSet:
    passenger_range = (limits.min_passengers, limits.max_passengers)
    duration_sec = seconds_between("pickup_ts", "dropoff_ts")
    return RuleSet(
        [
            not_null("pickup_not_null", "pickup_ts"),
            not_null("dropoff_not_null", "dropoff_ts"),
            not_null("total_amount_not_null", "total_amount"),
            not_null("passenger_count_not_null", "passenger_count"),
            greater_than("total_amount_positive", "total_amount", 0),
            at_most("total_amount_within_cap", "total_amount", limits.max_total_amount),
            in_range("passenger_count_in_range", "passenger_count", *passenger_range),
            after("dropoff_after_pickup", "dropoff_ts", "pickup_ts"),
            duration_within(
                "trip_duration_within_24h", duration_sec, limits.max_trip_hours
            ),
            in_period(
                "pickup_within_period",
                "pickup_ts",
                limits.period_start,
                limits.period_end,
            ),
            one_of("vendor_id_valid", "vendor_id", limits.vendors),
        ]
    )
