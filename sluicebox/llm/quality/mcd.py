"""Minimum covariance determinant (MCD) estimation for any number of groups at once.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant. It is found by concentration steps (C-steps): select the points
nearest to the current estimate, then refit (Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator", 1999). Each step is one aggregation over all points.
Models are stored as one row per group and inverted in SQL, so neither points nor models pass
through Python.

Points have the columns ``group``, ``x0``, ``x1``, ..., scaled so that a difference of 1 is
negligible. Adding the identity matrix keeps each covariance invertible when most points coincide.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.combine import as_lookup
from sluicebox.session import session_settings

SUPPORT_FRACTION = 0.6
MAX_STEPS = 20
# The fit has converged when no log determinant decreases by more than this.
TOLERANCE = 0.002
REWEIGHTING_QUANTILE = 0.975
# Points are ranked by log-scale bins of squared distance, each about 3% wider than the last.
DISTANCE_BINS_PER_UNIT = 32
# When there are too many models to broadcast, a large group skews the join of points to models.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


class RobustGaussians:
    """Fits and applies per-group robust Gaussian models for points with ``dimensions`` features.

    A model row holds the ``group``, the centre ``m0``, ``m1``, ..., and the upper triangle
    ``p0_0``, ``p0_1``, ... of the precision (inverse covariance) matrix.
    """

    def __init__(self, dimensions: int, support: float = SUPPORT_FRACTION) -> None:
        if not 0.5 <= support < 1:
            raise ValueError(
                "the support must be at least half of the points, and not all"
            )
        self._axes = range(dimensions)
        self._support = support
        self._pairs = list(combinations_with_replacement(self._axes, 2))

    @property
    def squared_distance(self) -> str:
        """SQL expression for the squared Mahalanobis distance of a point joined to its model."""
        return " + ".join(
            f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each group's reweighted estimate, fitted on the inliers of its raw estimate."""
        threshold = chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))
        with session_settings(points.sparkSession, SKEW_JOIN_SETTINGS):
            joined = points.join(as_lookup(self._raw_fit(points)), "group")
            moments = self._sum_moments(
                joined.filter(f"{self.squared_distance} <= {threshold}"), "group"
            )
            return as_lookup(self._models(moments, ["group"], REWEIGHTING_QUANTILE))

    def _raw_fit(self, points: DataFrame) -> DataFrame:
        """Run C-steps from each group's mean and median, and keep the lower-determinant fit."""
        models = as_lookup(self._starts(points))
        for _ in range(MAX_STEPS):
            models = as_lookup(self._concentrate(points, models))
            if models.filter(f"log_det < previous_log_det - {TOLERANCE}").isEmpty():
                break
        rank = F.expr("row_number() OVER (PARTITION BY group ORDER BY log_det, start)")
        return (
            models.withColumn("rank", rank)
            .filter("rank = 1")
            .drop("rank", "previous_log_det")
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build initial models with identity covariance at each group's mean and median.

        Rounding limits the number of distinct values that the median aggregate has to count.
        """
        means = ", ".join(f"avg(x{i}) AS m{i}" for i in self._axes)
        medians = ", ".join(f"median(rint(4 * x{i})) / 4 AS m{i}" for i in self._axes)
        initial_estimates = F.expr(
            f"array(struct(0 AS start, {means}), struct(1 AS start, {medians}))"
        )
        identity = (f"{int(i == j)}D AS p{i}_{j}" for i, j in self._pairs)
        centres = points.groupBy("group").agg(initial_estimates.alias("starts"))
        return centres.selectExpr(
            "group", "inline(starts)", *identity, "double('inf') AS log_det"
        )

    def _concentrate(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, without sorting any group's points.

        Moments are summed per distance bin (``ring``). Bins inside the support get full weight,
        and the bin on its boundary gets a fractional weight.
        """
        keys = ["group", "start", "previous_log_det"]
        distance_bin = F.expr(
            f"floor({DISTANCE_BINS_PER_UNIT} * ln({self.squared_distance} + 0.001))"
        )
        joined = points.join(
            models.withColumn("previous_log_det", F.col("log_det")), "group"
        )
        bin_moments = self._sum_moments(
            joined.withColumn("ring", distance_bin), *keys, "ring"
        )
        model_window = "PARTITION BY group, start"
        support_size = f"ceil({self._support} * sum(n) OVER ({model_window}))"
        preceding_count = f"sum(n) OVER ({model_window} ORDER BY ring) - n"
        weight = F.expr(
            f"least(1, greatest(0, double({support_size} - ({preceding_count})) / n))"
        )
        weighted_sums = (
            F.expr(f"sum(share * {name}) AS {name}") for name in self._moments()
        )
        moments = (
            bin_moments.withColumn("share", weight).groupBy(*keys).agg(*weighted_sums)
        )
        return self._models(moments, keys, self._support)

    def _moments(self) -> dict[str, str]:
        products = {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        return {"n": "1"} | {f"s{i}": f"x{i}" for i in self._axes} | products

    def _sum_moments(self, points: DataFrame, *keys: str) -> DataFrame:
        sums = (
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        )
        return points.groupBy(*keys).agg(*sums)

    def _models(
        self, moments: DataFrame, keys: list[str], coverage: float
    ) -> DataFrame:
        """Build models from moments, correcting for truncation to the central ``coverage``."""
        threshold = chi_square_quantile(coverage, len(self._axes))
        consistency_factor = coverage / chi_square_probability(
            threshold, len(self._axes) + 2
        )
        covariance = (
            f"{consistency_factor}D * (s{i}_{j} - s{i} * s{j} / n) / n + {int(i == j)} AS p{i}_{j}"
            for i, j in self._pairs
        )
        centre = (f"s{i} / n AS m{i}" for i in self._axes)
        models = moments.selectExpr(*keys, *centre, *covariance, "0D AS log_det")
        passthrough_columns = [*keys, *(f"m{i}" for i in self._axes)]
        # Sweeping every axis gives the negated inverse; the determinant is the product of pivots.
        for k in self._axes:
            swept = (f"{_sweep_entry_sql(i, j, k)} AS p{i}_{j}" for i, j in self._pairs)
            models = models.selectExpr(
                *passthrough_columns, *swept, f"log_det + ln(p{k}_{k}) AS log_det"
            )
        inverse = (f"-p{i}_{j} AS p{i}_{j}" for i, j in self._pairs)
        return models.selectExpr(*passthrough_columns, *inverse, "log_det")


def _sweep_entry_sql(i: int, j: int, k: int) -> str:
    """Return SQL for entry ``i <= j`` of a symmetric matrix after the sweep operator on ``k``."""
    if i == j == k:
        return f"-1 / p{k}_{k}"
    if k in (i, j):
        return f"p{i}_{j} / p{k}_{k}"
    return f"p{i}_{j} - p{min(i, k)}_{max(i, k)} * p{min(j, k)}_{max(j, k)} / p{k}_{k}"


def chi_square_probability(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the incomplete gamma series."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(int(value) + 60)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_probability(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high
