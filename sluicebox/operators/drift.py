"""Drift detection for value distributions and failure rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numbers import exact_product, percent_of
from sluicebox.functions.times import day_start, utc_date
from sluicebox.operators.dedup import COPIES, count_rows_per_key
from sluicebox.operators.ordered import with_running_sums, with_trailing_sums


def compute_monthly_ks_distance(
    df: DataFrame, keys: Sequence[str], month: str, value: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each key.

    ``month`` must hold UTC month-start timestamps. Values are not binned.
    """
    group_keys = [*keys, month]
    next_month = day_start(F.add_months(utc_date(month), 1)).alias("_following")
    stack_sql = f"stack(2, {month}, {COPIES}, 0L, _following, 0L, {COPIES}) AS ({month}, new, old)"
    counts = count_rows_per_key(df, [*group_keys, value]).select("*", next_month)
    stacked = counts.selectExpr(*keys, value, stack_sql)
    cumulative = with_running_sums(stacked, group_keys, value, ["new", "old"])
    ks_sql = (
        "max(abs(running_new / total_new - running_old / total_old)) AS max_share_gap"
    )
    return (
        cumulative.filter("total_new > 0 AND total_old > 0")
        .groupBy(
            *group_keys,
            F.expr("total_new AS rows_current"),
            F.expr("total_old AS rows_previous"),
        )
        .agg(F.expr(ks_sql))
    )


def compute_daily_rate_alerts(
    df: DataFrame,
    day: Column,
    is_invalid: Column,
    first_day: date,
    last_day: date,
    baseline_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Compute daily invalid-row rates and flag those above ``factor`` times the trailing baseline.

    Returns every day from ``first_day`` to ``last_day`` inclusive; rows outside that range are
    ignored.
    """
    in_period = F.col("day").between(first_day, last_day)
    daily_counts = (
        df.select(day.alias("day"), is_invalid.alias("invalid"))
        .filter(in_period)
        .groupBy("day")
        .agg(F.count("*").alias("rows"), F.count_if("invalid").alias("invalid"))
    )
    date_spine = df.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    # Fan out each day's counts to that day (ahead = 0) and to the following days' baselines.
    exploded = (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .fillna(0)
        .withColumn("ahead", F.expr(f"explode(sequence(0, {baseline_days}))"))
        .withColumn("day", F.date_add("day", "ahead"))
        .filter(in_period)
    )
    daily_totals = exploded.groupBy("day").agg(
        F.expr("sum(if(ahead = 0, rows, 0)) AS row_count"),
        F.expr("sum(if(ahead = 0, invalid, 0)) AS invalid_rows"),
        F.expr("sum(if(ahead > 0, rows, 0)) AS baseline_rows"),
        F.expr("sum(if(ahead > 0, invalid, 0)) AS baseline_invalid"),
    )
    current = ("invalid_rows", "row_count")
    baseline = ("baseline_invalid", "baseline_rows")
    return daily_totals.select(
        "day",
        "row_count",
        "invalid_rows",
        percent_of(*current).alias("invalid_pct"),
        percent_of(*baseline).alias("baseline_pct"),
        _rate_exceeds(current, factor, baseline).alias("alert"),
    )


def find_scorecard_regressions(
    history: DataFrame, baseline_runs: int = 5, factor: int = 3, min_failures: int = 10
) -> DataFrame:
    """Return runs where a rule's failure rate exceeds ``factor`` times its trailing baseline."""
    current = ("failed_records", "total_records")
    baseline = ("trailing_failed_records", "trailing_total_records")
    runs = history.filter("total_records > 0").select("rule_name", "run_ts", *current)
    return (
        with_trailing_sums(runs, ["rule_name"], "run_ts", current, baseline_runs)
        .filter(
            (F.col("failed_records") >= min_failures)
            & _rate_exceeds(current, factor, baseline)
        )
        .select(
            *runs.columns,
            percent_of(*current).alias("current_pct"),
            percent_of(*baseline).alias("baseline_pct"),
        )
    )


def _rate_exceeds(
    rate: tuple[str, str], factor: int, baseline: tuple[str, str]
) -> Column:
    """Compare two ``(count, total)`` rates as exact fractions; false if either total is 0."""
    return exact_product(rate[0], baseline[1]) > exact_product(
        factor, baseline[0], rate[1]
    )
