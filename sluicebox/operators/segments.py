"""Find segments (combinations of attribute values) with high failure rates."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluicebox.functions.numbers import exact_product


def find_high_failure_segments(
    df: DataFrame,
    attributes: Sequence[str],
    is_invalid: Column,
    max_attributes: int = 3,
    min_invalid_rows: int = 5,
    min_invalid_share: Fraction = Fraction(1, 100),
    min_lift: int = 2,
) -> DataFrame:
    """Return segments that meet the invalid row thresholds and have at least ``min_lift`` lift.

    Lift is the segment's failure rate divided by the table's. A segment is defined by non-null
    values for a subset of attributes; the others are null in the result. It can only reach minimum
    support among invalid rows if each of its values does (the Apriori property, Agrawal and
    Srikant 1994). The first pass finds those frequent values and the second replaces all others
    with null, which pre-aggregates the table to a few groups before expanding the grouping sets.
    """
    if min_invalid_share <= 0:
        raise ValueError(
            "min_invalid_share must be positive: it bounds the number of segments"
        )
    flagged = df.select(*attributes, is_invalid.alias("_invalid"))
    frequent_values = _collect_frequent_values(
        flagged.filter("_invalid"), attributes, min_invalid_share
    )
    total_invalid = frequent_values[0]["all_invalid"] if frequent_values else 0
    frequent_hashes = {a: {row[a] for row in frequent_values} for a in attributes}
    masked_columns = (
        F.when(F.xxhash64(a).isin(frequent_hashes[a]), F.col(a)).alias(a)
        for a in attributes
    )
    group_counts = flagged.groupBy(*masked_columns).agg(
        F.count("*").alias("rows"), F.count_if("_invalid").alias("bad")
    )
    grouping_sets = [
        list(subset)
        for size in range(1, max_attributes + 1)
        for subset in combinations(attributes, size)
    ]
    has_null_key = F.expr(
        " OR ".join(f"grouping({a}) = 0 AND {a} IS NULL" for a in attributes)
    )
    segments = group_counts.groupingSets(grouping_sets, *attributes).agg(
        F.sum("rows").alias("row_count"),
        F.sum("bad").alias("invalid_rows"),
        has_null_key.alias("_fixes_a_null"),
    )
    min_support_count = max(
        min_invalid_rows, math.ceil(total_invalid * min_invalid_share)
    )
    lift_numerator = exact_product("invalid_rows", "_all_rows")
    lift_denominator = exact_product("row_count", total_invalid)
    return (
        segments.filter(f"NOT _fixes_a_null AND invalid_rows >= {min_support_count}")
        .withColumn("_all_rows", df.agg(F.count("*")).scalar())
        .filter(lift_numerator >= lift_denominator * min_lift)
        .withColumn(
            "lift", lift_numerator.cast("double") / lift_denominator.cast("double")
        )
        .drop("_fixes_a_null", "_all_rows")
    )


def _collect_frequent_values(
    invalid_df: DataFrame, attributes: Sequence[str], min_support: Fraction
) -> list[Row]:
    """Collect one row per value that meets ``min_support``, at most 1/min_support per attribute.

    Values are collected as hashes to support any data type. A hash collision only means that a
    rare value is not pruned.
    """
    counts = invalid_df.groupingSets(
        [[name] for name in attributes], *attributes
    ).count()
    total_invalid = counts.agg(F.expr(f"sum(count) DIV {len(attributes)}")).scalar()
    scaled_count = exact_product("count", min_support.denominator)
    scaled_threshold = exact_product("all_invalid", min_support.numerator)
    frequent_values = counts.withColumn("all_invalid", total_invalid).filter(
        scaled_count >= scaled_threshold
    )
    return frequent_values.withColumns(
        {name: F.xxhash64(name) for name in attributes}
    ).collect()
