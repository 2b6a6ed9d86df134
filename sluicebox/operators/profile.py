"""Column profiling and referential integrity checks against lookup tables."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from sluicebox.functions.numbers import exact_product
from sluicebox.functions.times import MICROS_PER_SECOND
from sluicebox.operators.combine import join_null_safe
from sluicebox.operators.dedup import COPIES, count_rows_per_key
from sluicebox.operators.rules import RuleSet
from sluicebox.sources.datasets import from_rows

WORD_BITS = 64


def profile_cleaning(
    df: DataFrame, rules: RuleSet, columns: Sequence[str]
) -> DataFrame:
    """Profile numeric and timestamp columns: null, NaN and exact distinct counts, min and max.

    Reports two layers: ``bronze`` (all rows) and ``silver`` (valid rows deduplicated on
    ``columns``). Timestamp ranges are in epoch seconds. Both layers share one scan, and adjacent
    values are packed into 64-bit bitmaps, so a dense timestamp column shuffles 1/64 as many rows.
    """
    records = count_rows_per_key(df, [*columns, rules.is_valid.alias("_valid")])
    entries = F.array(
        *(_encode_bitmap_entry(i, df.schema[name]) for i, name in enumerate(columns))
    )
    layers = {"bronze": (COPIES, ""), "silver": ("1", "FILTER (WHERE _valid)")}
    layer_aggs_sql = ", ".join(
        f"""struct('{layer}' AS layer, sum({weight}) {filter_sql} AS rows, bit_or(bit) {filter_sql} AS bits,
                   min(value) {filter_sql} AS low, max(value) {filter_sql} AS high)"""
        for layer, (weight, filter_sql) in layers.items()
    )
    bitmaps = (
        records.select(F.inline(entries), COPIES, "_valid")
        .groupBy("place", "word", "real")
        .agg(F.expr(f"array({layer_aggs_sql}) AS layers"))
        .select("place", F.inline("layers"))
    )
    stats = bitmaps.groupBy("layer", "place").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(rows) FILTER (WHERE low IS NULL) AS null_count"),
        F.expr("sum(rows) FILTER (WHERE isnan(low)) AS nan_count"),
        F.expr("sum(bit_count(bits)) FILTER (WHERE NOT isnan(low)) AS distinct_count"),
        F.expr("min(low) FILTER (WHERE NOT isnan(low)) AS min_value"),
        F.expr("max(high) FILTER (WHERE NOT isnan(low)) AS max_value"),
    )
    labels = [(layer, *column) for layer in layers for column in enumerate(columns)]
    spine = from_rows(
        df.sparkSession, labels, "layer string, place int, column_name string"
    )
    count_cols = ["row_count", "null_count", "nan_count", "distinct_count"]
    return (
        spine.join(stats, ["layer", "place"], "left")
        .drop("place")
        .fillna(0, count_cols)
    )


def find_frequent_values(
    df: DataFrame, keys: Sequence[str], value: str, min_ratio: Fraction
) -> DataFrame:
    """Return values in at least ``min_ratio`` of a key's rows, with ``copies`` and ``key_rows``."""
    counts = count_rows_per_key(df, [*keys, value])
    totals = counts.groupBy(*keys).agg(F.sum(COPIES).alias("key_rows"))
    scaled_count = exact_product(COPIES, min_ratio.denominator)
    scaled_threshold = exact_product("key_rows", min_ratio.numerator)
    return join_null_safe(counts, totals, keys).filter(scaled_count >= scaled_threshold)


def find_unmatched_values(
    df: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame,
    key: str,
    *aggregates: Column,
) -> DataFrame:
    """Return non-null values of ``columns`` missing from ``lookup[key]``, with ``aggregates``.

    Rows are aggregated before the join, so it compares only distinct values regardless of lookup
    table size or value skew.
    """
    entries = (
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias(key))
        for name in columns
    )
    other_cols = [name for name in df.columns if name != key]
    unpivoted = df.select(F.inline(F.array(*entries)), *other_cols).dropna(subset=[key])
    aggregated = unpivoted.groupBy("column_name", key).agg(*aggregates)
    return aggregated.join(lookup, key, "left_anti").select(*aggregated.columns)


def _encode_bitmap_entry(column_index: int, field: StructField) -> Column:
    """Build a struct of a column's value and its lossless encoding as a bitmap word and bit."""
    value = F.col(field.name)
    word = F.lit(None)
    float_value = F.lit(None)
    bit = F.when(value.isNotNull(), 0)
    if isinstance(field.dataType, TimestampType):
        bit = F.pmod(F.unix_seconds(value), WORD_BITS)
        word = F.unix_micros(value) - bit * MICROS_PER_SECOND
        value = F.unix_seconds(value)
    elif isinstance(field.dataType, IntegralType):
        bit = F.pmod(value, WORD_BITS)
        word = value - bit
    elif isinstance(field.dataType, DoubleType | FloatType):
        float_value = value
    else:
        raise ValueError(f"cannot profile {field.simpleString()}")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    entry = F.struct(F.lit(column_index), word, float_value, mask, value)
    return entry.cast(
        "struct<place: int, word: bigint, real: double, bit: bigint, value: double>"
    )
