"""Match refunds to the charges they reverse, using equal keys and exactly opposite amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.functions.times import MICROS_PER_SECOND, time_bucket
from sluicebox.operators.combine import as_lookup, join_null_safe


def count_reversals(
    df: DataFrame, keys: Sequence[str], amount_col: str, is_trusted: Column
) -> DataFrame:
    """Count refunds and charges per refunded key and amount, and flag if any charge is trusted.

    Refunds are rare, so a semi-join on their hashes filters out most charges first. The remaining
    rows are aggregated once by absolute amount, which avoids a many-to-many join on duplicates.
    """
    is_refund = F.col(amount_col) < 0
    is_charge = F.col(amount_col) > 0
    hashed = df.withColumn("_hash", fingerprint(*keys, F.abs(amount_col)))
    refund_hashes = as_lookup(hashed.filter(is_refund).select("_hash").distinct())
    candidates = hashed.join(refund_hashes, "_hash", "left_semi")
    counts = candidates.groupBy(*keys, F.abs(amount_col).alias("refund_amount")).agg(
        F.count_if(is_refund).alias("refund_rows"),
        F.count_if(is_charge).alias("charge_rows"),
        F.bool_or(is_charge & is_trusted).alias("charge_trusted"),
    )
    return counts.filter("refund_rows > 0")


def with_reversal_flag(
    charges: DataFrame,
    transactions: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    flag_col: str,
) -> DataFrame:
    """Flag charges that have a matching refund in ``transactions``. Duplicate refunds count once."""
    refunds = transactions.filter(F.col(amount_col) < 0).select(
        *keys, F.negative(amount_col).alias(amount_col)
    )
    refund_flags = as_lookup(refunds.distinct().withColumn(flag_col, F.lit(True)))
    return join_null_safe(charges, refund_flags, [*keys, amount_col], "left").fillna(
        False, [flag_col]
    )


def pair_reversals(
    refunds: DataFrame,
    charges: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    ingestion_col: str,
    max_seconds_apart: int,
) -> DataFrame:
    """Join negative ``refunds`` to positive ``charges`` ingested within ``max_seconds_apart``.

    Both inputs must be unique on keys, amount and ingestion time, so the join produces no
    duplicate pairs. Ingestion times are bucketed by the maximum time difference, and each refund
    is joined only to charges in its own bucket and the two adjacent ones.
    """

    def prepare_join_side(
        df: DataFrame, prefix: str, sign: int, bucket: Column
    ) -> DataFrame:
        abs_amount = F.col(amount_col) * sign
        return df.filter((abs_amount > 0) & ~F.isnan(amount_col)).select(
            *keys,
            abs_amount.alias("refund_amount"),
            F.col(ingestion_col).alias(f"{prefix}_{ingestion_col}"),
            bucket.alias("_slot"),
        )

    bucket = time_bucket(ingestion_col, max(max_seconds_apart, 1))
    refund_side = as_lookup(
        prepare_join_side(
            refunds, "refund", -1, F.explode(F.sequence(bucket - 1, bucket + 1))
        )
    )
    charge_side = prepare_join_side(charges, "charge", 1, bucket)
    pairs = join_null_safe(
        charge_side, refund_side, [*keys, "refund_amount", "_slot"]
    ).drop("_slot")
    micros_apart = F.abs(
        F.unix_micros(f"charge_{ingestion_col}")
        - F.unix_micros(f"refund_{ingestion_col}")
    )
    return pairs.filter(micros_apart <= max_seconds_apart * MICROS_PER_SECOND)
