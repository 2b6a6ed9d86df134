"""Split the bronze table into batches by ingestion time."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from sluicebox.functions.times import TimestampLike, within_period

BATCH_CUTOFFS = ("2023-03-01", "2023-05-01")


def split_by_load_time(
    bronze: DataFrame, cutoffs: Sequence[TimestampLike] = BATCH_CUTOFFS
) -> dict[int, DataFrame]:
    """Split all bronze rows into batches numbered from 1. Each cutoff starts the next batch."""
    periods = enumerate(pairwise([None, *cutoffs, None]), 1)
    return {
        batch_id: bronze.filter(within_period("ingestion_ts", *period))
        for batch_id, period in periods
    }
