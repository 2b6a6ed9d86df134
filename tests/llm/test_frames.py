"""Tests that limiting the Arrow batch size bounds task memory without losing text."""

import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm.frames import (
    ARROW_BATCH_BYTES_KEY,
    map_texts,
    limit_arrow_batch_size,
)


def test_limits_batch_size_and_restores_session_config(spark):
    def compute_byte_sizes(texts):
        lengths = pc.binary_length(texts).cast(pa.int64())
        return [lengths, pa.repeat(pc.sum(lengths), len(texts))]

    docs = spark.range(500, numPartitions=1).selectExpr("repeat('x', 1000) AS text")
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    with limit_arrow_batch_size(spark, 20_000):
        rows = map_texts(
            docs, compute_byte_sizes, "own long, batch long", "text", []
        ).collect()
    assert [row.own for row in rows] == [1000] * 500
    assert max(row.batch for row in rows) <= 21_000
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
