"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Slots are evenly
distributed, and few are reassigned when a shard is added or removed. A document's slot is a hash
of its key, so assignment is a single lookup in the broadcast table.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.llm.frames import DOC_ID, alias_passthrough, column, restore_passthrough
from sluicebox.sources.datasets import literal_path

# Enough for several hundred shards; 100 slots per shard keep the imbalance within 1%.
TABLE_SIZE = 65_537
# The size is capped because the table is broadcast.
MAX_TABLE_SIZE = 2_000_003


def make_shard_names(n_shards: int) -> list[str]:
    """Return shard names that remain stable as the shard count grows."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(
    shards: Iterable[str] | Mapping[str, int], size: int = TABLE_SIZE
) -> list[str]:
    """Build the slot-to-shard table. Pass a mapping to set each shard's weight (slots per round).

    The table depends on the names, the weights and ``size``, but not on the order of the names.
    Keep ``size`` fixed when the shards change, or nearly every document will be reassigned.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "there must be shards, with positive weights that fit the table"
        )
    table: list[str | None] = [None] * size
    permutations = {name: _slot_permutation(name, size) for name in weights}
    schedule = [name for name in sorted(weights) for _ in range(weights[name])]
    for step in range(size):
        name = schedule[step % len(schedule)]
        table[next(slot for slot in permutations[name] if table[slot] is None)] = name
    return table


def assign_shards(
    docs: DataFrame, table: Sequence[str], key: Sequence[str] = DOC_ID
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Rows with equal keys, including null keys, go to the same shard. The default key, the document
    id, distributes large sources and groups of duplicates evenly.
    """
    slots = pa.table({"slot": pa.array(range(len(table)), pa.int32()), "shard": table})
    shard_lookup = F.broadcast(docs.sparkSession.createDataFrame(slots))
    slot = F.pmod(fingerprint(*map(column, key)), F.lit(len(table))).cast("int")
    sharded_docs = docs.select(
        *alias_passthrough(docs.columns), slot.alias("slot")
    ).join(shard_lookup, "slot", "left")
    return restore_passthrough(sharded_docs, docs.columns, ["slot", "shard"])


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new directory at ``path``, and read it back.

    Rebalancing coalesces a small shard into one file and splits a large one across several tasks.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        literal_path(path)
    )


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride visits all slots since ``size`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
