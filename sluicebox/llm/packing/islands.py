"""Sequence packing with an island-model genetic algorithm, one Spark group per island.

Items are hash-partitioned into pools of bounded size, so every pool follows the corpus's length
distribution. Each pool evolves on several islands. After each epoch, a shuffle migrates every
island's best packing to the next island in its pool, and the best final packing per pool is used.
The least-filled sequences of all pools are then repacked together so padding does not accumulate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.frames import (
    alias_passthrough,
    column,
    restore_passthrough,
    materialize_with_metrics,
)
from sluicebox.llm.packing.genetic import Island
from sluicebox.llm.packing.pieces import SEQUENCE_TOKENS
from sluicebox.operators.combine import as_lookup
from sluicebox.sources.scratch import materialize

PACKINGS_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, n_bins int, evenness double"
ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. ``children`` is the number of offspring per island per epoch."""

    pool_items: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 30
    seed: int = 0


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, overwriting columns with those names.

    Items in a sequence are contiguous and total at most ``capacity``. No pool uses more sequences
    than best-fit decreasing would. Duplicate rows are separate items. Rows whose length is null,
    below 1 or above ``capacity`` get nulls. The result is deterministic for the same input files.
    """
    size = F.col("size")
    indexed = items.select(
        *alias_passthrough(items.columns),
        F.monotonically_increasing_id().alias("item"),
        F.when(
            column(length_col).between(1, capacity), column(length_col).cast("int")
        ).alias("size"),
    )
    # Materialize to keep the row ids stable and let the search read only two narrow columns.
    stored, totals = materialize_with_metrics(
        indexed, partial=F.count_if(size < capacity)
    )
    placements, metrics = _search(
        stored.filter(size < capacity), totals["partial"], capacity, evolution
    )
    if metrics["pools"] > 1:
        leftovers = placements.filter("is_leftover")
        repacked, repack_metrics = _search(
            leftovers, metrics["leftovers"], capacity, evolution
        )
        if repack_metrics["sequences"] < metrics["pools"]:
            placements = placements.filter("NOT is_leftover").union(repacked)
    placements = as_lookup(placements.select("item", "sequence_id", "offset"))
    packed = stored.join(placements, "item", "left").withColumns(
        {
            "sequence_id": F.when(size == capacity, F.col("item")).otherwise(
                F.col("sequence_id")
            ),
            "offset": F.when(size == capacity, 0).otherwise(F.col("offset")),
        }
    )
    return restore_passthrough(packed, items.columns, ["sequence_id", "offset"])


def _search(
    items: DataFrame, n_items: int, capacity: int, evolution: EvolutionConfig
) -> tuple[DataFrame, dict]:
    """Return materialized item placements and the pool, sequence and leftover counts."""
    n_pools = max(-(-n_items // evolution.pool_items), 1)
    pools = materialize(_partition_into_pools(items, n_pools))
    return materialize_with_metrics(
        _compute_placements(
            pools.join(_find_best_packings(pools, n_pools, capacity, evolution), "pool")
        ),
        pools=F.expr("count_if(offset = 0 AND is_leftover)"),
        sequences=F.expr("count_if(offset = 0)"),
        leftovers=F.count_if("is_leftover"),
    )


def _partition_into_pools(items: DataFrame, n_pools: int) -> DataFrame:
    pool = F.pmod(F.xxhash64("item"), F.lit(n_pools)).alias("pool")
    longest_first = F.sort_array(F.collect_list(F.struct("size", "item")), asc=False)
    members = items.groupBy(pool).agg(longest_first.alias("members"))
    return members.selectExpr(
        "pool", "members.item AS items", "members.size AS lengths"
    )


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    packings = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        "lengths",
        F.lit(None).cast("array<int>").alias("bins"),
    )
    # Islands are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    n_islands = n_pools * evolution.islands
    cores = pools.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_islands, cores), n_islands // ISLANDS_PER_TASK)
    for epoch in range(evolution.epochs):
        packings = run_epoch(packings, epoch, n_tasks, capacity, evolution)
    best = F.min_by("bins", F.struct("n_bins", "evenness", "bins"))
    return packings.groupBy("pool").agg(best.alias("bins"))


def run_epoch(
    packings: DataFrame,
    epoch: int,
    n_tasks: int,
    capacity: int,
    evolution: EvolutionConfig,
) -> DataFrame:
    """Evolve each island's population and migrate a copy of its best packing to the next island.

    The pool's ``lengths`` only need to be set on one row per island.
    """
    is_last_epoch = epoch == evolution.epochs - 1

    def evolve_island(key: tuple, rows: pa.Table) -> pa.Table:
        pool_id, island_id = (part.as_py() for part in key)
        lengths = rows["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([evolution.seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        # Sort so that a retried task produces the same offspring regardless of row order.
        assignments = sorted(
            (row.values.to_numpy() for row in rows["bins"].drop_null()), key=bytes
        )
        population = [*map(island.packing, assignments)] or island.founders(
            evolution.population
        )
        population = island.evolve(population, evolution.population, evolution.children)
        retained = [] if is_last_epoch else population
        output = [*retained, population[0]]
        island_ids = [island_id] * len(retained) + [(island_id + 1) % evolution.islands]
        return pa.table(
            {
                "pool": pa.array([pool_id] * len(output), pa.int64()),
                "island": pa.array(island_ids, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(retained), pa.list_(pa.int32())
                ),
                "bins": pa.array([packing.bins.astype(np.int32) for packing in output]),
                "n_bins": pa.array([packing.cost[0] for packing in output], pa.int32()),
                "evenness": pa.array(
                    [packing.cost[1] for packing in output], pa.float64()
                ),
            }
        )

    islands = packings.repartition(n_tasks, "pool", "island").groupBy("pool", "island")
    return islands.applyInArrow(evolve_island, PACKINGS_SCHEMA)


def _compute_placements(packed_pools: DataFrame) -> DataFrame:
    """Compute item placements, flagging each pool's least-filled sequence with ``is_leftover``.

    A sequence's id is its smallest item id, so ids are unique without coordination across pools.
    """
    members = F.inline(F.arrays_zip("items", "lengths", "bins")).alias(
        "item", "size", "bin"
    )
    sequence_window = Window.partitionBy("pool", "bin")
    placements = packed_pools.select("pool", members).withColumns(
        {
            "sequence_id": F.min("item").over(sequence_window),
            "fill": F.sum("size").over(sequence_window),
            "offset": F.sum("size").over(sequence_window.orderBy("item"))
            - F.col("size"),
        }
    )
    is_leftover = F.rank().over(Window.partitionBy("pool").orderBy("fill", "bin")) == 1
    return placements.select(
        "item", "size", "sequence_id", "offset", is_leftover.alias("is_leftover")
    )
