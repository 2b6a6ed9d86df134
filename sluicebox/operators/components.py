"""Connected components of a block-partitioned graph, computed in a fixed number of stages."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ("family", "block", "source", "target")


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node ID in its ``component``.

    ``edges_df`` has the 64-bit columns ``family``, ``block``, ``source`` and ``target``. A node's
    edges must all belong to one family and span at most two of its blocks. Components are computed
    per block, then merged per family using only the nodes shared by two blocks. The number of
    passes is therefore independent of path length, and no task loads an entire family.
    """
    block_roots_df = _find_local_components(edges_df, ["family", "block"])
    nodes_df = block_roots_df.groupBy("family", "node").agg(
        F.min("root").alias("source"), F.max("root").alias("target")
    )
    cross_block_df = _find_local_components(
        nodes_df.filter("source != target"), ["family"]
    )
    merged_roots_df = cross_block_df.select(F.col("node").alias("source"), "root")
    return nodes_df.join(merged_roots_df, "source", "left").select(
        "node", F.coalesce("root", "target").alias("component")
    )


def _find_local_components(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each node's smallest connected node (``root``), using at least all edges in its group.

    Small groups are processed together. A task holds at most one batch plus one group in memory.
    """

    # Nested so they are serialized with the task and executors don't need this package installed.
    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        family, source, target = (
            table[name].to_numpy() for name in ("family", "source", "target")
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        endpoints = endpoints.reshape(2, len(table))
        parent = np.arange(len(nodes))
        while endpoints.size:
            # Union-find: link each root to its smallest neighbour, then fully compress the paths.
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        families = np.tile(family, 2)[first_indices]
        return pa.record_batch(
            {"family": families, "node": nodes, "root": nodes[parent]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            last_group_start = int(np.searchsorted(groups, groups[-1]))
            if last_group_start:
                yield find_roots([*pending_batches, batch[:last_group_start]])
                pending_batches = []
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield find_roots(pending_batches)

    keyed_df = edges_df.select(
        F.xxhash64(*group_cols).alias("group"), "family", "source", "target"
    )
    sorted_df = keyed_df.repartition("group").sortWithinPartitions("group")
    return sorted_df.mapInArrow(process_partition, "family long, node long, root long")
