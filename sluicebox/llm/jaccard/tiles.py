"""Partition sets across tasks so that each task searches an R-tree of bounded size.

Similar sets share a token in their prefixes (their rarest tokens). A token's *hub* is the most
central set with that token in its prefix, and a hub's *cell* contains every set with a prefix token
assigned to that hub. Every similar pair therefore falls within a cell, and each set belongs to few
cells. Large cells are split into *tiles*.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.frames import materialize_with_metrics
from sluicebox.llm.jaccard.components import connected_components
from sluicebox.llm.jaccard.rtree import IndexedSets
from sluicebox.llm.jaccard.sets import min_overlap
from sluicebox.operators.combine import as_lookup
from sluicebox.sources.scratch import materialize

TILE_TOKENS = 500_000
# Fixed overhead per set, in tokens: running a set as a probe costs more than processing its tokens.
SET_WEIGHT = 2_000
PAIRS_SCHEMA = "source long, target long, n_common long, n_union long"


@dataclass(frozen=True)
class Tiling:
    """Materialized ``sets`` and their tile assignments (``seats``), one row per node and cell."""

    sets: DataFrame
    seats: DataFrame
    has_split_cells: bool
    threshold: Fraction
    tile_tokens: int

    def components(self) -> DataFrame:
        """Return the connected component ``label`` of each ``node`` that has an edge.

        The hub is replicated to every tile of its cell, which connects a large near-duplicate
        cluster in linear time. Only sets left outside the hub's component probe the other tiles.
        """
        is_hub = F.col("node") == F.col("cell")
        tiles = F.when(is_hub, _index_range("tiles")).otherwise(F.array("tile"))
        with_hubs = self.seats.withColumn("tile", F.explode(tiles)).withColumns(
            {"band": F.lit(0), "label": F.col("node"), "is_probe": F.lit(True)}
        )
        labels = connected_components(self._merging_links(with_hubs))
        if not self.has_split_cells:
            return labels
        split_cells = self.seats.filter("tiles > 1")
        labelled = _with_label(
            _with_label(split_cells, labels, "cell", "hub_label"), labels, "node"
        )
        is_probe = (F.col("label") != F.col("hub_label")) & F.col("shares_enough")
        cross_tile_edges = self._merging_links(self._across_tiles(labelled, is_probe))
        return connected_components(
            labels.toDF("source", "target").unionByName(cross_tile_edges)
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs (``source`` < ``target``) with intersection and union sizes."""
        threshold = self.threshold

        def find_pairs(tile: pa.Table) -> pa.Table:
            index = _build_tile_index(tile, threshold)
            edges = [np.empty((4, 0), np.int64)]
            nodes = tile["node"].to_numpy()
            sizes = tile["size"].to_numpy()
            is_probe = tile["is_probe"].to_numpy()
            for probe in np.flatnonzero(is_probe):
                matches, overlaps = index.links(
                    probe, ~is_probe & (nodes > nodes[probe])
                )
                unions = sizes[probe] + sizes[matches] - overlaps
                edges.append(
                    [
                        np.full_like(matches, nodes[probe]),
                        nodes[matches],
                        overlaps,
                        unions,
                    ]
                )
            return pa.table(
                list(np.hstack(edges)), ["source", "target", "n_common", "n_union"]
            )

        task_rows = self._across_tiles(self.seats, F.col("shares_enough"))
        return self._search(task_rows, find_pairs, PAIRS_SCHEMA).distinct()

    def linked_rows(self, copy_counts: DataFrame) -> DataFrame:
        """For each ``node`` with an edge, return the sum of its neighbors' ``copies`` as ``near``.

        Tasks return partial sums instead of pairs. Each edge is counted only in the first cell
        that contains both endpoints.
        """
        threshold = self.threshold

        def count_neighbors(tile: pa.Table) -> pa.Table:
            index = _build_tile_index(tile, threshold)
            counts = np.zeros(len(tile), np.int64)
            nodes = tile["node"].to_numpy()
            weights = tile["copies"].to_numpy()
            is_probe = tile["is_probe"].to_numpy()
            earlier_cells = tile["earlier"].combine_chunks()
            cells = earlier_cells.flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(tile)), earlier_cells.value_lengths().to_numpy()
            )
            for probe in np.flatnonzero(is_probe):
                is_eligible = ~is_probe & (nodes > nodes[probe])
                is_eligible[
                    row_indices[np.isin(cells, cells[row_indices == probe])]
                ] = False
                if is_eligible.any():
                    matches, _ = index.links(probe, is_eligible)
                    counts[matches] += weights[probe]
                    counts[probe] += weights[matches].sum()
            return pa.table({"node": nodes[counts > 0], "near": counts[counts > 0]})

        node_window = Window.partitionBy("node").orderBy("cell")
        preceding_rows = node_window.rowsBetween(Window.unboundedPreceding, -1)
        assignments = self.seats.filter("shares_enough").join(copy_counts, "node")
        assignments = assignments.withColumn(
            "earlier", F.collect_list("cell").over(preceding_rows)
        )
        task_rows = self._across_tiles(assignments, F.lit(True))
        sums = self._search(
            task_rows, count_neighbors, "node long, near long", "copies", "earlier"
        )
        return sums.groupBy("node").agg(F.sum("near").alias("near"))

    def _across_tiles(self, assignments: DataFrame, is_probe: Column) -> DataFrame:
        """Split each cell's probes into tile-sized bands and pair every band with every tile."""
        probes = assignments.filter(is_probe)
        bands = as_lookup(
            probes.groupBy("cell").agg(_parts(self.tile_tokens).alias("bands"))
        )
        probe_side = (
            probes.join(bands, "cell")
            .withColumns({"band": _hash_partition_id("bands"), "is_probe": F.lit(True)})
            .withColumn("tile", F.explode(_index_range("tiles")))
        )
        build_side = (
            assignments.join(bands, "cell")
            .withColumn("is_probe", F.lit(False))
            .withColumn("band", F.explode(_index_range("bands")))
        )
        return probe_side.unionByName(build_side)

    def _merging_links(self, task_rows: DataFrame) -> DataFrame:
        """Return enough edges between labels to merge components with a similar pair in a task."""
        threshold = self.threshold

        def merge_labels(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            is_probe = tile["is_probe"].to_numpy()
            probes = np.flatnonzero(is_probe)
            probes = probes[
                np.argsort(-tile["centrality"].to_numpy()[probes], kind="stable")
            ]
            merged = _build_tile_index(tile, threshold).merge_classes(labels, probes)
            changed = merged != labels
            return pa.table({"source": labels[changed], "target": merged[changed]})

        return self._search(
            task_rows, merge_labels, "source long, target long", "label"
        )

    def _search(
        self,
        task_rows: DataFrame,
        search_fn: Callable[[pa.Table], pa.Table],
        schema: str,
        *extra_cols: str,
    ) -> DataFrame:
        task_keys = ["cell", "tile", "band"]
        members = task_rows.select(*task_keys, "node", "is_probe", *extra_cols).join(
            self.sets, "node"
        )
        return members.groupBy(*task_keys).applyInArrow(search_fn, schema)


def tile_sets(
    sets: DataFrame, threshold: Fraction, tile_tokens: int = TILE_TOKENS
) -> Tiling:
    """Partition the output of ``find_shared_tokens`` into tiles of about ``tile_tokens`` tokens."""
    prefix_length = F.size("tokens") - min_overlap("size", threshold) + 1
    prefix_tokens = sets.select(
        "node",
        "size",
        "centrality",
        F.size("tokens").alias("n_shared"),
        F.explode(F.slice("tokens", 1, prefix_length.cast("int"))).alias("token"),
    )
    token_stats = prefix_tokens.groupBy("token").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("cell"),
        F.count("*").alias("holders"),
    )
    hubs = as_lookup(token_stats.filter("holders > 1").select("token", "cell"))
    members = (
        prefix_tokens.join(hubs, "token")
        .select("cell", "node", "size", "n_shared")
        .distinct()
    )
    members = materialize(members)
    cells = members.groupBy("cell").agg(
        _parts(tile_tokens).alias("tiles"), F.min("size").alias("smallest")
    )
    # Apply the bounding-box test to the whole cell: overlap cannot exceed a set's shared token count.
    n_shared = F.col("n_shared").cast("long")
    min_union = F.col("size") + F.greatest("smallest", n_shared) - n_shared
    can_meet_threshold = (
        n_shared * threshold.denominator >= threshold.numerator * min_union
    )
    assignments = members.join(as_lookup(cells), "cell").select(
        "cell",
        "node",
        "n_shared",
        "tiles",
        _hash_partition_id("tiles").alias("tile"),
        can_meet_threshold.alias("shares_enough"),
    )
    assignments, metrics = materialize_with_metrics(
        assignments, split=F.count_if(F.col("tiles") > 1)
    )
    return Tiling(sets, assignments, metrics["split"] > 0, threshold, tile_tokens)


def _build_tile_index(tile: pa.Table, threshold: Fraction) -> IndexedSets:
    tokens = tile["tokens"].combine_chunks()
    lengths = tokens.value_lengths().to_numpy()
    return IndexedSets(
        tokens.flatten().to_numpy(), lengths, tile["size"].to_numpy(), threshold
    )


def _with_label(
    df: DataFrame, labels: DataFrame, node_col: str, label_col: str = "label"
) -> DataFrame:
    joined = df.join(labels.toDF(node_col, label_col), node_col, "left")
    return joined.withColumn(label_col, F.coalesce(label_col, node_col))


def _parts(tile_tokens: int) -> Column:
    return F.ceil(F.sum(F.col("n_shared") + SET_WEIGHT) / tile_tokens).cast("int")


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col)).cast("int")


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)
