"""Connected components of an arbitrary graph, using randomized contraction.

Each iteration relabels every node with the minimum of itself and its neighbours under a random
ordering, then updates the edges. This shrinks the graph by a constant factor on average, so even a
long chain converges in a logarithmic number of iterations (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.frames import materialize_with_metrics
from sluicebox.operators.combine import as_lookup
from sluicebox.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in a ``source``, ``target`` edge list.

    The label is a representative node of the component. Every iteration is materialized to shared
    storage, and no node's adjacency list is ever collected in one place.
    """
    edges, mappings = materialize(edges), []
    for iteration in count():
        mappings.append(as_lookup(_compute_relabeling(edges, iteration)))
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        remaining_edges = relabelled_edges.filter("source != target").distinct()
        edges, metrics = materialize_with_metrics(remaining_edges, edges=F.count("*"))
        if not metrics["edges"]:
            break
    labels = mappings.pop()
    while mappings:
        labels = as_lookup(_relabel_nodes(mappings.pop(), "label", labels))
    return labels


def _compute_relabeling(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        # Order by node id initially, so stars centred on their smallest node collapse in one pass.
        order = F.xxhash64(node_column, F.lit(iteration)) if iteration else F.lit(0)
        return F.struct(order.alias("order"), F.col(node_column).alias("label"))

    min_endpoint = F.least(build_sort_key("source"), build_sort_key("target")).alias(
        "first"
    )
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("first")["label"].alias("label"))


def _relabel_nodes(df: DataFrame, node_column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in ``node_column`` with their mapped labels, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(node_column, "destination"), node_column, "left")
    return joined.withColumn(
        node_column, F.coalesce("destination", node_column)
    ).select(*df.columns)
