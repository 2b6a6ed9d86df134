"""Clustering of near-duplicate records whose start and end times differ slightly.

Two records match if their keys are equal and both their start and end times are within a
tolerance. To avoid pairwise comparison, each record is mapped to a point (x, y) = (start, end) on
a grid whose cell width equals the tolerance, and matches are found between cells:

* Records in the same cell always match; records in non-adjacent cells never do.
* Most adjacent cells are resolved by comparing the bounding boxes of their records.
* The rest are diagonal neighbors, resolved with a running minimum over their records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.columns import fingerprint
from sluicebox.functions.numbers import floor_div
from sluicebox.functions.times import MICROS_PER_SECOND
from sluicebox.operators.combine import as_lookup, join_null_safe, prefilter_groups
from sluicebox.operators.components import EDGE_COLUMNS, find_connected_components
from sluicebox.sources.scratch import materialize

CELL_COLUMNS = ("_column", "_row")
COLUMNS_PER_BLOCK = 256
SLICES_PER_CELL = 4_096


def cluster_shifted_records(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tolerance_seconds: int
) -> DataFrame:
    """Return the distinct records that have a near-duplicate, clustered transitively.

    Adds ``cluster_size`` and the timestamps of the cluster's earliest member as ``cluster_<start>``
    and ``cluster_<end>``. Key comparison is null-safe; null timestamps never match.
    """
    if tolerance_seconds < 1:
        raise ValueError("the tolerance must be at least one second")
    width = tolerance_seconds * MICROS_PER_SECOND
    coords = {"_x": F.unix_micros(start), "_y": F.unix_micros(end)}
    points = df.dropna(subset=[start, end]).withColumns(coords).select(*keys, *coords)
    records = _assign_grid_cells(points, keys, width)

    candidate_edges = materialize(_build_candidate_edges(records, keys, width))
    cells = candidate_edges.select(*keys, F.inline("cells")).distinct()
    members = materialize(
        join_null_safe(records, as_lookup(cells), [*keys, *CELL_COLUMNS])
    )
    verified_edges = _verify_corner_edges(
        candidate_edges.filter("NOT certain"), members, width
    )
    edges = (
        candidate_edges.filter("certain").select(*EDGE_COLUMNS).union(verified_edges)
    )

    labeled = members.join(as_lookup(find_connected_components(edges)), "node")
    clusters = labeled.groupBy("component").agg(
        F.expr("timestamp_micros(min((_x, _y))._x)").alias(f"cluster_{start}"),
        F.expr("timestamp_micros(min((_x, _y))._y)").alias(f"cluster_{end}"),
        F.count("*").alias("cluster_size"),
    )
    return labeled.join(as_lookup(clusters), "component").select(
        *keys,
        F.timestamp_micros("_x").alias(start),
        F.timestamp_micros("_y").alias(end),
        *clusters.columns[1:],
    )


def _assign_grid_cells(points: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Assign an id and a grid cell to each distinct point, pruning clearly isolated points.

    A point is pruned if it is the only one for its keys in a block of grid columns and is not near
    the block boundary.
    """
    block_width = width * COLUMNS_PER_BLOCK
    at_boundary = ~F.pmod("_x", block_width).between(width, block_width - width - 1)
    has_multiple = F.expr("min(_x) < max(_x) OR min(_y) < max(_y)")
    candidates = prefilter_groups(
        points,
        [*keys, floor_div("_x", block_width)],
        has_multiple | F.bool_or(at_boundary),
    )
    # The ids depend on partitioning, so materialize them to keep them stable.
    records = materialize(
        candidates.distinct().withColumn("_id", F.monotonically_increasing_id())
    )
    return records.withColumns(
        {"_column": floor_div("_x", width), "_row": floor_div("_y", width)}
    )


def _build_candidate_edges(
    records: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Build an edge for each pair of cells whose bounding boxes are within tolerance.

    Cells with multiple records also get a self-loop. A cell's node id is its smallest record id. An
    edge is ``certain`` if all its records are within tolerance along one axis, because the closest
    pair along the other axis must then match.
    """
    bbox_sql = """struct(min(_id) AS node, _column, _row, count(*) AS size,
                    min(_x) AS x0, max(_x) AS x1, min(_y) AS y0, max(_y) AS y1) AS low"""
    cells = records.groupBy(*keys, *CELL_COLUMNS).agg(F.expr(bbox_sql))
    # In a two-column strip in row-major order, a cell's later neighbors are among the next three.
    strip_window = Window.partitionBy("strip", *keys).orderBy("_row", "_column")
    next_cells = (F.lead("low", offset).over(strip_window) for offset in (1, 2, 3))
    pairs = (
        cells.withColumn("strip", F.expr("explode(array(_column - 1, _column))"))
        .withColumn(
            "others", F.array(F.expr("if(low.size > 1, low, NULL)"), *next_cells)
        )
        .select(*keys, "strip", "low", F.explode("others").alias("high"))
        .filter("strip = least(low._column, high._column)")
        .filter(
            f"greatest(high.x0 - low.x1, low.x0 - high.x1, high.y0 - low.y1) <= {width}"
        )
    )
    extents = (
        f"greatest(low.{a}1, high.{a}1) - least(low.{a}0, high.{a}0)" for a in "xy"
    )
    endpoints = (
        F.struct(*(f"{side}.{name}" for name in ("node", *CELL_COLUMNS)))
        for side in ("low", "high")
    )
    return pairs.select(
        *keys,
        F.array(*endpoints).alias("cells"),
        fingerprint(*keys).alias("family"),
        floor_div("strip", COLUMNS_PER_BLOCK).alias("block"),
        F.col("low.node").alias("source"),
        F.col("high.node").alias("target"),
        F.expr("high._column - low._column AS direction"),
        F.expr(f"least({', '.join(extents)}) <= {width} AS certain"),
    )


def _verify_corner_edges(edges: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Return the edges between diagonally adjacent cells that have a matching pair of records.

    After shifting the lower cell's records one cell toward the upper cell, each matches the upper
    records that do not exceed it on either axis.
    """
    endpoints = edges.select(
        *EDGE_COLUMNS, "direction", F.explode(F.array("source", "target")).alias("node")
    )
    shifted = (
        members.select("node", "_x", "_y")
        .join(endpoints, "node")
        .selectExpr(
            *EDGE_COLUMNS,
            f"direction * _x + if(node = source, {width}, 0) AS x",
            f"if(node = source, _y + {width}, NULL) AS lower_y",
            "if(node = target, _y, NULL) AS upper_y",
        )
    )
    sliced = shifted.withColumn("slice", floor_div("x", width // SLICES_PER_CELL))
    y_bounds = sliced.groupBy(*EDGE_COLUMNS, "slice", "x").agg(
        F.max("lower_y").alias("lower_y"),
        F.min("upper_y").alias("upper_y"),
        F.expr("min(upper_y) <= max(lower_y) AS linked"),
    )
    # Sweep within slices, then across them, so a dense cell is not processed by a single task.
    edge_results = _sweep(
        _sweep(y_bounds, ["slice", *EDGE_COLUMNS], "x"), EDGE_COLUMNS, "slice"
    )
    return edge_results.filter("linked").select(*EDGE_COLUMNS)


def _sweep(y_bounds: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge y bounds per key, flagging whether a lower record matches a preceding upper record."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        y_bounds.withColumn("earlier_upper_y", F.min("upper_y").over(preceding))
        .groupBy(*keys)
        .agg(
            F.max("lower_y").alias("lower_y"),
            F.min("upper_y").alias("upper_y"),
            F.expr("bool_or(linked OR earlier_upper_y <= lower_y) AS linked"),
        )
    )
