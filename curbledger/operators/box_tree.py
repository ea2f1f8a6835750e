"""Nearest-polyline search with no distance limit, using a packed R-tree.

Edges are sorted along a space-filling curve, and each tree node covers a contiguous range of them
(Kamel and Faloutsos, "On packing R-trees", 1993). A node's bounding box gives a lower bound on the
distance to its edges, and any of its vertices gives an upper bound on the nearest distance. Nodes
that cannot contain the nearest edge are pruned, so even a point far outside the map visits only a
few nodes per level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbledger.functions import geometry
from curbledger.operators.joins import lookup_join
from curbledger.operators.proximity import POINT_COLUMNS, TIE_MARGIN
from curbledger.operators.ranking import first_per_key, with_global_row_number
from curbledger.storage.scratch import materialize

# A node has up to 2 ** CHILD_BITS children.
CHILD_BITS = 4
Z_ORDER_CELL_SIZE = 16.0


def _build_tree_nodes(edges: DataFrame, on: Sequence[str], top_level: int) -> DataFrame:
    bounds_sql = ", ".join(
        f"{agg_fn}({scalar_fn}(edge.{axis}1, edge.{axis}2)) AS {axis}{corner}"
        for corner, agg_fn, scalar_fn in [(1, "min", "least"), (2, "max", "greatest")]
        for axis in "xy"
    )
    return materialize(
        edges.selectExpr("*", f"explode(sequence(1, {top_level})) AS level")
        .groupBy(
            *on, "level", expr(f"shiftright(position, {CHILD_BITS} * level) AS node")
        )
        .agg(
            expr(f"struct({bounds_sql}) AS box"),
            expr("min_by(edge.x1, position) AS some_x"),
            expr("min_by(edge.y1, position) AS some_y"),
        )
    )


def find_nearest_candidates(
    points: DataFrame, lines: DataFrame, tie_break: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Return candidate lines with ``distance_m`` for each distinct point, including its nearest."""
    all_edges = lines.selectExpr("* EXCEPT (edges)", "explode(edges) AS edge")
    z_value = expr(geometry.z_order("edge.x1", "edge.y1", Z_ORDER_CELL_SIZE))
    distinct_edges = first_per_key(all_edges, [*on, "edge"], tie_break).withColumn(
        "curve", z_value
    )
    edges = with_global_row_number(materialize(distinct_edges), [*on, "curve"])
    max_edges_per_key = edges.groupBy(*on).count().agg(F.max("count")).first()[0] or 0
    top_level = max_edges_per_key.bit_length() // CHILD_BITS + 1
    nodes = _build_tree_nodes(edges, on, top_level)
    point_key = [*on, *POINT_COLUMNS]
    upper_bound = expr(geometry.point_distance(*POINT_COLUMNS, "some_x", "some_y"))
    is_candidate = f"{geometry.distance_to_box(*POINT_COLUMNS, 'box')} <= sure * (1 + 1e-12) + {TIE_MARGIN}"
    child_ids = f"sequence(shiftleft(node, {CHILD_BITS}), shiftleft(node + 1, {CHILD_BITS}) - 1)"
    frontier = points.select(point_key).dropna().distinct()
    for level in range(top_level, 0, -1):
        join_key = on if level == top_level else [*on, "node"]
        frontier = (
            lookup_join(frontier, nodes.filter(f"level = {level}"), join_key, "inner")
            .withColumn("sure", F.min(upper_bound).over(Window.partitionBy(point_key)))
            .filter(is_candidate)
            .selectExpr(*point_key, f"explode({child_ids}) AS node")
        )
    pairs = lookup_join(
        frontier, edges.withColumnRenamed("position", "node"), [*on, "node"], "inner"
    )
    distance_sql = geometry.distance_to_edge(*POINT_COLUMNS, "edge")
    return pairs.selectExpr(
        "* EXCEPT (node, curve, edge)", f"{distance_sql} AS distance_m"
    )


def find_nearest_unbounded(
    points: DataFrame, lines: DataFrame, tie_break: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Find the nearest line with the same ``on`` key for each distinct point."""
    order_by = [geometry.to_millimetres("distance_m"), *tie_break, "distance_m"]
    return first_per_key(
        find_nearest_candidates(points, lines, tie_break, on),
        [*on, *POINT_COLUMNS],
        order_by,
    )
