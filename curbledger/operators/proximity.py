"""Exact distance joins between points (``x_coord``, ``y_coord``) and polylines (``edges``).

When ``on`` is given, points are matched only to lines with the same values in those columns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from curbledger.functions.geometry import (
    bounding_box,
    split_edge,
    distance_to_edge,
    to_millimetres,
)
from curbledger.operators.blocking import BLOCKS_PER_SPAN, HierarchicalGrid
from curbledger.operators.joins import salted_join
from curbledger.operators.ranking import first_per_key
from curbledger.storage.scratch import materialize

POINT_COLUMNS = ("x_coord", "y_coord")

# Two distances that are equal at millimetre precision differ by less than this many metres.
TIE_MARGIN = 0.002

MAX_PIECES_PER_EDGE = 1024


def deduplicate_geometries(
    lines: DataFrame, tie_break: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Deduplicate lines with the same key and geometry, keeping the first by ``tie_break``."""
    return materialize(first_per_key(lines, [*on, "edges"], tie_break))


def compute_edge_distances(pairs: DataFrame) -> DataFrame:
    """Explode point-line pairs into one row per edge, with the ``distance_m`` to that edge."""
    return pairs.selectExpr(
        "* EXCEPT (edges)", "explode_outer(edges) AS edge"
    ).selectExpr(
        "* EXCEPT (edge)", f"{distance_to_edge(*POINT_COLUMNS, 'edge')} AS distance_m"
    )


def split_into_bounding_boxes(lines: DataFrame, size: float) -> DataFrame:
    """Split each line into one or more rows, each with some ``edges`` and a bounding ``_box``.

    Lines larger than ``size`` get one box per edge piece. Otherwise, a single outlier vertex
    could produce a bounding box covering much of the map.
    """
    piece_struct = f"({bounding_box('array(piece)')} AS _box, array(edge) AS edges)"
    edge_pieces = f"transform({split_edge('edge', size, MAX_PIECES_PER_EDGE)}, piece -> {piece_struct})"
    is_large = f"greatest(_box.x2 - _box.x1, _box.y2 - _box.y1) > {size}"
    line_pieces = f"IF({is_large}, flatten(transform(edges, edge -> {edge_pieces})), array((_box, edges)))"
    lines_with_box = lines.selectExpr("*", f"{bounding_box('edges')} AS _box")
    return lines_with_box.selectExpr("* EXCEPT (_box, edges)", f"inline({line_pieces})")


def join_within_distance(
    points: DataFrame, lines: DataFrame, radius: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to lines, returning at least one row per point and edge within ``radius``.

    Both inputs are read multiple times.
    """
    grid = HierarchicalGrid(finest_width=2 * radius)
    lines = split_into_bounding_boxes(
        lines, size=grid.finest_width * (BLOCKS_PER_SPAN - 2)
    )
    buffered_box = [
        (f"(_box.{axis}1 - {radius})", f"(_box.{axis}2 + {radius})") for axis in "xy"
    ]
    levels = lines.selectExpr(f"collect_set({grid.level_of(*buffered_box)})").first()[
        0
    ] or [0]
    pairs = salted_join(
        points.selectExpr(
            "*",
            f"explode({grid.blocks_of_point(*POINT_COLUMNS, levels=levels)}) AS _block",
        ),
        lines.selectExpr(
            "*", f"explode({grid.blocks_of_box(*buffered_box)}) AS _block"
        ),
        [*on, "_block"],
        spread_by=points.columns,
    )
    return compute_edge_distances(pairs.drop("_box", "_block")).filter(
        f"distance_m <= {radius}"
    )


def find_nearest_line(
    points: DataFrame,
    lines: DataFrame,
    radii: Sequence[float],
    tie_break: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Find each distinct point's nearest line within the last of the ascending ``radii``.

    Most points are close to a line, so the search starts with the smallest radius and expands
    only for unmatched points.
    """
    point_key = [*on, *POINT_COLUMNS]
    order_by = [to_millimetres("distance_m"), *tie_break, "distance_m"]
    unmatched_points = materialize(points.select(point_key).na.drop().distinct())
    lines = deduplicate_geometries(lines, tie_break, on)
    matches = []
    for radius in radii:
        nearest = first_per_key(
            join_within_distance(unmatched_points, lines, radius, on),
            point_key,
            order_by,
        )
        if radius == radii[-1]:
            matches.append(nearest)
            break
        matches.append(
            materialize(nearest.filter(f"distance_m <= {radius - TIE_MARGIN}"))
        )
        unmatched_points = materialize(
            unmatched_points.join(matches[-1], point_key, "left_anti")
        )
        if unmatched_points.isEmpty():
            break
    return reduce(DataFrame.unionByName, matches)
