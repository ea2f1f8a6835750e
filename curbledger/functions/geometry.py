"""Planar geometry functions for polylines.

A *point* is ``struct<x, y>``, a *path* is an array of points, and an *edge* is the line segment
``struct<x1, y1, x2, y2>`` between two consecutive points of a path.
"""

from curbledger.functions.parsing import number


def parse_raw_paths(variant: str) -> str:
    """Extract the raw paths from a JSON variant. Invalid points and paths become null.

    The variant is an array of paths, or an object with one under ``paths`` (fallback: ``path``).
    """

    def paths_at(json_path: str) -> str:
        return (
            f"try_variant_get({variant}, '{json_path}', 'ARRAY<ARRAY<ARRAY<STRING>>>')"
        )

    paths_text = f"coalesce(try_variant_get({variant}, '$.paths', 'STRING'), '')"
    nested_paths = f"IF({paths_text} IN ('', '[]', '{{}}'), {paths_at('$.path')}, {paths_at('$.paths')})"
    point = (
        f"named_struct('x', {number('get(entry, 0)')}, 'y', {number('get(entry, 1)')})"
    )
    return f"""transform(
        coalesce({paths_at('$')}, {nested_paths}, array()),
        path -> transform(
            transform(path, entry -> {point}),
            point -> IF(point.x IS NULL OR point.y IS NULL, NULL, point)))"""


def filter_valid_paths(raw_paths: str) -> str:
    """Drop invalid points from the raw paths, then drop paths with no points left."""
    valid_points = "filter(coalesce(path, array()), point -> point IS NOT NULL)"
    return f"filter(transform({raw_paths}, path -> {valid_points}), path -> size(path) > 0)"


def midpoint(raw_paths: str, axis: str) -> str:
    """Return the ``x`` or ``y`` coordinate halfway between the first raw path's endpoints."""
    path = f"get({raw_paths}, 0)"
    endpoint_sum = f"element_at({path}, 1).{axis} + element_at({path}, -1).{axis}"
    return f"IF(size({path}) >= 2, ({endpoint_sum}) / 2, NULL)"


def edges_or_midpoint(paths: str, mid_x: str, mid_y: str) -> str:
    """Return the edges of all paths, falling back to a zero-length edge at the midpoint, then null."""
    path_edges = """transform(slice(path, 2, size(path)), (point, i) ->
        named_struct('x1', path[i].x, 'y1', path[i].y, 'x2', point.x, 'y2', point.y))"""
    return f"""CASE
        WHEN exists({paths}, path -> size(path) >= 2)
            THEN flatten(transform({paths}, path -> {path_edges}))
        WHEN {mid_x} IS NOT NULL
            THEN array(named_struct('x1', {mid_x}, 'y1', {mid_y}, 'x2', {mid_x}, 'y2', {mid_y}))
    END"""


def bounding_box(edges: str) -> str:
    """Return the edges' bounding box as an edge from the minimum to the maximum corner."""
    corners = ", ".join(
        f"'{axis}{end}', {agg_func}(concat({edges}.{axis}1, {edges}.{axis}2))"
        for end, agg_func in [(1, "array_min"), (2, "array_max")]
        for axis in "xy"
    )
    return f"named_struct({corners})"


def edge_length(edge: str) -> str:
    """Return the length of an edge."""
    return point_distance(*(f"{edge}.{field}" for field in ("x1", "y1", "x2", "y2")))


def split_edge(edge: str, max_length: float, max_pieces: int) -> str:
    """Split an edge into equal pieces, no longer than ``max_length`` if ``max_pieces`` allows."""
    num_pieces = (
        f"greatest(1, least({max_pieces}, ceil({edge_length(edge)} / {max_length})))"
    )
    fields = ", ".join(
        f"'{axis}{end}', {edge}.{axis}1 + ({edge}.{axis}2 - {edge}.{axis}1) * ({step} / {num_pieces})"
        for end, step in [(1, "(n - 1)"), (2, "n")]
        for axis in "xy"
    )
    return f"transform(sequence(1, {num_pieces}), n -> named_struct({fields}))"


def point_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the Euclidean distance between two points."""
    return f"hypot({x1} - {x2}, {y1} - {y2})"


def line_length(edges: str) -> str:
    """Return the total length of the edges, excluding any gaps between them."""
    return f"aggregate({edges}, 0D, (walked, edge) -> walked + {edge_length('edge')})"


def point_along(edges: str, distance: str) -> str:
    """Interpolate the first point at ``distance`` (at most ``line_length``) along the edges."""
    length = edge_length("edge")
    fraction = f"coalesce(try_divide({distance} - walk.length, {length}), 0D)"
    point = ", ".join(
        f"edge.{a}1 + (edge.{a}2 - edge.{a}1) * {fraction} AS {a}" for a in "xy"
    )
    point_on_edge = f"IF(walk.length + {length} >= {distance}, struct({point}), NULL)"
    return f"""aggregate(
        {edges},
        (0D AS length, CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE>) AS point),
        (walk, edge) -> (walk.length + {length} AS length, coalesce(walk.point, {point_on_edge}) AS point),
        walk -> walk.point)"""


def distance_to_edge(x: str, y: str, edge: str) -> str:
    """Return the distance from a point to an edge, or null if the coordinates or edge are null.

    If the point projects beyond an endpoint, use the distance to that endpoint, which also handles
    zero-length edges. Otherwise, use the perpendicular distance to the line through the edge.
    """
    x1, y1, x2, y2 = (f"{edge}.{field}" for field in ("x1", "y1", "x2", "y2"))
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    return f"""CASE
        WHEN ({x} - {x1}) * {dx} + ({y} - {y1}) * {dy} <= 0 THEN {point_distance(x, y, x1, y1)}
        WHEN ({x} - {x2}) * {dx} + ({y} - {y2}) * {dy} >= 0 THEN {point_distance(x, y, x2, y2)}
        ELSE try_divide(abs(({x} - {x1}) * {dy} - ({y} - {y1}) * {dx}), hypot({dx}, {dy}))
    END"""


def distance_to_edges(x: str, y: str, edges: str) -> str:
    """Return the minimum distance from a point to any edge in an array.

    Spark evaluates lambdas without codegen, so jobs that already aggregate should explode the edges.
    """
    return f"array_min(transform({edges}, edge -> {distance_to_edge(x, y, 'edge')}))"


def to_millimetres(distance: str) -> str:
    """Round a distance to whole millimetres so that floating-point error does not break ties."""
    return f"floor({distance} * 1000 + 0.5D)"


def distance_to_box(x: str, y: str, box: str) -> str:
    """Return the distance from a point to a ``bounding_box``, or 0 if the point is inside it."""
    dx = f"greatest({box}.x1 - {x}, {x} - {box}.x2, 0D)"
    dy = f"greatest({box}.y1 - {y}, {y} - {box}.y2, 0D)"
    return f"hypot({dx}, {dy})"


def z_order(x: str, y: str, cell_size: float, bits: int = 20) -> str:
    """Return the Z-order (Morton) code of a point's grid cell, which preserves spatial locality."""
    cell_coords = f"array(floor({x} / {cell_size}), floor({y} / {cell_size}))"
    interleaved_bits = " | ".join(
        f"shiftleft(cell[{axis}] & {1 << bit}L, {bit + axis})"
        for bit in range(bits)
        for axis in (0, 1)
    )
    return f"transform(array({cell_coords}), cell -> {interleaved_bits})[0]"
