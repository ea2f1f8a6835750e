"""Compute the length of each closed stretch along its street and of its shortest detour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.network.graph import junction, with_junctions
from curbledger.operators.joins import lookup_join
from curbledger.operators.shortest_paths import (
    TilingConfig,
    compute_shortest_path_lengths,
)
from curbledger.session import run_concurrently
from curbledger.storage.scratch import materialize

MAX_DETOUR_M = 3000.0

STRETCH_KEY = ("main_street_id", "start_cross_street_id", "end_cross_street_id")


def _build_road_arcs(segments: DataFrame) -> DataFrame:
    """Build arcs in both directions from each street's shortest segment between two junctions.

    A junction's coordinates are the average of its segments' midpoints. Junctions with no
    midpoints default to the origin, where the shortest-path search partitions them by street.
    """
    directions_sql = "stack(2, from_junction, to_junction, to_junction, from_junction) AS (node, next)"
    arcs = materialize(
        with_junctions(segments)
        .selectExpr("*", "street_id AS label", directions_sql)
        .filter("node != next AND shape_length_m > 0")
        .groupBy("node", "next", "label")
        .agg(
            expr("min(shape_length_m) AS length"),
            expr("avg(segment_mid_x) AS mid_x"),
            expr("avg(segment_mid_y) AS mid_y"),
        )
    )
    node_coords = arcs.groupBy("node").agg(
        expr("coalesce(avg(mid_x), 0) AS x"), expr("coalesce(avg(mid_y), 0) AS y")
    )
    return lookup_join(arcs.drop("mid_x", "mid_y"), node_coords, ["node"])


def _get_closed_stretches(notices: DataFrame) -> DataFrame:
    """Return the distinct closed stretches. A stretch and its reverse share a ``route`` key."""
    cross_streets = "start_cross_street_id, end_cross_street_id"
    return materialize(
        notices.select(*STRETCH_KEY)
        .filter(" AND ".join(f"{column} != 0" for column in STRETCH_KEY))
        .filter("start_cross_street_id != end_cross_street_id")
        .distinct()
        .selectExpr(
            "*",
            f"{junction('main_street_id', f'least({cross_streets})')} AS source",
            f"{junction('main_street_id', f'greatest({cross_streets})')} AS target",
            f"concat(main_street_id, ' ', least({cross_streets}), ' ', greatest({cross_streets})) AS route",
        )
    )


def compute_route_lengths(
    notices: DataFrame, segments: DataFrame, max_detour_m: float = MAX_DETOUR_M
) -> DataFrame:
    """Return ``closed_length_m`` and ``detour_length_m`` per stretch; null if no path is found."""
    stretches, arcs = run_concurrently(
        notices.sparkSession,
        lambda: _get_closed_stretches(notices),
        lambda: _build_road_arcs(segments),
    )
    searches = (
        stretches.selectExpr("route", "source", "target", "main_street_id AS label")
        .distinct()
        .selectExpr("*", "explode(array('closed', 'detour')) AS kind")
        .selectExpr(
            "concat(route, '/', kind) AS search_id",
            "source",
            "target",
            "label",
            "kind = 'closed' AS on_label",
            f"IF(kind = 'closed', double('inf'), {max_detour_m}) AS max_length",
        )
    )
    route_lengths = (
        compute_shortest_path_lengths(arcs, searches, TilingConfig(margin=max_detour_m))
        .groupBy(expr("substring_index(search_id, '/', 1) AS route"))
        .agg(
            expr(
                "min(IF(endswith(search_id, 'closed'), length, NULL)) AS closed_length_m"
            ),
            expr(
                "min(IF(endswith(search_id, 'detour'), length, NULL)) AS detour_length_m"
            ),
        )
    )
    return stretches.join(route_lengths, "route", "left").select(
        *STRETCH_KEY, "closed_length_m", "detour_length_m"
    )
