"""Graph of segments connected by junctions. A junction is an unordered pair of street ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.functions.parsing import parse_integer
from curbledger.gold.compensation import build_blocked_calendars
from curbledger.gold.impact import Impact
from curbledger.operators.components import connected_components
from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize


def junction(street: str, cross_street: str) -> str:
    """Return SQL for the junction of two integer street ids; null for a null id or a dead end."""
    street_ids = f"{street}, {cross_street}"
    junction_key = (
        f"concat('junction ', least({street_ids}), ' ', greatest({street_ids}))"
    )
    return f"IF({street} IS NOT NULL AND {cross_street} != 0, {junction_key}, NULL)"


def with_junctions(segments: DataFrame) -> DataFrame:
    """Add each segment's integer ``street_id`` and the junctions at its two endpoints."""
    return segments.selectExpr(
        "*",
        f"{parse_integer('k_rechov')} AS street_id",
        f"{parse_integer('ms_merechov')} AS _from",
        f"{parse_integer('ms_lerechov')} AS _to",
    ).selectExpr(
        "* EXCEPT (_from, _to)",
        f"{junction('street_id', '_from')} AS from_junction",
        f"{junction('street_id', '_to')} AS to_junction",
    )


def _explode_segment_junctions(segments: DataFrame) -> DataFrame:
    """Return (segment, junction) rows, which avoids enumerating all adjacent segment pairs."""
    return with_junctions(segments).selectExpr(
        "segment_id", "explode(array(from_junction, to_junction)) AS junction"
    )


def find_map_components(segments: DataFrame) -> DataFrame:
    """Return each segment with the minimum segment id and size of its connected component."""
    prefix = "segment "
    segment_node = f"concat('{prefix}', segment_id)"
    edges = _explode_segment_junctions(segments).selectExpr(
        f"coalesce(junction, {segment_node})", segment_node
    )
    segment_components = (
        connected_components(edges)
        .filter(f"startswith(node, '{prefix}')")
        .selectExpr(f"substring(node, {len(prefix) + 1}) AS segment_id", "component")
    )
    component_stats = segment_components.groupBy("component").agg(
        expr("min(segment_id) AS component_id"), expr("count(*) AS component_segments")
    )
    return lookup_join(
        segment_components, component_stats, ["component"], "inner"
    ).drop("component")


def compute_spillover_hops(impact: Impact, year: int, max_hops: int = 3) -> DataFrame:
    """Count the days each segment spent at each hop distance from the nearest blocked segment.

    Runs a breadth-first search for all days at once, merging day sets per junction and then per
    segment. Each hop propagates only the days that were newly reached in the previous hop.
    """
    endpoints = materialize(
        _explode_segment_junctions(impact.street_map.segments)
        .filter("junction IS NOT NULL")
        .distinct()
    )
    visited = materialize(
        build_blocked_calendars(impact.impacted).selectExpr(
            "segment_id", "0 AS hops", "blocked AS days"
        )
    )
    for hops in range(1, max_hops + 1):
        junction_days = (
            lookup_join(
                endpoints, visited.filter(f"hops = {hops - 1}"), ["segment_id"], "inner"
            )
            .groupBy("junction")
            .agg(expr(f"{day_sets.merge('days')} AS arriving"))
        )
        neighbours = lookup_join(endpoints, junction_days, ["junction"], "inner")
        frontier = (
            neighbours.unionByName(visited, allowMissingColumns=True)
            .groupBy("segment_id")
            .agg(
                expr(f"{day_sets.merge('arriving')} AS arriving"),
                expr(f"{day_sets.merge('days')} AS earlier"),
            )
            .selectExpr(
                "segment_id",
                f"{hops} AS hops",
                f"{day_sets.set_difference('arriving', 'earlier')} AS days",
            )
        )
        visited = visited.union(materialize(frontier.filter("array_max(days) > 0")))
    business_counts = impact.businesses.groupBy(
        expr("assigned_segment_id AS segment_id")
    ).count()
    return lookup_join(visited, business_counts, ["segment_id"]).selectExpr(
        "segment_id",
        "hops",
        f"{day_sets.count('days')} AS days",
        f"{day_sets.earliest_date('days', year)} AS first_date",
        "coalesce(count, 0) AS businesses",
    )
