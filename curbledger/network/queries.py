"""Query entry points that run the street network analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.loading import load_flagged_impact, load_impact
from curbledger.network import aliases, graph, routes, surroundings
from curbledger.rules import MatchThresholds, Policy
from curbledger.session import run_concurrently
from curbledger.silver.loading import (
    load_notices,
    load_records,
    load_register_and_map,
    load_segments,
)
from curbledger.silver.matching import assign_segments
from curbledger.storage.scratch import materialize


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the map's connected components, which reveal isolated segments and broken junctions."""
    return graph.find_map_components(load_segments(spark, data_dir))


def street_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group street ids and signatures that are linked in the street map or business register."""
    return aliases.find_alias_groups(
        load_segments(spark, data_dir), load_records(spark, data_dir)
    )


def closure_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each closed stretch along its street and of its shortest detour."""
    return routes.compute_route_lengths(
        load_notices(spark, data_dir), load_segments(spark, data_dir)
    )


def closure_spillover_hops(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Count the days each segment was within three hops of a blocked segment."""
    return graph.compute_spillover_hops(
        load_impact(spark, data_dir, policy.year), policy.year
    )


def nearest_segment_any_street(
    spark: SparkSession, data_dir: str, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Compare each business's assigned segment with the nearest segment on any street."""
    records, street_map = load_register_and_map(spark, data_dir)
    businesses, nearest_segments = run_concurrently(
        spark,
        lambda: materialize(assign_segments(records, street_map, thresholds)),
        lambda: surroundings.find_nearest_segments(
            records, street_map, thresholds.reach_m
        ),
    )
    return surroundings.compare_with_nearest(businesses, nearest_segments)


def unpaid_neighbours(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Find businesses near a blocked segment that the segment-level model leaves unpaid."""
    return surroundings.find_missed_neighbours(
        load_flagged_impact(spark, data_dir, policy.year), policy
    )
