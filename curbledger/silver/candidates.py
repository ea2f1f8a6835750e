"""Generate candidate business-segment pairs for matching.

A business and a segment are on the same street if their street ids or name signatures match. Both
sides are exploded on both keys, which turns the OR condition into a single equi-join. For hot
keys, such as a very long street or a name shared by many streets, candidates are pruned to the
segments that could be the best match.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from curbledger.functions.geometry import distance_to_edges
from curbledger.functions.names import id_join_key, name_join_key
from curbledger.operators.blocking import CrowdedKeys, HierarchicalGrid
from curbledger.operators.box_tree import find_nearest_unbounded
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.operators.proximity import (
    POINT_COLUMNS,
    deduplicate_geometries,
    compute_edge_distances,
    join_within_distance,
)
from curbledger.operators.ranking import first_per_key
from curbledger.rules import MatchThresholds
from curbledger.silver.street_map import StreetMap, by_street
from curbledger.storage.scratch import materialize

HOUSE_GRID = HierarchicalGrid(finest_width=32)

# Tie-breakers for equidistant segments.
SEGMENT_ORDER = ("segment_id", "segment_feature_index")

_HOUSE_IN_RANGE = """(house_number_int >= left_from AND house_number_int <= left_to
    OR house_number_int >= right_from AND house_number_int <= right_to) IS TRUE"""
_CANDIDATE_COLUMNS = (
    "business_id",
    *SEGMENT_ORDER,
    "k_rechov",
    "street_signature",
    "shape_length_m",
    "distance_m",
    f"{_HOUSE_IN_RANGE} AS house_range_match",
)
_HOUSE_KEY = ["street_key", "house_number_int"]


def _explode_street_keys(businesses_df: DataFrame) -> DataFrame:
    return businesses_df.selectExpr(
        "business_id",
        "business_k_rechov",
        "house_number_int",
        *POINT_COLUMNS,
        f"explode(array({id_join_key('business_k_rechov')}, {name_join_key()})) AS street_key",
    ).filter("street_key IS NOT NULL")


def _join_addresses_to_segments(
    addresses_df: DataFrame, segments_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    duplicates_id_match = (
        "street_key = street_signature AND string(business_k_rechov) = k_rechov"
    )
    pairs_df = salted_join(addresses_df, segments_df, on, spread_by=["business_id"])
    return pairs_df.filter(f"({duplicates_id_match}) IS NOT TRUE")


def generate_all_candidates(
    businesses_df: DataFrame, map_rows_df: DataFrame
) -> DataFrame:
    """Pair each business with every segment of its street, one row per pair."""
    pairs_df = _join_addresses_to_segments(
        _explode_street_keys(businesses_df), by_street(map_rows_df), ["street_key"]
    )
    distances_df = pairs_df.selectExpr(
        "*", f"{distance_to_edges(*POINT_COLUMNS, 'edges')} AS distance_m"
    )
    return distances_df.selectExpr(*_CANDIDATE_COLUMNS)


def _join_houses_to_segments(
    addresses_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Range-join each distinct house number to the segments of its street that contain it."""
    side_blocks = (
        HOUSE_GRID.blocks_of_box((f"{side}_from", f"{side}_to"))
        for side in ("left", "right")
    )
    ranges_df = segments_df.selectExpr(
        "*", f"explode(array_union({', '.join(side_blocks)})) AS _block"
    )
    houses_df = (
        addresses_df.select(_HOUSE_KEY)
        .distinct()
        .selectExpr(
            "*", f"explode({HOUSE_GRID.blocks_of_point('house_number_int')}) AS _block"
        )
    )
    pairs_df = salted_join(
        ranges_df, houses_df, ["street_key", "_block"], ["segment_feature_index"]
    )
    return materialize(pairs_df.filter(_HOUSE_IN_RANGE).drop("_block"))


def _generate_house_candidates(
    addresses_df: DataFrame,
    segments_df: DataFrame,
    length_thresholds_m: set[float],
    hot_key_threshold: int,
) -> list[DataFrame]:
    """Return candidate pairs, with distances, that include each address's best house-range match.

    When many segments contain the same house number, only two per length class can be the best
    match: the nearest, or the first by ``SEGMENT_ORDER`` if the distance is unknown.
    """
    range_matches_df = _join_houses_to_segments(addresses_df, segments_df)
    hot_keys = CrowdedKeys.of(range_matches_df, _HOUSE_KEY, hot_key_threshold)
    candidate_dfs = [
        compute_edge_distances(
            _join_addresses_to_segments(
                addresses_df, hot_keys.others(range_matches_df), _HOUSE_KEY
            )
        )
    ]
    if hot_keys:
        length_class_sql = " + ".join(
            f"IF(shape_length_m >= {length_m}, 1, 0)"
            for length_m in length_thresholds_m
        )
        hot_matches_df = hot_keys.among(range_matches_df).selectExpr(
            "*", f"{length_class_sql} AS length_class"
        )
        group_key = [*_HOUSE_KEY, "length_class"]
        first_matches_df = lookup_join(
            addresses_df,
            first_per_key(hot_matches_df, group_key, SEGMENT_ORDER),
            _HOUSE_KEY,
            "inner",
        )
        nearest_df = find_nearest_unbounded(
            first_matches_df, hot_matches_df, SEGMENT_ORDER, on=group_key
        )
        candidate_dfs += [
            compute_edge_distances(first_matches_df),
            lookup_join(
                addresses_df, nearest_df, [*_HOUSE_KEY, *POINT_COLUMNS], "inner"
            ),
        ]
    return candidate_dfs


def generate_pruned_candidates(
    businesses_df: DataFrame,
    street_map: StreetMap,
    scenarios: Sequence[MatchThresholds],
) -> DataFrame:
    """Return pruned candidates that include each business's best match under every scenario.

    A pair may appear more than once, in which case its minimum distance is the correct one.
    """
    addresses_df = _explode_street_keys(businesses_df)
    segments_df = by_street(street_map.segments)
    hot_keys = street_map.crowded_streets
    join_key = ["street_key"]
    candidate_dfs = [
        compute_edge_distances(
            _join_addresses_to_segments(
                addresses_df, hot_keys.others(segments_df), join_key
            )
        )
    ]
    if hot_keys:
        addresses_df = materialize(hot_keys.among(addresses_df))
        segments_df = hot_keys.among(segments_df)
        geometries_df = deduplicate_geometries(segments_df, SEGMENT_ORDER, join_key)
        max_distance_m = max(s.reach_m for s in scenarios)
        length_thresholds_m = {s.long_m for s in scenarios}
        candidate_dfs.append(
            join_within_distance(addresses_df, geometries_df, max_distance_m, join_key)
        )
        candidate_dfs += _generate_house_candidates(
            addresses_df, segments_df, length_thresholds_m, hot_keys.above
        )
    return reduce(
        DataFrame.union, (df.selectExpr(*_CANDIDATE_COLUMNS) for df in candidate_dfs)
    )
