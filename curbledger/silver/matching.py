"""Match each business to the best segment on its street."""

from pyspark.sql import DataFrame

from curbledger.functions.geometry import to_millimetres
from curbledger.operators.ranking import first_per_key
from curbledger.rules import MatchThresholds
from curbledger.silver.candidates import (
    SEGMENT_ORDER,
    generate_all_candidates,
    generate_pruned_candidates,
)
from curbledger.silver.street_map import StreetMap

BUSINESS_COLUMNS = (
    "business_id",
    "business_k_rechov",
    "business_usage",
    "street_name_raw",
    "street_signature",
    "house_number",
    "holder_name",
    "business_display_name",
    "x_coord",
    "y_coord",
    "geometry_json",
    "shetach",
    "assigned_segment_id",
    "assigned_segment_k_rechov",
    "assigned_segment_street_signature",
    "segment_distance_m",
    "segment_match_method",
    "spatial_match_available",
)

NO_MATCH_TIER = 4


def build_tier_conditions(thresholds: MatchThresholds) -> list[str]:
    """Return the SQL conditions a candidate pair must meet for match tiers 0 (best) to 3."""
    return [
        f"house_range_match AND shape_length_m >= {float(thresholds.long_m)}",
        "house_range_match",
        f"distance_m <= {float(thresholds.near_m)}",
        f"distance_m <= {float(thresholds.fallback_m)}",
    ]


def match_tier_sql(thresholds: MatchThresholds) -> str:
    """Return SQL for the first tier a candidate pair qualifies for, or ``NO_MATCH_TIER``."""
    tiers = enumerate(build_tier_conditions(thresholds))
    when_clauses = " ".join(
        f"WHEN {condition} THEN {tier}" for tier, condition in tiers
    )
    return f"CASE {when_clauses} ELSE {NO_MATCH_TIER} END"


def score_candidates(
    businesses_df: DataFrame,
    map_rows_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return every segment on each business's street, with distance, house-range match and tier."""
    return generate_all_candidates(businesses_df, map_rows_df).selectExpr(
        "business_id",
        "segment_feature_index",
        "segment_id",
        "distance_m",
        "house_range_match",
        f"{match_tier_sql(thresholds)} AS tier",
    )


def select_best_candidates(
    businesses_df: DataFrame, street_map: StreetMap, thresholds: MatchThresholds
) -> DataFrame:
    """Return the top-ranked candidate and its ``tier`` per business, omitting unmatched businesses.

    A house-range match takes priority at any distance. Otherwise, the nearest segment within the
    distance thresholds is selected.
    """
    candidates_df = generate_pruned_candidates(
        businesses_df, street_map, [thresholds]
    ).selectExpr("*", f"{match_tier_sql(thresholds)} AS tier")
    order_by = [
        "tier",
        f"{to_millimetres('distance_m')} NULLS LAST",
        *SEGMENT_ORDER,
        "distance_m",
    ]
    return first_per_key(candidates_df, ["business_id"], order_by).filter(
        f"tier < {NO_MATCH_TIER}"
    )


def assign_segments(
    businesses_df: DataFrame,
    street_map: StreetMap,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add each business's best segment and match method. Both inputs are scanned multiple times."""
    best_matches_df = select_best_candidates(
        businesses_df, street_map, thresholds
    ).selectExpr(
        "business_id",
        "tier",
        "segment_id AS assigned_segment_id",
        "k_rechov AS assigned_segment_k_rechov",
        "street_signature AS assigned_segment_street_signature",
        "distance_m AS segment_distance_m",
    )
    match_method_sql = """CASE
        WHEN tier <= 1 THEN 'HOUSE_RANGE'
        WHEN tier = 2 THEN 'NEAREST_POLYLINE'
        WHEN tier = 3 THEN 'NEAREST_FALLBACK_CAPPED_1000M'
        ELSE 'NO_SEGMENT_MATCH'
    END"""
    return businesses_df.join(best_matches_df, "business_id", "left").selectExpr(
        "* EXCEPT (tier)",
        f"{match_method_sql} AS segment_match_method",
        "tier IS NOT NULL AS spatial_match_available",
    )
