"""Geocode business addresses by interpolating house numbers along the matched segment."""

from pyspark.sql import DataFrame

from curbledger.functions.geometry import line_length, point_along, point_distance
from curbledger.operators.columns import with_columns_evaluated_once
from curbledger.operators.joins import lookup_join
from curbledger.rules import MatchThresholds
from curbledger.silver.matching import select_best_candidates
from curbledger.silver.segments import HOUSE_RANGE_COLUMNS
from curbledger.silver.street_map import StreetMap


def _side_match_score_sql(side: str) -> str:
    """Return SQL scoring a side: 0 if out of range, 2 if parity matches the range start, else 1."""
    same_parity = f"pmod({side}_from, 2) = house_number_int % 2"
    return f"IF(house_number_int BETWEEN {side}_from AND {side}_to, 1 + int({same_parity}), 0)"


def _range_fraction_sql(side: str) -> str:
    range_start = f"double({side}_from)"
    return f"coalesce(try_divide(house_number_int - {range_start}, {side}_to - {range_start}), 0.5D)"


def geocode(
    businesses_df: DataFrame, street_map: StreetMap, thresholds: MatchThresholds
) -> DataFrame:
    """Geocode each business's address and validate its registered coordinates against it.

    The ``verdict`` is ``unplaced`` unless the house number matched a segment with a non-zero line
    length. Otherwise it is ``filled`` if the registered coordinates are missing, ``misplaced`` if
    they are more than ``thresholds.near_m`` from the geocoded point, and ``confirmed`` if not.
    """
    matches_df = select_best_candidates(businesses_df, street_map, thresholds).filter(
        "house_range_match"
    )
    lines_df = with_columns_evaluated_once(
        street_map.segments, line_m=line_length("edges")
    ).filter("line_m > 0")
    joined_df = lookup_join(
        businesses_df.join(
            matches_df.select("business_id", "segment_feature_index"),
            "business_id",
            "left",
        ),
        lines_df.select(
            "segment_feature_index", *HOUSE_RANGE_COLUMNS, "edges", "line_m"
        ),
        ["segment_feature_index"],
    )
    is_left = f"{_side_match_score_sql('left')} >= {_side_match_score_sql('right')}"
    interpolated_df = with_columns_evaluated_once(
        joined_df,
        side=f"CASE WHEN line_m IS NULL THEN NULL WHEN {is_left} THEN 'left' ELSE 'right' END",
        along_m=f"line_m * IF({is_left}, {_range_fraction_sql('left')}, {_range_fraction_sql('right')})",
    )
    verdict_sql = f"""CASE
        WHEN side IS NULL THEN 'unplaced'
        WHEN offset_m IS NULL THEN 'filled'
        WHEN offset_m > {float(thresholds.near_m)} THEN 'misplaced'
        ELSE 'confirmed'
    END"""
    offset_sql = point_distance("address.x", "address.y", "x_coord", "y_coord")
    return with_columns_evaluated_once(
        interpolated_df, address=point_along("edges", "along_m")
    ).selectExpr(
        "business_id",
        "side",
        "address.x AS address_x",
        "address.y AS address_y",
        f"{offset_sql} AS offset_m",
        f"{verdict_sql} AS verdict",
    )
