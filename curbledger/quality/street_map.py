"""Data quality checks for the street map and for matching businesses and closures to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbledger.functions.names import PLACEHOLDER_SIGNATURE
from curbledger.operators.blocking import CrowdedKeys
from curbledger.operators.joins import salted_join
from curbledger.operators.ranking import with_global_row_number
from curbledger.operators.similarity import edit_distance_join
from curbledger.quality.gates import HAS_GEOMETRY
from curbledger.silver.candidates import HOUSE_GRID
from curbledger.silver.segments import with_paths
from curbledger.storage.scratch import materialize


def compute_geometry_counts(raw_segments_df: DataFrame) -> DataFrame:
    """Return one row counting raw segments with any geometry, usable points and complete edges."""
    return with_paths(raw_segments_df).selectExpr(
        "count(*) AS row_count",
        f"count_if({HAS_GEOMETRY}) AS with_geometry",
        "count_if(size(paths) > 0) AS with_points",
        "count_if(size(flatten(paths)) > size(paths)) AS with_edges",
        f"count_if({HAS_GEOMETRY}) = 0 AS geometry_warning",
    )


def summarize_match_quality(businesses_df: DataFrame, near_m: float) -> DataFrame:
    """Return counts and distance statistics per matching method.

    Exact medians come from a single distributed sort by method and distance, using the per-method
    counts to locate the median rows. ``businesses_df`` is read multiple times.
    """
    method_metrics_df = materialize(
        businesses_df.groupBy("segment_match_method").agg(
            expr("count(*) AS businesses"),
            expr("count(DISTINCT assigned_segment_id) AS segments"),
            expr(
                "count_if(assigned_segment_street_signature != street_signature) AS name_mismatches"
            ),
            expr("count(segment_distance_m) AS with_distance"),
            expr(f"count_if(segment_distance_m > {near_m}) AS beyond_near"),
            expr("avg(segment_distance_m) AS mean_distance_m"),
            expr("max(segment_distance_m) AS max_distance_m"),
        )
    )
    total, offset, median_positions = 0, 0, []
    for row in sorted(method_metrics_df.collect()):
        total = total + row.businesses
        count = row.with_distance
        if count:
            median_positions += [offset + (count + 1) // 2, offset + count // 2 + 1]
        offset += count
    sort_columns = ["segment_match_method", "segment_distance_m", "business_id"]
    medians_df = (
        with_global_row_number(
            businesses_df.filter("segment_distance_m IS NOT NULL").select(sort_columns),
            sort_columns,
        )
        .filter(col("position").isin(median_positions))
        .groupBy("segment_match_method")
        .agg(expr("avg(segment_distance_m) AS median_distance_m"))
    )
    return method_metrics_df.join(
        medians_df, "segment_match_method", "left"
    ).selectExpr(
        "segment_match_method",
        "businesses",
        f"businesses / {total} AS share",
        "segments",
        "name_mismatches",
        "with_distance",
        f"beyond_near AS `beyond_{near_m:g}`",
        "mean_distance_m",
        "median_distance_m",
        "max_distance_m",
    )


def find_overlapping_house_ranges(segments_df: DataFrame) -> DataFrame:
    """Return segment pairs with overlapping house number ranges on the same side of a street.

    Two ranges overlap if and only if one starts inside the other, so this is a point-in-range join.
    """
    unpivot_expr = "stack(2, 'left', left_from, left_to, 'right', right_from, right_to)"
    ranges_df = materialize(
        segments_df.selectExpr(
            "k_rechov", "segment_id", f"{unpivot_expr} AS (side, low, high)"
        )
        .filter("k_rechov IS NOT NULL AND 1 <= low AND low <= high")
        .distinct()
    )
    join_keys = ["k_rechov", "side"]
    other_ranges_df = ranges_df.selectExpr(
        *join_keys, "segment_id AS other_id", "low AS other_low", "high AS other_high"
    )
    skewed_keys = CrowdedKeys.of(ranges_df, join_keys)
    ranges_df = skewed_keys.with_blocks(
        ranges_df, HOUSE_GRID.blocks_of_box(("low", "high"))
    )
    other_ranges_df = skewed_keys.with_blocks(
        other_ranges_df, HOUSE_GRID.blocks_of_point("other_low")
    )
    return (
        salted_join(
            ranges_df, other_ranges_df, [*join_keys, "_block"], spread_by=["segment_id"]
        )
        .filter("segment_id != other_id AND low <= other_low AND other_low <= high")
        .groupBy(
            *join_keys,
            expr("least(segment_id, other_id) AS segment_a"),
            expr("greatest(segment_id, other_id) AS segment_b"),
        )
        .agg(
            expr("min(other_low) AS first_shared"),
            expr("max(least(high, other_high)) AS last_shared"),
        )
    )


def suggest_streets(closure_streets_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """For each unmatched closure street signature, suggest the closest match within two edits."""
    is_named = f"street_signature != '{PLACEHOLDER_SIGNATURE}'"
    reference_df = materialize(
        segments_df.filter(is_named).select("street_signature").distinct()
    )
    unmatched_df = materialize(
        closure_streets_df.filter(is_named)
        .groupBy("street_signature")
        .agg(expr("count(DISTINCT closure_id) AS closures"))
        .join(reference_df, "street_signature", "left_anti")
    )
    query_df = unmatched_df.selectExpr("street_signature AS wanted")
    one_edit_df = materialize(edit_distance_join(query_df, reference_df, 1))
    suggestions_df = (
        one_edit_df.union(
            edit_distance_join(
                query_df.join(one_edit_df, "wanted", "left_anti"), reference_df, 2
            )
        )
        .groupBy(expr("wanted AS street_signature"), "edit_distance")
        .agg(expr("min(known) AS suggestion"), expr("count(*) AS ties"))
    )
    return unmatched_df.join(suggestions_df, "street_signature", "left").selectExpr(
        "street_signature",
        "closures",
        "suggestion",
        "edit_distance",
        "coalesce(ties, 0) AS tied_suggestions",
    )
