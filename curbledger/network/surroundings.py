"""Find the segments near each business, regardless of its registered street."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.gold.compensation import build_blocked_calendars
from curbledger.gold.impact import Impact
from curbledger.gold.payouts import select_payees
from curbledger.operators.joins import lookup_join
from curbledger.operators.proximity import (
    POINT_COLUMNS,
    find_nearest_line,
    join_within_distance,
)
from curbledger.rules import Policy
from curbledger.silver.candidates import SEGMENT_ORDER
from curbledger.silver.street_map import StreetMap
from curbledger.storage.scratch import materialize

NEIGHBOUR_RADIUS_M = 50.0


def find_nearest_segments(
    records: DataFrame, street_map: StreetMap, radius_m: float
) -> DataFrame:
    """Find the nearest segment on any street within ``radius_m`` of each distinct location."""
    lines = street_map.segments.select(*SEGMENT_ORDER, "edges")
    nearest = find_nearest_line(
        records, lines, (radius_m / 16, radius_m / 4, radius_m), SEGMENT_ORDER
    )
    return nearest.selectExpr(
        *POINT_COLUMNS, "segment_id AS nearest_segment_id", "distance_m"
    )


def compare_with_nearest(
    businesses: DataFrame, nearest_segments: DataFrame
) -> DataFrame:
    """Return each business's nearest segment and a ``verdict`` comparing it to the assigned one."""
    verdict_sql = """CASE
        WHEN nearest_segment_id IS NULL THEN 'none'
        WHEN assigned_segment_id IS NULL THEN 'rescued'
        WHEN assigned_segment_id = nearest_segment_id THEN 'same'
        ELSE 'other'
    END"""
    return lookup_join(businesses, nearest_segments, POINT_COLUMNS).selectExpr(
        "business_id",
        "assigned_segment_id",
        "nearest_segment_id",
        "distance_m",
        f"{verdict_sql} AS verdict",
    )


def find_missed_neighbours(
    impact: Impact, policy: Policy, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Find eligible businesses with days when a nearby segment was blocked but theirs was not."""
    calendars = materialize(build_blocked_calendars(impact.impacted))
    blocked_lines = materialize(
        lookup_join(impact.street_map.segments, calendars, ["segment_id"], "inner")
        .groupBy("edges")
        .agg(expr(f"{day_sets.merge('blocked')} AS blocked"))
    )
    business_cols = ("business_id", "assigned_segment_id", "daily_ils")
    payees = select_payees(impact.businesses, policy).select(
        *business_cols, *POINT_COLUMNS
    )
    nearby_blocked_days = (
        join_within_distance(payees, blocked_lines, radius_m)
        .groupBy(*business_cols)
        .agg(expr(f"{day_sets.merge('blocked')} AS nearby"))
    )
    paid_days = calendars.selectExpr(
        "segment_id AS assigned_segment_id", "blocked AS paid"
    )
    return (
        lookup_join(nearby_blocked_days, paid_days, ["assigned_segment_id"])
        .selectExpr("*", f"{day_sets.set_difference('nearby', 'paid')} AS missed")
        .filter("array_max(missed) > 0")
        .selectExpr(
            "business_id",
            f"{day_sets.count('missed')} AS missed_days",
            f"{day_sets.earliest_date('missed', policy.year)} AS first_missed_date",
            f"{day_sets.count('missed')} * daily_ils AS missed_ils",
        )
    )
