"""Resolve the chain of street segments that each closure blocks.

A closure names a street and two cross streets. The street's segments are ordered along its
longer axis, and each cross street defines an *anchor* on that axis. The closure matches the
segments between the anchors, or the whole street if either is missing. Axes and anchors are
pre-aggregated from the map, so looking them up needs no join to individual segments.

A chain only changes when the closure's rows change. It is therefore computed once per *run* of
consecutive days with identical rows, and exploded to daily rows in the last step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from curbledger.functions.names import id_join_key
from curbledger.operators.blocking import HierarchicalGrid
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.operators.ranking import first_per_key, row_number_sql
from curbledger.silver.closures import DAY_KEY
from curbledger.silver.street_map import StreetMap, by_street
from curbledger.storage.scratch import materialize

AXIS_GRID = HierarchicalGrid(finest_width=500)

CLOSURE_DAY_KEY = ("closure_id", "affected_date")
IMPACT_KEY = (*CLOSURE_DAY_KEY, "segment_id")
MIDPOINT_COLUMNS = ("segment_mid_x", "segment_mid_y")

# The closure-day columns that a chain depends on or includes in its output.
_CLOSURE_STREET_COLUMNS = (
    "closure_id",
    "street_signature",
    "street_role",
    "street_name_raw",
    "main_street_id",
    "start_cross_street_id",
    "end_cross_street_id",
    "closure_start_ts",
    "closure_end_ts",
)
_CLOSURE_MATCH_COLUMNS = (
    *DAY_KEY,
    "run_days",
    "street_role",
    "street_key",
    "street_name_raw",
    "closed_street_id",
    "closure_start_ts",
    "closure_end_ts",
)
_SEGMENT_COLUMNS = ("segment_id", "segment_feature_index")
_PRECEDENCE_COLUMNS = ("street_role", "street_signature", "segment_feature_index")


def _with_anchors(closure_days: DataFrame, map_rows: DataFrame) -> DataFrame:
    """Add ``street_key``, the street's segment count and axis, and both anchors to each row."""
    segments = by_street(map_rows)
    is_wider = "max(segment_mid_x) - min(segment_mid_x) >= max(segment_mid_y) - min(segment_mid_y)"
    street_stats = segments.groupBy("street_key").agg(
        expr("count(*) AS candidate_count"),
        expr(f"CASE {is_wider} WHEN true THEN 'x' WHEN false THEN 'y' END AS axis"),
    )
    intersections = (
        segments.selectExpr(
            "*", "explode(array(ms_merechov, ms_lerechov)) AS cross_street"
        )
        .groupBy("street_key", "cross_street")
        .agg(F.min("segment_mid_x"), F.min("segment_mid_y"))
    )
    # The street id on a closure notice applies only to the "from" street.
    closed_street_id = "IF(street_role = 'from', main_street_id, NULL)"
    closures = closure_days.selectExpr(
        "*",
        f"{closed_street_id} AS closed_street_id",
        f"coalesce({id_join_key(closed_street_id)}, street_signature) AS street_key",
        "string(start_cross_street_id) AS start_cross",
        "string(end_cross_street_id) AS end_cross",
    )
    for side in ("start", "end"):
        join_keys = ["street_key", f"{side}_cross"]
        closures = lookup_join(
            closures,
            intersections.toDF(*join_keys, f"{side}_x", f"{side}_y"),
            join_keys,
        )
    return lookup_join(closures, street_stats, ["street_key"]).selectExpr(
        "*",
        "IF(axis = 'x', start_x, start_y) AS start_anchor",
        "IF(axis = 'x', end_x, end_y) AS end_anchor",
    )


def compute_chain_anchors(closure_days: DataFrame, map_rows: DataFrame) -> DataFrame:
    """Return the segment count, axis and both anchors for each closure day and street."""
    return _with_anchors(closure_days, map_rows).selectExpr(
        *DAY_KEY,
        "IF(closed_street_id IS NULL, 'signature', 'id') AS matched_by",
        "coalesce(candidate_count, 0) AS candidate_count",
        "axis",
        "start_anchor",
        "end_anchor",
    )


def collapse_closure_runs(closure_days: DataFrame) -> DataFrame:
    """Collapse each run to the rows of its first day, with the run length in ``run_days``.

    A run ends whenever any of the closure's rows starts, ends or changes. Runs are also split at
    year boundaries, which bounds the size of the collected date arrays.
    """
    closure_year_key = ["closure_id", "year"]
    street_dates = closure_days.groupBy(
        *_CLOSURE_STREET_COLUMNS, year("affected_date").alias("year")
    ).agg(expr("collect_list(affected_date) AS days"))
    change_dates = "explode(concat(array_except(days, morrows), array_except(morrows, days))) AS day"
    run_boundaries = (
        street_dates.selectExpr(
            "*", "transform(days, day -> date_add(day, 1)) AS morrows"
        )
        .selectExpr(*closure_year_key, change_dates)
        .groupBy(closure_year_key)
        .agg(expr("sort_array(collect_set(day)) AS breaks"))
    )
    return (
        lookup_join(street_dates, run_boundaries, closure_year_key, "inner")
        .selectExpr("*", "explode(array_intersect(breaks, days)) AS affected_date")
        .selectExpr(
            *_CLOSURE_STREET_COLUMNS,
            "affected_date",
            "datediff(breaks[array_position(breaks, affected_date)], affected_date) AS run_days",
        )
    )


def _get_candidate_segments(street_map: StreetMap) -> DataFrame:
    return by_street(street_map.segments).select(
        "street_key", *_SEGMENT_COLUMNS, *MIDPOINT_COLUMNS
    )


def _match_closure_segments(runs: DataFrame, street_map: StreetMap) -> DataFrame:
    """Join each row to the segments between its anchors, or its whole street if one is missing."""

    def hash_blocks_with_axis(axis: str, blocks: str) -> str:
        return f"transform({blocks}, block -> xxhash64({axis}, block))"

    closures = _with_anchors(runs, street_map.segments).selectExpr(
        *_CLOSURE_MATCH_COLUMNS,
        "axis",
        "start_anchor IS NULL OR end_anchor IS NULL AS is_whole_street",
        "least(start_anchor, end_anchor) AS low",
        "greatest(start_anchor, end_anchor) AS high",
    )
    whole_street_block = "array(0L)"
    range_blocks = hash_blocks_with_axis(
        "axis", AXIS_GRID.blocks_of_box(("low", "high"))
    )
    x_blocks = hash_blocks_with_axis("'x'", AXIS_GRID.blocks_of_point("segment_mid_x"))
    y_blocks = hash_blocks_with_axis("'y'", AXIS_GRID.blocks_of_point("segment_mid_y"))
    hot_keys = street_map.crowded_streets
    segments = _get_candidate_segments(street_map)
    closures = hot_keys.with_blocks(
        closures, f"IF(is_whole_street, {whole_street_block}, {range_blocks})"
    )
    segments = hot_keys.with_blocks(
        segments, f"concat({whole_street_block}, {x_blocks}, {y_blocks})"
    )
    position = "IF(axis = 'x', segment_mid_x, segment_mid_y)"
    candidates = salted_join(
        closures, segments, ["street_key", "_block"], spread_by=CLOSURE_DAY_KEY
    )
    return candidates.filter(
        f"is_whole_street OR {position} >= low AND {position} <= high"
    )


def resolve_blocked_segments(
    runs: DataFrame,
    street_map: StreetMap,
    extra_columns: Sequence[str] = MIDPOINT_COLUMNS,
) -> DataFrame:
    """Return the highest-precedence match for each closure run and segment.

    ``runs`` is the output of ``collapse_closure_runs`` and is read twice.

    A street whose entire chain is outranked by the closure's other streets falls back to its
    remaining segments. Outranked matches are retained to detect such streets, except whole-street
    matches, which have no remaining segments. Matches are partitioned by run so that their
    repeated values compress well.
    """
    ranked_matches = materialize(
        _match_closure_segments(runs, street_map)
        .repartition(*CLOSURE_DAY_KEY)
        .selectExpr(
            *_CLOSURE_MATCH_COLUMNS,
            *_SEGMENT_COLUMNS,
            *extra_columns,
            "is_whole_street",
            f"{row_number_sql(IMPACT_KEY, _PRECEDENCE_COLUMNS)} = 1 AS has_won",
        )
        .filter("has_won OR NOT is_whole_street")
    )
    best_matches = ranked_matches.filter("has_won").select(
        *_CLOSURE_MATCH_COLUMNS, *_SEGMENT_COLUMNS, *extra_columns
    )
    outranked_streets = materialize(
        ranked_matches.filter("NOT is_whole_street")
        .groupBy(*_CLOSURE_MATCH_COLUMNS)
        .agg(expr("max(has_won) AS has_won"))
        .filter("NOT has_won")
    )
    candidates = salted_join(
        outranked_streets,
        _get_candidate_segments(street_map),
        ["street_key"],
        spread_by=CLOSURE_DAY_KEY,
    )
    fallback_matches = candidates.join(
        best_matches, list(IMPACT_KEY), "left_anti"
    ).select(best_matches.columns)
    return best_matches.union(
        first_per_key(fallback_matches, IMPACT_KEY, _PRECEDENCE_COLUMNS)
    )


def impacted_segments(
    closure_days: DataFrame,
    street_map: StreetMap,
    extra_columns: Sequence[str] = MIDPOINT_COLUMNS,
) -> DataFrame:
    """Return a materialized DataFrame with one row per closure, day and blocked segment.

    Midpoints compress poorly, so pass an empty ``extra_columns`` if they are not needed.
    """
    blocked_segments = resolve_blocked_segments(
        materialize(collapse_closure_runs(closure_days)), street_map, extra_columns
    )
    segment_days = blocked_segments.selectExpr(
        "*", "explode(sequence(0, run_days - 1)) AS offset"
    ).selectExpr(
        "closure_id",
        "date_add(affected_date, offset) AS affected_date",
        "segment_id",
        "closure_start_ts",
        "closure_end_ts",
        "closed_street_id AS main_street_id",
        "street_signature AS main_street_signature",
        "street_name_raw AS main_street_name_raw",
        *extra_columns,
    )
    return materialize(segment_days)


def select_primary_rows(closure_days: DataFrame) -> DataFrame:
    """Keep one row per closure and day, preferring the "from" street, then the lowest signature."""
    return first_per_key(
        closure_days, CLOSURE_DAY_KEY, ["street_role", "street_signature"]
    )
