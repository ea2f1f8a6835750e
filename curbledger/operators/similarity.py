"""Exact string similarity join on edit distance.

If a string is split into ``max_edits + 1`` parts, at least one part is unchanged by the edits and
shifts by a bounded offset (Li et al., "Pass-Join", 2011), so strings are bucketed by part.
Removing the shared part preserves their edit distance. Dense buckets are therefore split
recursively on the remaining characters, until they are small or almost no characters remain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.operators.blocking import DENSE_BLOCK_THRESHOLD
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.storage.scratch import materialize


def _explode_into_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit a bucket row for each part that ``rest`` could share with a string of length ``size``."""
    start, end = (
        f"int({part} * size DIV {max_edits + 1})" for part in ("part", "(part + 1)")
    )
    length_diff = "length(rest) - size"
    remaining_edits = f"({max_edits} - part)"
    shifts_expr = f"""IF(is_known, array(0), sequence(
        greatest(-part, {length_diff} - {remaining_edits}), least(part, {length_diff} + {remaining_edits})))"""
    return materialize(
        df.selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr("*", f"explode({shifts_expr}) AS shift")
        .selectExpr("*", f"{start} + shift AS place", f"{end} - {start} AS width")
        .filter("place >= 0 AND place + width <= length(rest)")
        .selectExpr(
            "text",
            "is_known",
            "width > 0 AS has_shrunk",
            "xxhash64(bucket, size, part, substring(rest, place + 1, width)) AS bucket",
            "concat(left(rest, place), substring(rest, place + width + 1)) AS rest",
            "size - width AS size",
        )
        .distinct()
    )


def generate_candidate_pairs(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_edits: int,
    dense_threshold: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return a superset of the ``(wanted, known)`` pairs within ``max_edits``; may have duplicates."""
    lengths_expr = (
        f"sequence(greatest(length(text) - {max_edits}, 0), length(text) + {max_edits})"
    )
    pending_df = (
        query_df.toDF("text")
        .selectExpr("text", "false AS is_known", f"explode({lengths_expr}) AS size")
        .union(reference_df.toDF("text").selectExpr("text", "true", "length(text)"))
        .selectExpr("*", "0L AS bucket", "text AS rest")
    )
    smaller_side_count = expr(
        "least(count_if(is_known), count_if(NOT is_known)) AS partners"
    )
    is_dense = f"has_shrunk AND partners > {dense_threshold}"
    candidate_dfs = []
    while not candidate_dfs or not pending_df.isEmpty():
        bucketed_df = _explode_into_buckets(pending_df, max_edits)
        bucket_sizes_df = (
            bucketed_df.groupBy("bucket").agg(smaller_side_count).filter("partners > 0")
        )
        bucketed_df = materialize(
            lookup_join(bucketed_df, bucket_sizes_df, ["bucket"], "inner")
        )
        pending_df = bucketed_df.filter(is_dense)
        joinable_df = bucketed_df.filter(f"NOT ({is_dense})")
        query_buckets_df = joinable_df.filter("NOT is_known").selectExpr(
            "bucket", "text AS wanted"
        )
        reference_buckets_df = joinable_df.filter("is_known").selectExpr(
            "bucket", "text AS known"
        )
        candidate_dfs.append(
            salted_join(
                query_buckets_df, reference_buckets_df, ["bucket"], spread_by=["wanted"]
            )
        )
    return reduce(DataFrame.union, candidate_dfs).select("wanted", "known")


def edit_distance_join(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_edits: int,
    dense_threshold: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all distinct ``(wanted, known, edit_distance)`` matches within ``max_edits``.

    Each input must have a single string column.
    """
    return (
        generate_candidate_pairs(query_df, reference_df, max_edits, dense_threshold)
        .selectExpr("*", f"levenshtein(wanted, known, {max_edits}) AS edit_distance")
        .filter("edit_distance >= 0")
        .distinct()
    )
