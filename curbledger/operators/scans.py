"""Ordered window calculations that scale to arbitrarily large groups.

A standard window sorts an entire group in one task. To avoid that, the caller supplies a *chunk*
expression, such as the date of a timestamp. It must be non-decreasing in ``order`` and bound both
the rows per chunk and the chunks per group. One window runs within each chunk and a second over
the per-chunk aggregates. ``order`` must be unique within a group, and group columns non-null.
The input is read twice, so it should be materialized or end in a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc, expr, lag, max_by, min_by


def with_running_total(
    df: DataFrame,
    value: str,
    name: str,
    *,
    group: Sequence[str],
    chunk: str,
    order: str,
) -> DataFrame:
    """Add column ``name`` with the group's cumulative sum of ``value``, including the current row."""
    chunk_key = [*group, "_chunk"]
    chunked_df = df.withColumn("_chunk", expr(chunk))
    preceding_chunks_window = (
        Window.partitionBy(*group)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        chunked_df.groupBy(chunk_key)
        .agg(F.sum(value).alias("_total"))
        .select(
            *chunk_key, F.sum("_total").over(preceding_chunks_window).alias("_carried")
        )
        .filter("_carried != 0")
    )
    running_window = (
        Window.partitionBy(chunk_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked_df.withColumn(name, F.sum(value).over(running_window))
        .join(offsets_df, chunk_key, "left")
        .withColumn(name, expr(f"{name} + coalesce(_carried, 0)"))
        .drop("_chunk", "_carried")
    )


def with_adjacent_value(
    df: DataFrame,
    value: str,
    name: str,
    *,
    group: Sequence[str],
    chunk: str,
    order: str,
    following: bool = False,
) -> DataFrame:
    """Add column ``name`` with the group's lag or lead of ``value``, which must be non-null."""
    sort_fn, boundary_agg = (desc, min_by) if following else (asc, max_by)
    chunk_key = [*group, "_chunk"]
    chunked_df = df.withColumn("_chunk", expr(chunk))
    cross_chunk_window = Window.partitionBy(*group).orderBy(sort_fn("_chunk"))
    boundary_values_df = (
        chunked_df.groupBy(chunk_key)
        .agg(boundary_agg(value, order).alias("_last"))
        .select(*chunk_key, lag("_last").over(cross_chunk_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    within_chunk_window = Window.partitionBy(chunk_key).orderBy(sort_fn(order))
    return (
        chunked_df.withColumn(name, lag(value).over(within_chunk_window))
        .join(boundary_values_df, chunk_key, "left")
        .withColumn(name, coalesce(name, "_carried"))
        .drop("_chunk", "_carried")
    )
