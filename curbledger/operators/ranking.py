"""Rank and deduplicate rows by a total ordering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from curbledger.storage.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33


def row_number_sql(key: Sequence[str], order_by: Sequence[str]) -> str:
    """Return SQL for the 1-based row number per ``key``, sorted by the ``order_by`` expressions."""
    return f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by``.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles
    at most one row per input partition.
    """
    ranked = df.selectExpr("*", f"{row_number_sql(key, order_by)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Eagerly sort all rows and add a consecutive, 1-based ``position`` column.

    Rows are numbered within each range partition, and only the partition sizes are collected. The
    ids are checkpointed first, so executor loss cannot change them after the sizes are counted.
    """
    indexed = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_place, {ROW_BITS}))"
    partition_sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    position_sql = f"{offset_sql} + (_place & {2**ROW_BITS - 1}L)"
    return indexed.withColumn("position", expr(position_sql)).drop("_place")
