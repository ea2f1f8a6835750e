"""Equi-joins that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, isnotnull

from curbledger.session import get_shuffle_partitions
from curbledger.storage.scratch import materialize

# Salt only this many of the most frequent keys, to bound the broadcast size. Any other key
# holds under 1/50,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 50_000

ROWS_PER_SALT = 2_000

# More salts would only replicate more rows into the same shuffle partitions.
SALTS_PER_PARTITION = 8


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, keeping AQE skew join handling available.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. That fails in the common
    case of a table grouped by the join key. Adding a hash of the key to the join condition
    restores both conditions, and still lets Spark broadcast a small table.
    """
    key_hash = f"hash({', '.join(on)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), [*on, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def with_exists_flag(
    rows: DataFrame, other: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``other`` has a row with the same key."""
    existing_keys = other.select(*on).distinct().selectExpr("*", f"true AS {name}")
    return lookup_join(rows, existing_keys, on).withColumn(name, isnotnull(name))


def find_hot_keys(rows: DataFrame, key: Sequence[str], above: int) -> DataFrame:
    """Return the keys with more than ``above`` rows, with the row count as ``_key_rows``."""
    return (
        rows.groupBy(*key)
        .agg(expr("count(*) AS _key_rows"))
        .filter(f"_key_rows > {above}")
    )


def into_lanes(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_lane`` salt column to both inputs so each matching pair shares exactly one salt.

    The number of salts for a hot key scales with its count in ``rows``. Salts are assigned by
    hashing ``spread_by``, so task retries are deterministic. Matching ``partners`` rows are
    replicated for every salt. If ``partners`` is a stream, the key counts are computed once rather
    than per micro-batch.
    """
    key_counts = find_hot_keys(rows, on, rows_per_lane)
    hot_keys = key_counts.orderBy(desc("_key_rows"), *on).limit(MAX_HOT_KEYS)
    if partners.isStreaming:
        hot_keys = materialize(hot_keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    required_salts = f"ceil(coalesce(_key_rows, 1) / {rows_per_lane})"
    num_salts = f"int(least({required_salts}, {SALTS_PER_PARTITION * num_partitions}))"

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return df.join(broadcast(hot_keys), list(on), "left").selectExpr(
            "* EXCEPT (_key_rows)", f"{salt_sql} AS _lane"
        )

    return (
        with_salt(rows, f"pmod(hash({', '.join(spread_by)}), {num_salts})"),
        with_salt(partners, f"explode(sequence(0, {num_salts} - 1))"),
    )


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner join for inputs with high fan-out. ``rows`` is read twice.

    AQE detects skew by input size, so it misses keys that are expensive because of their output
    size. This join salts by measured row counts instead. It always shuffles, because Spark might
    otherwise broadcast ``rows`` and process all of a key's salts in a single task.
    """
    salted, replicated = into_lanes(rows, partners, on, spread_by, rows_per_lane)
    return salted.join(replicated.hint("merge"), [*on, "_lane"]).drop("_lane")
