"""Grid blocking for running range and distance joins as equi-joins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbledger.operators.joins import find_hot_keys, lookup_join
from curbledger.storage.scratch import materialize

Span = tuple[str, str]

# Up to this many rows per key, brute-force comparison is cheaper than blocking.
DENSE_BLOCK_THRESHOLD = 64

LEVEL_SCALE_FACTOR = 8
BLOCKS_PER_SPAN = 8
MAX_LEVEL = 6


@dataclass(frozen=True)
class HierarchicalGrid:
    """Multi-level, n-dimensional grid where a point shares a block with every box containing it.

    Each box is indexed at the finest level where it spans only a few blocks per axis, so even a
    very large box produces a bounded number of rows. The top level is a single block. Methods
    take and return SQL expressions; a box is one ``(low, high)`` span per axis.
    """

    finest_width: float

    def level_of(self, *box: Span) -> str:
        """Return SQL for the grid level at which a box is indexed."""
        max_extent = (
            f"greatest(0D, {', '.join(f'double({high}) - {low}' for low, high in box)})"
        )
        extent_ratio = (
            f"greatest(1D, {max_extent} / {self.finest_width * BLOCKS_PER_SPAN})"
        )
        return (
            f"int(least({MAX_LEVEL}, ceil(log({LEVEL_SCALE_FACTOR}, {extent_ratio}))))"
        )

    def blocks_of_box(self, *box: Span) -> str:
        """Return SQL for the block ids a box overlaps; empty if a bound is null or low > high."""
        index_vars = [f"index_{axis}" for axis in range(len(box))]
        block_ids = f"array(xxhash64(level, {', '.join(index_vars)}))"
        for index_var, (low, high) in zip(index_vars, box):
            index_range = (
                f"sequence({self._index(low, 'level')}, {self._index(high, 'level')})"
            )
            block_ids = f"flatten(transform({index_range}, {index_var} -> {block_ids}))"
        block_ids_at_level = (
            f"transform(array({self.level_of(*box)}), level -> {block_ids})[0]"
        )
        is_valid_box = " AND ".join(f"{low} <= {high}" for low, high in box)
        return f"IF({is_valid_box}, {block_ids_at_level}, array())"

    def blocks_of_point(
        self, *point: str, levels: Iterable[int] = range(MAX_LEVEL + 1)
    ) -> str:
        """Return SQL for a point's block id at each level; empty if any coordinate is null."""
        block_ids = ", ".join(
            f"xxhash64({level}, {', '.join(self._index(coord, str(level)) for coord in point)})"
            for level in levels
        )
        is_valid_point = " AND ".join(f"{coord} IS NOT NULL" for coord in point)
        return f"IF({is_valid_point}, array({block_ids}), array())"

    def _index(self, coord: str, level: str) -> str:
        block_width = f"({self.finest_width} * pow({LEVEL_SCALE_FACTOR}, {level}))"
        return f"IF({level} = {MAX_LEVEL}, 0L, floor({coord} / {block_width}))"


@dataclass(frozen=True)
class CrowdedKeys:
    """A table's hot keys: join keys with too many rows for brute-force comparison.

    Falsy when there are no hot keys, so callers can skip skew handling.
    """

    key: list[str]
    above: int
    found: DataFrame | None

    @classmethod
    def of(
        cls, table: DataFrame, key: Sequence[str], above: int = DENSE_BLOCK_THRESHOLD
    ) -> "CrowdedKeys":
        """Eagerly find the keys with more than ``above`` rows in ``table``."""
        hot_keys = find_hot_keys(table, key, above)
        return cls(
            list(key), above, None if hot_keys.isEmpty() else materialize(hot_keys)
        )

    def __bool__(self) -> bool:
        return self.found is not None

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return (
            lookup_join(df, self.found, self.key, "left_semi")
            if self
            else df.filter("false")
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return lookup_join(df, self.found, self.key, "left_anti") if self else df

    def with_blocks(self, df: DataFrame, blocks_sql: str) -> DataFrame:
        """Add a ``_block`` column to one side of a join, for use as an additional join key.

        Rows with a hot key are exploded over the array ``blocks_sql``. Every other key gets a
        single block. A pair of rows can share several blocks, so the join may produce duplicates.
        """
        if not self:
            return df.selectExpr("*", "0L AS _block")
        return lookup_join(df, self.found, self.key).selectExpr(
            "* EXCEPT (_key_rows)",
            f"explode(IF(_key_rows IS NULL, array(0L), {blocks_sql})) AS _block",
        )
