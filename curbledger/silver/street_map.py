"""Prepare cleaned street segments for joins with businesses and closures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbledger.functions.geometry import edges_or_midpoint
from curbledger.functions.names import id_join_key
from curbledger.operators.blocking import DENSE_BLOCK_THRESHOLD, CrowdedKeys
from curbledger.operators.ranking import first_per_key
from curbledger.silver.segments import HOUSE_RANGE_COLUMNS
from curbledger.storage.scratch import materialize

# Segment columns used by matching and chain building, excluding the geometry.
_MAP_COLUMNS = (
    "segment_id",
    "k_rechov",
    "street_signature",
    *HOUSE_RANGE_COLUMNS,
    "ms_merechov",
    "ms_lerechov",
    "shape_length_m",
    "segment_mid_x",
    "segment_mid_y",
)


def build_map_rows(segments_df: DataFrame) -> DataFrame:
    """Select the segment columns needed for joins, converting paths to ``edges``."""
    edges_sql = edges_or_midpoint("paths", "segment_mid_x", "segment_mid_y")
    return segments_df.selectExpr(
        "feature_index AS segment_feature_index", *_MAP_COLUMNS, f"{edges_sql} AS edges"
    )


def by_street(map_rows_df: DataFrame) -> DataFrame:
    """Explode map rows to one row per non-null ``street_key``: the street id and the signature."""
    street_keys_sql = (
        f"explode(array({id_join_key('k_rechov')}, street_signature)) AS street_key"
    )
    return map_rows_df.selectExpr("*", street_keys_sql).filter("street_key IS NOT NULL")


@dataclass(frozen=True)
class StreetMap:
    """Materialized map rows, plus the hot street keys with too many segments to join exhaustively."""

    segments: DataFrame
    crowded_streets: CrowdedKeys

    @classmethod
    def of(
        cls, segments_df: DataFrame, crowded_above: int = DENSE_BLOCK_THRESHOLD
    ) -> "StreetMap":
        """Build the map from cleaned segments, dropping later duplicates, which never rank first."""
        dedup_columns = [*_MAP_COLUMNS, "edges"]
        map_rows_df = materialize(
            first_per_key(
                build_map_rows(segments_df), dedup_columns, ["segment_feature_index"]
            )
        )
        return cls(
            map_rows_df,
            CrowdedKeys.of(by_street(map_rows_df), ["street_key"], crowded_above),
        )
