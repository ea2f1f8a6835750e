"""Clean street segments: parse house ranges and geometry, and add a street name signature."""

from pyspark.sql import DataFrame

from curbledger.functions import geometry
from curbledger.functions.json_text import parse_variant
from curbledger.functions.names import street_signature
from curbledger.functions.parsing import parse_integer, number

HOUSE_RANGE_COLUMNS = ("left_from", "left_to", "right_from", "right_to")

SEGMENT_COLUMNS = (
    "feature_index",
    "segment_id",
    "k_rechov",
    "street_name_raw",
    "street_signature",
    *HOUSE_RANGE_COLUMNS,
    "ms_merechov",
    "ms_lerechov",
    "shape_length_m",
    "point_count",
    "segment_mid_x",
    "segment_mid_y",
)


def with_paths(bronze_df: DataFrame) -> DataFrame:
    """Add the parsed ``paths`` and midpoint. Invalid points are skipped; the rest are kept."""
    return (
        bronze_df.selectExpr("*", f"{parse_variant('paths_json')} AS _document")
        .selectExpr(
            "* EXCEPT (_document)",
            f"{geometry.parse_raw_paths('_document')} AS _written",
        )
        .selectExpr(
            "* EXCEPT (_written)",
            f"{geometry.filter_valid_paths('_written')} AS paths",
            f"{geometry.midpoint('_written', 'x')} AS segment_mid_x",
            f"{geometry.midpoint('_written', 'y')} AS segment_mid_y",
        )
    )


def explode_path_points(bronze_df: DataFrame) -> DataFrame:
    """Return one row per valid vertex, with its path index and position within the path."""
    # A plain posexplode would add an inferred filter on the array size, parsing the JSON again.
    return (
        with_paths(bronze_df)
        .selectExpr("feature_index", "posexplode_outer(paths) AS (path_no, path)")
        .selectExpr("feature_index", "path_no", "posexplode(path) AS (point_no, point)")
        .select("feature_index", "path_no", "point_no", "point.x", "point.y")
    )


def with_street_name(bronze_df: DataFrame) -> DataFrame:
    """Add the street name, falling back to the secondary name column, and its signature."""
    name_sql = "coalesce(t_shem_rechov, t_rechov)"
    return bronze_df.selectExpr(
        "*",
        f"{name_sql} AS street_name_raw",
        f"{street_signature(name_sql)} AS street_signature",
    )


def clean_segments(bronze_df: DataFrame) -> DataFrame:
    """Parse the segments that have a street name, keeping source columns and duplicate rows."""
    named_df = with_street_name(bronze_df).filter("street_signature != ''")
    return with_paths(named_df).selectExpr(
        f"* EXCEPT ({', '.join(HOUSE_RANGE_COLUMNS)})",
        *(f"{column} AS {column}_raw" for column in HOUSE_RANGE_COLUMNS),
        *(
            f"{parse_integer(column, 'INT')} AS {column}"
            for column in HOUSE_RANGE_COLUMNS
        ),
        "coalesce(unique_id, concat_ws('_', k_rechov, string(feature_index))) AS segment_id",
        f"{number('shape_length')} AS shape_length_m",
        "size(flatten(paths)) AS point_count",
    )
