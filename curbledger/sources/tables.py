"""Schemas and readers for input tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ntz

# Closure notice columns, in the same order as the source CSV files.
CLOSURE_FIELDS = (
    "id",
    "id_rechov",
    "me_k_rechov",
    "ad_k_rechov",
    "me_shem_rechov",
    "ad_shem_rechov",
    "tr_from",
    "tr_to",
    "t_sug",
    "k_sug",
    "k_sgira",
    "shaot",
    "sw_laila",
)

# String columns of the bronze street segments table.
SEGMENT_FIELDS = (
    "oid_rechov",
    "k_rechov",
    "t_shem_rechov",
    "t_rechov",
    "shem_angli",
    "left_from",
    "left_to",
    "right_from",
    "right_to",
    "ms_merechov",
    "ms_lerechov",
    "unique_id",
    "date_import_raw",
    "shape_length",
    "geometry_json",
    "paths_json",
    "attributes_json",
)


def build_string_schema(*names: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} STRING" for name in names)


_FEED_POSITION_DDL = "feature_index BIGINT, page_number INT, result_offset INT"
_LOAD_METADATA_DDL = "bronze_source_url STRING, bronze_ingested_at_utc TIMESTAMP_NTZ"
_FETCH_METADATA_DDL = "source_url STRING, fetched_at_utc TIMESTAMP_NTZ"
_PAGE_DDL = f"fetch_id BIGINT, page_number INT, result_offset INT, payload_json STRING, {_FETCH_METADATA_DDL}"
_FEATURE_JSON_DDL = build_string_schema(
    "attributes_json", "geometry_json", "feature_json"
)

SCHEMAS = {
    "closure_files": f"file_id BIGINT, csv_text STRING, {_FETCH_METADATA_DDL}",
    "business_pages": _PAGE_DDL,
    "segment_pages": _PAGE_DDL,
    "street_closures": f"{build_string_schema(*CLOSURE_FIELDS)}, {_LOAD_METADATA_DDL}",
    "business_features": f"{_FEED_POSITION_DDL}, {_FEATURE_JSON_DDL}, {_LOAD_METADATA_DDL}",
    "street_segments": f"{_FEED_POSITION_DDL}, {build_string_schema(*SEGMENT_FIELDS)}, {_LOAD_METADATA_DDL}",
    "ineligible_usages": "usage_type STRING",
    "municipal_markers": "marker STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The braces make the path a glob pattern; a non-glob path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def loaded_before(cutoff: str) -> Column:
    """Return a predicate for bronze rows ingested before ``cutoff``, an ISO date or time in UTC."""
    return col("bronze_ingested_at_utc") < to_timestamp_ntz(lit(cutoff))
