"""Silver-layer transformations exposed as queries over a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbledger.functions.json_text import extract_member_columns, unpin_member
from curbledger.functions.names import street_signature
from curbledger.quality.gates import require_non_empty
from curbledger.rules import MatchThresholds
from curbledger.session import run_concurrently
from curbledger.silver import (
    businesses,
    closures,
    geocoding,
    matching,
    rejects,
    segments,
)
from curbledger.silver.loading import (
    load_register,
    load_register_and_map,
    load_segments,
)
from curbledger.silver.street_map import build_map_rows
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize, new_scratch_path


def street_name_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street name in the three sources with its signature and occurrence count."""
    register_df = read_table(spark, data_dir, "business_features").selectExpr(
        extract_member_columns("attributes_json", ["shem_rechov"], pinned=True)
    )
    sources = [
        (
            read_table(spark, data_dir, "street_closures"),
            "me_shem_rechov, ad_shem_rechov",
        ),
        (read_table(spark, data_dir, "street_segments"), "t_shem_rechov, t_rechov"),
        (register_df, unpin_member("shem_rechov")),
    ]
    name_dfs = (
        df.selectExpr(f"explode(array({fields})) AS name") for df, fields in sources
    )
    return (
        reduce(DataFrame.union, name_dfs)
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(expr("count(*) AS uses"))
        .selectExpr(
            "name AS street_name_raw",
            f"{street_signature('name')} AS street_signature",
            "uses",
        )
    )


def closure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notices with parsed ids, times, dates and duration; malformed values are null."""
    notices_df = closures.parse_notices(read_table(spark, data_dir, "street_closures"))
    return notices_df.select(*closures.NOTICE_COLUMNS)


def silver_closures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per closure, affected day and named street. Raises if there are none."""
    notices_df = closures.parse_notices(read_table(spark, data_dir, "street_closures"))
    require_non_empty(closures.explode_named_streets(notices_df), "closure days")
    return closures.deduplicate_days(
        closures.expand_notices(closures.deduplicate_notices(notices_df))
    )


def segment_path_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid vertices of each bronze segment's polyline."""
    return segments.explode_path_points(read_table(spark, data_dir, "street_segments"))


def silver_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned street segments. Raises if there are none."""
    cleaned_df = require_non_empty(
        load_segments(spark, data_dir), "cleaned street segments"
    )
    return cleaned_df.select(*segments.SEGMENT_COLUMNS)


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed attributes of every register feature."""
    parsed_df = businesses.parse_features(
        read_table(spark, data_dir, "business_features")
    )
    return parsed_df.select(
        "feature_index", "business_id", *businesses.ATTRIBUTE_COLUMNS
    )


def silver_business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest eligible version of each business. Raises if the register is empty."""
    bronze_df = require_non_empty(
        read_table(spark, data_dir, "business_features"), "business_features"
    )
    return businesses.build_business_records(
        bronze_df, read_table(spark, data_dir, "ineligible_usages")
    )


def business_segment_candidates(
    spark: SparkSession, data_dir: str, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return every segment on each business's street, scored by house range and distance."""
    businesses_df, map_rows_df = run_concurrently(
        spark,
        lambda: load_register(spark, data_dir),
        lambda: materialize(build_map_rows(load_segments(spark, data_dir))),
    )
    return matching.score_candidates(businesses_df, map_rows_df, thresholds)


def silver_businesses(
    spark: SparkSession, data_dir: str, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return each cleaned business with its best segment. Raises if there are no businesses."""
    businesses_df, street_map = load_register_and_map(spark, data_dir)
    require_non_empty(businesses_df, "cleaned businesses")
    assigned_df = matching.assign_segments(businesses_df, street_map, thresholds)
    return assigned_df.select(*matching.BUSINESS_COLUMNS)


def business_address_geocoding(
    spark: SparkSession, data_dir: str, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Geocode each business by house-number interpolation to fill or validate its coordinates."""
    return geocoding.geocode(*load_register_and_map(spark, data_dir), thresholds)


def silver_rejected_rows(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine the bronze rows dropped by cleaning and return their keys and rejection reasons."""
    output_dir = quarantine_dir or new_scratch_path(spark, "quarantine")

    def quarantine_rejects(
        table: str, key_column: str, find_rejected, *lookup_dfs: DataFrame
    ) -> DataFrame:
        rejected_df = find_rejected(read_table(spark, data_dir, table), *lookup_dfs)
        return rejects.quarantine(rejected_df, f"{output_dir}/{table}").selectExpr(
            f"'{table}' AS source_table",
            f"string({key_column}) AS source_key",
            "reason",
        )

    ineligible_usages_df = read_table(spark, data_dir, "ineligible_usages")
    rejected_dfs = run_concurrently(
        spark,
        lambda: quarantine_rejects("street_closures", "id", rejects.rejected_closures),
        lambda: quarantine_rejects(
            "street_segments", "feature_index", rejects.rejected_segments
        ),
        lambda: quarantine_rejects(
            "business_features",
            "feature_index",
            rejects.rejected_businesses,
            ineligible_usages_df,
        ),
    )
    return reduce(DataFrame.union, rejected_dfs)
