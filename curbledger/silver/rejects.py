"""Identify bronze rows dropped by cleaning and label each with its first rejection reason."""

from pyspark.sql import DataFrame

from curbledger.functions.names import street_signature
from curbledger.operators.joins import with_exists_flag
from curbledger.silver.businesses import (
    VERSION_ORDER,
    deduplicate_versions,
    parse_features,
)
from curbledger.silver.closures import parse_notices
from curbledger.silver.segments import with_street_name
from curbledger.storage.scratch import materialize


def rejected_closures(landed: DataFrame) -> DataFrame:
    """Return notices that have no valid id, no date or no street name."""
    street_names_sql = "concat_ws(' ', me_shem_rechov, ad_shem_rechov)"
    reason_sql = f"""CASE
        WHEN closure_id IS NULL THEN 'BAD_ID'
        WHEN first_day IS NULL THEN 'NO_DATE'
        WHEN {street_signature(street_names_sql)} = '' THEN 'NO_STREET_NAME'
    END"""
    flagged_df = parse_notices(landed).selectExpr(
        *landed.columns, f"{reason_sql} AS reason"
    )
    return flagged_df.filter("reason IS NOT NULL")


def rejected_segments(landed: DataFrame) -> DataFrame:
    """Return segments that have no street name."""
    unnamed_df = with_street_name(landed).filter("street_signature = ''")
    return unnamed_df.selectExpr(*landed.columns, "'NO_STREET_NAME' AS reason")


def rejected_businesses(landed: DataFrame, ineligible_usages: DataFrame) -> DataFrame:
    """Return business versions that fail validation or are superseded by another version."""
    excluded_usages_df = ineligible_usages.selectExpr("usage_type AS business_usage")
    reason_sql = """CASE
        WHEN business_id IS NULL THEN 'BAD_ID'
        WHEN street_signature = '' THEN 'NO_STREET_NAME'
        WHEN is_ineligible THEN 'INELIGIBLE_USAGE'
    END"""
    versions_df = with_exists_flag(
        parse_features(landed), excluded_usages_df, ["business_usage"], "is_ineligible"
    )
    flagged_df = materialize(
        versions_df.selectExpr("business_id", *VERSION_ORDER, f"{reason_sql} AS reason")
    )
    latest_valid_df = deduplicate_versions(flagged_df.filter("reason IS NULL")).select(
        "feature_index"
    )
    rejected_df = flagged_df.join(
        latest_valid_df, "feature_index", "left_anti"
    ).selectExpr("feature_index", "coalesce(reason, 'SUPERSEDED') AS reason")
    return landed.join(rejected_df, "feature_index")


def quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one source's complete rejected rows and read them back."""
    rejected_df.write.parquet(path, mode="overwrite")
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(path)
