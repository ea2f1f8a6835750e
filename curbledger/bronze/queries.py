"""Ingestion jobs exposed as queries over a directory of staged tables.

Each job writes to ``database``, or to a new database in shared storage, and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession

from curbledger.bronze.landing import land_businesses, land_closures, land_segments
from curbledger.bronze.profile import profile_attributes
from curbledger.session import run_concurrently
from curbledger.sources.closure_csv import parse_staged_csv_files
from curbledger.sources.feed_pages import (
    build_page_log,
    summarise_fetches,
    extract_latest_features,
)
from curbledger.sources.tables import CLOSURE_FIELDS, SEGMENT_FIELDS, read_table


def feed_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fetch of both feeds with its outcome and any features missed between pages."""
    businesses, segments = run_concurrently(
        spark,
        lambda: summarise_fetches(
            read_table(spark, data_dir, "business_pages"), "businesses"
        ),
        lambda: summarise_fetches(
            read_table(spark, data_dir, "segment_pages"), "segments"
        ),
    )
    return build_page_log(businesses.union(segments))


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's attributes by spelling, JSON type and frequency."""

    def profile_feed(table: str, feed: str) -> DataFrame:
        features = extract_latest_features(
            read_table(spark, data_dir, table), feed, may_be_empty=True
        )
        return profile_attributes(features).selectExpr(f"'{feed}' AS feed", "*")

    businesses, segments = run_concurrently(
        spark,
        lambda: profile_feed("business_pages", "businesses"),
        lambda: profile_feed("segment_pages", "segments"),
    )
    return businesses.union(segments)
