"""Write each source to its bronze table. An empty source raises and leaves the table unchanged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from curbledger.bronze.features import extract_business_rows, extract_segment_rows
from curbledger.quality.gates import require_non_empty, warn_if_missing_geometry
from curbledger.sources.feed_pages import extract_latest_features
from curbledger.storage.catalog import Database
from curbledger.table_names import TableNames


def _write_bronze_table(df: DataFrame, database: Database, table: str) -> DataFrame:
    now = datetime.now(UTC).replace(tzinfo=None)
    timestamped = df.selectExpr("*", f"TIMESTAMP_NTZ '{now}' AS bronze_ingested_at_utc")
    return database.replace(table, timestamped)


def land_closures(
    records: DataFrame, database: Database, table: str = TableNames.bronze_closures
) -> DataFrame:
    """Write the closure CSV records to a bronze table and return it."""
    return _write_bronze_table(
        require_non_empty(records, "the closure delivery"), database, table
    )


def land_businesses(
    fetches: DataFrame, database: Database, table: str = TableNames.bronze_businesses
) -> DataFrame:
    """Write the business feed's features to a bronze table and return it."""
    businesses = extract_business_rows(
        extract_latest_features(fetches, "business")
    ).drop("object_id")
    return _write_bronze_table(businesses, database, table)


def land_segments(
    fetches: DataFrame, database: Database, table: str = TableNames.bronze_segments
) -> DataFrame:
    """Write the street map features to a bronze table and return it. Warn if none has geometry."""
    segments = _write_bronze_table(
        extract_segment_rows(extract_latest_features(fetches, "segment")),
        database,
        table,
    )
    warn_if_missing_geometry(segments)
    return segments
