"""Load cleaned data directly from a directory of bronze tables, without writing silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbledger.session import run_concurrently
from curbledger.silver.businesses import SETTLEMENT_COLUMNS, build_business_records
from curbledger.silver.closures import closure_days, parse_notices
from curbledger.silver.segments import clean_segments
from curbledger.silver.street_map import StreetMap
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize


def load_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse all closure notices."""
    return parse_notices(read_table(spark, data_dir, "street_closures"))


def load_closure_days(
    spark: SparkSession, data_dir: str, year: int | None
) -> DataFrame:
    """Load the closure days for ``year``, or for all years if it is None."""
    return closure_days(read_table(spark, data_dir, "street_closures"), year)


def load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the street segments."""
    return clean_segments(read_table(spark, data_dir, "street_segments"))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest eligible version of each business."""
    return build_business_records(
        read_table(spark, data_dir, "business_features"),
        read_table(spark, data_dir, "ineligible_usages"),
    )


def load_register(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SETTLEMENT_COLUMNS
) -> DataFrame:
    """Load and materialize business records, by default with the matching and settlement columns."""
    return materialize(load_records(spark, data_dir).select(*columns))


def load_register_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StreetMap]:
    """Load and materialize the business records and the street map concurrently."""
    businesses_df, street_map = run_concurrently(
        spark,
        lambda: load_register(spark, data_dir),
        lambda: StreetMap.of(load_segments(spark, data_dir)),
    )
    return businesses_df, street_map
