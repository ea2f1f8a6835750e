"""Ingestion inputs for a pipeline run, read from staging tables or raw files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbledger.sources.closure_csv import parse_staged_csv_files, read_csv_folder
from curbledger.sources.feed_pages import read_page_folder
from curbledger.sources.tables import read_table


@dataclass(frozen=True)
class Deliveries:
    """Closure CSV records and the pages fetched from the business and segment feeds."""

    closure_records: DataFrame
    business_pages: DataFrame
    segment_pages: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read the tables ``closure_files``, ``business_pages`` and ``segment_pages``."""
        return cls(
            parse_staged_csv_files(read_table(spark, data_dir, "closure_files")),
            read_table(spark, data_dir, "business_pages"),
            read_table(spark, data_dir, "segment_pages"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, input_dir: str) -> "Deliveries":
        """Read CSV files from ``closures/`` and pages from ``businesses/`` and ``segments/``."""
        return cls(
            read_csv_folder(spark, f"{input_dir}/closures"),
            read_page_folder(spark, f"{input_dir}/businesses"),
            read_page_folder(spark, f"{input_dir}/segments"),
        )
