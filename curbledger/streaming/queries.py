"""Query entry points that run the streaming jobs over a directory of input tables.

Each processes all available files and returns its output table. Rerunning with the same
``job_dir`` processes only new files; without one, the job starts over in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.impact import flag_municipal
from curbledger.rules import Policy
from curbledger.silver.loading import load_records
from curbledger.sources.tables import read_table, stream_table
from curbledger.storage.scratch import new_scratch_path
from curbledger.streaming import businesses


def stream_business_pages(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Ingest business features as pages arrive, replacing pages that are refetched."""
    fetches_df = stream_table(spark, data_dir, "business_pages")
    job = businesses.page_features(
        fetches_df, job_dir or new_scratch_path(spark, "page-features")
    )
    return job.catch_up().select(
        "page_number",
        "page_position",
        "fetch_id",
        "feed_position",
        "business_id",
        "object_id",
    )


def stream_latest_business(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain the latest eligible version of every business as register features arrive."""
    job = businesses.latest_businesses(
        stream_table(spark, data_dir, "business_features"),
        read_table(spark, data_dir, "ineligible_usages"),
        job_dir or new_scratch_path(spark, "latest-businesses"),
    )
    return job.catch_up().select(
        "business_id",
        "feature_index",
        "date_import_ts",
        "street_signature",
        "business_usage",
        "shetach",
        "versions",
    )
