"""Bronze layer pipeline: ingest all three sources into raw catalog tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbledger.bronze import landing
from curbledger.plans.settings import RunSettings
from curbledger.session import run_concurrently
from curbledger.sources.deliveries import Deliveries


def run_bronze(
    spark: SparkSession, deliveries: Deliveries, settings: RunSettings
) -> dict[str, DataFrame]:
    """Overwrite the bronze tables and return them by name. An empty source fails the run."""
    database = settings.bronze
    table_names = settings.tables
    database.create(spark)
    loaders = {
        table_names.bronze_closures: partial(
            landing.land_closures, deliveries.closure_records
        ),
        table_names.bronze_businesses: partial(
            landing.land_businesses, deliveries.business_pages
        ),
        table_names.bronze_segments: partial(
            landing.land_segments, deliveries.segment_pages
        ),
    }
    write_tasks = (
        partial(loader, database, table) for table, loader in loaders.items()
    )
    return dict(zip(loaders, run_concurrently(spark, *write_tasks)))
