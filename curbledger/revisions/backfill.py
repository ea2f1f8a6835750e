"""Multi-year backfill of annual compensation into a table partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.gold.impact import Impact
from curbledger.operators.joins import lookup_join
from curbledger.rules import Policy
from curbledger.storage.files import glob_paths
from curbledger.storage.publishing import get_current_copy_path, is_published, publish

# The leading underscore makes Spark skip this directory during partition discovery.
BACKFILL_DIR = "_redone"

ARCHIVE_SCHEMA = "business_id STRING, closed_days BIGINT, annual_compensation_ils DOUBLE, compensation_year INT"


def compute_compensation_by_year(impact: Impact, policy: Policy) -> DataFrame:
    """Compute compensation per business and year, applying the same rate and cap to all years."""
    segment_years = impact.impacted.groupBy(
        expr("segment_id AS assigned_segment_id"),
        expr("year(affected_date) AS compensation_year"),
    ).agg(expr(f"{day_sets.collect('affected_date')} AS blocked"))
    return lookup_join(
        impact.businesses, segment_years, ["assigned_segment_id"], "inner"
    ).selectExpr(
        "compensation_year",
        "business_id",
        f"{day_sets.count('blocked')} AS closed_days",
        f"{day_sets.count('blocked')} * {policy.daily_amount()} AS annual_compensation_ils",
    )


def write_archive(
    annual: DataFrame, archive_path: str, only_year: int | None = None
) -> None:
    """Atomically overwrite the whole archive, or just ``only_year`` even if it now has no rows.

    A backfilled year is published inside the archive's current copy and overrides that year's
    partition until the next full overwrite.
    """
    spark = annual.sparkSession
    if only_year is None:
        writer = annual.write.option("partitionOverwriteMode", "static").mode(
            "overwrite"
        )
        publish(spark, archive_path, writer.partitionBy("compensation_year").parquet)
        return
    if not is_published(spark, archive_path):
        write_archive(annual.limit(0), archive_path)
    writer = annual.filter(f"compensation_year = {only_year}").write.mode("overwrite")
    publish(
        spark,
        f"{get_current_copy_path(spark, archive_path)}/{BACKFILL_DIR}/{only_year}",
        writer.parquet,
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive, with backfilled years overriding their original partitions."""
    current_path = get_current_copy_path(spark, archive_path)
    reader = spark.read.schema(ARCHIVE_SCHEMA)
    archive = reader.parquet(current_path)
    for year_path in glob_paths(spark, f"{current_path}/{BACKFILL_DIR}/*"):
        if is_published(spark, year_path):
            other_years = archive.filter(
                f"compensation_year != {int(year_path.rpartition('/')[2])}"
            )
            archive = other_years.unionByName(
                reader.parquet(get_current_copy_path(spark, year_path))
            )
    return archive.selectExpr("compensation_year", "* EXCEPT (compensation_year)")
