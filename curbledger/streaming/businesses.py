"""Streaming jobs for the business register. Results are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from curbledger.bronze.features import extract_business_rows
from curbledger.session import run_concurrently
from curbledger.silver.businesses import (
    RECORD_COLUMNS,
    VERSION_ORDER,
    get_eligible_versions,
)
from curbledger.sources.feed_pages import parse_fetches
from curbledger.sources.tables import SCHEMAS, build_string_schema
from curbledger.storage.merge_table import MergeTable
from curbledger.storage.scratch import materialized_briefly
from curbledger.streaming.job import StreamJob, batch_name, upsert_job

PAGE_FEATURE_SCHEMA = (
    "page_number INT, page_position INT, fetch_id BIGINT, feed_position BIGINT, "
    + build_string_schema(
        "business_id", "object_id", "attributes_json", "geometry_json", "feature_json"
    )
)


def get_failed_fetches_table(spark: SparkSession, job_dir: str) -> MergeTable:
    """Return the dead-letter table of ``page_features``: raw failed fetches plus ``status``."""
    schema = f"{SCHEMAS['business_pages']}, status STRING"
    return MergeTable(spark, f"{job_dir}/failed", ["fetch_id"], schema)


def page_features(fetches_df: DataFrame, job_dir: str) -> StreamJob:
    """Upsert the features of each page's latest successful fetch, replacing earlier fetches.

    An empty page is stored as a tombstone row with a null position, so older fetches are ignored.
    """
    spark = fetches_df.sparkSession
    table = MergeTable(spark, f"{job_dir}/table", ["page_number"], PAGE_FEATURE_SCHEMA)

    def get_feature_updates(parsed_df: DataFrame) -> DataFrame:
        stored_df = table.read_around(parsed_df).groupBy("page_number").max("fetch_id")
        newer_fetches_df = (
            parsed_df.filter("status = 'good'")
            .groupBy("page_number")
            .agg(expr("max(fetch_id) AS fetch_id"))
            .join(stored_df.toDF("page_number", "stored_id"), "page_number", "left")
            .filter("stored_id IS NULL OR fetch_id > stored_id")
        )
        return extract_business_rows(
            parsed_df.join(newer_fetches_df, "fetch_id", "left_semi")
            .selectExpr("*", "posexplode_outer(features) AS (page_position, feature)")
            .selectExpr(
                "page_number",
                "page_position",
                "fetch_id",
                "bigint(result_offset) + page_position AS feed_position",
                "feature",
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        payload_if_failed = expr("IF(status = 'good', NULL, payload_json)")
        parsed_df = parse_fetches(batch_df).withColumn(
            "payload_json", payload_if_failed
        )
        with materialized_briefly(parsed_df) as materialized_df:
            failed_df = materialized_df.filter("status != 'good'").select(
                *batch_df.columns, "status"
            )
            run_concurrently(
                spark,
                lambda: get_failed_fetches_table(spark, job_dir).upsert(
                    batch_name(batch_id), failed_df
                ),
                lambda: table.upsert(
                    batch_name(batch_id), get_feature_updates(materialized_df)
                ),
            )

    writer = fetches_df.writeStream.foreachBatch(upsert_batch)
    return StreamJob(
        writer, job_dir, lambda: table.read().filter("page_position IS NOT NULL")
    )


def latest_businesses(
    bronze_df: DataFrame, ineligible_usages_df: DataFrame, job_dir: str
) -> StreamJob:
    """Maintain each business's latest eligible version by ``VERSION_ORDER`` and a version count."""
    value_columns = [
        name for name in RECORD_COLUMNS if name not in ("business_id", *VERSION_ORDER)
    ]
    latest_df = (
        get_eligible_versions(bronze_df, ineligible_usages_df)
        .groupBy("business_id")
        .agg(
            F.max(struct(*VERSION_ORDER, *value_columns)).alias("kept"),
            expr("count(*) AS versions"),
        )
        .select("business_id", "kept.*", "versions")
    )
    return upsert_job(latest_df, ["business_id"], job_dir)
