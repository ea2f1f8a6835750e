"""Parse fetched pages of a paginated feature feed and extract features from successful fetches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from curbledger.functions.json_text import parse_escaped_struct
from curbledger.operators.columns import with_columns_evaluated_once
from curbledger.operators.joins import lookup_join
from curbledger.operators.scans import with_adjacent_value, with_running_total
from curbledger.quality.gates import require_non_empty
from curbledger.storage.scratch import materialize

log = logging.getLogger(__name__)

PAGE_PAYLOAD_SCHEMA = (
    "features ARRAY<STRING>, error STRING, exceededTransferLimit BOOLEAN"
)
PAGE_FILE_PATTERN = r"^page-(\d+)-offset-(\d+)-fetch-(\d+)\.json$"

# Page numbers are 32-bit, so this yields at most 65,536 chunks of up to 65,536 pages each.
PAGE_CHUNK = "shiftright(page_number, 16)"


def read_page_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read fetches from files named ``page-<number>-offset-<offset>-fetch-<id>.json``."""

    def file_name_group_expr(group: int) -> str:
        return f"regexp_extract(_metadata.file_name, r'{PAGE_FILE_PATTERN}', {group})"

    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="page-*-offset-*-fetch-*.json"
    )
    return files_df.selectExpr(
        f"bigint({file_name_group_expr(3)}) AS fetch_id",
        f"int({file_name_group_expr(1)}) AS page_number",
        f"int({file_name_group_expr(2)}) AS result_offset",
        "value AS payload_json",
        "_metadata.file_path AS source_url",
    )


def parse_fetches(fetches_df: DataFrame) -> DataFrame:
    """Add each fetch's ``status`` (good, error or unreadable) and, if good, its parsed payload.

    ``features`` holds one escaped JSON string per element. Also supports streaming DataFrames.
    """
    # Parsing an element as STRING strips its quotes, so re-parse the rare non-object as a variant.
    variant_expr = (
        "try_variant_get(try_parse_json(payload_json), concat('$.features[', i, ']'))"
    )
    features_expr = f"""transform(coalesce(_page.features, array()), (element, i) -> CASE
        WHEN element IS NULL THEN 'null'
        WHEN startswith(element, '{{') THEN element
        ELSE coalesce(to_json({variant_expr}), 'null')
    END)"""
    status_expr = """CASE
        WHEN _page IS NULL THEN 'unreadable' WHEN _page.error IS NOT NULL THEN 'error' ELSE 'good'
    END"""
    return (
        with_columns_evaluated_once(
            fetches_df, _page=parse_escaped_struct("payload_json", PAGE_PAYLOAD_SCHEMA)
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (_page)",
            f"IF(status = 'good', {features_expr}, NULL) AS features",
            "IF(status = 'good', coalesce(array_size(_page.features), 0), NULL) AS feature_count",
            "IF(status = 'good', _page.exceededTransferLimit IS TRUE, NULL)"
            " AS exceeded_transfer_limit",
        )
    )


def summarise_fetches(
    fetches_df: DataFrame, feed: str, *extra_columns: str
) -> DataFrame:
    """Materialize one row per fetch, without the raw payload, to avoid parsing payloads twice."""
    return materialize(
        parse_fetches(fetches_df).select(
            lit(feed).alias("feed"),
            "fetch_id",
            "page_number",
            "result_offset",
            "status",
            "feature_count",
            "exceeded_transfer_limit",
            *extra_columns,
        )
    )


def _get_latest_successful_fetches(summary_df: DataFrame) -> DataFrame:
    return (
        summary_df.filter("status = 'good'")
        .groupBy("feed", "page_number")
        .agg(
            expr("max(fetch_id) AS fetch_id"),
            expr("max_by(feature_count, fetch_id) AS feature_count"),
            expr(
                "max_by(bigint(result_offset) + feature_count, fetch_id) AS end_offset"
            ),
        )
    )


def build_page_log(summary_df: DataFrame) -> DataFrame:
    """Classify each fetch as used, superseded, error or unreadable, and compute offset gaps.

    A positive ``offset_gap`` is the number of features missing immediately before a used page.
    """
    used_df = with_adjacent_value(
        _get_latest_successful_fetches(summary_df),
        "end_offset",
        "previous_end",
        group=["feed"],
        chunk=PAGE_CHUNK,
        order="page_number",
    ).selectExpr("feed", "fetch_id", "coalesce(previous_end, 0) AS expected_offset")
    status_expr = "IF(status != 'good', status, IF(expected_offset IS NULL, 'superseded', 'used'))"
    return summary_df.join(used_df, ["feed", "fetch_id"], "left").selectExpr(
        "feed",
        "fetch_id",
        "page_number",
        "result_offset",
        f"{status_expr} AS status",
        "feature_count",
        "exceeded_transfer_limit",
        "result_offset - expected_offset AS offset_gap",
    )


def log_fetch_failures(summary_df: DataFrame, feed: str) -> None:
    """Log how many fetches of a feed returned an error or could not be parsed."""
    error_count, unreadable_count = summary_df.selectExpr(
        "count_if(status = 'error')", "count_if(status = 'unreadable')"
    ).first()
    if error_count or unreadable_count:
        log.warning(
            "%s feed: %d failed and %d unreadable fetches",
            feed,
            error_count,
            unreadable_count,
        )


def extract_latest_features(
    fetches_df: DataFrame, feed: str, may_be_empty: bool = False
) -> DataFrame:
    """Explode each page's latest successful fetch into one row per escaped JSON ``feature``.

    ``feature_index`` spans the whole feed. Each page's start index comes from a running total
    over pages, which avoids sorting the features.
    Raises if the feed has no features, unless ``may_be_empty`` is set.
    """
    summary_df = summarise_fetches(fetches_df, feed, "features", "source_url")
    log_fetch_failures(summary_df, feed)
    if not may_be_empty:
        require_non_empty(summary_df.filter("feature_count > 0"), f"the {feed} feed")
    page_starts_df = with_running_total(
        _get_latest_successful_fetches(summary_df).filter("feature_count > 0"),
        "feature_count",
        "features_so_far",
        group=["feed"],
        chunk=PAGE_CHUNK,
        order="page_number",
    ).selectExpr("fetch_id", "features_so_far - feature_count AS first_index")
    return (
        lookup_join(summary_df, page_starts_df, ["fetch_id"], "inner")
        .selectExpr("*", "posexplode(features) AS (page_position, feature)")
        .selectExpr(
            "first_index + page_position AS feature_index",
            "page_number",
            "result_offset",
            "feature",
            "source_url AS bronze_source_url",
        )
    )
