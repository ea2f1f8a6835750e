"""Incremental batch merges into the stored silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbledger.operators.joins import lookup_join
from curbledger.silver.businesses import VERSION_ORDER
from curbledger.silver.closures import (
    DAY_COLUMNS,
    DAY_DETAIL_COLUMNS,
    expand_notices,
    deduplicate_days,
    parse_notices,
)
from curbledger.sources.tables import loaded_before
from curbledger.storage.merge_table import MergeTable, content_fingerprint
from curbledger.storage.scratch import materialize


def merge_businesses(table: MergeTable, batch_id: str, records: DataFrame) -> DataFrame:
    """Upsert a batch of business records into a table keyed by ``business_id``.

    A stored record is only replaced by one that ranks higher in ``VERSION_ORDER``, so the merge
    is idempotent and ignores late-arriving older versions. Returns each written ``business_id``
    with its ``action``.
    """
    records = materialize(records)
    version_sql = f"struct({', '.join(VERSION_ORDER)})"
    stored_versions = table.read_around(records).selectExpr(
        "business_id", f"{version_sql} AS stored_version"
    )
    changes = materialize(
        records.join(stored_versions, "business_id", "left")
        .filter(f"stored_version IS NULL OR {version_sql} > stored_version")
        .selectExpr(
            *records.columns,
            "IF(stored_version IS NULL, 'inserted', 'updated') AS action",
        )
    )
    table.upsert(batch_id, changes.drop("action"))
    return changes.select("business_id", "action")


def _expand_days_with_load_time(notices: DataFrame) -> DataFrame:
    return expand_notices(notices).selectExpr(
        *DAY_COLUMNS, "bronze_ingested_at_utc AS loaded_at"
    )


def get_closure_day_table(raw_notices: DataFrame, path: str) -> MergeTable:
    """Return the closure-day merge table at ``path``, deriving its schema from ``raw_notices``.

    Each closure also has a marker row with a null date. It records the latest load time even if
    that load produced no days, so that an older load cannot restore deleted days.
    """
    schema = _expand_days_with_load_time(parse_notices(raw_notices)).schema.toNullable()
    return MergeTable(raw_notices.sparkSession, path, ["closure_id"], schema)


def merge_closures(table: MergeTable, batch_id: str, raw_notices: DataFrame) -> None:
    """Merge a batch of raw notices, unless ``batch_id`` has already been committed.

    A newer load replaces all stored days of a closure, covering inserts, updates and deletes. A
    load with the same timestamp is combined with the stored days, and an older load is ignored.
    """
    if batch_id in table.batches():
        return
    notices = materialize(parse_notices(raw_notices).filter("closure_id IS NOT NULL"))
    stored = table.read_around(notices)
    stored_loads = stored.filter("affected_date IS NULL")
    accepted_loads = materialize(
        notices.selectExpr(
            "closure_id", "bronze_ingested_at_utc AS loaded_at", "NULL AS stored_at"
        )
        .union(stored_loads.selectExpr("closure_id", "NULL", "loaded_at"))
        .groupBy("closure_id")
        .agg(expr("max(loaded_at) AS loaded_at"), expr("max(stored_at) AS stored_at"))
        .filter("loaded_at >= coalesce(stored_at, loaded_at)")
    )
    load_markers = accepted_loads.drop("stored_at")
    candidate_days = _expand_days_with_load_time(notices)
    if not accepted_loads.filter("loaded_at = stored_at").isEmpty():
        candidate_days = candidate_days.unionByName(
            stored.filter("affected_date IS NOT NULL")
        )
    latest_days = lookup_join(
        candidate_days, load_markers, load_markers.columns, "left_semi"
    )
    deduplicated_days = deduplicate_days(
        latest_days, [*DAY_DETAIL_COLUMNS, "loaded_at"]
    )
    table.upsert(
        batch_id, deduplicated_days.unionByName(load_markers, allowMissingColumns=True)
    )


def merge_closures_by_year(table: MergeTable, raw_notices: DataFrame) -> None:
    """Merge an archive of notices as one batch per ingestion year, skipping committed batches.

    The batch ID includes a content fingerprint, so a year whose data has changed is merged again.
    """
    notices_by_year = raw_notices.groupBy(F.year("bronze_ingested_at_utc"))
    for year, fingerprint in sorted(
        notices_by_year.agg(content_fingerprint(raw_notices.columns)).collect()
    ):
        year_filter = ~loaded_before(f"{year:04d}-01-01") & loaded_before(
            f"{year + 1:04d}-01-01"
        )
        merge_closures(
            table, f"notices-of-{year}@{fingerprint}", raw_notices.filter(year_filter)
        )


def read_current_closure_days(table: MergeTable) -> DataFrame:
    """Read the stored closure days with their notices' ``loaded_at``, excluding marker rows."""
    return table.read().filter("affected_date IS NOT NULL")
