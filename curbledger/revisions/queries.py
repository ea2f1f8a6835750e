"""Merge, history, restatement and backfill queries over a directory of input tables.

Queries that persist a table write it under ``table_dir``, or to a new shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.compensation import get_compensated_businesses
from curbledger.gold.impact import AMOUNTS_PROJECTION, Impact, assess_impact
from curbledger.gold.loading import load_cleaned_inputs, load_impact
from curbledger.revisions import backfill, history, merges, restatement
from curbledger.rules import Policy
from curbledger.session import run_concurrently
from curbledger.silver.businesses import (
    AMOUNT_COLUMNS,
    build_business_records,
    get_eligible_versions,
)
from curbledger.silver.closures import DAY_KEY, closure_days
from curbledger.sources.tables import loaded_before, read_table
from curbledger.storage.scratch import materialize, new_scratch_path


def _table_path(spark: SparkSession, table_dir: str | None, table_name: str) -> str:
    return f"{table_dir or new_scratch_path(spark, 'tables')}/{table_name}"


def _load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_table(spark, data_dir, "business_features")
    ineligible_usages = read_table(spark, data_dir, "ineligible_usages")
    return history.build_validity_periods(
        get_eligible_versions(features, ineligible_usages)
    )


def closure_days_merge(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge notices year by year and return the resulting closure-day table."""
    raw_notices = read_table(spark, data_dir, "street_closures")
    table = merges.get_closure_day_table(
        raw_notices, _table_path(spark, table_dir, "closure_days")
    )
    merges.merge_closures_by_year(table, raw_notices)
    return merges.read_current_closure_days(table).select(
        *DAY_KEY,
        "street_role",
        "closure_start_ts",
        "closure_end_ts",
        "main_street_id",
        "t_sug",
        "loaded_at",
    )


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business register's history as SCD Type 2 validity periods."""
    return _load_periods(spark, data_dir).drop("is_first")


def compensation_as_of(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute compensation using the area as of each closed day rather than the latest area."""
    impact, periods = run_concurrently(
        spark,
        lambda: load_impact(spark, data_dir, policy.year),
        lambda: materialize(_load_periods(spark, data_dir)),
    )
    return history.reprice_as_of(
        get_compensated_businesses(impact, policy), periods, policy
    )


def payout_restatement(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute payout corrections caused by notices and business versions loaded after year end."""
    loaded_by_year_end = loaded_before(f"{policy.year + 1:04d}-01-01")
    notices = read_table(spark, data_dir, "street_closures").filter(loaded_by_year_end)
    features = read_table(spark, data_dir, "business_features").filter(
        loaded_by_year_end
    )
    ineligible_usages = read_table(spark, data_dir, "ineligible_usages")
    municipal_markers = read_table(spark, data_dir, "municipal_markers")
    (new_days, street_map, new_records), old_days, old_records = run_concurrently(
        spark,
        lambda: load_cleaned_inputs(spark, data_dir, policy.year, AMOUNTS_PROJECTION),
        lambda: materialize(closure_days(notices, policy.year)),
        lambda: materialize(
            build_business_records(features, ineligible_usages).select(*AMOUNT_COLUMNS)
        ),
    )

    def build_flagged_impact(days: DataFrame, records: DataFrame) -> Impact:
        impact = assess_impact(days, street_map, records, detail=AMOUNTS_PROJECTION)
        return impact.with_municipal_flag(municipal_markers)

    old_impact, new_impact = run_concurrently(
        spark,
        lambda: build_flagged_impact(old_days, old_records),
        lambda: build_flagged_impact(new_days, new_records),
    )
    return restatement.diff_payouts(old_impact, new_impact, policy)


def multi_year_backfill(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    only_year: int | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill annual compensation for all years, or just ``only_year``, and return the archive."""
    archive_path = _table_path(spark, table_dir, "annual_compensation")
    impact = load_impact(spark, data_dir, only_year, AMOUNTS_PROJECTION)
    annual = backfill.compute_compensation_by_year(impact, policy)
    backfill.write_archive(annual, archive_path, only_year)
    return backfill.read_archive(spark, archive_path)
