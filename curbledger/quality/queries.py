"""Data quality checks and audit views exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.audits import precision_audit
from curbledger.gold.impact import AMOUNTS_PROJECTION
from curbledger.gold.loading import (
    load_flagged_impact,
    load_settlement,
    load_street_level_inputs,
)
from curbledger.gold.payouts import (
    build_assignment_schedule,
    payout_rows,
    build_precision_schedule,
)
from curbledger.gold.queries import gold_audit_assignment
from curbledger.gold.settlement import union_model_results
from curbledger.quality import follow_up, payouts, street_map
from curbledger.quality.gates import warn_if_missing_geometry
from curbledger.rules import MatchThresholds, PayoutLimits, Policy
from curbledger.silver.closures import explode_named_streets
from curbledger.silver.loading import load_notices, load_register_and_map, load_segments
from curbledger.silver.matching import assign_segments
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize


def segment_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw segments with usable geometry, and warn if no segment has geometry."""
    raw_segments_df = read_table(spark, data_dir, "street_segments")
    warn_if_missing_geometry(raw_segments_df)
    return street_map.compute_geometry_counts(raw_segments_df)


def segment_match_qa(
    spark: SparkSession, data_dir: str, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Summarize business-to-segment match quality by matching method."""
    businesses_df = assign_segments(*load_register_and_map(spark, data_dir), thresholds)
    return street_map.summarize_match_quality(
        materialize(businesses_df), thresholds.near_m
    )


def house_range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments of the same street whose overlapping house ranges make addresses ambiguous."""
    return street_map.find_overlapping_house_ranges(load_segments(spark, data_dir))


def unmatched_street_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match for each closure street name missing from the street map."""
    closure_streets_df = explode_named_streets(load_notices(spark, data_dir))
    return street_map.suggest_streets(
        closure_streets_df, load_segments(spark, data_dir)
    )


def payout_validation_checks(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    limits: PayoutLimits = PayoutLimits(),
) -> DataFrame:
    """Report the date range, maximum payout, duplicates, row count and total for both models."""
    settlement = load_settlement(spark, data_dir, policy)
    payouts_df = union_model_results(
        payout_rows(settlement.assignment.business_days()),
        payout_rows(settlement.precision.business_days()),
    )
    return payouts.validate_payouts(
        payouts_df, settlement.impact.businesses.count(), limits
    )


def closure_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return a reconciliation showing each closure in the year is paid or audited in both models."""
    return payouts.reconcile_closures(
        load_settlement(spark, data_dir, policy, AMOUNTS_PROJECTION)
    )


def audit_reason_distribution(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Count audit rows by reason for both models, most frequent first."""
    settlement = load_settlement(spark, data_dir, policy, AMOUNTS_PROJECTION)
    return payouts.compute_reason_distribution(settlement.audits())


def audit_newest_first(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the full street-level audit sorted by date descending."""
    return payouts.sort_audit_by_date_desc(
        gold_audit_assignment(spark, data_dir, policy)
    )


def unmatched_street_causes(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Report streets that fail the segment-level model, the reasons, and which source lacks them."""
    impact = load_flagged_impact(spark, data_dir, policy.year, AMOUNTS_PROJECTION)
    audit_df = precision_audit(
        impact, build_precision_schedule(impact, policy).paid_days()
    )
    return payouts.summarize_reasons_by_street(audit_df, impact)


def audit_worklist(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the deduplicated street-level audit, with one row per closure, street and reason."""
    return follow_up.build_review_worklist(
        gold_audit_assignment(spark, data_dir, policy)
    )


def unpaid_business_reasons(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each business with no payout under the segment-level model, and the reason."""
    return follow_up.explain_unpaid_businesses(
        load_flagged_impact(spark, data_dir, policy.year), policy
    )


def double_payment_suspects(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Find holders that the street-level model pays for multiple businesses on the same street."""
    days_df, businesses_df = load_street_level_inputs(spark, data_dir, policy.year)
    return follow_up.find_duplicate_holders(
        build_assignment_schedule(days_df, businesses_df, policy), policy
    )


def conflicting_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closures whose notices have conflicting streets, timestamps or categories."""
    return follow_up.find_conflicting_closures(load_notices(spark, data_dir))


def municipal_payout_leaks(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Find paid businesses that are likely municipal but were missed by the holder name filter."""
    markers_df = read_table(spark, data_dir, "municipal_markers")
    return follow_up.find_suspected_municipal_payouts(
        load_settlement(spark, data_dir, policy), markers_df
    )
