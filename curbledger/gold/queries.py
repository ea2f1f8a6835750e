"""Settlement steps exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold import audits, chains, compensation, payouts
from curbledger.gold.loading import (
    load_business_annual,
    load_compensation,
    load_flagged_impact,
    load_impact,
    load_street_level_inputs,
)
from curbledger.rules import PayoutLimits, Policy
from curbledger.session import run_concurrently
from curbledger.silver.loading import load_closure_days, load_segments
from curbledger.silver.street_map import StreetMap, build_map_rows
from curbledger.storage.scratch import materialize


def closure_chain_anchors(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each closed street's segment count and the two anchors that bound the closure."""
    closure_days, segments = run_concurrently(
        spark,
        lambda: materialize(load_closure_days(spark, data_dir, policy.year)),
        lambda: materialize(
            build_map_rows(load_segments(spark, data_dir)).drop("edges")
        ),
    )
    return chains.compute_chain_anchors(closure_days, segments)


def gold_impacted_segments(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the segments blocked by each closure on each day of the year."""
    closure_days, street_map = run_concurrently(
        spark,
        lambda: materialize(load_closure_days(spark, data_dir, policy.year)),
        lambda: StreetMap.of(load_segments(spark, data_dir)),
    )
    return chains.impacted_segments(closure_days, street_map)


def gold_daily_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the capped daily amount for every business on a blocked segment, municipal or not."""
    return compensation.compute_daily_compensation(
        load_compensation(spark, data_dir, policy)
    )


def gold_payout_assignment(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    limits: PayoutLimits = PayoutLimits(),
) -> DataFrame:
    """Return daily payouts for every non-municipal business on a street named in a closure."""
    closure_days, businesses = load_street_level_inputs(spark, data_dir, policy.year)
    schedule = payouts.build_assignment_schedule(
        closure_days, businesses, policy
    ).materialized()
    payouts.check_payouts("the assignment model", schedule, businesses, limits)
    return payouts.payout_rows(schedule.business_days())


def gold_payout_precision(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    limits: PayoutLimits = PayoutLimits(),
) -> DataFrame:
    """Return daily payouts for every non-municipal business whose assigned segment was blocked."""
    impact = load_flagged_impact(spark, data_dir, policy.year)
    schedule = payouts.build_precision_schedule(impact, policy).materialized()
    payouts.check_payouts("the precision model", schedule, impact.businesses, limits)
    return payouts.payout_rows(schedule.business_days())


def gold_audit_assignment(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return closed streets with no payable business and closures with no attributed payout."""
    closure_days, businesses = load_street_level_inputs(spark, data_dir, policy.year)
    schedule = payouts.build_assignment_schedule(closure_days, businesses, policy)
    return audits.assignment_audit(closure_days, businesses, schedule.paid_days())


def gold_audit_precision(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return blocked segments and closure days with no payout under the segment-level model."""
    impact = load_flagged_impact(spark, data_dir, policy.year)
    return audits.precision_audit(
        impact, payouts.build_precision_schedule(impact, policy).paid_days()
    )


def gold_business_annual(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return each business's annual compensation, cost per area and cap utilization."""
    return load_business_annual(spark, data_dir, policy)


def gold_street_annual(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return annual compensation by closed street and business street name."""
    return compensation.aggregate_street_annual(
        load_compensation(spark, data_dir, policy), policy
    )


def gold_dashboard_metrics(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return annual business metrics joined to street totals, one row per street name spelling."""
    impact = load_impact(spark, data_dir, policy.year)
    return compensation.build_dashboard_metrics(
        *compensation.build_annual_tables(impact, policy), policy
    )
