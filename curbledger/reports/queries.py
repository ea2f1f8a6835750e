"""Report query entry points that read from a directory of input tables."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.chains import impacted_segments
from curbledger.gold.compensation import (
    aggregate_business_annual,
    get_compensated_businesses,
    build_compensation_schedule,
    aggregate_street_annual,
    aggregate_street_totals,
)
from curbledger.gold.impact import AMOUNTS_PROJECTION
from curbledger.gold.loading import (
    load_business_annual,
    load_cleaned_inputs,
    load_compensation,
    load_flagged_impact,
    load_impact,
    load_settlement,
)
from curbledger.gold.payouts import build_precision_schedule
from curbledger.reports import (
    budget,
    closures,
    comparison,
    dashboard,
    sensitivity,
    statements,
)
from curbledger.rules import MatchThresholds, Policy
from curbledger.session import run_concurrently
from curbledger.silver.loading import load_notices
from curbledger.storage.scratch import materialize, new_scratch_path

THRESHOLD_SCENARIOS = tuple(
    MatchThresholds(*thresholds_m)
    for thresholds_m in product((100, 400), (500, 1000, 2000), (100, 300))
)


def businesses_by_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Rank all compensated businesses by annual amount and add the cumulative share."""
    return dashboard.rank_businesses(
        load_business_annual(spark, data_dir, policy), policy.year
    )


def top_compensated_streets(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the top 20 streets by compensation, for the bar chart."""
    streets = aggregate_street_annual(
        load_compensation(spark, data_dir, policy), policy
    )
    return dashboard.get_top_streets(streets, policy.year)


def dashboard_metrics_per_business(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return one row per business with its street's totals; business amounts are safe to sum."""
    impact = load_impact(spark, data_dir, policy.year)
    street_totals = aggregate_street_totals(build_compensation_schedule(impact, policy))
    return dashboard.with_street_totals(
        materialize(aggregate_business_annual(impact, policy)), street_totals
    )


def compensation_heatmap(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Aggregate annual compensation per 250-metre grid cell, for the map layer."""
    return dashboard.build_heatmap(load_business_annual(spark, data_dir, policy))


def cost_per_area_histogram(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Build a histogram of annual compensation per square metre."""
    return dashboard.build_cost_histogram(load_business_annual(spark, data_dir, policy))


def utilization_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute daily cap utilization overall and per business usage."""
    return dashboard.compute_cap_utilization(
        load_business_annual(spark, data_dir, policy), policy
    )


def approx_compensation_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute approximate quantiles of annual compensation per business usage."""
    return dashboard.compute_compensation_quantiles(
        load_business_annual(spark, data_dir, policy)
    )


def model_comparison_by_business(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compare each business's compensation under the two payout models."""
    return comparison.compare_by_business(load_settlement(spark, data_dir, policy))


def model_comparison_by_street(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Measure the agreement between the two payout models per street."""
    return comparison.compare_by_street(load_settlement(spark, data_dir, policy))


def payout_cube(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Aggregate payouts by month, closure category and usage, with all subtotals."""
    return budget.build_payout_cube(
        load_settlement(spark, data_dir, policy, AMOUNTS_PROJECTION).both_models()
    )


def daily_spend_running(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute daily, trailing and cumulative spend over the year for both models."""
    return budget.compute_running_spend(
        load_settlement(spark, data_dir, policy).both_models(), policy.year
    )


def rate_cap_scenarios(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    rates: Sequence[int] = (50, 100, 150),
    caps: Sequence[int] = (5_000, 10_000, 20_000),
) -> DataFrame:
    """Compute the annual cost of both models under alternative daily rates and caps."""
    schedule = load_settlement(spark, data_dir, policy).both_models()
    return budget.price_scenarios(schedule, rates, caps)


def approx_paid_businesses(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    summary_dir: str | None = None,
) -> DataFrame:
    """Write monthly summaries and use them to estimate distinct paid businesses per month range."""
    summary_path = (
        f"{summary_dir or new_scratch_path(spark, 'summaries')}/monthly_payouts"
    )
    summaries = budget.build_monthly_summaries(
        load_settlement(spark, data_dir, policy).both_models()
    )
    summaries.write.parquet(summary_path, mode="overwrite")
    return budget.estimate_paid_by_month_range(
        spark.read.schema(summaries.schema).parquet(summary_path)
    )


def holder_statements(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Break down compensation per holder to reconcile the annual tables with payouts."""
    impact = load_flagged_impact(spark, data_dir, policy.year)
    return statements.summarize_by_holder(get_compensated_businesses(impact, policy))


def business_closure_spells(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Group segment-level payouts into one statement line per period of consecutive closed days."""
    impact = load_flagged_impact(spark, data_dir, policy.year)
    return statements.find_consecutive_paid_periods(
        build_precision_schedule(impact, policy)
    )


def payout_review_sample(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return a deterministic, weighted sample of segment-level payouts for manual review."""
    impact = load_flagged_impact(spark, data_dir, policy.year)
    return statements.stratified_sample(
        build_precision_schedule(impact, policy).materialized()
    )


def closure_cost_attribution(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Attribute compensation to the closures that caused it."""
    impact = load_impact(spark, data_dir, policy.year)
    return closures.attribute_costs(
        impact.impacted, build_compensation_schedule(impact, policy)
    )


def street_closure_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's net closed duration and the overlap between its closures."""
    return closures.compute_street_overlaps(load_notices(spark, data_dir))


def match_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    scenarios: Sequence[MatchThresholds] = THRESHOLD_SCENARIOS,
    baseline: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Compute segment assignments and annual cost under alternative matching thresholds."""
    closure_days, street_map, business_records = load_cleaned_inputs(
        spark, data_dir, policy.year
    )
    assignments, impacted = run_concurrently(
        spark,
        lambda: materialize(
            sensitivity.aggregate_assignments_by_scenario(
                business_records, street_map, scenarios, baseline, policy
            )
        ),
        lambda: impacted_segments(closure_days, street_map),
    )
    return sensitivity.price_assignments(assignments, impacted, scenarios)
