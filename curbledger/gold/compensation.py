"""Daily and annual compensation for businesses on blocked segments, including municipal ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.gold.impact import Impact
from curbledger.gold.schedule import Schedule
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.operators.ranking import first_per_key
from curbledger.rules import Policy
from curbledger.session import run_concurrently
from curbledger.silver.closures import DURATION_SQL
from curbledger.storage.scratch import materialize


def build_blocked_calendars(impacted: DataFrame) -> DataFrame:
    """Aggregate one year's blocked dates into a ``blocked`` day set per segment."""
    blocked_days = expr(f"{day_sets.collect('affected_date')} AS blocked")
    return impacted.groupBy("segment_id").agg(blocked_days)


def _build_segment_members(impact: Impact, policy: Policy) -> DataFrame:
    return impact.businesses.filter("assigned_segment_id IS NOT NULL").selectExpr(
        "*", "assigned_segment_id AS cohort", f"{policy.daily_amount()} AS daily_ils"
    )


def build_compensation_schedule(impact: Impact, policy: Policy) -> Schedule:
    """Build a schedule with one cohort per segment, attributing each day to its longest closure."""
    longest_closures = first_per_key(
        impact.impacted,
        ["segment_id", "affected_date"],
        [f"{DURATION_SQL} DESC", "closure_id DESC"],
    )
    cohort_days = longest_closures.selectExpr(
        "segment_id AS cohort",
        "affected_date AS date",
        "closure_id",
        "main_street_signature",
        "main_street_name_raw",
    )
    return Schedule(_build_segment_members(impact, policy), cohort_days)


def compute_daily_compensation(schedule: Schedule) -> DataFrame:
    """Return one row per business and compensated day."""
    return schedule.business_days().selectExpr(
        "business_id",
        "date AS compensation_date",
        "closure_id",
        "main_street_signature AS street_signature",
        "main_street_name_raw AS closure_street_name_raw",
        "street_name_raw AS business_street_name_raw",
        "business_usage",
        "shetach",
        "assigned_segment_id",
        "daily_ils AS daily_compensation_ils",
    )


def get_compensated_businesses(impact: Impact, policy: Policy) -> DataFrame:
    """Return businesses with at least one closed day, adding ``calendar`` and ``closed_days``.

    ``first_signature`` is the street of the closure that the earliest closed day is attributed to.
    """
    attribution_order = f"struct(-unix_date(affected_date), {DURATION_SQL}, closure_id)"
    segment_calendars = impact.impacted.groupBy(expr("segment_id AS cohort")).agg(
        expr(f"{day_sets.collect('affected_date')} AS calendar"),
        expr(f"max_by(main_street_signature, {attribution_order}) AS first_signature"),
    )
    return lookup_join(
        _build_segment_members(impact, policy), segment_calendars, ["cohort"], "inner"
    ).selectExpr("*", f"{day_sets.count('calendar')} AS closed_days")


def aggregate_business_annual(impact: Impact, policy: Policy) -> DataFrame:
    """Compute each business's annual total, cost per area and daily cap utilization."""
    annual_amount = "closed_days * daily_ils"
    max_amount = f"closed_days * double({policy.cap_ils})"
    return get_compensated_businesses(impact, policy).selectExpr(
        "business_id",
        "street_name_raw AS business_street_name_raw",
        "first_signature AS street_signature",
        "house_number",
        "business_usage",
        "shetach",
        "x_coord",
        "y_coord",
        "geometry_json",
        f"closed_days AS eligible_closed_days_{policy.year}",
        f"{annual_amount} AS annual_compensation_ils",
        f"{policy.year} AS compensation_year",
        f"{max_amount} AS theoretical_max_compensation_ils",
        f"IF(shetach > 0, {annual_amount} / shetach, 0D) AS cost_per_area",
        f"100 * daily_ils / {policy.cap_ils} AS compensation_utilization_pct",
    )


def aggregate_street_totals(schedule: Schedule, *group_columns: str) -> DataFrame:
    """Aggregate ``businesses``, ``days`` and ``total_ils`` by closed street and ``group_columns``.

    ``group_columns`` are columns of ``schedule.members``. Each business belongs to exactly one
    cohort, so summing cohort sizes gives a distinct business count.
    """
    street_days = schedule.days.groupBy("cohort", "main_street_signature").agg(
        expr(f"{day_sets.collect('date')} AS calendar"), expr("count(*) AS closed_days")
    )
    return (
        lookup_join(
            schedule.cohort_totals(*group_columns), street_days, ["cohort"], "inner"
        )
        .groupBy(expr("main_street_signature AS street_signature"), *group_columns)
        .agg(
            expr("sum(businesses) AS businesses"),
            expr(f"{day_sets.merge('calendar')} AS calendar"),
            expr("sum(daily_ils * closed_days) AS total_ils"),
        )
        .selectExpr("* EXCEPT (calendar)", f"{day_sets.count('calendar')} AS days")
    )


def aggregate_street_annual(schedule: Schedule, policy: Policy) -> DataFrame:
    """Aggregate annual totals by closed street and raw business street name."""
    return aggregate_street_totals(schedule, "street_name_raw").selectExpr(
        "street_signature",
        "street_name_raw",
        "businesses AS unique_businesses",
        f"days AS closed_days_with_compensation_{policy.year}",
        "total_ils AS annual_compensation_ils",
        f"{policy.year} AS compensation_year",
    )


def build_annual_tables(impact: Impact, policy: Policy) -> list[DataFrame]:
    """Build and materialize the annual business and street tables."""
    return run_concurrently(
        impact.impacted.sparkSession,
        lambda: materialize(aggregate_business_annual(impact, policy)),
        lambda: materialize(
            aggregate_street_annual(build_compensation_schedule(impact, policy), policy)
        ),
    )


def build_dashboard_metrics(
    business_annual: DataFrame, street_annual: DataFrame, policy: Policy
) -> DataFrame:
    """Join each business's annual row to its street's totals, one row per street name spelling."""
    street_days_column = f"closed_days_with_compensation_{policy.year}"
    street_totals = street_annual.selectExpr(
        "street_signature",
        street_days_column,
        "annual_compensation_ils AS street_annual_compensation_ils",
    )
    return salted_join(
        business_annual, street_totals, ["street_signature"], spread_by=["business_id"]
    ).select(
        "compensation_year",
        "business_id",
        "business_street_name_raw",
        "street_signature",
        "house_number",
        "business_usage",
        "shetach",
        f"eligible_closed_days_{policy.year}",
        "annual_compensation_ils",
        "theoretical_max_compensation_ils",
        "cost_per_area",
        "compensation_utilization_pct",
        "x_coord",
        "y_coord",
        "geometry_json",
        street_days_column,
        "street_annual_compensation_ils",
    )
