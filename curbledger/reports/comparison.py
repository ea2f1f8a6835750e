"""Comparison of the street-level and segment-level payout models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.gold.settlement import Settlement
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.storage.scratch import materialize


def _with_day_counts(members: DataFrame, settlement: Settlement) -> DataFrame:
    """Add per-model and shared paid day counts to street-level members, dropping unpaid ones."""
    street_calendars = settlement.assignment.calendars().toDF("cohort", "by_street")
    segment_calendars = settlement.precision.calendars().toDF(
        "assigned_segment_id", "by_segment"
    )
    return (
        lookup_join(
            lookup_join(members, street_calendars, ["cohort"]),
            segment_calendars,
            ["assigned_segment_id"],
        )
        .filter("by_street IS NOT NULL OR by_segment IS NOT NULL")
        .selectExpr(
            "* EXCEPT (by_street, by_segment)",
            f"{day_sets.count('by_street')} AS assignment_days",
            f"{day_sets.count('by_segment')} AS precision_days",
            f"{day_sets.count(day_sets.common('by_street', 'by_segment'))} AS shared_days",
        )
    )


def compare_by_business(settlement: Settlement) -> DataFrame:
    """Return each paid business's days and amounts under both models, and which pays more."""
    difference_sql = "daily_ils * (assignment_days - precision_days)"
    return _with_day_counts(settlement.assignment.members, settlement).selectExpr(
        "business_id",
        "assignment_days",
        "precision_days",
        "shared_days",
        "daily_ils * assignment_days AS assignment_ils",
        "daily_ils * precision_days AS precision_ils",
        f"IF(daily_ils = 0, 0D, {difference_sql}) AS difference_ils",
        f"""CASE
            WHEN {difference_sql} > 0 THEN 'assignment' WHEN {difference_sql} < 0 THEN 'precision'
            ELSE 'equal'
        END AS better_model""",
    )


def compare_by_street(settlement: Settlement) -> DataFrame:
    """Count the business-days paid by both models or by only one, per business street."""
    group_totals = materialize(
        settlement.assignment.cohort_totals("street_signature", "assigned_segment_id")
    )
    segment_days = settlement.precision.days.selectExpr(
        "cohort AS assigned_segment_id", "date", "closure_id AS blocking_closure_id"
    )
    group_days = salted_join(
        group_totals, segment_days, ["assigned_segment_id"], spread_by=["cohort"]
    )
    closure_mismatches = (
        lookup_join(group_days, settlement.assignment.days, ["cohort", "date"], "inner")
        .filter("closure_id != blocking_closure_id")
        .groupBy("street_signature")
        .agg(expr("sum(businesses) AS other_closure_days"))
    )
    street_totals = (
        _with_day_counts(group_totals, settlement)
        .groupBy("street_signature")
        .agg(
            expr("sum(businesses * shared_days) AS both_days"),
            expr(
                "sum(businesses * (assignment_days - shared_days)) AS assignment_only_days"
            ),
            expr(
                "sum(businesses * (precision_days - shared_days)) AS precision_only_days"
            ),
            expr("sum(daily_ils * assignment_days) AS assignment_ils"),
            expr("sum(daily_ils * precision_days) AS precision_ils"),
        )
    )
    return street_totals.join(
        closure_mismatches, "street_signature", "left"
    ).selectExpr(
        "street_signature",
        "both_days",
        "assignment_only_days",
        "precision_only_days",
        "coalesce(other_closure_days, 0) AS other_closure_days",
        "both_days / (both_days + assignment_only_days + precision_only_days) AS agreement",
        "assignment_ils",
        "precision_ils",
    )
