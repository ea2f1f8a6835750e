"""Restatement of segment-level payouts that were computed from incomplete data."""

from pyspark.sql import DataFrame

from curbledger.functions import day_sets
from curbledger.gold.compensation import build_blocked_calendars
from curbledger.gold.impact import Impact
from curbledger.gold.payouts import select_payees
from curbledger.operators.joins import lookup_join
from curbledger.rules import Policy

# Amounts that differ by at most half an agora are treated as equal.
PRICE_TOLERANCE_ILS = 0.005


def _compute_entitlements(impact: Impact, policy: Policy, prefix: str) -> DataFrame:
    calendars = build_blocked_calendars(impact.impacted).toDF(
        "assigned_segment_id", f"{prefix}_days"
    )
    payees = lookup_join(
        select_payees(impact.businesses, policy),
        calendars,
        ["assigned_segment_id"],
        "inner",
    )
    return payees.selectExpr(
        "business_id", f"{prefix}_days", f"daily_ils AS {prefix}_daily"
    )


def diff_payouts(old_impact: Impact, new_impact: Impact, policy: Policy) -> DataFrame:
    """Return one row per business and day added, withdrawn or repriced between two impacts.

    Both impacts must include the ``is_municipal`` flag. Day sets are compared before exploding,
    so unchanged payouts are never expanded into rows.
    """
    is_repriced_sql = f"abs(new_daily - old_daily) > {PRICE_TOLERANCE_ILS}"
    changed_days_sql = f"""stack(3,
        'added', {day_sets.set_difference('new_days', 'old_days')},
        'withdrawn', {day_sets.set_difference('old_days', 'new_days')},
        'repriced', IF({is_repriced_sql}, {day_sets.common('old_days', 'new_days')}, NULL))"""
    return (
        _compute_entitlements(old_impact, policy, "old")
        .join(_compute_entitlements(new_impact, policy, "new"), "business_id", "full")
        .selectExpr("*", f"{changed_days_sql} AS (change, days)")
        .filter("array_max(days) > 0")
        .selectExpr(
            "business_id",
            f"explode({day_sets.to_date_array('days', policy.year)}) AS date",
            "change",
            "IF(change = 'added', NULL, old_daily) AS old_ils",
            "IF(change = 'withdrawn', NULL, new_daily) AS new_ils",
        )
        .selectExpr("*", "coalesce(new_ils, 0) - coalesce(old_ils, 0) AS delta_ils")
    )
