"""Reports for manual review of a settlement before it is paid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.functions.names import PLACEHOLDER_SIGNATURE
from curbledger.gold.audits import NO_ELIGIBLE_BUSINESS
from curbledger.gold.compensation import build_blocked_calendars
from curbledger.gold.impact import Impact
from curbledger.gold.schedule import Schedule
from curbledger.gold.settlement import Settlement
from curbledger.operators.containment import fuzzy_contains_any
from curbledger.operators.joins import with_exists_flag, lookup_join
from curbledger.operators.ranking import first_per_key
from curbledger.rules import Policy

# Fields that can conflict between notices for the same closure.
CONFLICT_FIELDS = {
    "street": "main_street_id",
    "start": "closure_start_ts",
    "end": "closure_end_ts",
    "category": "t_sug",
}


def explain_unpaid_businesses(impact: Impact, policy: Policy) -> DataFrame:
    """Return flagged businesses unpaid by the segment-level model, with the first matching reason.

    The audits explain missing payouts per closure; this report explains them per business.
    """
    reason_expr = f"""CASE
        WHEN is_municipal THEN 'MUNICIPAL_HOLDER'
        WHEN street_signature = '{PLACEHOLDER_SIGNATURE}' THEN 'NO_STREET'
        WHEN assigned_segment_id IS NULL THEN 'NO_SEGMENT_MATCH'
        WHEN blocked IS NULL THEN 'SEGMENT_NEVER_BLOCKED'
        WHEN shetach = 0 THEN 'NO_USABLE_AREA'
    END"""
    calendars_df = build_blocked_calendars(impact.impacted).toDF(
        "assigned_segment_id", "blocked"
    )
    return (
        lookup_join(impact.businesses, calendars_df, ["assigned_segment_id"])
        .selectExpr(
            "business_id",
            f"{reason_expr} AS reason",
            f"{day_sets.count('blocked')} AS blocked_days",
            f"{day_sets.count('blocked')} * {policy.daily_amount()} AS withheld_ils",
        )
        .filter("reason IS NOT NULL")
    )


def find_duplicate_holders(schedule: Schedule, policy: Policy) -> DataFrame:
    """Return holders that are paid for multiple businesses on the same street.

    Fewer addresses than businesses suggests a duplicate registration. A combined daily amount
    above the cap suggests that a business was split to avoid the cap.
    """
    return (
        schedule.member_calendars()
        .filter("holder_identifier IS NOT NULL")
        .groupBy("holder_identifier", "street_signature")
        .agg(
            expr("count(*) AS businesses"),
            expr("count(DISTINCT house_number_int) AS addresses"),
            expr("sum(closed_days * daily_ils) AS total_ils"),
            expr(
                f"greatest(sum(daily_ils) - {policy.cap_ils}, 0) AS daily_ils_above_cap"
            ),
        )
        .filter("businesses > 1")
    )


def find_suspected_municipal_payouts(
    settlement: Settlement, markers_df: DataFrame
) -> DataFrame:
    """Return paid businesses that are likely municipal, with their total payout under each model.

    A business qualifies if its holder name contains a marker within an edit distance of one, or if
    most businesses with the same holder identifier are municipal.
    """
    municipal_holders_df = (
        settlement.impact.businesses.groupBy("holder_identifier")
        .agg(expr("2 * count_if(is_municipal) > count(*) AS is_mostly_municipal"))
        .filter("is_mostly_municipal")
    )
    holder_columns = ("business_id", "holder_name", "holder_identifier")
    total_exprs = (
        expr(f"sum(IF(model = '{model}', closed_days * daily_ils, 0)) AS {model}_ils")
        for model in ("assignment", "precision")
    )
    paid_df = (
        settlement.both_models()
        .member_calendars()
        .groupBy(*holder_columns)
        .agg(*total_exprs)
    )
    return (
        with_exists_flag(
            paid_df, municipal_holders_df, ["holder_identifier"], "city_identifier"
        )
        .withColumn(
            "near_marker",
            fuzzy_contains_any("holder_name", markers_df.select("marker")),
        )
        .filter("near_marker OR city_identifier")
        .select(
            *holder_columns,
            "near_marker",
            "city_identifier",
            "assignment_ils",
            "precision_ils",
        )
    )


def find_conflicting_closures(notices_df: DataFrame) -> DataFrame:
    """Return closures whose typed notices conflict. Cleaning keeps all their days payable."""
    conflict_exprs = ", ".join(
        f"IF(min({column}) != max({column}), '{label}', NULL)"
        for label, column in CONFLICT_FIELDS.items()
    )
    return (
        notices_df.filter("closure_id IS NOT NULL")
        .groupBy("closure_id")
        .agg(
            expr("count(*) AS notices"),
            expr(f"concat_ws(', ', {conflict_exprs}) AS differ_in"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
        )
        .filter("differ_in != ''")
    )


def build_review_worklist(assignment_audit_df: DataFrame) -> DataFrame:
    """Deduplicate the street-level audit by day, then aggregate by closure, street and reason.

    If a day has two entries, the specific reason takes precedence over ``NO_ELIGIBLE_BUSINESS``.
    """
    key_columns = ["closure_id", "street_signature"]
    is_generic_reason = f"audit_reason = '{NO_ELIGIBLE_BUSINESS}'"
    deduplicated_df = first_per_key(
        assignment_audit_df, [*key_columns, "date"], [is_generic_reason]
    )
    return deduplicated_df.groupBy(*key_columns, "audit_reason").agg(
        expr("count(*) AS days"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
