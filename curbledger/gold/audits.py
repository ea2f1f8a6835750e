"""Audit why closures produced no payout. Every closure in the year is either paid or listed here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions.names import PLACEHOLDER_SIGNATURE
from curbledger.gold.chains import CLOSURE_DAY_KEY, select_primary_rows
from curbledger.gold.impact import Impact
from curbledger.operators.joins import with_exists_flag, lookup_join

# Possible values of the audit_reason column.
INVALID_SOURCE = "INVALID_SOURCE_DATA"
STREET_NOT_FOUND = "STREET_NOT_FOUND_IN_BUSINESS_DB"
OUTSIDE_IMPACT_ZONE = "OUTSIDE_SPATIAL_IMPACT_ZONE"
NO_ELIGIBLE_BUSINESS = "MATCHED_STREET_BUT_NO_ELIGIBLE_BUSINESSES"
UNMAPPED_STREET = "Unmapped Street (No GIS Match)"

_UNCREDITED_REASON_SQL = f"IF(is_credited, NULL, '{NO_ELIGIBLE_BUSINESS}')"


def _summarize_occupancy(businesses: DataFrame, location_key: str) -> DataFrame:
    """Group businesses by ``location_key`` and flag the locations where all are municipal."""
    return businesses.groupBy(expr(location_key)).agg(
        expr("every(is_municipal) AS only_municipal")
    )


def _flag_credited(df: DataFrame, payouts: DataFrame) -> DataFrame:
    return with_exists_flag(df, payouts, ["closure_id"], "is_credited")


def _explode_audit_reasons(df: DataFrame, *reasons: str) -> DataFrame:
    exploded = df.selectExpr(
        "*", f"explode(array({', '.join(reasons)})) AS audit_reason"
    )
    return exploded.filter("audit_reason IS NOT NULL")


def assignment_audit(
    closure_days: DataFrame, businesses: DataFrame, payouts: DataFrame
) -> DataFrame:
    """List closure days whose street has no payee or whose closure was never credited with a payout.

    ``payouts`` holds the ``closure_id`` of every payout. Rows meeting both conditions appear twice.
    """
    street_occupancy = _summarize_occupancy(businesses, "street_signature")
    no_payee_reason = f"""CASE
        WHEN trim(street_name_raw) = '{PLACEHOLDER_SIGNATURE}' THEN '{INVALID_SOURCE}'
        WHEN NOT only_municipal THEN NULL
        WHEN only_municipal IS NULL OR street_signature = '{PLACEHOLDER_SIGNATURE}' THEN '{STREET_NOT_FOUND}'
        ELSE '{NO_ELIGIBLE_BUSINESS}'
    END"""
    flagged_days = _flag_credited(
        lookup_join(closure_days, street_occupancy, ["street_signature"]), payouts
    )
    return _explode_audit_reasons(
        flagged_days, no_payee_reason, _UNCREDITED_REASON_SQL
    ).selectExpr(
        "closure_id",
        "affected_date AS date",
        "street_signature",
        "street_name_raw AS street_name",
        "t_sug AS closure_category",
        "audit_reason",
    )


def _segments_without_payee(impact: Impact, primary_rows: DataFrame) -> DataFrame:
    blocked_segments = impact.impacted.selectExpr(
        *CLOSURE_DAY_KEY,
        "segment_id",
        "main_street_name_raw AS street_name_raw",
        "main_street_signature AS street_signature",
    )
    segment_occupancy = _summarize_occupancy(
        impact.businesses, "assigned_segment_id AS segment_id"
    )
    unpaid = lookup_join(blocked_segments, segment_occupancy, ["segment_id"]).filter(
        "only_municipal IS NOT FALSE"
    )
    unpaid = with_exists_flag(
        unpaid, impact.businesses, ["street_signature"], "has_businesses"
    )
    reason = f"""CASE
        WHEN trim(street_name_raw) = '{PLACEHOLDER_SIGNATURE}' THEN '{INVALID_SOURCE}'
        WHEN street_signature = '{PLACEHOLDER_SIGNATURE}' OR NOT has_businesses THEN '{STREET_NOT_FOUND}'
        WHEN only_municipal IS NULL THEN '{OUTSIDE_IMPACT_ZONE}'
        ELSE '{NO_ELIGIBLE_BUSINESS}'
    END"""
    categories = primary_rows.select(*CLOSURE_DAY_KEY, "t_sug")
    return lookup_join(unpaid, categories, CLOSURE_DAY_KEY).selectExpr(
        "*", f"{reason} AS audit_reason"
    )


def precision_audit(impact: Impact, payouts: DataFrame) -> DataFrame:
    """List blocked segments with no payee, and closure days that are unmapped or never credited.

    Day-level rows have a null ``segment_id``. A closure day can appear with several reasons.
    """
    primary_rows = select_primary_rows(impact.closure_days)
    flagged_days = _flag_credited(
        with_exists_flag(primary_rows, impact.impacted, CLOSURE_DAY_KEY, "is_mapped"),
        payouts,
    )
    day_audit = _explode_audit_reasons(
        flagged_days.selectExpr("*", "string(NULL) AS segment_id"),
        f"IF(is_mapped, NULL, '{UNMAPPED_STREET}')",
        _UNCREDITED_REASON_SQL,
    )
    output_columns = (
        "closure_id",
        "affected_date AS date",
        "segment_id",
        "street_name_raw AS street_name",
        "street_signature",
        "t_sug AS closure_category",
        "audit_reason",
    )
    segment_audit = _segments_without_payee(impact, primary_rows)
    return segment_audit.selectExpr(*output_columns).union(
        day_audit.selectExpr(*output_columns)
    )
