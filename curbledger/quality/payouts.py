"""Payout table validation and audit views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, year

from curbledger.functions import day_sets
from curbledger.gold.impact import Impact
from curbledger.gold.settlement import (
    Settlement,
    union_model_results,
    create_model_names_df,
)
from curbledger.operators.joins import with_exists_flag
from curbledger.operators.ranking import first_per_key, with_global_row_number
from curbledger.quality.gates import warn_if_limits_exceeded
from curbledger.rules import PayoutLimits
from curbledger.storage.scratch import materialize


def validate_payouts(
    payouts_df: DataFrame, business_count: int, limits: PayoutLimits
) -> DataFrame:
    """Return metrics per ``model`` for the unioned payouts, and warn if a limit is exceeded.

    Day sets cheaply detect whether any business has more rows than distinct dates. Duplicate
    business days are counted only in that case, because counting them shuffles every row.
    """
    business_metrics_df = payouts_df.groupBy("model", "business_id", year("date")).agg(
        expr("count(*) AS row_count"),
        expr(f"{day_sets.collect('date')} AS calendar"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("max(payout_ils) AS max_ils"),
        expr("sum(payout_ils) AS total_ils"),
    )
    model_metrics_df = materialize(
        business_metrics_df.groupBy("model").agg(
            expr("sum(row_count) AS row_count"),
            expr(f"sum({day_sets.count('calendar')}) AS business_days"),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("max(max_ils) AS max_payout_ils"),
            expr("sum(total_ils) AS total_payout_ils"),
        )
    )
    duplicate_counts_df = model_metrics_df.selectExpr("model", "0L AS count")
    for row in model_metrics_df.collect():
        name = f"the {row.model} model"
        warn_if_limits_exceeded(
            name, row.row_count, row.total_payout_ils, business_count, limits
        )
        if row.row_count != row.business_days:
            daily_counts_df = payouts_df.groupBy("model", "business_id", "date").count()
            duplicate_counts_df = (
                daily_counts_df.filter("count > 1").groupBy("model").count()
            )
    row_limit = limits.rows_per_business * business_count
    return (
        create_model_names_df(payouts_df.sparkSession)
        .join(model_metrics_df, "model", "left")
        .join(duplicate_counts_df, "model", "left")
        .fillna(0, ["row_count", "total_payout_ils", "count"])
        .selectExpr(
            "model",
            "row_count",
            "first_date",
            "last_date",
            "max_payout_ils",
            "total_payout_ils",
            "count AS repeated_business_days",
            f"{row_limit}L AS row_limit",
            f"row_count > {row_limit} AS rows_warning",
            f"total_payout_ils > {limits.total_ils} AS total_warning",
        )
    )


def reconcile_closures(settlement: Settlement) -> DataFrame:
    """Reconcile each closure's days in the year against its payouts and audit rows, per model."""
    closed_df = settlement.impact.closure_days.selectExpr(
        "closure_id", "affected_date AS closed_on"
    )
    paid_df = (
        settlement.both_models()
        .paid_days("model")
        .selectExpr("model", "closure_id", "date AS paid_on", "businesses", "daily_ils")
    )
    audits_df = settlement.audits().select("model", "closure_id", "audit_reason")
    status_expr = """CASE
        WHEN payout_rows = 0 THEN 'unpaid' WHEN paid = closed THEN 'paid' ELSE 'partly_paid'
    END"""
    return (
        union_model_results(closed_df, closed_df)
        .unionByName(paid_df, allowMissingColumns=True)
        .unionByName(audits_df, allowMissingColumns=True)
        .groupBy("model", "closure_id")
        .agg(
            expr(f"{day_sets.collect('closed_on')} AS closed"),
            expr(f"{day_sets.collect('paid_on')} AS paid"),
            expr("coalesce(sum(businesses), 0) AS payout_rows"),
            expr("coalesce(sum(daily_ils), 0) AS paid_ils"),
            expr("count(audit_reason) AS audit_rows"),
        )
        .selectExpr(
            "model",
            "closure_id",
            f"{day_sets.count('closed')} AS closed_days",
            "payout_rows",
            f"{day_sets.count('paid')} AS paid_days",
            "paid_ils",
            "audit_rows",
            f"{status_expr} AS status",
        )
    )


def compute_reason_distribution(audits_df: DataFrame) -> DataFrame:
    """Return the audit row count, distinct closure count, share and rank per model and reason."""
    model_window = Window.partitionBy("model")
    return (
        audits_df.groupBy("model", "audit_reason")
        .agg(
            expr("count(*) AS rows_count"),
            expr("count(DISTINCT closure_id) AS closures"),
        )
        .withColumn("share", col("rows_count") / F.sum("rows_count").over(model_window))
        .withColumn(
            "position",
            row_number().over(model_window.orderBy(desc("rows_count"), "audit_reason")),
        )
        .orderBy("model", "position")
    )


def sort_audit_by_date_desc(audit_df: DataFrame) -> DataFrame:
    """Sort the full audit by date descending and add a global row number."""
    sort_columns = [desc("date"), "closure_id", "street_signature", "audit_reason"]
    return with_global_row_number(audit_df, sort_columns).select(
        "position", *audit_df.columns
    )


def summarize_reasons_by_street(audit_df: DataFrame, impact: Impact) -> DataFrame:
    """Aggregate the segment-level audit by street and reason, flagging sources with that street."""
    group_columns = ["street_signature", "audit_reason"]
    audit_df = materialize(audit_df)
    metrics_df = audit_df.groupBy(group_columns).agg(
        expr("count(*) AS audit_rows"),
        expr("count(DISTINCT closure_id) AS closures"),
        expr("count(DISTINCT date) AS days"),
        expr("count(DISTINCT segment_id) AS segments"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
    name_counts_df = audit_df.groupBy(
        *group_columns, expr("street_name AS usual_name")
    ).count()
    most_common_name_df = first_per_key(
        name_counts_df, group_columns, ["count DESC", "usual_name"]
    ).drop("count")
    summary_df = metrics_df.join(most_common_name_df, group_columns)
    summary_df = with_exists_flag(
        summary_df, impact.street_map.segments, ["street_signature"], "in_segments"
    )
    return with_exists_flag(
        summary_df, impact.businesses, ["street_signature"], "in_businesses"
    )
