"""The two payout models. Both pay a business at most once a day and exclude municipal businesses.

*Assignment* pays every business on a street named in a closure. *Precision* pays only businesses
whose assigned segment was blocked.
"""

from pyspark.sql import DataFrame

from curbledger.functions.names import PLACEHOLDER_SIGNATURE, id_join_key
from curbledger.gold.chains import CLOSURE_DAY_KEY, select_primary_rows
from curbledger.gold.impact import Impact
from curbledger.gold.schedule import Schedule
from curbledger.operators.folding import FOLD_COLUMNS, folded_days, folded_table
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.operators.ranking import first_per_key
from curbledger.quality.gates import warn_if_limits_exceeded
from curbledger.rules import PayoutLimits, Policy
from curbledger.session import run_concurrently
from curbledger.silver.closures import DURATION_SQL
from curbledger.storage.layout import tiled, unfolded_in_tiles
from curbledger.storage.scratch import materialize

PAYOUT_COLUMNS = (
    "date",
    "business_id",
    "business_name",
    "street_name",
    "street_name_raw",
    "payout_ils",
    "is_capped",
    "closure_category",
    "closure_id",
    "business_usage",
    "shetach",
    "holder_name",
    "x_coord",
    "y_coord",
)

# The only columns besides the date that vary across one business's payouts.
CREDITED_CLOSURE_COLUMNS = ("closure_id", "closure_category")

IS_PAYABLE = f"(NOT is_municipal AND street_signature != '{PLACEHOLDER_SIGNATURE}')"

# The assignment model joins on street name only when an id is missing. A business without a street
# id matches any closure by name; one with an id matches by name only if the closure lacks an id.
_SIGNATURE_KEY_SQL = "street_signature"
_FALLBACK_SIGNATURE_KEY_SQL = "concat('?', street_signature)"


def select_payees(businesses: DataFrame, policy: Policy) -> DataFrame:
    """Filter flagged businesses to the payable ones and add ``daily_ils`` and ``is_capped``."""
    amount = policy.daily_amount()
    return businesses.filter(IS_PAYABLE).selectExpr(
        "*", f"{amount} AS daily_ils", f"{amount} >= {policy.cap_ils} AS is_capped"
    )


def build_street_members(businesses: DataFrame, policy: Policy) -> DataFrame:
    """Assign payees to cohorts by street id and signature, the assignment model's only keys."""
    cohort_key = (
        "array_join(array(string(business_k_rechov), street_signature), '|', '')"
    )
    return select_payees(businesses, policy).selectExpr("*", f"{cohort_key} AS cohort")


def get_cohort_street_keys(members: DataFrame) -> DataFrame:
    """Return the one or two ``street_key`` values that join each cohort to closures."""
    join_keys = f"""IF(business_k_rechov IS NULL,
        array({_SIGNATURE_KEY_SQL}),
        array({id_join_key('business_k_rechov')}, {_FALLBACK_SIGNATURE_KEY_SQL}))"""
    return members.selectExpr(
        "cohort", f"explode({join_keys}) AS street_key"
    ).distinct()


def explode_street_keys(closure_days: DataFrame) -> DataFrame:
    """Explode each closure day to one row per ``street_key``. Supports streaming DataFrames."""
    cross_id = "IF(street_role = 'from', start_cross_street_id, end_cross_street_id)"
    join_keys = f"""array(
        {id_join_key('main_street_id')},
        {id_join_key(cross_id)},
        {_SIGNATURE_KEY_SQL},
        IF(main_street_id IS NULL OR {cross_id} IS NULL, {_FALLBACK_SIGNATURE_KEY_SQL}, NULL))"""
    exploded = closure_days.selectExpr("*", f"explode({join_keys}) AS street_key")
    return exploded.filter("street_key IS NOT NULL")


def build_assignment_schedule(
    closure_days: DataFrame, businesses: DataFrame, policy: Policy
) -> Schedule:
    """Build the street-level schedule from one year of closure days and flagged businesses.

    Closures are deduplicated to the longest per street key and day before the join to businesses,
    so a street with thousands of closures causes no extra fan-out.
    """
    members = build_street_members(businesses, policy)
    order_by = [
        "duration_sec DESC",
        "closure_id DESC",
        "street_role",
        "closure_category NULLS LAST",
    ]
    closures = explode_street_keys(closure_days).selectExpr(
        "street_key",
        "affected_date AS date",
        f"{DURATION_SQL} AS duration_sec",
        "closure_id",
        "street_role",
        "t_sug AS closure_category",
    )
    street_days = first_per_key(closures, ["street_key", "date"], order_by)
    matches = salted_join(
        get_cohort_street_keys(members), street_days, ["street_key"], ["cohort"]
    )
    cohort_days = first_per_key(matches, ["cohort", "date"], order_by)
    return Schedule(
        members, cohort_days.select("cohort", "date", "closure_id", "closure_category")
    )


def build_precision_schedule(impact: Impact, policy: Policy) -> Schedule:
    """Build the segment-level schedule.

    Each day is attributed to the closure whose primary row has the longest duration.
    """
    members = (
        select_payees(impact.businesses, policy)
        .filter("assigned_segment_id IS NOT NULL")
        .selectExpr("*", "assigned_segment_id AS cohort")
    )
    primary_rows = select_primary_rows(impact.closure_days).selectExpr(
        *CLOSURE_DAY_KEY, f"{DURATION_SQL} AS duration_sec", "t_sug AS closure_category"
    )
    segment_closures = lookup_join(
        impact.impacted, primary_rows, CLOSURE_DAY_KEY, "inner"
    ).selectExpr(
        "segment_id AS cohort",
        "affected_date AS date",
        "closure_id",
        "closure_category",
        "duration_sec",
    )
    cohort_days = first_per_key(
        segment_closures, ["cohort", "date"], ["duration_sec DESC", "closure_id DESC"]
    )
    return Schedule(members, cohort_days.drop("duration_sec"))


def _select_payee_columns(members: DataFrame, *extra_columns: str) -> DataFrame:
    business_name = "coalesce(business_display_name, holder_name, concat('Business #', business_id))"
    return members.selectExpr(
        *extra_columns,
        "business_id",
        f"{business_name} AS business_name",
        "street_name_raw AS street_name",
        "street_name_raw",
        "daily_ils AS payout_ils",
        "is_capped",
        "business_usage",
        "shetach",
        "holder_name",
        "x_coord",
        "y_coord",
    )


def payout_rows(business_days: DataFrame) -> DataFrame:
    """Project either model's business-day rows to the payout table schema."""
    return _select_payee_columns(
        business_days, "date", *CREDITED_CLOSURE_COLUMNS
    ).select(*PAYOUT_COLUMNS)


def collapse_payouts(schedule: Schedule) -> DataFrame:
    """Collapse a model's payouts to one row per business."""
    collapsed_days = folded_days(
        schedule.days.repartition("cohort"),
        ["cohort"],
        "date",
        CREDITED_CLOSURE_COLUMNS,
    )
    members = salted_join(
        schedule.members, collapsed_days, ["cohort"], spread_by=["business_id"]
    )
    return _select_payee_columns(members, *FOLD_COLUMNS)


def cluster_collapsed_payouts(collapsed: DataFrame) -> DataFrame:
    """Expand materialized collapsed payouts to daily rows, clustered by business and date."""
    return unfolded_in_tiles(collapsed, "business_id", "date").select(*PAYOUT_COLUMNS)


def build_clustered_payouts(schedule: Schedule) -> DataFrame:
    """Build a model's payout rows, clustered for file skipping on both business and date."""
    return cluster_collapsed_payouts(materialize(collapse_payouts(schedule)))


def recluster_payouts(stored_payouts: DataFrame) -> DataFrame:
    """Recluster a stored payout table by business and date, preserving every row.

    Collapsing would drop duplicate or incomplete rows, so a table that contains any is clustered
    without being collapsed.
    """
    collapsed = materialize(
        folded_table(stored_payouts, "business_id", "date", CREDITED_CLOSURE_COLUMNS)
    )
    if (
        collapsed.selectExpr("coalesce(sum(_rows), 0)").first()[0]
        != stored_payouts.count()
    ):
        return tiled(stored_payouts, "business_id", "date")
    return unfolded_in_tiles(collapsed, "business_id", "date").select(
        stored_payouts.columns
    )


def check_payouts(
    model_name: str, schedule: Schedule, businesses: DataFrame, limits: PayoutLimits
) -> None:
    """Warn, without failing, if a model's payout total or row count exceeds ``limits``."""
    totals = schedule.paid_days().selectExpr(
        "coalesce(sum(businesses), 0)", "coalesce(sum(daily_ils), 0)"
    )
    (row_count, total_ils), business_count = run_concurrently(
        totals.sparkSession, totals.first, businesses.count
    )
    warn_if_limits_exceeded(model_name, row_count, total_ils, business_count, limits)
