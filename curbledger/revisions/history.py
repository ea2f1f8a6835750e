"""SCD Type 2 history of the business register and point-in-time compensation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.operators.scans import with_adjacent_value
from curbledger.rules import Policy
from curbledger.silver.businesses import deduplicate_versions
from curbledger.storage.scratch import materialize

# A change in any of these columns starts a new validity period.
TRACKED_COLUMNS = ("shetach", "business_usage", "holder_name", "street_signature")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per business and period in which its tracked columns were unchanged.

    ``valid_to`` is exclusive and null for the current period; ``is_first`` marks the earliest.
    """
    states = deduplicate_versions(
        versions, ["business_id", "date_import_ts"]
    ).selectExpr(
        "business_id",
        "date_import_ts AS valid_from",
        f"struct({', '.join(TRACKED_COLUMNS)}) AS state",
    )
    dated_states = materialize(states).filter("valid_from IS NOT NULL")
    window_kwargs = {
        "group": ["business_id"],
        "chunk": "date(valid_from)",
        "order": "valid_from",
    }
    lagged_states = with_adjacent_value(
        dated_states, "state", "state_before", **window_kwargs
    )
    period_starts = lagged_states.filter("NOT state <=> state_before").selectExpr(
        "business_id", "valid_from", "state", "state_before IS NULL AS is_first"
    )
    periods = with_adjacent_value(
        materialize(period_starts),
        "valid_from",
        "valid_to",
        following=True,
        **window_kwargs,
    )
    return periods.selectExpr(
        "business_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "state.*",
        "is_first",
    )


def reprice_as_of(
    compensated: DataFrame, periods: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each business's annual amount using its latest area and its area as of each day.

    Each period is converted to the set of days it covers within the year. These sets are
    disjoint, so a business joins to at most 366 periods regardless of its number of versions.
    """
    start_sql = day_sets.year_start(policy.year)
    end_sql = f"{day_sets.year_end(policy.year)} + 1"
    period_day_sets = (
        periods.selectExpr(
            "business_id",
            "shetach AS area_then",
            f"IF(is_first, {start_sql}, greatest(date(valid_from), {start_sql})) AS first_day",
            f"least(date(valid_to), {end_sql}) AS end_day",
        )
        .filter("first_day < end_day")
        .selectExpr(
            "business_id",
            "area_then",
            f"{day_sets.between('first_day', 'end_day', policy.year)} AS reign",
        )
    )
    overlap_days_sql = day_sets.count(day_sets.common("calendar", "reign"))
    return (
        compensated.join(period_day_sets, "business_id", "left")
        .selectExpr("*", f"IF(area_then != shetach, {overlap_days_sql}, 0) AS repriced")
        .groupBy("business_id", "closed_days", "daily_ils")
        .agg(
            expr("sum(repriced) AS repriced_days"),
            expr(f"sum(repriced * {policy.daily_amount('area_then')}) AS repriced_ils"),
        )
        .selectExpr(
            "business_id",
            "closed_days",
            "closed_days * daily_ils AS latest_ils",
            "(closed_days - repriced_days) * daily_ils + repriced_ils AS as_of_ils",
            "repriced_days",
        )
    )
