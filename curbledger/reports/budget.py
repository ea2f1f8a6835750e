"""Payout cost reports by time, category and pricing scenario.

The functions use the combined schedule of both models without exploding it into business days.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, month

from curbledger.functions.day_sets import year_start, year_end
from curbledger.gold.schedule import Schedule
from curbledger.gold.settlement import create_model_names_df
from curbledger.operators.joins import salted_join
from curbledger.operators.ranking import row_number_sql

# Each HyperLogLog sketch has 2**14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_payout_cube(schedule: Schedule) -> DataFrame:
    """Aggregate payouts per model for every grouping set of month, closure category and usage.

    Within a subtotal, a cohort's businesses are counted only in its first cell. This makes exact
    distinct business counts additive, so subtotals can be rolled up from the finest grain.
    """
    day_dimensions = ["month", "closure_category"]
    subsets = [day_dimensions, ["month"], ["closure_category"], []]
    is_first_exprs = ", ".join(
        f"{row_number_sql(['cohort', *subset], day_dimensions)} = 1"
        for subset in subsets[1:]
    )
    day_counts_df = (
        schedule.days.selectExpr("cohort", "month(date) AS month", "closure_category")
        .repartition("cohort")
        .groupBy("cohort", *day_dimensions)
        .agg(expr("count(*) AS days"))
        .selectExpr("*", f"array(true, {is_first_exprs}) AS is_first")
    )
    cohort_totals_df = schedule.cohort_totals("model", "business_usage", "is_capped")
    dimensions = ["model", *day_dimensions, "business_usage"]
    levels = range(len(subsets))
    base_agg_df = (
        cohort_totals_df.join(day_counts_df, "cohort")
        .groupBy(dimensions)
        .agg(
            expr("sum(businesses * days) AS business_days"),
            expr("sum(IF(is_capped, businesses * days, 0)) AS capped_days"),
            expr("sum(daily_ils * days) AS total_ils"),
            *(
                expr(f"sum(IF(is_first[{n}], businesses, 0)) AS businesses_{n}")
                for n in levels
            ),
        )
    )
    grouping_sets = [
        ["model", *subset, *usage]
        for subset in subsets
        for usage in (["business_usage"], [])
    ]
    cube_df = base_agg_df.groupingSets(grouping_sets, *dimensions).agg(
        expr("int(grouping_id()) AS level"),
        array(*(F.sum(f"businesses_{n}") for n in levels)).alias("businesses"),
        *(
            F.sum(name).alias(name)
            for name in ("business_days", "capped_days", "total_ils")
        ),
    )
    return cube_df.selectExpr(
        "model",
        "level",
        *day_dimensions,
        "business_usage",
        "business_days",
        "businesses[shiftright(level, 1)] AS businesses",
        "capped_days",
        "total_ils",
    )


def compute_running_spend(schedule: Schedule, year: int) -> DataFrame:
    """Return daily, trailing 7-day and year-to-date spend per model for every date in the year."""
    date_spine_df = create_model_names_df(schedule.days.sparkSession).selectExpr(
        "model",
        f"explode(sequence({year_start(year)}, {year_end(year)})) AS date",
        "0L AS businesses",
        "0D AS daily_ils",
    )
    model_window = Window.partitionBy("model").orderBy("date")
    return (
        date_spine_df.union(schedule.paid_days("model").select(date_spine_df.columns))
        .groupBy("model", "date")
        .agg(expr("sum(businesses) AS businesses"), expr("sum(daily_ils) AS day_ils"))
        .withColumn(
            "trailing_7_ils", F.sum("day_ils").over(model_window.rowsBetween(-6, 0))
        )
        .withColumn("year_to_date_ils", F.sum("day_ils").over(model_window))
    )


def price_scenarios(
    schedule: Schedule, rates: Sequence[int], caps: Sequence[int]
) -> DataFrame:
    """Compute the cost of each model's business days for every combination of rate and cap."""
    rate_cap_pairs = ", ".join(f"({rate}, {cap})" for rate, cap in product(rates, caps))
    scenarios_expr = f"inline(array({rate_cap_pairs})) AS (rate_ils, cap_ils)"
    placeholder_df = create_model_names_df(schedule.days.sparkSession).selectExpr(
        "model", "double(NULL) AS shetach", "0L AS closed_days"
    )
    return (
        placeholder_df.union(schedule.member_calendars().select(placeholder_df.columns))
        .selectExpr("*", scenarios_expr)
        .selectExpr("*", "shetach * rate_ils AS uncapped")
        .groupBy("model", "rate_ils", "cap_ils")
        .agg(
            expr("sum(closed_days * least(uncapped, cap_ils)) AS total_ils"),
            expr("sum(IF(uncapped >= cap_ils, closed_days, 0)) AS capped_days"),
            expr("count_if(uncapped >= cap_ils) AS capped_businesses"),
            expr(
                "sum(closed_days * greatest(uncapped - cap_ils, 0)) AS saved_by_cap_ils"
            ),
        )
    )


def build_monthly_summaries(schedule: Schedule) -> DataFrame:
    """Return business days and a mergeable HLL sketch of paid businesses per model and month."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(business_id), {SKETCH_PRECISION})"
    monthly_days_df = schedule.days.groupBy(
        "cohort", month("date").alias("month")
    ).count()
    return (
        salted_join(
            schedule.members, monthly_days_df, ["cohort"], spread_by=["business_id"]
        )
        .groupBy("model", "month")
        .agg(
            expr("sum(count) AS business_days"),
            expr(f"{sketch_expr} AS businesses_sketch"),
        )
    )


def estimate_paid_by_month_range(summaries_df: DataFrame) -> DataFrame:
    """Roll up monthly summaries to business days and estimated distinct businesses per month range."""
    month_spine_df = create_model_names_df(summaries_df.sparkSession).selectExpr(
        "model", "explode(sequence(1, 12)) AS month", "0L AS business_days"
    )
    return (
        summaries_df.unionByName(month_spine_df, allowMissingColumns=True)
        .selectExpr("*", "explode(sequence(1, month)) AS first_month")
        .selectExpr("*", "explode(sequence(month, 12)) AS last_month")
        .groupBy("model", "first_month", "last_month")
        .agg(
            expr("sum(business_days) AS business_days"),
            expr(
                "hll_sketch_estimate(hll_union_agg(businesses_sketch)) AS businesses_estimate"
            ),
        )
    )
