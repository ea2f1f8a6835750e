"""Forecast next year's number of closures per street."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, floor, ln

from curbledger.functions.parsing import parse_integer
from curbledger.storage.scratch import materialize

# Lower bound on the prior variance of the log closure rate among streets of equal size.
MIN_PRIOR_SPREAD = 0.05


def forecast_closures(notices: DataFrame, segments: DataFrame, year: int) -> DataFrame:
    """Return closure counts and the ``year`` forecast for each street with a past closure.

    Closures are modelled as Poisson with a log-normal rate per street. Each rate is shrunk toward
    a prior based on segment count, with less shrinkage for streets with more past closures. The
    citywide total is assumed to match the previous year. The forecast is the median, which
    minimizes absolute error. Closures in ``year`` are reported, but those from ``year`` onward
    are never used for fitting.
    """
    closure_counts = (
        notices.na.drop(subset=["closure_id", "main_street_id", "closure_start_ts"])
        .groupBy("main_street_id", "closure_id")
        .agg(expr("year(min(closure_start_ts)) AS started"))
        .groupBy("main_street_id")
        .agg(
            expr(f"count_if(started < {year}) AS past_closures"),
            expr(f"count_if(started = {year - 1}) AS closures_{year - 1}"),
            expr(f"count_if(started = {year}) AS closures_{year}"),
        )
        .filter("past_closures > 0")
    )
    street_sizes = segments.groupBy(
        expr(f"{parse_integer('k_rechov')} AS main_street_id")
    ).agg(expr("ln(1 + count(DISTINCT segment_id)) AS log_size"))
    streets = materialize(
        closure_counts.join(street_sizes, "main_street_id", "left").fillna(
            0, ["log_size"]
        )
    )
    stats = streets.selectExpr(
        "coalesce(regr_slope(ln(past_closures), log_size), 0) AS slope",
        "coalesce(avg(ln(past_closures)), 0) AS mean",
        "coalesce(avg(log_size), 0) AS mean_size",
        "coalesce(var_pop(ln(past_closures)), 0) AS variance",
        "coalesce(var_pop(log_size), 0) AS size_variance",
        f"coalesce(sum(closures_{year - 1}) / sum(past_closures), 0) AS yearly_share",
    ).first()
    prior_weight = 1 / max(
        MIN_PRIOR_SPREAD, stats.variance - stats.slope**2 * stats.size_variance
    )
    log_prior = stats.mean + stats.slope * (col("log_size") - stats.mean_size)
    past_count = col("past_closures")
    log_rate = (past_count * ln(past_count) + prior_weight * log_prior) / (
        past_count + prior_weight
    )
    expected_count = stats.yearly_share * exp(log_rate)
    median = floor(expected_count + 1 / 3).cast("double")
    return streets.select(*closure_counts.columns, median.alias(f"predicted_{year}"))
