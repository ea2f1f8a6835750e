"""Payout statements for holders and businesses, and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lag, month, row_number

from curbledger.gold.payouts import IS_PAYABLE
from curbledger.gold.schedule import Schedule
from curbledger.operators.joins import salted_join


def summarize_by_holder(compensated: DataFrame) -> DataFrame:
    """Sum compensation per holder, split into payable, municipal and missing-street amounts.

    ``compensated`` must include the ``is_municipal`` flag.
    """

    def build_total_sql(condition: str) -> str:
        return f"sum(IF({condition}, closed_days * daily_ils, 0))"

    return compensated.groupBy("holder_identifier").agg(
        expr("count(*) AS businesses"),
        expr("sum(closed_days) AS business_days"),
        expr(f"{build_total_sql(IS_PAYABLE)} AS payable_ils"),
        expr(f"{build_total_sql('is_municipal')} AS municipal_ils"),
        expr(
            f"{build_total_sql(f'NOT is_municipal AND NOT {IS_PAYABLE}')} AS no_street_ils"
        ),
    )


def find_consecutive_paid_periods(schedule: Schedule) -> DataFrame:
    """Return one row per business and period of consecutive paid days.

    Periods are computed once per cohort (gaps and islands), then joined to its businesses.
    """
    cohort_window = Window.partitionBy("cohort")
    periods = (
        schedule.days.withColumn(
            "day_no", row_number().over(cohort_window.orderBy("date"))
        )
        .groupBy("cohort", expr("date_sub(date, day_no) AS spell"))
        .agg(
            expr("min(date) AS spell_start"),
            expr("max(date) AS spell_end"),
            expr("count(*) AS days"),
            expr("count(DISTINCT closure_id) AS closures"),
        )
        .withColumn(
            "previous_end", lag("spell_end").over(cohort_window.orderBy("spell_start"))
        )
    )
    return salted_join(
        schedule.members, periods, ["cohort"], spread_by=["business_id"]
    ).selectExpr(
        "business_id",
        "spell_start",
        "spell_end",
        "days",
        "closures",
        "days * daily_ils AS total_ils",
        "datediff(spell_start, previous_end) - 1 AS open_days_before",
    )


def stratified_sample(
    schedule: Schedule, rows_per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic random sample of payouts, stratified by month and ``is_capped``.

    Each payout's key is hashed to a value in [0, 1), and the lowest values are selected. Rows
    are filtered by a threshold before sorting (Meng, "Scalable simple random sampling and
    stratified sampling", 2013); the probability that too few rows pass is below 1e-40.
    """
    stratum_columns = ["month", "is_capped"]
    # There are at most 24 strata, so this is safe to broadcast.
    stratum_counts = (
        schedule.paid_days("is_capped")
        .groupBy(month("date").alias("month"), "is_capped")
        .agg(expr("sum(businesses) AS stratum_rows"))
    )
    uniform_hash_sql = (
        f"shiftrightunsigned(xxhash64({seed}, business_id, date), 11) / pow(2, 53)"
    )
    stratum_window = Window.partitionBy(stratum_columns).orderBy(
        "ticket", "business_id", "date"
    )
    return (
        schedule.business_days()
        .selectExpr("*", "month(date) AS month", f"{uniform_hash_sql} AS ticket")
        .join(broadcast(stratum_counts), stratum_columns)
        .filter(f"ticket * stratum_rows < {2 * rows_per_stratum + 200}")
        .withColumn("draw_no", row_number().over(stratum_window))
        .filter(f"draw_no <= {rows_per_stratum}")
        .selectExpr(
            *stratum_columns,
            "draw_no",
            "stratum_rows",
            f"stratum_rows / least(stratum_rows, {rows_per_stratum}) AS weight",
            "business_id",
            "date",
            "daily_ils AS payout_ils",
        )
    )
