"""Cost attribution per closure and closure overlap metrics per street."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions.parsing import EPOCH, seconds_between
from curbledger.gold.schedule import Schedule
from curbledger.operators.joins import lookup_join
from curbledger.operators.scans import with_running_total
from curbledger.storage.scratch import materialize


def attribute_costs(impacted: DataFrame, compensation: Schedule) -> DataFrame:
    """Attribute compensation to each closure: in full, split equally, and as the sole cause."""
    segment_day_key = ["segment_id", "affected_date"]
    closure_counts = impacted.groupBy(segment_day_key).agg(expr("count(*) AS closures"))
    closure_segments = (
        lookup_join(impacted, closure_counts, segment_day_key)
        .groupBy("closure_id", "segment_id")
        .agg(
            expr("count(*) AS days"),
            expr("sum(1 / closures) AS shared_days"),
            expr("count_if(closures = 1) AS sole_days"),
        )
    )
    segment_totals = compensation.cohort_totals().withColumnRenamed(
        "cohort", "segment_id"
    )
    return (
        lookup_join(closure_segments, segment_totals, ["segment_id"])
        .fillna(0, ["businesses", "daily_ils"])
        .groupBy("closure_id")
        .agg(
            expr("sum(businesses * days) AS business_days"),
            expr("sum(businesses) AS businesses"),
            expr("sum(daily_ils * days) AS gross_ils"),
            expr("sum(daily_ils * shared_days) AS shared_ils"),
            expr("sum(daily_ils * sole_days) AS sole_ils"),
        )
    )


def _sweep_line(events: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the active interval count just ``before`` and ``after`` each ``moment``, per key."""
    net_changes = materialize(
        events.groupBy(*key_columns, "moment").agg(expr("sum(change) AS change"))
    )
    active_counts = with_running_total(
        net_changes,
        "change",
        "after",
        group=key_columns,
        chunk="date(moment)",
        order="moment",
    )
    return active_counts.selectExpr(
        *key_columns, "moment", "after - change AS before", "after"
    )


def compute_street_overlaps(notices: DataFrame) -> DataFrame:
    """Compute each street's closed seconds, overlapping seconds and peak concurrent closures.

    The first sweep merges each closure's notice intervals; the second counts concurrent closures.
    The time at or above a threshold is the sum of the timestamps at which the count drops below
    it, minus the sum of those at which the count reaches it.
    """
    bounds_sql = "closure_start_ts, closure_end_ts"
    events = materialize(
        notices.filter(
            "closure_id IS NOT NULL AND main_street_id IS NOT NULL AND duration_sec != 0"
        ).selectExpr(
            "main_street_id",
            "closure_id",
            f"stack(2, least({bounds_sql}), 1, greatest({bounds_sql}), -1) AS (moment, change)",
        )
    )
    closure_events = _sweep_line(events, ["main_street_id", "closure_id"]).selectExpr(
        "main_street_id", "moment", "int(after > 0) - int(before > 0) AS change"
    )

    def build_duration_sql(min_closures: int) -> str:
        crossing_sign_sql = (
            f"int(before >= {min_closures}) - int(after >= {min_closures})"
        )
        return f"sum(({crossing_sign_sql}) * {seconds_between(EPOCH, 'moment')})"

    earliest_peak_sql = "min(named_struct('falling', -after, 'moment', moment))"
    overlap_metrics = (
        _sweep_line(closure_events, ["main_street_id"])
        .groupBy("main_street_id")
        .agg(
            expr(f"{build_duration_sql(1)} AS closed_sec"),
            expr(f"{build_duration_sql(2)} AS overlap_sec"),
            expr("max(after) AS peak_closures"),
            expr(f"{earliest_peak_sql}.moment AS peak_start_ts"),
        )
    )
    closure_counts = events.groupBy("main_street_id").agg(
        expr("count(DISTINCT closure_id) AS closures")
    )
    return closure_counts.join(overlap_metrics, "main_street_id")
