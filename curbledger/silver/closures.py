"""Parse closure notices and expand them to one row per closure, day and named street."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbledger.functions.day_sets import year_start, year_end
from curbledger.functions.names import street_signature
from curbledger.functions.parsing import (
    MINUTE_TIMESTAMP_PATTERN,
    parse_integer,
    seconds_between,
    parse_timestamp_ntz,
)
from curbledger.operators.columns import with_columns_evaluated_once
from curbledger.operators.ranking import first_per_key
from curbledger.session import get_shuffle_partitions

DURATION_SQL = seconds_between("closure_start_ts", "closure_end_ts")

NOTICE_COLUMNS = (
    "closure_id",
    "main_street_id",
    "start_cross_street_id",
    "end_cross_street_id",
    "closure_start_ts",
    "closure_end_ts",
    "first_day",
    "last_day",
    "duration_sec",
    "t_sug",
    "bronze_ingested_at_utc",
)

DAY_KEY = ("closure_id", "affected_date", "street_signature")

# Detail columns in tie-break order. Settlement needs only the leading columns, so it can prune
# the rest and still get the same values after deduplication.
SETTLEMENT_DETAIL_COLUMNS = (
    "closure_start_ts",
    "closure_end_ts",
    "main_street_id",
    "start_cross_street_id",
    "end_cross_street_id",
    "street_name_raw",
    "t_sug",
)
DAY_DETAIL_COLUMNS = (
    *SETTLEMENT_DETAIL_COLUMNS,
    "k_sug",
    "k_sgira",
    "shaot",
    "sw_laila",
)
DAY_COLUMNS = (*DAY_KEY, "street_role", *DAY_DETAIL_COLUMNS)


def parse_notices(bronze_df: DataFrame) -> DataFrame:
    """Add ids, timestamps, date range and signed duration to bronze notices, keeping all rows.

    A missing end time defaults to the start time. Reversed timestamps are left as they are, but
    produce the same date range.
    """
    parsed_df = with_columns_evaluated_once(
        bronze_df,
        closure_id=parse_integer("id"),
        closure_start_ts=parse_timestamp_ntz("tr_from", MINUTE_TIMESTAMP_PATTERN),
        _stated_end=parse_timestamp_ntz("tr_to", MINUTE_TIMESTAMP_PATTERN),
    )
    end_ts_sql = "coalesce(_stated_end, closure_start_ts)"
    return parsed_df.selectExpr(
        "* EXCEPT (_stated_end)",
        f"{parse_integer('id_rechov')} AS main_street_id",
        f"{parse_integer('me_k_rechov')} AS start_cross_street_id",
        f"{parse_integer('ad_k_rechov')} AS end_cross_street_id",
        f"{end_ts_sql} AS closure_end_ts",
        "date(least(closure_start_ts, _stated_end)) AS first_day",
        "date(greatest(closure_start_ts, _stated_end)) AS last_day",
        f"{seconds_between('closure_start_ts', end_ts_sql)} AS duration_sec",
    )


def explode_named_streets(notices_df: DataFrame) -> DataFrame:
    """Unpivot parsed notices with an id and a date to one row per named "from" or "to" street."""
    stack_sql = f"""stack(2,
        'from', me_shem_rechov, {street_signature('me_shem_rechov')},
        'to', ad_shem_rechov, {street_signature('ad_shem_rechov')})"""
    return (
        notices_df.filter("closure_id IS NOT NULL AND first_day IS NOT NULL")
        .selectExpr(
            "*", f"{stack_sql} AS (street_role, street_name_raw, street_signature)"
        )
        .filter("street_signature != ''")
    )


def deduplicate_notices(
    notices_df: DataFrame, detail_columns: Sequence[str] = DAY_DETAIL_COLUMNS
) -> DataFrame:
    """Select the columns needed for daily expansion and drop duplicate notices.

    Otherwise, a single task would expand every duplicate of a notice.
    """
    required_columns = {
        "closure_id",
        "first_day",
        "last_day",
        "me_shem_rechov",
        "ad_shem_rechov",
        *detail_columns,
    }
    return notices_df.select(
        *(name for name in notices_df.columns if name in required_columns)
    ).distinct()


def expand_notices(
    notices_df: DataFrame, year: int | None = None, range_partition: bool = False
) -> DataFrame:
    """Expand parsed notices to one row per named street and day, adding a ``_month`` column.

    If ``year`` is set, only days in that year are generated. Notices are first repartitioned by
    closure and month. This avoids skew from notices that end in 9999 and co-locates duplicate
    days, so ``deduplicate_days`` needs no further shuffle. ``range_partition`` keeps adjacent
    months in the same partition, at the cost of reading the notices twice. Supports streaming.
    """
    start_sql, end_sql = "first_day", "last_day"
    if year is not None:
        notices_df = notices_df.filter(
            f"first_day <= {year_end(year)} AND last_day >= {year_start(year)}"
        )
        start_sql = f"greatest({start_sql}, {year_start(year)})"
        end_sql = f"least({end_sql}, {year_end(year)})"
    month_diff_sql = f"(year({end_sql}) - year({start_sql})) * 12 + month({end_sql}) - month({start_sql})"
    months_df = (
        notices_df.selectExpr("*", f"explode(sequence(0, {month_diff_sql})) AS _step")
        .selectExpr(
            "* EXCEPT (_step)",
            f"add_months(trunc({start_sql}, 'month'), _step) AS _month",
        )
        .filter("closure_id IS NOT NULL")
    )
    repartition = (
        months_df.repartitionByRange if range_partition else months_df.repartition
    )
    partitioned_df = repartition(
        get_shuffle_partitions(notices_df.sparkSession), "_month", "closure_id"
    )
    start_sql = "greatest(first_day, _month)"
    end_sql = "least(last_day, last_day(_month))"
    offsets_sql = f"explode(sequence(0, datediff({end_sql}, {start_sql}))) AS _offset"
    days_df = explode_named_streets(partitioned_df).selectExpr("*", offsets_sql)
    return days_df.selectExpr(
        "* EXCEPT (_offset)", f"date_add({start_sql}, _offset) AS affected_date"
    )


def deduplicate_days(
    days_df: DataFrame, detail_columns: Sequence[str] = DAY_DETAIL_COLUMNS
) -> DataFrame:
    """Keep one row per closure, day and street, preferring the "from" role, then longest duration.

    All detail columns act as tie-breakers, so the result does not depend on input order. Input
    that comes directly from ``expand_notices`` is not shuffled again.
    """
    detail_columns = list(dict.fromkeys(detail_columns))
    order_by = [
        "street_role",
        f"{DURATION_SQL} DESC",
        *(f"{name} NULLS LAST" for name in detail_columns),
    ]
    month_columns = ["_month"] if "_month" in days_df.columns else []
    key_columns = [*month_columns, "affected_date", "closure_id", "street_signature"]
    projected_df = days_df.select(
        *DAY_KEY, "street_role", *detail_columns, *month_columns
    )
    return first_per_key(projected_df, key_columns, order_by).drop("_month")


def closure_days(bronze_df: DataFrame, year: int | None = None) -> DataFrame:
    """Return closure days for one year or all years, with the columns needed for settlement."""
    notices_df = deduplicate_notices(
        parse_notices(bronze_df), SETTLEMENT_DETAIL_COLUMNS
    )
    return deduplicate_days(expand_notices(notices_df, year), SETTLEMENT_DETAIL_COLUMNS)


def filter_days_by_year(days_df: DataFrame, year: int) -> DataFrame:
    """Filter stored closure days to one year, using a date range to allow predicate pushdown."""
    year_filter = (
        f"affected_date >= {year_start(year)} AND affected_date <= {year_end(year)}"
    )
    return days_df.filter(year_filter).select(*DAY_COLUMNS)
