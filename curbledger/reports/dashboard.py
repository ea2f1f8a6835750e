"""Dashboard tables derived from the annual business and street aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.operators.joins import lookup_join
from curbledger.operators.ranking import with_global_row_number
from curbledger.operators.scans import with_running_total
from curbledger.rules import Policy
from curbledger.storage.scratch import materialize

AMOUNT_COLUMN = "annual_compensation_ils"
ROUNDED_AMOUNT_SQL = f"round({AMOUNT_COLUMN}, 2)"

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def rank_businesses(business_annual: DataFrame, year: int) -> DataFrame:
    """Rank businesses by descending amount and add their cumulative share of the total."""
    columns = (
        "business_street_name_raw",
        f"eligible_closed_days_{year}",
        AMOUNT_COLUMN,
    )
    sort_order = [expr(ROUNDED_AMOUNT_SQL).desc(), "business_id"]
    # Decimal sums are order-independent, so the share never decreases and ends at exactly 1.
    businesses = business_annual.select("compensation_year", "business_id", *columns)
    decimal_amount_sql = f"CAST({AMOUNT_COLUMN} AS DECIMAL(27, 12)) AS exact_ils"
    ranked = with_global_row_number(businesses, sort_order).selectExpr(
        "*", decimal_amount_sql
    )
    total = ranked.selectExpr("double(coalesce(sum(exact_ils), 0))").first()[0]
    running_totals = with_running_total(
        ranked,
        "exact_ils",
        "spent_ils",
        group=["compensation_year"],
        chunk="position DIV 16384",
        order="position",
    )
    return running_totals.selectExpr(
        "business_id",
        "position",
        *columns,
        f"try_divide(double(spent_ils), double({total!r})) AS cumulative_share",
    ).orderBy("position")


def get_top_streets(street_annual: DataFrame, year: int, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` street rows with the highest amounts, numbered from 1."""
    name_columns = ("street_signature", "street_name_raw")
    metric_columns = (
        "unique_businesses",
        f"closed_days_with_compensation_{year}",
        AMOUNT_COLUMN,
    )
    streets = street_annual.selectExpr(
        f"-{ROUNDED_AMOUNT_SQL} AS falling", *name_columns, *metric_columns
    )
    return (
        streets.orderBy("falling", *name_columns)
        .limit(top_n)
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(*)))) AS (index, street)"
        )
        .selectExpr("index + 1 AS position", "street.*")
        .drop("falling")
    )


def with_street_totals(
    business_annual: DataFrame, street_totals: DataFrame
) -> DataFrame:
    """Return one row per business with its street's totals and its rank within the street.

    Ranks use a running count over each street's distinct amounts rather than its businesses.
    ``business_annual`` is scanned twice.
    """
    businesses = business_annual.selectExpr(
        "business_id",
        "street_signature",
        AMOUNT_COLUMN,
        f"bigint(round(-100 * {ROUNDED_AMOUNT_SQL})) AS falling",
    )
    ranks = with_running_total(
        materialize(businesses.groupBy("street_signature", "falling").count()),
        "count",
        "so_far",
        group=["street_signature"],
        chunk="falling DIV 65536",
        order="falling",
    )
    ranks = lookup_join(ranks, street_totals, ["street_signature"], "inner")
    return lookup_join(
        businesses, ranks, ["street_signature", "falling"], "inner"
    ).selectExpr(
        "business_id",
        "street_signature",
        AMOUNT_COLUMN,
        "businesses AS street_businesses",
        "days AS street_days",
        "total_ils AS street_annual_compensation_ils",
        "so_far - count + 1 AS rank_on_street",
    )


def build_heatmap(business_annual: DataFrame, cell_size_m: float = 250.0) -> DataFrame:
    """Aggregate compensation per non-empty grid cell and over its 3x3 neighbourhood.

    Businesses with missing coordinates are grouped into a single null cell.
    """
    cells = business_annual.groupBy(
        expr(f"IF(y_coord IS NULL, NULL, floor(x_coord / {cell_size_m})) AS x"),
        expr(f"IF(x_coord IS NULL, NULL, floor(y_coord / {cell_size_m})) AS y"),
    ).agg(
        expr("count(*) AS businesses"),
        expr(f"sum({AMOUNT_COLUMN}) AS total_ils"),
        expr(f"max({AMOUNT_COLUMN}) AS max_ils"),
    )
    centre_cell_aggs = (
        expr(f"max(IF(is_own, {metric}, NULL)) AS {metric}")
        for metric in ("businesses", "total_ils", "max_ils")
    )
    return (
        cells.selectExpr("*", "explode(array(-1, 0, 1)) AS dx")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS dy")
        .selectExpr(
            "*",
            "try_add(x, dx) AS cell_x",
            "try_add(y, dy) AS cell_y",
            "dx = 0 AND dy = 0 AS is_own",
        )
        .filter("is_own OR cell_x IS NOT NULL AND cell_y IS NOT NULL")
        .groupBy("cell_x", "cell_y")
        .agg(
            *centre_cell_aggs,
            expr("sum(IF(x IS NULL, NULL, total_ils)) AS neighbourhood_ils"),
        )
        .filter("businesses IS NOT NULL")
    )


def build_cost_histogram(business_annual: DataFrame, bin_width: int = 500) -> DataFrame:
    """Aggregate businesses and amounts per cost-per-area bin, zero-filling up to the highest bin.

    Cost per square metre is bounded by the daily rate times the days in a year, so all bins can
    safely be collected into one row.
    """
    bins = business_annual.groupBy(
        expr(f"int(round(cost_per_area, 2) / {bin_width}) AS bin")
    ).agg(expr("count(*) AS businesses"), expr(f"sum({AMOUNT_COLUMN}) AS total_ils"))
    return (
        bins.selectExpr(
            "map_from_entries(collect_list((bin, (businesses, total_ils)))) AS occupied",
            "max(bin) AS highest",
            "sum(businesses) AS everyone",
        )
        .selectExpr("*", "explode(sequence(0, highest)) AS bin")
        .selectExpr(
            f"bin * {bin_width} AS bin_from",
            f"(bin + 1) * {bin_width} AS bin_to",
            "coalesce(occupied[bin].businesses, 0) AS businesses",
            "coalesce(occupied[bin].businesses / everyone, 0) AS share",
            "coalesce(occupied[bin].total_ils, 0) AS total_ils",
        )
    )


def compute_cap_utilization(business_annual: DataFrame, policy: Policy) -> DataFrame:
    """Compute daily cap utilization per business usage and overall."""
    weighted_pct_sql = (
        f"100 * sum({AMOUNT_COLUMN}) / sum(theoretical_max_compensation_ils)"
    )
    metrics = business_annual.rollup("business_usage").agg(
        expr("IF(grouping(business_usage) = 1, 'all', 'usage') AS scope"),
        expr("count(*) AS businesses"),
        expr(
            f"count_if({policy.daily_amount()} >= {policy.cap_ils}) AS capped_businesses"
        ),
        expr("count_if(shetach = 0) AS zero_area_businesses"),
        expr(f"sum({AMOUNT_COLUMN}) AS total_ils"),
        expr("avg(compensation_utilization_pct) AS mean_utilization_pct"),
        expr(f"{weighted_pct_sql} AS weighted_utilization_pct"),
    )
    return metrics.filter("businesses > 0").selectExpr("scope", "* EXCEPT (scope)")


def compute_compensation_quantiles(business_annual: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of annual compensation per business usage."""
    percentiles_sql = f"percentile_approx({AMOUNT_COLUMN}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        business_annual.groupBy("business_usage")
        .agg(expr("count(*) AS businesses"), expr(f"{percentiles_sql} AS p"))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_ils", "p[1] AS p90_ils", "p[2] AS p99_ils"
        )
    )
