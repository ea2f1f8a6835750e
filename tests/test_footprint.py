"""Tests for the shuffles in query plans and the intermediate data that jobs write."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from curbledger.discovery import discover_queries
from curbledger.gold.chains import collapse_closure_runs
from curbledger.gold.loading import load_settlement
from curbledger.gold.payouts import (
    payout_rows,
    build_clustered_payouts,
    recluster_payouts,
)
from curbledger.plans import queries
from curbledger.rules import Policy
from curbledger.silver.closures import closure_days
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize, get_scratch_dir
from tests.rows import business, closure, segment, values, write_city


@pytest.fixture(scope="module")
def city(scratch):
    return write_city(
        scratch / "one-street",
        street_segments=[segment("a"), segment("b", [(5000, 0), (5100, 0)])],
        business_features=[business(n, shetach=10 * n) for n in range(8)],
        street_closures=[
            closure(1, "20/12/2022 8:00", "31/03/2023 8:00"),
            closure(2, "30/03/2023 8:00", "02/04/2023 8:00", t_sug=None),
            closure(2, "30/04/2023 8:00", t_sug=None),
            closure(3, "31/12/2023 8:00", "01/01/2024 8:00"),
        ],
    )


@pytest.fixture(scope="module")
def settlement(spark, city):
    return load_settlement(spark, city, Policy())


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan, final operator first."""

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(file).path) for file in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def run_and_assert_no_display_columns(spark, query_name, city):
    """Run a query, assert it materializes no display-only columns, and return its result."""
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_dirs = set(scratch_dir.iterdir())
    result_df = discover_queries()[query_name](spark, city)
    for folder in set(scratch_dir.iterdir()) - existing_dirs:
        columns = set(pq.read_schema(next(folder.rglob("*.parquet"))).names)
        assert not columns & {"geometry_json", "business_display_name"}
        assert not columns >= {"closure_id", "segment_mid_x"}
    return result_df


def test_payout_days_are_exploded_after_last_shuffle_and_sort(settlement, plan_of):
    clustered_df = build_clustered_payouts(settlement.precision)
    plan = plan_of(clustered_df)
    assert plan.index("explode(sequence(") < plan.index("Sort") < plan.index("Exchange")
    expected_df = payout_rows(settlement.precision.business_days())
    assert values(clustered_df, *clustered_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert clustered_df.dtypes == expected_df.dtypes and clustered_df.count() == 8 * 94


@pytest.mark.parametrize(("year", "count"), [(None, 109), (2023, 96)])
def test_notices_are_deduplicated_before_shuffle_and_exploded_after(
    spark, city, plan_of, year, count
):
    days_df = closure_days(read_table(spark, city, "street_closures"), year)
    plan = plan_of(days_df)
    assert (
        plan.index("datediff(") < plan.index("Exchange") < plan.index("HashAggregate")
    )
    assert days_df.count() == count


def test_reclustering_shuffles_before_explode_and_preserves_nulls_and_duplicates(
    settlement, plan_of
):
    payouts_df = payout_rows(settlement.precision.business_days())
    stored_df = materialize(
        payouts_df.withColumn("shetach", expr("IF(day(date) = 5, NULL, shetach)"))
    )
    plan = plan_of(recluster_payouts(stored_df))
    assert plan.index("explode(sequence(") < plan.index("Sort") < plan.index("Exchange")
    for df in (stored_df, stored_df.union(stored_df.filter("day(date) = 9"))):
        assert values(recluster_payouts(df), *df.columns) == values(df, *df.columns)


def test_collapse_closure_runs_scans_closure_days_once(settlement, plan_of, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        plan_of(collapse_closure_runs(settlement.impact.closure_days)).count("FileScan")
        == 1
    )


def test_backfill_prunes_display_columns(spark, city):
    years = run_and_assert_no_display_columns(
        spark, "multi_year_backfill", city
    ).filter("business_id = '1'")
    assert values(years, "compensation_year", "closed_days") == [
        (2022, 12),
        (2023, 94),
        (2024, 1),
    ]


def test_reconciliation_prunes_display_columns(spark, city):
    report = run_and_assert_no_display_columns(spark, "closure_reconciliation", city)
    actual = values(
        report.filter("model = 'precision'"), "closure_id", "payout_rows", "status"
    )
    assert actual == [(1, 8 * 90, "paid"), (2, 8 * 3, "partly_paid"), (3, 8, "paid")]


def test_restatement_prunes_display_columns(spark, city):
    assert run_and_assert_no_display_columns(
        spark, "payout_restatement", city
    ).isEmpty()


def test_audit_reason_distribution_prunes_display_columns(spark, city):
    reasons = run_and_assert_no_display_columns(
        spark, "audit_reason_distribution", city
    )
    assert values(reasons, "model", "rows_count", "closures") == [("precision", 96, 3)]


def test_cube_computes_subtotals_from_finest_grain_only(spark, city, plan_of):
    cube = run_and_assert_no_display_columns(spark, "payout_cube", city)
    assert plan_of(cube).count("Expand") == 1
    subtotals = cube.filter("model = 'precision' AND level IN (5, 7)")
    assert values(
        subtotals, "level", "closure_category", "business_days", "businesses"
    ) == [
        (5, None, 8 * 3, 8),
        (5, "works", 8 * 91, 8),
        (7, None, 8 * 94, 8),
    ]


def test_unmatched_street_causes_prunes_display_columns(spark, city):
    causes = run_and_assert_no_display_columns(spark, "unmatched_street_causes", city)
    assert values(causes, "audit_rows", "closures", "days", "segments") == [
        (96, 3, 94, 1)
    ]
