"""Build gold intermediates directly from a directory of landed tables, without writing layers."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.chains import impacted_segments
from curbledger.gold.compensation import (
    aggregate_business_annual,
    build_compensation_schedule,
)
from curbledger.gold.impact import (
    FULL_PROJECTION,
    ImpactProjection,
    Impact,
    flag_municipal,
)
from curbledger.gold.schedule import Schedule
from curbledger.gold.settlement import Settlement, settle
from curbledger.rules import Policy
from curbledger.session import run_concurrently, job_threads
from curbledger.silver.loading import load_closure_days, load_register, load_segments
from curbledger.silver.matching import assign_segments
from curbledger.silver.street_map import StreetMap
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import materialize


def load_cleaned_inputs(
    spark: SparkSession,
    data_dir: str,
    year: int | None,
    detail: ImpactProjection = FULL_PROJECTION,
) -> tuple[DataFrame, StreetMap, DataFrame]:
    """Load and materialize closure days (one or all years), the street map and the register."""
    street_map, closure_days, business_records = run_concurrently(
        spark,
        lambda: StreetMap.of(load_segments(spark, data_dir)),
        lambda: materialize(load_closure_days(spark, data_dir, year)),
        lambda: load_register(spark, data_dir, detail.register),
    )
    return closure_days, street_map, business_records


def load_impact(
    spark: SparkSession,
    data_dir: str,
    year: int | None,
    detail: ImpactProjection = FULL_PROJECTION,
) -> Impact:
    """Load businesses with their assigned segments, and blocked segments for one or all years.

    Chains do not depend on businesses, so they are built concurrently with parsing the register,
    which is the largest source.
    """
    with job_threads(spark, 3) as submit:
        map_future = submit(lambda: StreetMap.of(load_segments(spark, data_dir)))
        days_future = submit(
            lambda: materialize(load_closure_days(spark, data_dir, year))
        )
        impacted_future = submit(
            lambda: impacted_segments(
                days_future.result(), map_future.result(), detail.segment
            )
        )
        business_records = load_register(spark, data_dir, detail.register)
        businesses = materialize(
            assign_segments(business_records, map_future.result()).select(
                *detail.placed
            )
        )
        return Impact(
            days_future.result(),
            map_future.result(),
            businesses,
            impacted_future.result(),
        )


def load_flagged_impact(
    spark: SparkSession,
    data_dir: str,
    year: int,
    detail: ImpactProjection = FULL_PROJECTION,
) -> Impact:
    """Load one year's impact with municipal businesses flagged."""
    markers = read_table(spark, data_dir, "municipal_markers")
    return load_impact(spark, data_dir, year, detail).with_municipal_flag(markers)


def load_street_level_inputs(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    """Load one year's closure days and flagged businesses; the street-level model needs no map."""
    markers = read_table(spark, data_dir, "municipal_markers")
    closure_days, businesses = run_concurrently(
        spark,
        lambda: materialize(load_closure_days(spark, data_dir, year)),
        lambda: flag_municipal(load_register(spark, data_dir), markers),
    )
    return closure_days, businesses


def load_compensation(spark: SparkSession, data_dir: str, policy: Policy) -> Schedule:
    """Load the daily compensation schedule for the policy year."""
    return build_compensation_schedule(
        load_impact(spark, data_dir, policy.year), policy
    )


def load_business_annual(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Load annual metrics for each compensated business."""
    return aggregate_business_annual(load_impact(spark, data_dir, policy.year), policy)


def load_settlement(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    detail: ImpactProjection = FULL_PROJECTION,
) -> Settlement:
    """Load the settlement for the policy year under both payout models."""
    markers = read_table(spark, data_dir, "municipal_markers")
    return settle(load_impact(spark, data_dir, policy.year, detail), markers, policy)
