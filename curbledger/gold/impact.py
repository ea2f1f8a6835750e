"""Cleaned settlement inputs and the segments blocked by closures."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from curbledger.gold.chains import MIDPOINT_COLUMNS, impacted_segments
from curbledger.operators.containment import contains_any
from curbledger.rules import MatchThresholds
from curbledger.session import run_concurrently
from curbledger.silver.businesses import AMOUNT_COLUMNS, SETTLEMENT_COLUMNS
from curbledger.silver.matching import assign_segments
from curbledger.silver.street_map import StreetMap
from curbledger.storage.scratch import materialize


def flag_municipal(businesses: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``is_municipal``, which is true if ``holder_name`` contains any municipal marker."""
    is_municipal = contains_any("holder_name", markers.select("marker"))
    return businesses.withColumn("is_municipal", is_municipal)


@dataclass(frozen=True)
class ImpactProjection:
    """Columns to keep in an ``Impact``, since Spark cannot prune across materialized steps.

    ``register`` applies to the business register, ``placed`` to businesses after segment
    assignment, and ``segment`` to the geometry of blocked segments.
    """

    register: tuple[str, ...]
    placed: tuple[str, ...]
    segment: tuple[str, ...]


FULL_PROJECTION = ImpactProjection(SETTLEMENT_COLUMNS, ("*",), MIDPOINT_COLUMNS)
AMOUNTS_PROJECTION = ImpactProjection(
    register=AMOUNT_COLUMNS,
    placed=(
        "business_id",
        "business_k_rechov",
        "business_usage",
        "street_signature",
        "holder_name",
        "shetach",
        "assigned_segment_id",
    ),
    segment=(),
)


@dataclass(frozen=True)
class Impact:
    """Stored or materialized input tables shared by all gold outputs."""

    closure_days: DataFrame
    street_map: StreetMap
    businesses: DataFrame
    impacted: DataFrame

    def with_municipal_flag(self, markers: DataFrame) -> "Impact":
        """Return a copy with ``is_municipal`` on businesses, as required by payouts and audits."""
        return replace(self, businesses=flag_municipal(self.businesses, markers))


def assess_impact(
    closure_days: DataFrame,
    street_map: StreetMap,
    business_records: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    detail: ImpactProjection = FULL_PROJECTION,
) -> Impact:
    """Assign businesses to segments and find blocked segments. Inputs should be materialized."""
    businesses, impacted = run_concurrently(
        business_records.sparkSession,
        lambda: materialize(
            assign_segments(business_records, street_map, thresholds).select(
                *detail.placed
            )
        ),
        lambda: impacted_segments(closure_days, street_map, detail.segment),
    )
    return Impact(closure_days, street_map, businesses, impacted)
