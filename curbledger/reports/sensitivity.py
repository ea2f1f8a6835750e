"""Sensitivity of segment assignments and annual cost to the matching thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.functions.geometry import to_millimetres
from curbledger.gold.compensation import build_blocked_calendars
from curbledger.operators.joins import lookup_join
from curbledger.rules import MatchThresholds, Policy
from curbledger.silver.candidates import generate_pruned_candidates
from curbledger.silver.matching import build_tier_conditions
from curbledger.silver.street_map import StreetMap

_SCENARIO_FIELDS = ("near_m", "fallback_m", "long_m")


def _scenario_fields_sql(scenario: MatchThresholds) -> str:
    return ", ".join(
        f"{getattr(scenario, name)} AS {name}" for name in _SCENARIO_FIELDS
    )


def aggregate_assignments_by_scenario(
    business_records: DataFrame,
    street_map: StreetMap,
    scenarios: Sequence[MatchThresholds],
    baseline: MatchThresholds,
    policy: Policy,
) -> DataFrame:
    """Aggregate businesses, changes from baseline and daily amounts by scenario, tier and segment.

    Distances are computed once. A single aggregation finds each business's best segment for every
    distinct tier condition; each scenario then uses the first of its four tiers that has a match.
    """
    all_scenarios = [baseline, *scenarios]
    conditions = dict.fromkeys(
        c for scenario in all_scenarios for c in build_tier_conditions(scenario)
    )
    match_columns = {
        condition: f"pick_{index}" for index, condition in enumerate(conditions)
    }
    sort_key_sql = f"(distance_m IS NULL, {to_millimetres('distance_m')}, segment_id)"
    candidates = generate_pruned_candidates(business_records, street_map, all_scenarios)
    best_matches = candidates.groupBy("business_id").agg(
        *(
            expr(f"min(IF({condition}, {sort_key_sql}, NULL)).segment_id AS {column}")
            for condition, column in match_columns.items()
        )
    )

    def build_segment_sql(scenario: MatchThresholds) -> str:
        return f"coalesce({', '.join(match_columns[c] for c in build_tier_conditions(scenario))})"

    def build_assignment_struct_sql(scenario: MatchThresholds) -> str:
        when_clauses = " ".join(
            f"WHEN {match_columns[condition]} IS NOT NULL THEN {tier}"
            for tier, condition in enumerate(build_tier_conditions(scenario))
        )
        assignment_sql = f"CASE {when_clauses} END AS tier, {build_segment_sql(scenario)} AS segment_id"
        return f"({_scenario_fields_sql(scenario)}, {assignment_sql})"

    return (
        business_records.join(best_matches, "business_id", "left")
        .selectExpr(
            f"{policy.daily_amount()} AS daily_ils",
            f"{build_segment_sql(baseline)} AS baseline_id",
            f"inline(array({', '.join(build_assignment_struct_sql(scenario) for scenario in scenarios)}))",
        )
        .groupBy(*_SCENARIO_FIELDS, "tier", "segment_id")
        .agg(
            expr("count(*) AS businesses"),
            expr("count_if(NOT segment_id <=> baseline_id) AS changed"),
            expr("sum(daily_ils) AS daily_ils"),
        )
    )


def price_assignments(
    assignments: DataFrame, impacted: DataFrame, scenarios: Sequence[MatchThresholds]
) -> DataFrame:
    """Return business counts by match type, changed assignments and total cost per scenario."""
    scenario_structs_sql = ", ".join(
        f"({_scenario_fields_sql(scenario)})" for scenario in scenarios
    )
    scenarios_df = assignments.sparkSession.sql(
        f"SELECT inline(array({scenario_structs_sql}))"
    )

    def build_count_sql(condition: str) -> str:
        return f"sum(IF({condition}, businesses, 0))"

    return (
        lookup_join(assignments, build_blocked_calendars(impacted), ["segment_id"])
        .unionByName(scenarios_df, allowMissingColumns=True)
        .fillna(0, ["businesses", "changed", "daily_ils"])
        .groupBy(*_SCENARIO_FIELDS)
        .agg(
            expr(f"{build_count_sql('tier <= 1')} AS by_house_range"),
            expr(f"{build_count_sql('tier = 2')} AS by_nearest"),
            expr(f"{build_count_sql('tier = 3')} AS by_fallback"),
            expr(f"{build_count_sql('tier IS NULL')} AS unmatched"),
            expr("sum(changed) AS changed"),
            expr(f"sum(daily_ils * {day_sets.count('blocked')}) AS total_ils"),
        )
    )
