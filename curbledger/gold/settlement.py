"""Annual settlement under both payout models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbledger.gold.audits import assignment_audit, precision_audit
from curbledger.gold.impact import Impact
from curbledger.gold.payouts import build_assignment_schedule, build_precision_schedule
from curbledger.gold.schedule import Schedule
from curbledger.rules import Policy
from curbledger.session import run_concurrently


def create_model_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per ``model``, so that reports can include models with no payouts."""
    return spark.sql("VALUES ('assignment'), ('precision') AS models (model)")


def union_model_results(assignment: DataFrame, precision: DataFrame) -> DataFrame:
    """Union both models' results, adding a leading ``model`` column to identify the source."""
    return assignment.selectExpr("'assignment' AS model", "*").unionByName(
        precision.selectExpr("'precision' AS model", "*"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Settlement:
    """An impact with municipal businesses flagged, and each model's materialized schedule."""

    impact: Impact
    assignment: Schedule
    precision: Schedule

    def assignment_audit(self) -> DataFrame:
        """Return the audit of the street-level model."""
        paid_days = self.assignment.paid_days()
        return assignment_audit(
            self.impact.closure_days, self.impact.businesses, paid_days
        )

    def precision_audit(self) -> DataFrame:
        """Return the audit of the segment-level model."""
        return precision_audit(self.impact, self.precision.paid_days())

    def audits(self) -> DataFrame:
        """Return the union of both audits, with a ``model`` column."""
        return union_model_results(self.assignment_audit(), self.precision_audit())

    def both_models(self) -> Schedule:
        """Combine both schedules into one, with a member row per business and ``model``."""
        cohort_key = expr("concat(model, ':', cohort)")
        members = union_model_results(self.assignment.members, self.precision.members)
        days = union_model_results(self.assignment.days, self.precision.days)
        return Schedule(
            members.withColumn("cohort", cohort_key),
            days.withColumn("cohort", cohort_key).drop("model"),
        )


def settle(impact: Impact, markers: DataFrame, policy: Policy) -> Settlement:
    """Compute both payout models for one year's impact."""
    flagged_impact = impact.with_municipal_flag(markers)
    closure_days = flagged_impact.closure_days
    businesses = flagged_impact.businesses
    assignment, precision = run_concurrently(
        markers.sparkSession,
        lambda: build_assignment_schedule(
            closure_days, businesses, policy
        ).materialized(),
        lambda: build_precision_schedule(flagged_impact, policy).materialized(),
    )
    return Settlement(flagged_impact, assignment, precision)
