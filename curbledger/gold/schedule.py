"""A compact payout schedule that avoids storing one row per business and day."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions import day_sets
from curbledger.operators.joins import lookup_join, salted_join
from curbledger.storage.scratch import materialize


@dataclass(frozen=True)
class Schedule:
    """Business-day rows, normalized into two tables that join on ``cohort``.

    Businesses that are closed on the same days for the same reason, such as all those on one
    segment, form a *cohort*. ``members`` has one row per business, with its ``cohort`` and
    ``daily_ils``. ``days`` has one row per ``cohort`` and ``date`` within one year, with the
    attributed closure. Their join can be 366 times the size of the register, so totals and reports
    use the two tables directly and only the payout tables need the full join.
    """

    members: DataFrame
    days: DataFrame

    def materialized(self) -> "Schedule":
        """Return a copy with ``days`` materialized for reuse."""
        return replace(self, days=materialize(self.days))

    def business_days(self) -> DataFrame:
        """Join ``members`` to ``days``, returning one row per business and day."""
        return salted_join(
            self.members, self.days, ["cohort"], spread_by=["business_id"]
        )

    def calendars(self) -> DataFrame:
        """Aggregate each cohort's dates into a ``calendar`` day set."""
        return self.days.groupBy("cohort").agg(
            expr(f"{day_sets.collect('date')} AS calendar")
        )

    def member_calendars(self) -> DataFrame:
        """Return members with at least one closed day, adding ``calendar`` and ``closed_days``."""
        return lookup_join(
            self.members, self.calendars(), ["cohort"], "inner"
        ).selectExpr("*", f"{day_sets.count('calendar')} AS closed_days")

    def cohort_totals(self, *group_columns: str) -> DataFrame:
        """Count members as ``businesses`` and sum ``daily_ils`` by cohort and ``group_columns``."""
        return self.members.groupBy("cohort", *group_columns).agg(
            expr("count(*) AS businesses"), expr("sum(daily_ils) AS daily_ils")
        )

    def paid_days(self, *group_columns: str) -> DataFrame:
        """Join ``days`` to the cohort totals, dropping cohorts with no members."""
        return lookup_join(
            self.days, self.cohort_totals(*group_columns), ["cohort"], "inner"
        )
