"""Table names for the bronze, silver and gold layers."""

from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class TableNames:
    """Names of all tables a run reads or writes. ``{year}`` is the settlement year placeholder.

    To store several settlement years in one database, use ``with_audit_years`` to add the year
    to the audit table names too.
    """

    bronze_closures: str = "bronze_street_closures"
    bronze_businesses: str = "bronze_businesses_features"
    bronze_segments: str = "bronze_street_segments"

    closure_days: str = "silver_street_closures_daily"
    segments: str = "silver_street_segments"
    businesses: str = "silver_businesses"

    business_annual: str = "gold_business_annual_compensation_{year}"
    street_annual: str = "gold_street_annual_compensation_{year}"
    dashboard: str = "gold_dashboard_metrics_{year}"
    assignment_payouts: str = "gold_payout_assignment_{year}"
    precision_payouts: str = "gold_payout_precision_{year}"
    assignment_audit: str = "gold_audit_assignment_unmatched"
    precision_audit: str = "gold_audit_precision_unmatched"

    # Only maintained by incremental refreshes.
    impacted_segments: str = "gold_impacted_segments_{year}"

    def __post_init__(self) -> None:
        if len({name.lower() for name in astuple(self)}) < len(astuple(self)):
            raise ValueError(
                "two tables have the same name, so one would replace the other"
            )

    def with_silver_prefix(self, prefix: str) -> "TableNames":
        """Return a copy with ``prefix`` prepended to the silver table names."""
        silver_fields = ("closure_days", "segments", "businesses")
        return replace(
            self, **{field: prefix + getattr(self, field) for field in silver_fields}
        )

    def with_audit_years(self) -> "TableNames":
        """Return a copy with a ``_{year}`` suffix on the audit table names."""
        audit_fields = ("assignment_audit", "precision_audit")
        return replace(
            self, **{field: getattr(self, field) + "_{year}" for field in audit_fields}
        )

    def for_year(self, year: int) -> "TableNames":
        """Return a copy with the ``{year}`` placeholder filled in."""
        return TableNames(*(name.format(year=year) for name in astuple(self)))
