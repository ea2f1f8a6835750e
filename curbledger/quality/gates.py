"""Data quality gates applied during every pipeline run."""

import warnings

from pyspark.sql import DataFrame

from curbledger.rules import PayoutLimits

HAS_GEOMETRY = "trim(geometry_json) NOT IN ('{}', '[]')"


class EmptyTableError(ValueError):
    """Raised when a required table is empty."""


class DataQualityWarning(UserWarning):
    """A non-fatal data quality issue. The run continues so that its tables can be inspected."""


def warn(message: str) -> None:
    """Issue a data quality warning."""
    warnings.warn(message, DataQualityWarning, stacklevel=3)


def require_non_empty(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyTableError`` if it is empty. Reads only up to the first row."""
    if df.isEmpty():
        raise EmptyTableError(f"{name} has no row")
    return df


def warn_if_missing_geometry(raw_segments_df: DataFrame) -> None:
    """Warn if no segment has geometry, which makes distance-based matching impossible."""
    if raw_segments_df.filter(HAS_GEOMETRY).isEmpty():
        warn(
            "no street segment has geometry; businesses can be matched by house number only"
        )


def warn_if_limits_exceeded(
    name: str,
    row_count: int,
    total_ils: float,
    business_count: int,
    limits: PayoutLimits,
) -> None:
    """Warn if a payout table's row count or total amount exceeds its limit."""
    if total_ils > limits.total_ils:
        warn(
            f"{name} totals {total_ils:,.0f} ILS, above the limit of {limits.total_ils:,.0f}"
        )
    if row_count > limits.rows_per_business * business_count:
        warn(
            f"{name} has {row_count:,} rows, above {limits.rows_per_business} per business"
        )
