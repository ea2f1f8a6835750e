"""Query entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.gold.compensation import get_compensated_businesses
from curbledger.gold.loading import load_business_annual, load_impact
from curbledger.models import estimates, forecast, zones
from curbledger.rules import Policy
from curbledger.silver.loading import load_notices, load_records, load_segments


def closure_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each closure, including those without a valid end time."""
    return estimates.predict_closure_durations(load_notices(spark, data_dir))


def business_area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's floor area, including where an invalid area causes a zero payout."""
    return estimates.predict_business_areas(load_records(spark, data_dir))


def street_closure_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Forecast the number of closures per street for the year after the policy year."""
    notices = load_notices(spark, data_dir)
    segments = load_segments(spark, data_dir)
    return forecast.forecast_closures(notices, segments, policy.year + 1)


def compensation_zones(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Cluster compensated businesses into twelve compact zones for mapping and field visits."""
    return zones.assign_zones(load_business_annual(spark, data_dir, policy))
