"""Impute closure durations and business floor areas where the source value is missing or invalid.

One in five rows with a known value is held out as the "test" split, so the prediction error can be
measured directly from the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.models.log_linear import predict_log_linear

DURATION_FACTORS = {
    "category": "notice.t_sug",
    "category_code": "notice.k_sug",
    "extent": "notice.k_sgira",
    "at_night": "notice.sw_laila",
    "month": "month(notice.closure_start_ts)",
    "weekday": "weekday(notice.closure_start_ts)",
}

AREA_FACTORS = {
    "usage": "trim(business_usage)",
    "licensed": "requires_license",
    "decade_founded": "year(established_ts) DIV 10",
}


def _train_test_split_sql(has_target_sql: str, key_column: str) -> str:
    return f"IF({has_target_sql}, IF({key_column} % 5 = 0, 'test', 'train'), 'unknown') AS split"


def predict_closure_durations(notices: DataFrame) -> DataFrame:
    """Return the actual and predicted duration in hours of every closure that has a start time.

    Features come from each closure's earliest notice. That choice does not depend on end times,
    which avoids target leakage.
    """
    notice_struct = (
        "struct(closure_start_ts, t_sug, k_sug, k_sgira, sw_laila, main_street_id)"
    )
    closures = (
        notices.filter("closure_id IS NOT NULL AND closure_start_ts IS NOT NULL")
        .groupBy("closure_id")
        .agg(
            expr(
                "max(IF(duration_sec > 0, duration_sec / 3600, NULL)) AS actual_hours"
            ),
            expr(f"min({notice_struct}) AS notice"),
        )
        .selectExpr(
            "*",
            "notice.main_street_id",
            _train_test_split_sql("actual_hours > 0", "closure_id"),
        )
    )
    predictions = predict_log_linear(
        closures, "actual_hours", DURATION_FACTORS, "main_street_id"
    )
    return predictions.selectExpr(
        "closure_id", "split", "actual_hours", "prediction AS predicted_hours"
    )


def predict_business_areas(records: DataFrame) -> DataFrame:
    """Return the recorded and predicted floor area of every business."""
    businesses = records.selectExpr(
        "business_id",
        "shetach",
        "business_usage",
        "requires_license",
        "established_ts",
        "business_k_rechov",
        _train_test_split_sql("shetach > 0", "feature_index"),
    )
    predictions = predict_log_linear(
        businesses, "shetach", AREA_FACTORS, "business_k_rechov"
    )
    return predictions.selectExpr(
        "business_id", "split", "shetach", "prediction AS predicted_area"
    )
