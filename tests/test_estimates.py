"""Tests that check sketches, samples and models against exact results or held-out rows."""

import random

import numpy as np
import pandas as pd
import pytest

from curbledger.models import queries as models
from curbledger.models.estimates import predict_closure_durations
from curbledger.models.forecast import forecast_closures
from curbledger.models.zones import assign_zones
from curbledger.reports import queries as reports
from curbledger.silver.closures import parse_notices
from curbledger.silver.loading import load_notices, load_segments
from tests.comparing import run_reference_sql
from tests.rows import business, closure, make_input_df, values, write_city


def get_exact_result(query_name, city) -> pd.DataFrame:
    return run_reference_sql(query_name, city).to_pandas(date_as_object=False)


def compute_error_ratio_to_median(result_df, actual_col, predicted_col) -> float:
    pdf = result_df.toPandas()
    assert np.isfinite(pdf[predicted_col]).all() and (pdf[predicted_col] > 0).all()
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    assert len(test) >= 200
    predictions = test[predicted_col], train[actual_col].median()
    model_error, median_error = (
        np.log(pred / test[actual_col]).abs().mean() for pred in predictions
    )
    return model_error / median_error


def assert_good_zones(zoned: pd.DataFrame, num_zones: int) -> None:
    points = zoned[["x_coord", "y_coord"]]
    assigned_centres = zoned[["centre_x", "centre_y"]]
    centres = assigned_centres.drop_duplicates().to_numpy()
    assert (
        sorted(zoned.zone.unique()) == list(range(num_zones))
        and len(centres) == num_zones
    )
    distances = np.linalg.norm(points.to_numpy() - assigned_centres.to_numpy(), axis=1)
    distance_matrix = np.linalg.norm(points.to_numpy()[:, None] - centres, axis=2)
    assert (distances <= distance_matrix.min(axis=1) + 0.001).all()
    cost = (distances**2).sum()
    assert cost <= ((points - points.mean()) ** 2).sum().sum() / 4
    assert (
        (points - points.groupby(zoned.zone).transform("mean")) ** 2
    ).sum().sum() >= 0.99 * cost


def test_approx_distinct_counts_per_month_range_are_within_five_percent(
    spark, larger_city
):
    payouts = get_exact_result("all_payouts", larger_city)
    ids_by_month = payouts.groupby(["model", payouts.date.dt.month]).business_id.agg(
        list
    )
    ranges = reports.approx_paid_businesses(spark, larger_city).collect()
    assert len(ranges) == 156
    for model, first_month, last_month, business_days, estimate in ranges:
        paid_ids = sum(ids_by_month[model].loc[first_month:last_month], [])
        assert business_days == len(paid_ids) and estimate == pytest.approx(
            len(set(paid_ids)), rel=0.05, abs=2
        )


def test_single_business_with_empty_id_is_counted(spark, folder):
    city = write_city(
        folder, street_closures=[closure(1)], business_features=[business("")]
    )
    ranges = reports.approx_paid_businesses(spark, city)
    includes_payout = "model = 'assignment' AND 3 BETWEEN first_month AND last_month"
    counts = values(ranges, includes_payout, "business_days", "businesses_estimate")
    assert set(counts) == {(False, 0, 0), (True, 1, 1)}


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, messy_city):
    annual = get_exact_result("gold_business_annual", messy_city).fillna(
        {"business_usage": "none"}
    )
    quantiles = (
        reports.approx_compensation_quantiles(spark, messy_city)
        .fillna("none")
        .collect()
    )
    assert len(quantiles) == annual.business_usage.nunique()
    for usage, count, *estimates in quantiles:
        amounts = np.sort(
            annual.annual_compensation_ils[annual.business_usage == usage]
        )
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.isclose(amounts, estimate)) + 1
            assert np.abs(ranks - probability * count).min() <= 1 + 0.01 * count


def test_sample_is_stratified_weighted_and_deterministic(spark, sample_city, configure):
    payouts = get_exact_result("gold_payout_precision", sample_city)
    sample_df = reports.payout_review_sample(spark, sample_city)
    sample = sample_df.toArrow().to_pandas(date_as_object=False)
    join_keys = ["business_id", "date", "payout_ils", "is_capped"]
    assert len(sample[join_keys].drop_duplicates().merge(payouts[join_keys])) == len(
        sample
    )
    strata = sample.groupby(["month", "is_capped"])
    for stratum, size in (
        payouts.groupby([payouts.date.dt.month, "is_capped"]).size().items()
    ):
        rows = strata.get_group(stratum)
        assert sorted(rows.draw_no) == list(range(1, min(size, 100) + 1))
        assert set(rows.stratum_rows) == {size} and rows.weight.sum() == pytest.approx(
            size
        )
    assert sample.weight @ sample.payout_ils == pytest.approx(
        payouts.payout_ils.sum(), rel=0.1
    )
    first_sample = values(sample_df, *sample_df.columns)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        values(reports.payout_review_sample(spark, sample_city), *sample_df.columns)
        == first_sample
    )


def test_duration_model_beats_median_baseline_on_held_out_closures(spark, larger_city):
    result = models.closure_duration_model(spark, larger_city)
    assert (
        compute_error_ratio_to_median(result, "actual_hours", "predicted_hours") <= 0.7
    )


def test_area_model_beats_median_baseline_on_held_out_businesses(spark, larger_city):
    result = models.business_area_model(spark, larger_city)
    assert compute_error_ratio_to_median(result, "shetach", "predicted_area") <= 0.8


def test_duration_model_fits_on_training_split_only(spark):
    def predict(*notices):
        durations = predict_closure_durations(
            parse_notices(make_input_df(spark, "street_closures", notices))
        )
        return values(durations, "split", "round(predicted_hours, 6)")

    held_out = closure(5, end="09/03/2023 8:00")
    unlabelled = closure(2, t_sug=None, id_rechov=None)
    assert predict(held_out, unlabelled) == [("test", 1.0), ("unknown", 1.0)]
    predictions = predict(closure(1, end="01/03/2023 11:00"), held_out, unlabelled)
    assert predictions == [("test", 3.0), ("train", 3.0), ("unknown", 3.0)]


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, larger_city):
    forecast = models.street_closure_forecast(spark, larger_city)
    pdf = forecast.toPandas()
    error = (pdf.predicted_2024 - pdf.closures_2024).abs().sum()
    assert error <= 0.95 * (pdf.closures_2023 - pdf.closures_2024).abs().sum()
    history_df = load_notices(spark, larger_city).where("year(closure_start_ts) < 2024")
    history_only_forecast = forecast_closures(
        history_df, load_segments(spark, larger_city), 2024
    )
    columns = ["main_street_id", "past_closures", "predicted_2024"]
    assert values(history_only_forecast, *columns) == values(forecast, *columns)


def test_compensation_zones_are_compact_and_converged(spark, messy_city):
    zoned = models.compensation_zones(spark, messy_city).toPandas()
    located = get_exact_result("gold_business_annual", messy_city).dropna(
        subset=["x_coord", "y_coord"]
    )
    assert sorted(zoned.business_id) == sorted(located.business_id)
    assert_good_zones(zoned, 12)


@pytest.mark.parametrize(("places", "zones"), [(3, 3), (13, 12)])
def test_assign_zones_handles_few_widely_scattered_points(spark, places, zones):
    xs = [10.0**power for power in range(places)] + [1.0] * 50
    points = pd.DataFrame(
        {"business_id": range(len(xs)), "x_coord": xs, "y_coord": 0.0}
    )
    assert_good_zones(assign_zones(spark.createDataFrame(points)).toPandas(), zones)
