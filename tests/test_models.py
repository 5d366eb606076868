"""Model tests covering held-out accuracy, data leakage and minimal training data."""

import math

import numpy as np
import pytest

from tallyhouse.analysis.trends import filter_valid_order_dates
from tallyhouse.models.categories import predict_categories
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.prices import predict_prices
from tallyhouse.models.repeat_purchase import predict_repeat_purchase
from tallyhouse.models.segments import FEATURES, segment_customers
from tallyhouse.plans import models
from tallyhouse.sources import dataset
from tests.awkward import write_edge_case_dataset
from tests.compare import assert_matches_sql
from tests.samples import NAN, make_line, lines_frame, make_listing, listings_frame


def test_segments_are_compact_and_converged(spark, sample_dir):
    segments = segment_customers(
        dataset.order_lines(spark, sample_dir("sf0.01"))
    ).toPandas()
    log_features = np.log1p(segments[FEATURES].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments.cluster).mean()
    distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_sales.is_monotonic_increasing
    assert (distances.argmin(axis=1) == segments.cluster).mean() >= 0.95
    assert (
        distances[segments.index, segments.cluster].sum()
        <= 0.4 * (scaled_features.values**2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    lines_df = lines_frame(
        spark, [make_line(customer_id=customer_id, sales=-5) for customer_id in "abc"]
    )
    assert [row.cluster for row in segment_customers(lines_df).collect()] == [0, 0, 0]


@pytest.mark.parametrize(
    ("query", "estimate", "statement"),
    [
        (models.customer_segments, "cluster", models.CUSTOMER_PROFILES_SQL),
        (models.repeat_purchase_model, "probability", models.PURCHASE_OUTCOMES_SQL),
        (models.revenue_forecast, "forecast", models.ACTUAL_REVENUE_SQL),
    ],
    ids=["segments", "repeat purchases", "forecast"],
)
def test_non_prediction_columns_match_reference_sql(
    spark, tmp_path, query, estimate, statement
):
    data_dir = write_edge_case_dataset(tmp_path)
    assert_matches_sql(query(spark, data_dir).drop(estimate), statement, data_dir)


def test_forecast_beats_flat_baseline_without_leakage(spark, sample_dir):
    lines_df = dataset.order_lines(spark, sample_dir("sf0.1"))
    history_df = filter_valid_order_dates(lines_df).where("year(ordered_on) < 2024")
    prior_year_df = (
        history_df.where("year(ordered_on) = 2023").groupBy("category").sum("sales")
    )
    baseline = {
        category: float(total or 0) / 12 for category, total in prior_year_df.collect()
    }
    rows = forecast_revenue(lines_df, 2024).collect()

    error = sum(abs(row.forecast - float(row.actual_revenue)) for row in rows)
    baseline_error = sum(
        abs(baseline.get(row.category, 0) - float(row.actual_revenue)) for row in rows
    )
    assert error <= 0.6 * baseline_error
    history_only_forecast = {
        row[:2]: row.forecast for row in forecast_revenue(history_df, 2024).collect()
    }
    assert history_only_forecast == pytest.approx(
        {row[:2]: row.forecast for row in rows}
    )


def test_forecast_is_robust_to_outlier_years(spark):
    steady_rows = [
        make_line(order_date=f"{month}/1/{year}")
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    outlier_rows = [make_line(order_date="1/1/0202"), make_line(order_date="1/1/2019")]
    forecast = forecast_revenue(
        lines_frame(spark, steady_rows * 20 + outlier_rows), 2024
    ).collect()
    assert [row.forecast for row in forecast] == pytest.approx([2000] * 12)


def test_forecast_uses_history_that_ends_years_before_target_year(spark):
    rows = [
        make_line(order_date=f"{month}/1/{year}")
        for year in (2016, 2017, 2018)
        for month in (*range(1, 13), 12)
    ]
    forecast = (
        forecast_revenue(lines_frame(spark, rows), 2024).orderBy("month").collect()
    )
    assert [row.forecast for row in forecast] == pytest.approx(
        [100] * 11 + [200], rel=0.01
    )


def test_repeat_purchase_meets_auc_threshold_without_leakage(spark, sample_dir):
    lines_df = dataset.order_lines(spark, sample_dir("sf0.01"))
    result = predict_repeat_purchase(lines_df, 2024).toPandas().set_index("customer_id")
    repeat_probs = result.probability[result.bought_again].values[:, None]
    churned_probs = result.probability[~result.bought_again].values
    assert result.probability.between(0, 1).all()
    assert (repeat_probs > churned_probs).mean() + (
        repeat_probs == churned_probs
    ).mean() / 2 >= 0.8

    history_only_df = predict_repeat_purchase(
        filter_valid_order_dates(lines_df).where("year(ordered_on) < 2024"), 2024
    )
    probabilities = dict(history_only_df.select("customer_id", "probability").collect())
    assert probabilities == pytest.approx(result.probability.to_dict(), abs=1e-6)


def test_repeat_probability_defaults_to_half_without_history(spark):
    lines_df = lines_frame(spark, [make_line(order_date="5/5/2023")])
    assert predict_repeat_purchase(lines_df, 2024).first().probability == 0.5


def test_category_model_is_accurate_on_held_out_titles(spark, sample_dir):
    result = predict_categories(
        dataset.listings(spark, sample_dir("sf0.01"))
    ).toPandas()
    held_out = result[result.split == "test"]
    assert (held_out.predicted_category == held_out.category).mean() >= 0.8
    assert set(result.predicted_category) <= set(
        result.category[result.split == "train"]
    )
    assert result.groupby("title", dropna=False).predicted_category.nunique().max() == 1


def test_category_model_does_not_train_on_held_out_labels(spark):
    rows = [
        make_listing(product_id=1, title="Red Lamp", category="home"),
        make_listing(product_id=None, title="Blue lamp", category="home"),
        make_listing(product_id=2, title="Red kite", category="toys"),
        make_listing(product_id=5, title="Green KITE", category="held out"),
        make_listing(product_id=10, title=None, category=None),
    ]
    result = predict_categories(listings_frame(spark, rows * 2)).collect()
    assert len(result) == 5
    assert {row.product_id: (row.split, row.predicted_category) for row in result} == {
        1: ("train", "home"),
        None: ("train", "home"),
        2: ("train", "toys"),
        5: ("test", "toys"),
        10: ("fill", "home"),
    }


def test_price_model_beats_median_baseline_on_held_out_rows(spark, sample_dir):
    result = predict_prices(dataset.listings(spark, sample_dir("sf0.01"))).toPandas()
    held_out = result[result.split == "test"]
    median = result.final_price[result.split == "train"].median()
    mae = (held_out.predicted_price - held_out.final_price).abs().mean()
    assert mae <= 0.6 * (median - held_out.final_price).abs().mean()


def test_predicted_prices_are_finite_for_edge_cases_and_ignore_held_out_labels(spark):
    def collect_predictions(held_out_price):
        edge_values = [None, NAN, math.inf, -1.0, 0.0, 1e308]
        rows = [make_listing(product_id=1, list_price=value) for value in edge_values]
        rows += [
            make_listing(final_price="-3"),
            make_listing(product_id=5, final_price=held_out_price),
        ]
        predictions_df = predict_prices(listings_frame(spark, rows))
        return [row.predicted_price for row in predictions_df.collect()]

    predictions = collect_predictions("1")
    assert len(predictions) == 8 and all(0 <= price < math.inf for price in predictions)
    assert sorted(predictions) == sorted(collect_predictions("900000"))


def test_predictions_are_null_without_training_rows(spark):
    held_out_df = listings_frame(spark, [make_listing(product_id=5)])
    assert predict_prices(held_out_df).first().predicted_price is None
    assert predict_categories(held_out_df).first().predicted_category is None
