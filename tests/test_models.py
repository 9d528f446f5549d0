"""Test the models for holdout accuracy, data leakage and behaviour on sparse data."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.models import price_index
from shelfscope.models.forecast import price_forecast
from shelfscope.models.new_products import estimate_list_prices, suggest_categories
from shelfscope.models.price_index import compute_fixed_effects_index
from shelfscope.models.regime_shifts import detect_regime_shifts
from shelfscope.models.sale_detection import sale_scores
from shelfscope.models.segments import pricing_segments
from shelfscope.models.stockout_risk import stockout_risk
from shelfscope.registry import discover_queries, read_sql_file
from shelfscope.schemas import CATALOG_ROWS, FACTS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import read_star
from tests.support import (
    assert_same_rows,
    day,
    run_duckdb,
    make_fact,
    listing,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)

LAST_EDGE_CASE_DAY = 44
ONE_DAY = day(1) - day(0)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Return each dataset path. Output rows must be correct for both; only the sample has signal."""
    return request.getfixturevalue(request.param)


def run_reference_sql(folder: str, name: str):
    return run_duckdb(folder, read_sql_file("models", name))


def collect_known_facts(spark, folder: str) -> list[tuple]:
    star = read_star(spark, folder)
    return rows(
        star.with_product(star.facts).select("sku", "date_id", "price", "in_stock")
    )


def override_facts_after(star, cutoff_day: int, **columns):
    """Return the star schema with the given fact columns overridden after the cutoff day."""
    after_cutoff = F.col("date_id") > day(cutoff_day)
    overrides = {
        name: F.when(after_cutoff, value).otherwise(F.col(name))
        for name, value in columns.items()
    }
    return star.replacing({FACTS: star.facts.withColumns(overrides)})


def mean_log_error(pairs) -> float:
    return np.mean(
        [
            abs(math.log(predicted / float(actual)))
            for actual, predicted in pairs
            if (actual or 0) > 0
        ]
    )


def run_model_with_catalog(model, spark, folder):
    return model(read_star(spark, folder), read_table(spark, folder, CATALOG_ROWS))


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("models.")]
)
def test_empty_tables_return_no_rows(spark, empty, name):
    assert rows(discover_queries()[name](spark, empty)) == []


def test_stockout_risk(spark, folder, sample):
    result = stockout_risk(read_star(spark, folder))
    predictions = sorted_rows(result.predictions)
    assert [row[:3] for row in predictions] == sorted_rows(
        run_reference_sql(folder, "stockout_cases")
    )
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    brier_score = np.mean([(risk - label) ** 2 for *_, label, risk in predictions])
    assert result.metrics["error"] == pytest.approx(brier_score)
    in_stock = {row[:2]: row[3] for row in collect_known_facts(spark, folder)}
    test_start = max(date for _, date in in_stock) - 13 * ONE_DAY
    train_keys = [
        key
        for key in in_stock
        if key[1] < test_start and (key[0], key[1] - ONE_DAY) in in_stock
    ]
    base_rate = np.mean([not in_stock[key] for key in train_keys])
    assert folder != sample or brier_score < 0.6 * np.mean(
        [(base_rate - row[2]) ** 2 for row in predictions]
    )


def test_stockout_risk_does_not_leak_same_day_data(spark, awkward):
    star = read_star(spark, awkward)
    flipped = override_facts_after(
        star, LAST_EDGE_CASE_DAY - 1, in_stock=~F.col("in_stock"), on_sale=F.lit(True)
    )
    risks = (
        stockout_risk(dataset).predictions.drop("out_of_stock")
        for dataset in (star, flipped)
    )
    assert_same_rows(*map(sorted_rows, risks))


def test_sale_scores(spark, folder, sample):
    result = sale_scores(read_star(spark, folder))
    predictions = sorted_rows(result.predictions)
    assert [row[:3] for row in predictions] == sorted_rows(
        run_reference_sql(folder, "sale_cases")
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    positives, negatives = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert result.metrics["auc"] == pytest.approx(auc)
    assert folder != sample or auc > 0.9


def test_sale_scores_do_not_leak_test_labels(spark, awkward):
    star = read_star(spark, awkward)
    flipped = override_facts_after(
        star, LAST_EDGE_CASE_DAY - 14, on_sale=~F.col("on_sale")
    )
    scores = (
        sale_scores(dataset).predictions.drop("on_sale") for dataset in (star, flipped)
    )
    assert_same_rows(*map(sorted_rows, scores))


@pytest.mark.parametrize("model", [stockout_risk, sale_scores])
@pytest.mark.parametrize(("days", "highest"), [(3, 0.5), (60, 0.1)])
def test_probabilities_with_empty_or_single_class_training_set(
    spark, tables, model, days, highest
):
    facts = [make_fact(1, day_number, 5) for day_number in range(days)]
    star = read_star(
        spark, tables(**make_dimensions(product(1)), fact_price_history=facts)
    )
    assert 0 < max(row[-1] for row in rows(model(star).predictions)) <= highest


def test_price_forecast(spark, folder, sample):
    result = price_forecast(read_star(spark, folder))
    predictions = sorted_rows(result.predictions)
    assert [row[:3] for row in predictions] == sorted_rows(
        run_reference_sql(folder, "forecast_days")
    )
    assert all(forecast > 0 for *_, forecast in predictions)
    error = mean_log_error(row[2:] for row in predictions)
    assert result.metrics["error"] == pytest.approx(error)
    forecast_start = min(row[1] for row in predictions)
    train_prices = defaultdict(list)
    for sku, date, price, _ in collect_known_facts(spark, folder):
        if date < forecast_start and price > 0:
            train_prices[sku].append(float(price))
    baseline_error = mean_log_error(
        (row[2], statistics.fmean(train_prices[row[0]])) for row in predictions
    )
    assert folder != sample or error < 0.7 * baseline_error


def test_price_forecast_does_not_leak_data_after_cutoff(spark, awkward):
    star = read_star(spark, awkward)
    repriced = override_facts_after(
        star, LAST_EDGE_CASE_DAY - 7, price=F.lit(3), on_sale=F.lit(False)
    )
    forecasts = (
        price_forecast(dataset).predictions.drop("actual_price")
        for dataset in (star, repriced)
    )
    assert_same_rows(*map(sorted_rows, forecasts))


def test_category_suggestions(spark, folder, sample):
    result = run_model_with_catalog(suggest_categories, spark, folder)
    predictions = sorted_rows(result.predictions)
    unseen_products = run_reference_sql(folder, "unseen_products").drop_columns(
        "list_price"
    )
    assert [row[:3] for row in predictions] == sorted_rows(unseen_products)
    train_labels_df = (
        read_star(spark, folder).listed_products().select("category").dropna()
    )
    assert {row[3:] for row in predictions} <= set(rows(train_labels_df))
    name_category_pairs = {
        (name.lower(), predicted) for _, name, _, predicted in predictions
    }
    assert len(name_category_pairs) == len(dict(name_category_pairs))
    accuracy = np.mean([actual == predicted for *_, actual, predicted in predictions])
    assert result.metrics["accuracy"] == pytest.approx(accuracy)
    (majority_class,) = statistics.mode(rows(train_labels_df))
    assert (
        folder != sample
        or accuracy > np.mean([row[2] == majority_class for row in predictions]) + 0.3
    )


def test_list_price_estimates(spark, folder, sample):
    result = run_model_with_catalog(estimate_list_prices, spark, folder)
    predictions = sorted_rows(result.predictions)
    unseen_products = run_reference_sql(folder, "unseen_products").select(
        ["sku", "list_price"]
    )
    assert [row[:2] for row in predictions] == sorted_rows(unseen_products)
    assert all(estimate > 0 for *_, estimate in predictions)
    error = mean_log_error(row[1:] for row in predictions)
    assert result.metrics["error"] == pytest.approx(error)
    prices_df = (
        read_star(spark, folder).products.filter("list_price > 0").select("list_price")
    )
    median = float(statistics.median(price for (price,) in rows(prices_df)))
    assert folder != sample or error < 0.4 * mean_log_error(
        (row[1], median) for row in predictions
    )


@pytest.mark.parametrize(
    ("model", "stored", "expected"),
    [
        (suggest_categories, [], None),
        (suggest_categories, [product(1, name="")], "Home"),
        (estimate_list_prices, [product(1, list_price=0)], None),
        (estimate_list_prices, [product(1, list_price=1)], 1),
        (estimate_list_prices, [product(1), product(2)], pytest.approx(10)),
    ],
)
def test_unseen_product_with_minimal_training_data(
    spark, tables, model, stored, expected
):
    path = tables(
        **make_dimensions(*stored),
        catalog_rows=[listing(1, "new", "", "", ("", ""), None)],
    )
    [(*_, predicted)] = rows(run_model_with_catalog(model, spark, path).predictions)
    assert predicted == expected


def test_products_are_assigned_to_nearest_segment_centroid(spark, folder):
    result = pricing_segments(read_star(spark, folder))
    predictions = sorted_rows(result.predictions)
    assert_same_rows(
        [row[:4] for row in predictions],
        sorted_rows(run_reference_sql(folder, "segment_features")),
    )

    features, segments = np.array([row[1:4] for row in predictions]), np.array(
        [row[4] for row in predictions]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert [summary["products"] for summary in result.metrics["segments"]] == list(
        np.bincount(segments)
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tables, kinds):
    second_day_prices = {
        key: 10 + (key if key < kinds else 0) ** 6 for key in range(200)
    }
    facts = [make_fact(key, 1, 10) for key in second_day_prices]
    facts += [make_fact(key, 2, price) for key, price in second_day_prices.items()]
    star = read_star(
        spark,
        tables(
            **make_dimensions(*map(product, second_day_prices)),
            fact_price_history=facts,
        ),
    )
    assignments = set(
        rows(pricing_segments(star).predictions.select("segment", "volatility_pct"))
    )
    assert sorted(segment for segment, _ in assignments) == list(range(kinds))


def test_price_index_matches_least_squares_solution(spark, awkward):
    keys, dates, log_prices = map(
        np.array, zip(*rows(run_reference_sql(awkward, "log_prices")))
    )
    days, counts = np.unique(dates, return_counts=True)
    design_matrix = np.hstack(
        [dates[:, None] == days[1:], keys[:, None] == np.unique(keys)]
    )
    date_effects = np.linalg.lstsq(design_matrix.astype(float), log_prices)[0][
        : len(days) - 1
    ]
    expected = list(zip(days, counts, 100 * np.exp([0, *date_effects])))
    assert_same_rows(
        sorted_rows(compute_fixed_effects_index(read_star(spark, awkward))), expected
    )


def test_price_index_links_dates_transitively_and_is_null_for_disconnected_dates(
    spark, tables
):
    prices = [
        (1, 1, 10),
        (1, 3, 20),
        (2, 3, 100),
        (2, 900, 50),
        (3, 2, 7),
        (3, 4, 8),
        (3, 1, 0),
    ]
    star = read_star(
        spark, tables(fact_price_history=[make_fact(*row) for row in prices])
    )
    expected = [
        (1, 1, 100.0),
        (2, 1, None),
        (3, 2, 200.0),
        (4, 1, None),
        (900, 1, 100.0),
    ]
    index = sorted_rows(compute_fixed_effects_index(star))
    assert_same_rows(
        index, [(day(day_number), *rest) for day_number, *rest in expected]
    )


def test_regime_shifts_detect_sustained_change_and_ignore_sales_dips_and_outliers(
    spark, tables
):
    anomalies = {10: 1000, 15: -1, 20: 0.1, **dict.fromkeys(range(60, 64), 80)}
    sale_days = range(30, 42)
    facts = [
        make_fact(
            1,
            n,
            70 if n in sale_days else anomalies.get(n, 100 if n < 45 else 105),
            on_sale=n in sale_days,
        )
        for n in range(80)
    ]
    star = read_star(
        spark, tables(**make_dimensions(product(1)), fact_price_history=facts)
    )
    assert rows(detect_regime_shifts(star)) == [("k1", day(45), 100, 105, 5.0)]


def test_regime_shift_precision_and_recall_with_daily_noise(spark, tables):
    rng = Random(3)
    shift_days = {f"k{key}": rng.randrange(15, 75) for key in range(100)}
    facts = [
        make_fact(
            key,
            n,
            (108 if n >= shift_days.get(f"k{key}", 99) else 100) + rng.uniform(-3, 3),
        )
        for key in range(200)
        for n in range(90)
    ]
    star = read_star(
        spark,
        tables(**make_dimensions(*map(product, range(200))), fact_price_history=facts),
    )
    detected = rows(detect_regime_shifts(star).select("sku", "shift_date"))
    true_positives = {
        sku
        for sku, date in detected
        if abs((date - day(shift_days.get(sku, -99))).days) <= 2
    }
    assert len(true_positives) >= 0.9 * len(shift_days) and len(
        true_positives
    ) >= 0.9 * len(detected)


def test_regime_shift_price_levels_for_adjacent_shifts_recent_shifts_and_short_histories(
    spark, tables
):
    series = {
        1: [100] * 30 + [120] * 4 + [140] * 36,
        2: [100] * 30 + [120] * 5 + [150] * 30,
        3: [100] * 60 + [150] * 6,
        4: [100] * 3 + [80] * 3,
        5: [100] * 20 + [1000],
        6: [100],
    }
    facts = [
        make_fact(key, n, price)
        for key, prices in series.items()
        for n, price in enumerate(prices)
    ]
    star = read_star(
        spark,
        tables(**make_dimensions(*map(product, series)), fact_price_history=facts),
    )
    assert [row[:4] for row in sorted_rows(detect_regime_shifts(star))] == [
        *(("k1", day(30), 100, 120), ("k1", day(34), 120, 140)),
        *(("k2", day(30), 100, 120), ("k2", day(35), 120, 150)),
        *(("k3", day(60), 100, 150), ("k4", day(3), 100, 80)),
    ]


def test_price_index_raises_when_solver_does_not_converge(spark, tables, monkeypatch):
    facts = [
        make_fact(key, key + offset, 5 + key * offset)
        for key in range(4)
        for offset in (0, 1)
    ]
    monkeypatch.setattr(price_index, "_SPARE_STEPS", -9)
    with pytest.raises(ArithmeticError):
        compute_fixed_effects_index(read_star(spark, tables(fact_price_history=facts)))
