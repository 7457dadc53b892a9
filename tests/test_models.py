"""Evaluate the models on held-out rows."""

import math
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import log

from recordlake.operators.learning import CategoryClassifier
from recordlake.plans import models
from recordlake.plans.price_index import COMPARABLE_FLAT_KEY, like_for_like_index
from recordlake.plans.settings import PUBLISHED_PERIOD
from recordlake.queries import inputs, prices
from tests.builders import dictionary_frame, collect_as_dict, raw_frame, values
from tests.comparison import assert_matches_sql

UNKNOWN = dict.fromkeys(
    ["town", "flat_type", "storey_range", "flat_model", "lease_commence_date"]
)
UNSEEN = {
    "town": "NOWHERE",
    "storey_range": "9" * 30,
    "flat_model": "",
    "lease_commence_date": 9999,
}


def test_median_holdout_price_error_is_within_ten_percent(spark, small_tables):
    predictions_df = prices.price_model_anomalies(spark, small_tables)
    expected_sql = """SELECT record_id, resale_price FROM resale_raw WHERE resale_price > 0 AND floor_area_sqm > 0
                AND month >= '2016-01' AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')"""
    assert_matches_sql(
        predictions_df.select("record_id", "resale_price"), expected_sql, small_tables
    )
    assert (
        median(
            abs(row.predicted_price / row.resale_price - 1)
            for row in predictions_df.collect()
        )
        <= 0.10
    )


def test_price_predictions_ignore_training_outliers_and_holdout_prices(spark):
    training = (
        [{}] * 6
        + [{"town": "BIRCH", "resale_price": 460e3}] * 6
        + [{"resale_price": 23e6}]
    )
    holdout = [
        {},
        {"resale_price": 400e3},
        {"resale_price": 100e3},
        {"town": " birch"},
        UNKNOWN,
        UNSEEN,
    ]
    sales_df = raw_frame(
        spark, *training, *({"month": "2016-05", **overrides} for overrides in holdout)
    )
    predictions = sorted(models.detect_price_anomalies(sales_df, "2016-01").collect())
    assert [row.predicted_price for row in predictions[:4]] == pytest.approx(
        [230e3, 230e3, 230e3, 460e3], rel=0.01
    )
    assert [row.is_anomaly for row in predictions[:3]] == [False, True, True]
    assert all(0 < row.predicted_price < math.inf for row in predictions)


@pytest.mark.parametrize("n_towns", [600, 4_500])
def test_price_model_fits_separate_effect_per_town(spark, n_towns):
    towns = [
        {"town": f"TOWN {n}", "resale_price": 200e3 + 400e3 * n / n_towns}
        for n in range(n_towns)
    ]
    sales_df = raw_frame(
        spark, *towns, *({"month": "2016-05", **town} for town in towns)
    )
    predictions = models.detect_price_anomalies(sales_df, "2016-01").collect()
    assert (
        max(abs(row.predicted_price / row.resale_price - 1) for row in predictions)
        < 0.01
    )


def test_classifier_supports_high_cardinality_labels_and_features(spark):
    df = spark.range(1_200).selectExpr(
        "concat('class ', id) AS kind", "string(id) AS clue"
    )
    assert (
        CategoryClassifier.fit(df, "kind", ["clue"])
        .predict(df)
        .where("kind = prediction")
        .count()
        == 1_200
    )


def test_price_index_matches_least_squares_fit(spark, small_tables):
    valid_filter = "resale_price > 0 AND floor_area_sqm > 0 AND street_name IS NOT NULL AND block IS NOT NULL"
    sales_pdf = (
        inputs.build_flow(spark, small_tables).cleaned.where(valid_filter).toPandas()
    )
    months = pd.get_dummies(sales_pdf.month, drop_first=True)
    design = np.hstack(
        [months, pd.get_dummies(sales_pdf.groupby(list(COMPARABLE_FLAT_KEY)).ngroup())],
        dtype=float,
    )
    effects = np.linalg.lstsq(
        design, np.log(sales_pdf.resale_price / sales_pdf.floor_area_sqm)
    )[0]
    index = collect_as_dict(
        prices.like_for_like_price_index(spark, small_tables), "month", "price_index"
    )
    assert index == pytest.approx(
        {sales_pdf.month.min(): 100} | dict(zip(months.columns, 100 * np.exp(effects)))
    )
    assert like_for_like_index(raw_frame(spark)).collect() == []


def test_price_model_requires_training_data_unless_input_is_empty(spark):
    assert models.detect_price_anomalies(raw_frame(spark), "2016-01").collect() == []
    with pytest.raises(ValueError):
        models.detect_price_anomalies(raw_frame(spark, {"month": "2016-05"}), "2016-01")


def test_flat_type_imputation_meets_holdout_accuracy_threshold(spark, small_tables):
    predictions = prices.impute_flat_type(spark, small_tables).collect()
    allowed = set(
        values(
            inputs.dictionary(spark, small_tables).where("field_name = 'flat_type'"),
            "allowed_value",
        )
    )
    holdout = [row for row in predictions if row.role == "holdout"]
    assert (
        sum(row.predicted_flat_type == row.flat_type for row in holdout)
        >= 0.85 * len(holdout)
        > 0
    )
    assert all(
        (row.role == "holdout") == (row.flat_type in allowed - {None})
        for row in predictions
    )
    assert all(
        row.predicted_flat_type in allowed - {None} and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_flat_type_imputation_has_no_label_leakage(spark):
    training = [{}] * 5 + [{"flat_type": "4 BED", "floor_area_sqm": 120.0}] * 5
    large_flats = [
        {"month": "2016-05", "floor_area_sqm": 120.0, "flat_type": t}
        for t in ("3 BED", "4 BED", "4", None)
    ]
    edge_cases = [
        UNKNOWN | {"floor_area_sqm": None},
        UNSEEN | {"month": None, "floor_area_sqm": -1.0},
    ]
    sales_df = raw_frame(spark, *training, *large_flats, *edge_cases)
    predictions = sorted(
        models.impute_flat_types(sales_df, dictionary_frame(spark), "2016-01").collect()
    )
    assert [row.role for row in predictions] == [
        "holdout",
        "holdout",
        "impute",
        "impute",
        "impute",
        "holdout",
    ]
    assert {row.predicted_flat_type for row in predictions[:4]} == {"4 BED"}
    assert {row.predicted_flat_type for row in predictions[4:]} <= {"3 BED", "4 BED"}


def test_building_segments_explain_at_least_half_the_variance(spark, medium_tables):
    segments_df = prices.building_segments(spark, medium_tables)
    medians_sql = """
        SELECT town, street_name, block, count(*) AS n_sales, median(floor_area_sqm) AS median_area,
               median(lease_commence_date) AS median_lease_year,
               median(resale_price / floor_area_sqm) AS median_price_per_sqm
        FROM resale_raw
        WHERE regexp_full_match(month, '201[2-6]-(0[1-9]|1[0-2])') AND resale_price > 0 AND floor_area_sqm > 0
          AND town || street_name || block || lease_commence_date IS NOT NULL
        GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), medians_sql, medium_tables)
    features = [log("median_area"), "median_lease_year", log("median_price_per_sqm")]
    matrix = np.array(segments_df.select(*features, "segment").collect())
    points = (matrix[:, :3] - matrix[:, :3].mean(axis=0)) / matrix[:, :3].std(axis=0)
    segments = matrix[:, 3]
    assert set(segments) == set(range(8))
    inertia = sum(
        ((points[segments == k] - points[segments == k].mean(axis=0)) ** 2).sum()
        for k in range(8)
    )
    assert inertia <= (points**2).sum() / 2


def test_segmentation_handles_identical_buildings_and_no_valid_buildings(spark):
    segments_df = models.segment_buildings(
        raw_frame(spark, {"block": "1"}, {"block": "2"}), PUBLISHED_PERIOD
    )
    assert values(segments_df, "segment") == [0, 0]
    assert (
        models.segment_buildings(
            raw_frame(spark, {"block": None}), PUBLISHED_PERIOD
        ).collect()
        == []
    )
