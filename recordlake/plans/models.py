"""Machine learning models for price anomaly detection, flat type imputation and building clustering."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    regexp_extract,
    rint,
    trim,
    upper,
    when,
)

from recordlake.functions.columns import all_positive, all_not_null
from recordlake.functions.months import Period, is_valid_month, to_month_index
from recordlake.operators.frames import filter_by_period
from recordlake.operators.joins import attach_summary
from recordlake.operators.learning import (
    AdditiveModel,
    CategoryClassifier,
    with_kmeans_clusters,
)
from recordlake.operators.quantiles import group_medians, value_distribution
from recordlake.operators.rules import (
    dictionary_rules,
    rule_not_null,
    with_validation_result,
)
from recordlake.plans.prices import price_per_sqm
from recordlake.plans.schema import AREA, BUILDING_KEY, PRICE, RECORD_ID

# A price per square metre off its year's median by this factor is treated as an entry error, such as a missing digit.
_PRICE_OUTLIER_FACTOR = 4.0


def detect_price_anomalies(
    sales: DataFrame, cutoff: str, tolerance: float = 0.5
) -> DataFrame:
    """Fit a price model on sales before the ``cutoff`` month, and flag later sales that deviate beyond ``tolerance``.

    Price per square metre is modelled as a product of town, flat type, flat model, storey, lease year and
    time effects. Predictions use the price level of the last twelve months of the training data.
    """
    valid_df = sales.filter(is_valid_month("month") & all_positive(PRICE, AREA))
    is_training = col("month") < cutoff
    latest_month = (
        valid_df.filter(is_training).agg(to_month_index(F.max("month"))).first()[0]
    )
    features = _price_features(latest_month or 0)
    features_df = valid_df.withColumns(features)
    scoring_df = features_df.filter(~is_training)
    if latest_month is not None:
        scoring_df = _fit_log_rate(
            features_df.filter(is_training), list(features)
        ).predict(scoring_df)
        expected = col(AREA) * exp("prediction")
    elif valid_df.isEmpty():
        expected = col(PRICE)
    else:
        raise ValueError(f"there are no sales before {cutoff} to learn prices from")
    is_anomaly = ~col(PRICE).between(
        expected * (1 - tolerance), expected * (1 + tolerance)
    )
    return scoring_df.select(
        RECORD_ID,
        PRICE,
        expected.alias("predicted_price"),
        is_anomaly.alias("is_anomaly"),
    )


def impute_flat_types(
    sales: DataFrame, dictionary: DataFrame, cutoff: str
) -> DataFrame:
    """Predict the flat type from area, model, town and lease year for every row outside the training set.

    The model is trained on rows before the ``cutoff`` month whose type is in the dictionary. Other rows with
    a valid type get the ``role`` holdout and can be used for evaluation; the rest are marked for imputation.
    """
    rules = [rule_not_null("flat_type"), *dictionary_rules(dictionary, ["flat_type"])]
    features = {
        "area_band": floor(F.log(AREA) / 0.025).cast("string"),
        "lease_band": _lease_band(10),
        "plain_model": _normalize_text("flat_model"),
        "plain_town": _normalize_text("town"),
    }
    df = with_validation_result(sales, rules).withColumns(features)
    is_training = coalesce(
        col("passed") & is_valid_month("month") & (col("month") < cutoff), lit(False)
    )
    scoring_df = df.filter(~is_training)
    if scoring_df.isEmpty():
        predictions = scoring_df.withColumns(
            {"prediction": lit(""), "confidence": lit(0.0)}
        )
    else:
        predictions = CategoryClassifier.fit(
            df.filter(is_training), "flat_type", list(features)
        ).predict(scoring_df)
    role = when(col("passed"), "holdout").otherwise("impute").alias("role")
    predicted_type = col("prediction").alias("predicted_flat_type")
    return predictions.select(
        RECORD_ID, "flat_type", role, predicted_type, "confidence"
    )


def segment_buildings(
    sales: DataFrame, period: Period, k: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster buildings by the median area, lease year and price per square metre of their sales in a period."""
    lease_year = "lease_commence_date"
    valid_df = filter_by_period(sales, "month", period).filter(
        all_positive(PRICE, AREA) & all_not_null(*BUILDING_KEY, lease_year)
    )
    measures = {
        "median_area": AREA,
        "median_lease_year": lease_year,
        "median_price_per_sqm": price_per_sqm(),
    }
    buildings = group_medians(valid_df, BUILDING_KEY, measures).select(
        *BUILDING_KEY, col("n_rows").alias("n_sales"), *measures
    )
    features = [
        F.log("median_area"),
        col("median_lease_year"),
        F.log("median_price_per_sqm"),
    ]
    return with_kmeans_clusters(buildings, features, k, seed)


def _price_features(latest_month: int) -> dict[str, Column]:
    years_ago = floor(greatest(latest_month - to_month_index("month"), lit(0)) / 12)
    lowest_storey = regexp_extract("storey_range", "[0-9]+", 0).try_cast("int")
    return {
        "years_ago": years_ago.cast("string"),
        "storey_band": floor(lowest_storey / 6).cast("string"),
        "lease_band": _lease_band(5),
        "plain_town": _normalize_text("town"),
        "plain_type": _normalize_text("flat_type"),
        "plain_model": _normalize_text("flat_model"),
    }


def _fit_log_rate(training_df: DataFrame, features: list[str]) -> AdditiveModel:
    """Fit log price per square metre, excluding outliers because even a few would distort a least-squares fit."""
    log_rate = F.log(PRICE) - F.log(AREA)
    rates = value_distribution(training_df, ["years_ago"], rint(log_rate * 100) / 100)
    medians = rates.groupBy("years_ago").agg(
        expr("min(IF(2 * running_n >= total_n, value, NULL))").alias("usual")
    )
    inliers = attach_summary(training_df, medians, ["years_ago"]).filter(
        F.abs(log_rate - col("usual")) < log(_PRICE_OUTLIER_FACTOR)
    )
    return AdditiveModel.fit(inliers, log_rate, features)


def _normalize_text(column: str) -> Column:
    return upper(trim(column))


def _lease_band(years: int) -> Column:
    return floor(col("lease_commence_date") / years).cast("string")
