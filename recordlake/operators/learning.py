"""Lightweight MLlib models that tolerate nulls, misspellings and unseen values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from recordlake.operators.frames import unpivot_columns
from recordlake.operators.joins import join_summary
from recordlake.operators.ordering import with_group_row_number, with_row_index
from recordlake.operators.summaries import count_by
from recordlake.workspace import MeasuredFrame, pin, pin_and_measure


@dataclass(frozen=True)
class FeatureEncoder:
    """One-hot encodes string columns into a sparse ``features`` vector, with an index for every fitted level.

    Levels are looked up with joins. Null and unseen values map to index 0 of their column.
    """

    levels: dict[str, MeasuredFrame]
    vectorizer: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, categorical_cols: Sequence[str]) -> FeatureEncoder:
        values_df = pin(
            unpivot_columns(df, categorical_cols).filter(isnotnull("value")).distinct()
        )
        indexed_df = pin(
            with_group_row_number(values_df, ["column_name"], ["value"], "place")
        )
        index_cols = [f"_{name}_index" for name in categorical_cols]
        vector_cols = [f"_{name}_vector" for name in categorical_cols]
        levels = {
            name: pin_and_measure(
                indexed_df.filter(col("column_name") == name)
                .drop("column_name")
                .toDF(name, index_col)
            )
            for name, index_col in zip(categorical_cols, index_cols)
        }
        stages = [
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
        ]
        return cls(levels, Pipeline(stages=stages).fit(_with_level_indexes(df, levels)))

    def encode(self, df: DataFrame) -> DataFrame:
        return self.vectorizer.transform(_with_level_indexes(df, self.levels)).select(
            *df.columns, "features"
        )


@dataclass(frozen=True)
class AdditiveModel:
    """Least-squares regression that models the target as a sum of one effect per categorical feature."""

    encoder: FeatureEncoder
    model: LinearRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, categorical_cols: Sequence[str]
    ) -> AdditiveModel:
        """Fit on the count-weighted mean of each category combination, which is equivalent to fitting on all rows.

        MLlib solves the normal equations for small feature counts and otherwise iterates on the sparse vectors.
        """
        training_df = pin(
            df.groupBy(*categorical_cols).agg(
                count("*").alias("weight"), avg(target).alias("label")
            )
        )
        encoder = FeatureEncoder.fit(training_df, categorical_cols)
        # Each feature's one-hot columns sum to one, so a small ridge penalty is needed for a unique solution.
        return cls(
            encoder,
            LinearRegression(weightCol="weight", regParam=1e-4).fit(
                encoder.encode(training_df)
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.encode(df)).select(
            *df.columns, "prediction"
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """Naive Bayes classifier for categorical string features, trained on the counts of their combinations."""

    encoder: FeatureEncoder
    model: NaiveBayesModel
    classes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, categorical_cols: Sequence[str]
    ) -> CategoryClassifier:
        training_df = pin(
            count_by(
                df.filter(isnotnull(label_col)),
                [label_col, *categorical_cols],
                "weight",
            )
        )
        if training_df.isEmpty():
            raise ValueError(f"no training row has a {label_col}")
        classes_df = with_row_index(
            training_df.select(label_col).distinct(), [label_col], "_class"
        )
        encoder = FeatureEncoder.fit(training_df, categorical_cols)
        encoded_df = encoder.encode(join_summary(training_df, classes_df, [label_col]))
        model = NaiveBayes(labelCol="_class", weightCol="weight", smoothing=0.05).fit(
            encoded_df
        )
        return cls(encoder, model, classes_df.toDF("prediction", "_class"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``prediction`` and its probability as ``confidence``."""
        scored_df = self.model.transform(self.encoder.encode(df)).select(
            *df.columns,
            col("prediction").cast("bigint").alias("_class"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
        return join_summary(scored_df, self.classes, ["_class"], "left").select(
            *df.columns, "prediction", "confidence"
        )


def with_kmeans_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    seed: int,
    output_col: str = "segment",
) -> DataFrame:
    """Add a zero-based k-means cluster ID, after standardizing each feature to mean 0 and variance 1."""
    feature_cols = [f"_axis_{i}" for i in range(len(features))]
    features_df = pin(df.withColumns(dict(zip(feature_cols, features))))
    n_rows, *feature_stats = features_df.agg(
        count("*"), *(struct(avg(c), stddev_pop(c)) for c in feature_cols)
    ).first()
    if n_rows == 0:
        return features_df.select(*df.columns, lit(0).alias(output_col))
    scaled_features = (
        (col(c) - mean) / stddev if stddev else lit(0.0)
        for c, (mean, stddev) in zip(feature_cols, feature_stats)
    )
    features_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, predictionCol=output_col, tol=0.01, solver="row"
    ).fit(features_df)
    return model.transform(features_df).select(*df.columns, output_col)


def _with_level_indexes(df: DataFrame, levels: dict[str, MeasuredFrame]) -> DataFrame:
    for name, level_lookup in levels.items():
        index_col = f"_{name}_index"
        # Set the number of levels in the metadata so the encoder does not need an extra pass to count them.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": level_lookup.n_rows + 1}}
        level_index = (
            zeroifnull(index_col).cast("double").alias(index_col, metadata=metadata)
        )
        df = join_summary(df, level_lookup, [name], "left").select(
            *df.columns, level_index
        )
    return df
