"""Reproducible regression, classification and clustering with Spark MLlib."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.values import clamp
from starforge.operators.joins import lookup
from starforge.operators.skew import repartition_for_parallelism
from starforge.workspace import materialize

_REGRESSION_HASH_BUCKETS = 256
_CLASSIFIER_HASH_BUCKETS = 8192
# A target more than this factor away from its initial estimate is treated as a typo or placeholder.
_OUTLIER_FACTOR = 3.0
# Pseudo-count: effects are shrunk as if there were this many extra rows with zero effect.
_PRIOR_ROWS = 2.0
# Without regularisation, collinear features would make the normal equations singular.
_MIN_REG_PARAM = 1e-4
_POINTS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


def estimate_positive(
    df: DataFrame,
    target: Column,
    numbers: Mapping[str, Column],
    categories: Mapping[str, Column],
    group: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Predict a positive target for every row, returning the ``keep`` columns and ``estimate``.

    The model is trained on rows where ``target`` is not null. The log target is modelled by ridge
    regression on ``numbers`` and ``categories``, plus an effect per ``group``, which may have any
    cardinality. It is fitted twice, the second time with extreme outliers replaced by their fitted
    values. Any input may be null. Without training rows the estimate is null.
    """
    numeric_features = {}
    for name, column in numbers.items():
        numeric_features[f"_{name}"] = F.coalesce(column.cast("double"), F.lit(0.0))
        numeric_features[f"_no_{name}"] = column.isNull().cast("double")
    categorical_features = _categories_as_strings(categories)
    derived_columns = {
        **numeric_features,
        **categorical_features,
        "_label": F.log(target),
        "_group": group,
    }
    features_df = repartition_for_parallelism(
        df.withColumns(derived_columns).select(*keep, *derived_columns)
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_hashed"], outputCol="_features"
    )
    vectors_df = assembler.transform(
        _hashed(features_df, list(categorical_features), _REGRESSION_HASH_BUCKETS)
    )
    examples_df = materialize(vectors_df.select(*keep, "_features", "_label", "_group"))

    label_stats_df = examples_df.agg(
        F.count("_label"), F.min("_label"), F.max("_label")
    )
    n_training, min_label, max_label = label_stats_df.first()
    if not n_training:
        return examples_df.select(*keep, F.lit(None).cast("double").alias("estimate"))
    reg_param = max(_PRIOR_ROWS / n_training, _MIN_REG_PARAM)
    initial_fit_df = _with_fitted_values(
        examples_df, F.col("_label"), F.lit(0.0), reg_param
    )
    is_outlier = F.abs(F.col("_label") - F.col("_fitted")) > math.log(_OUTLIER_FACTOR)
    cleaned_label = F.when(is_outlier, F.col("_fitted")).otherwise(F.col("_label"))
    final_fit_df = _with_fitted_values(
        initial_fit_df, cleaned_label, F.col("_effect"), reg_param
    )
    return final_fit_df.select(
        *keep, F.exp(clamp(F.col("_fitted"), min_label, max_label)).alias("estimate")
    )


def classify(
    df: DataFrame, label: Column, categories: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Predict a label for every row, returning the ``keep`` columns and ``predicted``.

    The model is naive Bayes over ``categories``, trained on rows where ``label`` is not null.
    It is count-based, so training takes one pass and does not depend on the partitioning.
    """
    categorical_features = _categories_as_strings(categories)
    derived_columns = {**categorical_features, "_label": label}
    examples_df = materialize(
        repartition_for_parallelism(
            df.withColumns(derived_columns).select(*keep, *derived_columns)
        )
    )
    classes = sorted(
        name for (name,) in examples_df.select("_label").dropna().distinct().collect()
    )
    if len(classes) < 2:
        only_class = F.lit(min(classes, default=None)).cast("string")
        return examples_df.select(*keep, only_class.alias("predicted"))

    examples_df = _hashed(
        examples_df, list(categorical_features), _CLASSIFIER_HASH_BUCKETS
    )
    indexer = StringIndexerModel.from_labels(
        classes, inputCol="_label", outputCol="_class"
    )
    training_df = indexer.transform(examples_df.filter(F.col("_label").isNotNull()))
    classifier = NaiveBayes(
        featuresCol="_hashed", labelCol="_class", predictionCol="_best", smoothing=0.01
    )
    label_converter = IndexToString(
        inputCol="_best", outputCol="predicted", labels=classes
    )
    return label_converter.transform(
        classifier.fit(training_df).transform(examples_df)
    ).select(*keep, "predicted")


def cluster(df: DataFrame, key: str, n_segments: int) -> DataFrame:
    """Cluster rows with k-means, returning ``key``, ``segment`` and ``distance`` to the centroid.

    All columns except the unique ``key`` are features and are standardised first. Segments are
    numbered from 1 by descending size, then by lowest key.
    """
    feature_columns = [name for name in df.columns if name != key]
    stat_exprs = (
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
        for x in feature_columns
    )
    n_points, *feature_stats = df.agg(F.count("*"), *stat_exprs).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return df.select(key, F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    scaled_df = df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                feature_columns, feature_stats
            )
        }
    )

    vectors_df = VectorAssembler(
        inputCols=feature_columns, outputCol="_point"
    ).transform(scaled_df)
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="_cluster",
        k=n_segments,
        seed=0,
        tol=0.02,
        maxIter=100,
    )
    # Initial centroids are sampled per partition, so the partitioning must depend only on the data.
    n_partitions = max(_MIN_PARTITIONS, n_points // _POINTS_PER_PARTITION)
    model = kmeans.fit(
        vectors_df.repartition(n_partitions, key).sortWithinPartitions(key)
    )
    return _renumber_segments(model.transform(vectors_df), key, feature_columns)


def _renumber_segments(
    clustered_df: DataFrame, key: str, feature_columns: Sequence[str]
) -> DataFrame:
    summary_df = clustered_df.groupBy("_cluster").agg(
        F.count("*").alias("size"),
        F.min(key).alias("lowest"),
        F.array(*map(F.avg, feature_columns)).alias("mean"),
    )
    ranked_clusters = sorted(
        summary_df.collect(), key=lambda row: (-row["size"], row["lowest"])
    )
    cluster_ids, centroids = (
        F.lit([row[name] for row in ranked_clusters]) for name in ("_cluster", "mean")
    )
    segment = F.array_position(cluster_ids, F.col("_cluster")).cast("int")
    centroid = F.element_at(centroids, segment)
    squared_diffs = (
        (F.col(name) - centroid[index]) ** 2
        for index, name in enumerate(feature_columns)
    )
    distance = F.sqrt(sum(squared_diffs, F.lit(0.0)))
    return clustered_df.select(
        key, segment.alias("segment"), distance.alias("distance")
    )


def _categories_as_strings(categories: Mapping[str, Column]) -> dict[str, Column]:
    """Cast categorical features to strings. Null is its own category, as it is often predictive."""
    return {
        f"_is_{name}": F.coalesce(category.cast("string"), F.lit(""))
        for name, category in categories.items()
    }


def _hashed(df: DataFrame, input_columns: list[str], n_buckets: int) -> DataFrame:
    return FeatureHasher(
        inputCols=input_columns, outputCol="_hashed", numFeatures=n_buckets
    ).transform(df)


def _with_fitted_values(
    examples_df: DataFrame, label: Column, previous_effect: Column, reg_param: float
) -> DataFrame:
    """Fit the regression to ``label - previous_effect``, then estimate the group effects."""
    examples_df = examples_df.withColumns(
        {"_label": label, "_rest": label - previous_effect}
    )
    examples_df = examples_df.drop("_linear", "_effect")
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_rest",
        predictionCol="_linear",
        regParam=reg_param,
        solver="normal",
    )
    is_training = F.col("_label").isNotNull()
    scored_df = regression.fit(examples_df.filter(is_training)).transform(examples_df)

    max_residual = math.log(_OUTLIER_FACTOR)
    residual = clamp(F.col("_label") - F.col("_linear"), -max_residual, max_residual)
    effect = F.sum(residual) / (F.count("*") + _PRIOR_ROWS)
    effects_df = materialize(
        scored_df.filter(is_training).groupBy("_group").agg(effect.alias("_effect"))
    )
    fitted_df = lookup(scored_df, effects_df, ["_group"]).fillna({"_effect": 0.0})
    return fitted_df.withColumn("_fitted", F.col("_linear") + F.col("_effect"))
