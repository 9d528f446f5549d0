"""Cluster products by pricing and stock behaviour, so that rules can be set per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import percent
from shelfscope.models.evaluation import EvaluationResult, report
from shelfscope.operators.star import StarSchema
from shelfscope.reports.totals import (
    compute_product_totals,
    sale_percent,
    stockout_percent,
)
from shelfscope.scratch import stage

_FEATURES = ("volatility_pct", "pct_on_sale", "stockout_rate_pct")
_MAX_KMEANS_ATTEMPTS = 10


def pricing_segments(
    star: StarSchema, num_segments: int = 4, seed: int = 42
) -> EvaluationResult:
    """Cluster products with k-means on standardised volatility, sale share and stock-out rate.

    Only products with at least two facts and a positive mean price are included. Reports each
    segment's size and feature means.
    """
    products_df = stage(
        star.with_product(compute_product_totals(star.facts))
        .filter((F.col("observations") >= 2) & (F.col("mean") > 0))
        .select("sku", percent("std", "mean"), sale_percent(), stockout_percent())
        .toDF("sku", *_FEATURES),
        "features",
    )
    num_clusters = products_df.select(*_FEATURES).distinct().limit(num_segments).count()
    if num_clusters < 2:
        clustered_df = products_df.withColumn("segment", F.lit(0))
    else:
        features_df = products_df.withColumn(
            "features", _standardise_features(products_df)
        )
        clustered_df = (
            _fit_kmeans(features_df, num_clusters, seed)
            .transform(features_df)
            .drop("features")
        )
    means = (F.avg(name).alias(name) for name in _FEATURES)
    profiles = (
        clustered_df.groupBy("segment")
        .agg(F.count("*").alias("products"), *means)
        .collect()
    )
    metrics = {"segments": [profile.asDict() for profile in sorted(profiles)]}
    return report("pricing-segments", clustered_df, metrics)


def _standardise_features(products_df: DataFrame) -> Column:
    statistics = products_df.agg(
        *(
            F.struct(F.avg(name), F.stddev(name), F.min(name) < F.max(name))
            for name in _FEATURES
        )
    ).first()
    scaled = (
        (F.col(name) - mean) / std if has_variance else F.lit(0.0)
        for name, (mean, std, has_variance) in zip(_FEATURES, statistics)
    )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with different initial centroids if any cluster is empty."""
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=200,
            tol=2e-3,
        )
        model = kmeans.setPredictionCol("segment").fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
