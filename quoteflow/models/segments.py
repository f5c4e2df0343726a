"""Cluster symbols into peer groups by price level, trading volume and mean absolute change."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import is_finite
from quoteflow.layers.usable import usable_quotes
from quoteflow.session import checkpoint_rows

FEATURES = ["log_price", "log_volume", "mean_move"]
KMEANS_RESTARTS = 10
# A feature whose standard deviation is within this relative tolerance is treated as constant.
ROUNDING_TOLERANCE = 1e-12


def segment_symbols(bronze: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each symbol's three features and its ``segment``, assigned by k-means on the standardised features."""
    profiles = checkpoint_rows(_build_features(bronze))
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > ROUNDING_TOLERANCE * max(1, abs(mean))
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    points = profiles.withColumn("point", F.array(*scaled))

    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(n_segments + 1)
    )
    if len(distinct_points) <= n_segments:
        segment_id = (
            F.array_position(
                F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
            )
            - 1
        )
        return points.select(*profiles.columns, segment_id.cast("int").alias("segment"))

    points = points.withColumn("features", array_to_vector("point"))
    for seed in range(KMEANS_RESTARTS):
        model = KMeans(
            k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(points)
        # Poor initialisation can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            break
    return model.transform(points).select(*profiles.columns, "segment")


def _build_features(bronze: DataFrame) -> DataFrame:
    abs_change = F.when(is_finite("change_percent"), F.abs("change_percent"))
    return (
        usable_quotes(bronze, "change_percent")
        .groupBy("symbol")
        .agg(
            F.log(F.avg("price")).alias("log_price"),
            F.log1p(F.avg("volume")).alias("log_volume"),
            F.zeroifnull(F.avg(abs_change)).alias("mean_move"),
        )
    )
