"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.money import safe_divide

RFM_MEASURES = ("recency_days", "invoices", "revenue")


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a `segment` column to the output of `rfm_measures`, numbered from 1 by ascending mean revenue.

    The result has fewer than `num_segments` segments only if there are too few distinct feature vectors.
    """
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(1))
    features = rfm.withColumn("features", _standardised_log_features(rfm))
    # Extra initialization steps find distinct centroids even when most customers have similar features.
    model = KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=0.005).fit(
        features
    )
    clustered = model.transform(features)

    # Safe to collect: one row per segment.
    mean_revenues = (
        clustered.groupBy("prediction")
        .agg(safe_divide(F.sum("revenue"), count("*")))
        .collect()
    )
    clusters_by_revenue = [
        cluster for cluster, _ in sorted(mean_revenues, key=lambda row: row[::-1])
    ]
    segment = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return clustered.select(*rfm.columns, segment.alias("segment"))


def _standardised_log_features(rfm: DataFrame) -> Column:
    """Return a vector of RFM z-scores, applying log1p first to reduce the influence of outliers."""
    log_features = [log1p(name) for name in RFM_MEASURES]
    moments = rfm.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    return array_to_vector(array(*scaled))
