"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

FEATURE_COLUMNS = ["recency_days", "frequency", "monetary"]


def with_clusters(
    customers: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add each customer's `cluster`, numbered from 0 in ascending order of centroid spend.

    The features are heavily skewed, so they are log-transformed and scaled to unit variance.
    """
    log_features = [log1p(col(name).cast("double")) for name in FEATURE_COLUMNS]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if count == 0:
        return customers.withColumn("cluster", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    centroid_spend = [
        centroid[FEATURE_COLUMNS.index("monetary")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, cluster.cast("int").alias("cluster")
    )
