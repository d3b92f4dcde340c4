import numpy as np
import pytest

from tests.rows import make_df, collect_sorted
from tillhouse.models.clusters import FEATURE_COLUMNS, with_clusters
from tillhouse.queries import customers


def test_builds_five_compact_clusters_ordered_by_spend(spark, medium_tables):
    rows = customers.customer_clusters(spark, medium_tables).collect()

    log_features = np.log1p(
        np.array([[row[name] for name in FEATURE_COLUMNS] for row in rows], dtype=float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert np.square(points - centroids[labels]).sum() <= 0.4 * np.square(points).sum()
    assert (np.diff(centroids[:, FEATURE_COLUMNS.index("monetary")]) > 0).all()


@pytest.mark.parametrize("count", [0, 3])
def test_identical_customers_or_empty_input_yield_at_most_one_cluster(spark, count):
    identical_df = make_df(
        spark, [(3, 2, 9)] * count, "recency_days int, frequency long, monetary long"
    )

    assert collect_sorted(with_clusters(identical_df), "cluster") == [(0,)] * count
