"""Semantic clustering of regulations, for comparing the fixed taxonomy with the corpus content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.vectors import DIMENSIONS, is_usable
from rulescope.learning import kmeans
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import CLUSTER_CENTRES
from rulescope.storage.warehouse import Warehouse
from rulescope.taxonomy import TOPICS

# K-means has converged once at most this fraction of rows is closer to another centroid.
CONVERGENCE_THRESHOLD = 0.01


def cluster_vectors(
    warehouse: Warehouse,
    vectors: DataFrame,
    num_clusters: int = len(TOPICS),
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Cluster valid vectors, store the centroids, and return each row's cluster and distance."""
    valid_vectors = materialize(vectors.filter(is_usable("embedding", dimensions)))
    clustering = kmeans.divide(valid_vectors, num_clusters, CONVERGENCE_THRESHOLD)
    centroid_rows = [
        (cluster, mean.tolist(), int(size))
        for cluster, (mean, size) in enumerate(
            zip(clustering.means, clustering.sizes, strict=True)
        )
        if size
    ]
    warehouse.replace_with(CLUSTER_CENTRES, centroid_rows)
    return kmeans.assign(valid_vectors, clustering.centres, clustering.means).select(
        "document_number", F.col("cell").alias("cluster"), "distance"
    )
