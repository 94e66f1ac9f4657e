"""K-means clustering of patients on their L2-normalized note embeddings."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from cohortlens.clinical import SEED
from cohortlens.functions.vectors import euclidean_distance, is_valid_vector
from cohortlens.operators.embedding import with_direction
from cohortlens.storage.workspace import materialize

MAX_ITERATIONS = 50

# Convergence threshold on centroid movement, chosen for unit vectors.
TOLERANCE = 0.002

_MIN_PARTITIONS = 8
_VECTORS_PER_PARTITION = 32_768


def cluster_patients(
    patients: DataFrame,
    num_clusters: int,
    aggregates: Sequence[Column] = (),
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on the valid embeddings, normalized to unit length.

    Returns the input columns except ``embedding``, followed by ``cluster_id``, ``centre_distance`` (distance to
    the mean of the cluster's members), ``cluster_size`` and any additional per-cluster ``aggregates``.
    """
    valid_df = patients.filter(is_valid_vector(col("embedding")))
    row_count = valid_df.count()
    # MLlib samples initial centroids per partition. Partitioning and sorting by id makes the result independent
    # of the input's physical layout.
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _VECTORS_PER_PARTITION))
    partitioned_df = valid_df.repartition(
        num_partitions, "patient_id"
    ).sortWithinPartitions("patient_id")
    features_df = materialize(with_direction(partitioned_df, "features"))

    # MLlib's block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        solver="row",
        predictionCol="cluster_id",
    )
    clustered_df = (
        kmeans.fit(features_df).transform(features_df)
        if row_count
        else features_df.withColumn("cluster_id", lit(0))
    )
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    cluster_stats = clustered_df.groupBy("cluster_id").agg(
        centroid, count("*").alias("cluster_size"), *aggregates
    )
    # Safe to broadcast: the stats have at most ``num_clusters`` rows.
    return clustered_df.join(broadcast(cluster_stats), "cluster_id").select(
        *patients.drop("embedding").columns,
        "cluster_id",
        euclidean_distance(vector_to_array("features"), col("centre")).alias(
            "centre_distance"
        ),
        *cluster_stats.drop("cluster_id", "centre").columns,
    )
