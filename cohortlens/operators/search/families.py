"""Two-level clustering for a large index: a few coarse clusters (the ``family`` column), each split into cells.

All centroids are fitted on the executors. Only the coarse centroids, one per several million vectors, must be small
enough to broadcast; the cell centroids are stored in a regular DataFrame.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortlens.clinical import SEED
from cohortlens.functions.numbers import long_array
from cohortlens.functions.vectors import max_abs_scale
from cohortlens.operators.search.cells import (
    KMEANS_ITERATIONS,
    angle,
    nearest_centroid,
    fit_ordered_centroids,
)
from cohortlens.operators.search.kernel import as_matrix, normalize_rows
from cohortlens.settings import BROADCAST_VECTORS, VECTORS_PER_TASK
from cohortlens.storage.workspace import materialize

# Takes a batch of rows from one coarse cluster and that cluster's cells, sorted by cell id.
CoarseClusterFunction = Callable[[pa.Table, pa.Table], pa.Table]


class CellTable:
    """A table with one row per cell and at least the columns ``family``, ``cell`` (its id) and ``centre``.

    If ``max_cells``, an upper bound on the row count, is within the broadcast limit, ``apply`` avoids a shuffle.
    """

    def __init__(self, cells: DataFrame, max_cells: int):
        self.at_most = max_cells
        self._is_small = max_cells <= BROADCAST_VECTORS.of(cells.sparkSession)
        self.rows = materialize(cells)

    def apply(
        self, df: DataFrame, func: CoarseClusterFunction, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to ``df`` per coarse cluster, in batches of bounded size. Requires a ``family`` column."""
        if self._is_small:
            broadcast_cells = self._by_family

            def apply_to_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for cluster_id, cluster_rows in _split_by_coarse_cluster(
                        pa.table(batch)
                    ).items():
                        yield from func(
                            cluster_rows, broadcast_cells.value[cluster_id]
                        ).to_batches()

            return df.mapInArrow(apply_to_partition, schema)

        def apply_to_cogroup(cluster_rows: pa.Table, cells: pa.Table) -> pa.Table:
            if not cluster_rows.num_rows:
                return pa.table({})
            return func(cluster_rows.drop_columns("slice"), cells.sort_by("cell"))

        df, vectors_per_task = materialize(df), VECTORS_PER_TASK.of(df.sparkSession)
        # Safe to broadcast: one row per coarse cluster.
        salt_counts = broadcast(
            materialize(
                df.groupBy("family").agg(
                    ceil(count("*") / vectors_per_task).alias("slices")
                )
            )
        )
        salt = pmod(xxhash64(*df.columns), col("slices")).alias("slice")
        grouped_rows = (
            df.join(salt_counts, "family")
            .select(*df.columns, salt)
            .groupBy("family", "slice")
        )
        all_salts = explode(sequence(lit(0), col("slices") - 1))
        grouped_cells = (
            self.rows.join(salt_counts, "family")
            .withColumn("slice", all_salts)
            .groupBy("family", "slice")
        )
        return grouped_rows.cogroup(grouped_cells).applyInArrow(
            apply_to_cogroup, schema
        )

    @cached_property
    def _by_family(self) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast(
            _split_by_coarse_cluster(self.rows.toArrow().sort_by("cell"))
        )


def fit_two_level_centroids(
    sample: DataFrame, n_coarse_clusters: int, samples_per_cell: float, dim: int
) -> tuple[np.ndarray, CellTable]:
    """Fit at most ``n_coarse_clusters`` coarse centroids, and one cell per ``samples_per_cell`` sampled vectors."""
    spark = sample.sparkSession
    coarse_centroids = np.eye(1, dim)
    if n_coarse_clusters > 1:
        sample = materialize(
            sample.repartition(n_coarse_clusters, "neighbor_id").sortWithinPartitions(
                "neighbor_id"
            )
        )
        # Random initialization favours dense regions, which keeps the coarse clusters roughly balanced.
        kmeans = KMeans(
            k=n_coarse_clusters,
            initMode="random",
            distanceMeasure="cosine",
            maxIter=KMEANS_ITERATIONS,
            seed=SEED,
        )
        model = kmeans.fit(
            sample.select(
                array_to_vector(max_abs_scale(col("embedding"))).alias("features")
            )
        )
        coarse_centroids = normalize_rows(np.array(model.clusterCenters()))

    def fit_cells(cluster_rows: pa.Table) -> pa.Table:
        vectors = normalize_rows(
            as_matrix(cluster_rows.sort_by("neighbor_id")["embedding"])
        )
        centroids = fit_ordered_centroids(
            vectors, math.ceil(len(vectors) / samples_per_cell)
        )
        cluster_ids = pa.repeat(cluster_rows["family"][0], len(centroids))
        return pa.table(
            {
                "family": cluster_ids,
                "number": np.arange(len(centroids)),
                "centre": list(centroids),
            }
        )

    grouped_sample = sample.withColumn(
        "family", nearest_coarse_cluster(spark, coarse_centroids)["family"]
    ).groupBy("family")
    cells = materialize(
        grouped_sample.applyInArrow(
            fit_cells, "family int, number long, centre array<double>"
        )
    )
    # Drop coarse clusters with no sampled vectors: they have no cells, so no vector may be assigned to them.
    cell_counts = cells.groupBy("family").count().toArrow().sort_by("family")
    non_empty_ids = cell_counts["family"].to_pylist()
    cluster_id = (array_position(long_array(non_empty_ids), col("family")) - 1).cast(
        "int"
    )
    cell_id = shiftleft(cluster_id.cast("long"), 32) + col("number")
    reindexed_cells = cells.select(
        cluster_id.alias("family"), cell_id.alias("cell"), "centre"
    )
    return coarse_centroids[non_empty_ids], CellTable(
        reindexed_cells, sum(cell_counts["count"].to_pylist())
    )


def nearest_coarse_cluster(spark: SparkSession, centroids: np.ndarray) -> Column:
    """Return a struct of the coarse cluster nearest to ``embedding`` and the angle to its centroid.

    The fields are ``family`` and ``family_angle``.
    """
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    @arrow_udf("struct<family: int, family_angle: double>")
    def assign_cluster(embeddings: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            assign_to_centroids(embeddings, broadcast_centroids.value),
            ["family", "family_angle"],
        )

    if len(centroids) == 1:
        return struct(lit(0).alias("family"), lit(math.pi).alias("family_angle"))
    return assign_cluster("embedding")


def assign_to_centroids(
    embeddings: pa.Array | pa.ChunkedArray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the angle to it."""
    vectors = normalize_rows(as_matrix(embeddings))
    assignments = nearest_centroid(vectors, centroids)
    return assignments, angle(np.einsum("ij,ij->i", vectors, centroids[assignments]))


def _split_by_coarse_cluster(table: pa.Table) -> dict[int, pa.Table]:
    return {
        cluster_id: table.filter(pc.equal(table["family"], cluster_id))
        for cluster_id in pc.unique(table["family"]).to_pylist()
    }
